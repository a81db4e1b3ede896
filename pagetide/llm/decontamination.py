"""Detect and remove passages that overlap with a benchmark, without using Python UDFs.

The benchmark's word windows (n-grams) are matched against every document window with a broadcast
hash join. Hash matches are then verified by comparing the words. Only matches are shuffled.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.llm.joins import document_key, unpack_documents, join_document_attributes
from pagetide.llm.words import GAP, WORD, word_count, words
from pagetide.storage import materialize, materialize_measured, short_lived_tables

WINDOW_WORDS = 10
# Above this size, benchmark windows are split into shards and the corpus is scanned once per shard.
MAX_WINDOW_SET_BYTES = 256 * 2**20
_WINDOW_OVERHEAD_BYTES = 64
_SEGMENT_WORDS = 512


def _window_starts(rows: DataFrame, length: Column) -> DataFrame:
    """Explode to one row per candidate start index `at` of a `length`-word window in `segment`.

    A segment is a slice of the row's `words` starting at `offset`, so that the exploded rows do not
    each carry the full text of a long document.
    """
    last_offset = F.greatest(F.size("words") - 1, F.lit(0))
    offsets = F.sequence(F.lit(0), last_offset, F.lit(_SEGMENT_WORDS))
    segment = F.slice("words", F.col("offset") + 1, _SEGMENT_WORDS + length - 1)
    last_start = F.greatest(
        F.least(F.size("segment"), F.lit(_SEGMENT_WORDS)) - 1, F.lit(0)
    )
    return (
        rows.withColumn("offset", F.explode(offsets))
        .withColumn("segment", segment)
        .drop("words")
        .withColumn("at", F.explode(F.sequence(F.lit(0), last_start)))
    )


def _window_in_bounds() -> Column:
    return F.col("at") + F.col("length") <= F.size("segment")


def _window_text() -> Column:
    return F.array_join(F.slice("segment", F.col("at") + 1, F.col("length")), " ")


def _window_hash(lengths: list[int]) -> Column:
    """Hash a window's words directly from the array to avoid building a string per window."""
    window = [F.get("segment", F.col("at") + i) for i in range(max(lengths))]
    return F.coalesce(
        *[F.when(F.col("length") == n, F.xxhash64(*window[:n])) for n in lengths]
    )


def _benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct `window` with its `length`, `window_hash` and source `item_ids`."""
    items = benchmark.select("item_id", words("text").alias("words"))
    items = items.withColumn("length", F.least(F.size("words"), F.lit(window_words)))
    return (
        _window_starts(items.filter("length > 0"), F.col("length"))
        .filter(_window_in_bounds())
        .groupBy(
            _window_text().alias("window"),
            _window_hash(list(range(1, window_words + 1))).alias("window_hash"),
            "length",
        )
        .agg(F.collect_set("item_id").alias("item_ids"))
    )


def _find_window_matches(
    docs: DataFrame, windows: DataFrame, lengths: list[int]
) -> DataFrame:
    tokenized = docs.select(document_key(), words("text").alias("words"))
    probes = (
        _window_starts(tokenized, F.lit(max(lengths)))
        .withColumn("length", F.explode(F.lit(lengths)))
        .filter(_window_in_bounds())
        # A non-nullable join key stops Spark from recomputing the hash in a pre-join null filter.
        .withColumn("probe", F.zeroifnull(_window_hash(lengths)))
    )
    # Express equality as a range so that Spark builds the window text only after a hash match.
    text_matches = F.col("window").between(_window_text(), _window_text())
    join_condition = (F.col("probe") == F.col("window_hash")) & text_matches
    return probes.join(F.broadcast(windows.drop("length")), join_condition).select(
        "key", (F.col("offset") + F.col("at")).alias("start"), "length", "item_ids"
    )


def _runs(positions: Column) -> Column:
    """Merge consecutive integers in a sorted array into (`start`, `end`) spans, end-exclusive."""
    run_starts = F.filter(
        positions, lambda pos, i: ~F.get(positions, i - 1).eqNullSafe(pos - 1)
    )
    run_ends = F.filter(
        positions, lambda pos, i: ~F.get(positions, i + 1).eqNullSafe(pos + 1)
    )
    return F.zip_with(
        run_starts,
        run_ends,
        lambda start, last: F.struct(start.alias("start"), (last + 1).alias("end")),
    )


def _with_overlaps(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    """Return each `doc` with `n_hit`, `hit_spans` and `item_ids`, all null if it has no matches."""
    with short_lived_tables(docs.sparkSession) as materialize_result:
        row_bytes = F.octet_length(F.to_json(F.struct("window", "item_ids")))
        windows, (size_bytes, lengths) = materialize_measured(
            _benchmark_windows(benchmark, window_words),
            F.struct(
                F.sum(row_bytes + _WINDOW_OVERHEAD_BYTES), F.collect_set("length")
            ),
        )
        n_shards = (size_bytes or 0) // MAX_WINDOW_SET_BYTES + 1
        lengths = sorted(lengths) or [window_words]
        shard_matches = [
            materialize(
                _find_window_matches(
                    docs,
                    windows.filter(F.pmod("window_hash", n_shards) == shard),
                    lengths,
                )
            )
            for shard in range(n_shards)
        ]
        matched_positions = F.sequence("start", F.col("start") + F.col("length") - 1)
        item_ids_at_start = F.when(F.col("place") == F.col("start"), F.col("item_ids"))
        item_ids = F.array_distinct(F.flatten(F.collect_set(item_ids_at_start)))
        overlaps = materialize_result(
            reduce(DataFrame.union, shard_matches)
            .withColumn("place", F.explode(matched_positions))
            .groupBy("key")
            .agg(
                F.sort_array(F.collect_set("place")).alias("places"),
                item_ids.alias("item_ids"),
            )
            .select(
                "key",
                F.size("places").cast("bigint").alias("n_hit"),
                _runs(F.col("places")).alias("hit_spans"),
                F.sort_array("item_ids").alias("item_ids"),
            )
        )
    return join_document_attributes(docs, overlaps)


def with_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Annotate every row of `docs` with its overlap with `benchmark` (`item_id` and `text`).

    A window is `window_words` consecutive words of an item, or the entire item if it is shorter. A
    document word is a hit if it falls within a matching window. Adds `n_words`, `n_hit`, the merged
    `hit_spans` (zero-based word offsets, end-exclusive) and the sorted, distinct `item_ids`. Null
    text is treated as empty in both inputs. Items with a null ID still match but are not listed.
    """
    return unpack_documents(
        _with_overlaps(
            docs.withColumn("n_words", word_count("text")), benchmark, window_words
        ),
        n_hit=F.zeroifnull("n_hit"),
        hit_spans=F.coalesce("hit_spans", F.array()),
        item_ids=F.coalesce("item_ids", F.array()),
    )


def remove_contaminated_documents(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the uncontaminated rows of `docs` unchanged, keeping null, empty and duplicate rows."""
    return unpack_documents(
        _with_overlaps(docs, benchmark, window_words).filter("n_hit is null")
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove matched words and their trailing separators from `text`, keeping every row."""
    spans = F.col("hit_spans")
    # Each token is a word plus its trailing separators; the first also includes any leading ones.
    tokens = F.regexp_extract_all("doc.text", F.lit(f"{GAP}{WORD}{GAP}"), 0)
    clean_slices = F.zip_with(
        F.array_prepend(spans["end"], 0),
        F.array_append(spans["start"], F.size("pieces")),
        lambda start, end: F.slice("pieces", start + 1, end - start),
    )
    joined = _with_overlaps(docs, benchmark, window_words)
    return unpack_documents(
        joined.withColumn("pieces", F.when(spans.isNotNull(), tokens)),
        text=F.coalesce(F.array_join(F.flatten(clean_slices), ""), "doc.text"),
    )
