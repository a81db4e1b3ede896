"""Deduplicates runs of lines across the corpus, using a sliding window of line chunks.

A chunk starts at every line, so a duplicate run is fully covered by duplicate chunks regardless of
its position or line lengths. Only chunk hashes are counted across the corpus. Candidate duplicates
are then verified byte for byte against their first occurrence.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from pagetide.llm.batches import map_texts, encode_utf8
from pagetide.llm.joins import (
    document_key,
    join_lookup,
    unpack_documents,
    join_document_attributes,
)
from pagetide.operators.projection import with_computed_once
from pagetide.operators.skew import salted_join
from pagetide.storage import materialize, short_lived_tables

_CHUNKS_SCHEMA = "array<struct<start: int, end: int, chunk_hash: bigint>>"
_EXCERPT_SCHEMA = "chunk_hash bigint, start int, end int, is_first boolean, body binary"
_EXCERPTS_PER_BATCH = 2000


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunking and deduplication settings. Lines are split on LF, and blank lines are skipped.

    A chunk is `min_lines` consecutive lines of any length, or one line longer than `passage_words`.
    One-word lines such as "Yes." and "No." can co-occur by chance, so a run of only such lines is
    removed only if it occurs in more than `chance_documents`, is the entire text, or has at least
    `certain_bytes`. A duplicate run longer than `passage_words` is always removed.
    """

    min_lines: int = 2
    passage_words: int = 50
    chance_documents: int = 20
    certain_bytes: int = 100

    def chunks(self, text: bytes) -> list[tuple[int, int, int]]:
        """Return the start line, exclusive end line and hash of each chunk."""
        lines = _content_lines(text)
        window_size = self.min_lines
        max_words = self.passage_words
        is_long = [len(line.split(maxsplit=max_words)) > max_words for line in lines]
        spans = [(i, i + 1) for i in range(len(lines)) if is_long[i]]
        # Skip windows of only long lines, which are already covered by single-line chunks.
        starts = range(len(lines) - window_size + 1)
        spans += [
            (i, i + window_size)
            for i in starts
            if not all(is_long[i : i + window_size])
        ]
        hashes = np.array([xxhash.xxh3_64_intdigest(line) for line in lines], "<u8")
        return [
            (start, end, xxhash.xxh3_64_intdigest(hashes[start:end]) - 2**63)
            for start, end in spans
        ]

    def may_be_chance(self, lines: list[bytes]) -> bool:
        is_short = (
            len(lines) <= self.passage_words
            and sum(map(len, lines)) < self.certain_bytes
        )
        return is_short and all(len(line.split()) == 1 for line in lines)


def _content_lines(text: bytes) -> list[bytes]:
    return [line for line in text.split(b"\n") if line.strip()]


def _extract_excerpts(candidate_docs: DataFrame) -> DataFrame:
    """Explode each document's `chunks` into one row per chunk, including the chunk's bytes."""
    excerpt_type = to_arrow_type(StructType.fromDDL(_EXCERPT_SCHEMA))

    def flush(batch: pa.RecordBatch, buffer: list[tuple]) -> pa.RecordBatch:
        row_indices, excerpts = zip(*buffer)
        buffer.clear()
        excerpt_batch = pa.RecordBatch.from_struct_array(
            pa.array(excerpts, excerpt_type)
        )
        return excerpt_batch.add_column(
            0, "key", batch["key"].take(pa.array(row_indices))
        )

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffer = []
            for row_idx, (text, chunks) in enumerate(
                zip(batch["text"], batch["chunks"])
            ):
                lines = _content_lines(text.as_py())
                for start, end, chunk_hash, is_first in chunks.as_py():
                    body = b"\n".join(lines[start:end])
                    buffer.append(
                        (row_idx, (chunk_hash, start, end, bool(is_first), body))
                    )
                    if len(buffer) == _EXCERPTS_PER_BATCH:
                        yield flush(batch, buffer)
            if buffer:
                yield flush(batch, buffer)

    return candidate_docs.mapInArrow(
        extract_batches, f"key {dict(candidate_docs.dtypes)['key']}, {_EXCERPT_SCHEMA}"
    )


def find_duplicate_spans(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return the `key` and duplicate `spans` of each document that repeats earlier content.

    Each span holds its start line, exclusive end line and the number of documents containing it.
    Line indices are zero-based and count only non-blank lines.
    """
    with short_lived_tables(docs.sparkSession) as retain:
        texts = docs.select("doc_id", "text")
        chunks = materialize(
            texts.select(
                document_key(),
                F.inline(map_texts(config.chunks, "text", _CHUNKS_SCHEMA)),
            )
        )
        position = F.struct("key", "start")
        duplicate_hashes = chunks.groupBy("chunk_hash").agg(
            F.count("*"), F.min(position)
        )
        duplicate_hashes = (
            duplicate_hashes.toDF("chunk_hash", "count", "first")
            .where("count > 1")
            .drop("count")
        )
        is_first = (position == F.col("first")).cast("bigint")
        candidate_chunks = (
            join_lookup(chunks, duplicate_hashes, ["chunk_hash"])
            .groupBy("key")
            .agg(
                F.collect_set(F.array("start", "end", "chunk_hash", is_first)).alias(
                    "chunks"
                )
            )
        )
        candidate_docs = join_document_attributes(texts, candidate_chunks).where(
            F.col("chunks").isNotNull()
        )
        candidate_docs = candidate_docs.select(
            "key", encode_utf8("doc.text").alias("text"), "chunks"
        )
        excerpts = materialize(_extract_excerpts(candidate_docs))
        # Rows with the same id and text count as one occurrence.
        doc_counts = excerpts.groupBy("chunk_hash").agg(
            F.count_distinct("key").alias("documents")
        )
        first_occurrences = (
            excerpts.where("is_first")
            .select("chunk_hash", F.col("body").alias("first"))
            .dropDuplicates(["chunk_hash"])
            .join(doc_counts, "chunk_hash")
        )
        # Use a range predicate instead of equality so Spark does not add the bytes to the shuffle key.
        same_bytes = F.col("body").between(F.col("first"), F.col("first"))
        return retain(
            salted_join(
                excerpts.where("not is_first"), first_occurrences, ["chunk_hash"]
            )
            .where(same_bytes)
            .groupBy("key")
            .agg(F.collect_set(F.array("start", "end", "documents")).alias("spans"))
        )


def _lines_to_remove(
    lines: list[bytes], spans: list[list[int]], config: ChunkingConfig
) -> np.ndarray:
    """Return a mask of lines to remove. Adjacent or overlapping spans are evaluated as one run."""
    remove_mask, is_common = np.zeros((2, len(lines)), bool)
    for start, end, doc_count in spans:
        remove_mask[start:end] = True
        if doc_count > config.chance_documents:
            is_common[start:end] = True
    if not remove_mask.all():
        for start, end in np.flatnonzero(
            np.diff(remove_mask, prepend=False, append=False)
        ).reshape(-1, 2):
            if config.may_be_chance(lines[start:end]):
                remove_mask[start:end] = is_common[start:end]
    return remove_mask


def _remove_spans(
    text: bytes, spans: list[list[int]], config: ChunkingConfig
) -> tuple[bytes, int]:
    """Return the deduplicated text and the number of non-blank lines removed.

    Blank lines that follow a removed line are also removed.
    """
    lines = text.split(b"\n")
    # Number the non-blank lines from 1. A blank line inherits the number of the preceding line.
    line_numbers = np.cumsum([bool(line.strip()) for line in lines])
    remove_mask = np.append(
        False, _lines_to_remove(_content_lines(text), spans, config)
    )
    retained_lines = (
        []
        if remove_mask[1:].all()
        else [line for line, i in zip(lines, line_numbers) if not remove_mask[i]]
    )
    return b"\n".join(retained_lines), int(remove_mask.sum())


def _with_deduplicated_text(docs: DataFrame, config: ChunkingConfig) -> DataFrame:
    """Return each `doc` with its deduplicated `text` and `removed_lines` count."""

    @F.arrow_udf("text binary, removed_lines int")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        results = [
            (
                _remove_spans(text.as_py(), doc_spans.as_py(), config)
                if doc_spans.is_valid
                else (None, 0)
            )
            for text, doc_spans in zip(texts, spans)
        ]
        return pa.array(
            results, pa.struct({"text": pa.binary(), "removed_lines": pa.int32()})
        )

    joined = join_document_attributes(docs, find_duplicate_spans(docs, config))
    # Only texts with duplicate spans are sent to the Python worker.
    result = remove_spans_udf(
        F.when(F.col("spans").isNotNull(), encode_utf8("doc.text")), "spans"
    )
    return with_computed_once(joined, result=result).select(
        "doc",
        F.coalesce(F.col("result.text").cast("string"), "doc.text").alias("text"),
        "result.removed_lines",
    )


def remove_repeated_chunks(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Remove duplicate chunks from `text` and add a `removed_lines` count, keeping every row.

    The occurrence with the lowest `doc_id` (nulls first) and position is kept, so no line is lost
    from the corpus. A fully duplicated text becomes empty. Null and empty texts, isolated short
    duplicate lines, coincidental duplicates (see `ChunkingConfig`) and partial-line duplicates are
    left unchanged. Rows with the same id and text count as one occurrence and get the same result.
    """
    result_columns = {name: F.col(name) for name in ("text", "removed_lines")}
    return unpack_documents(_with_deduplicated_text(docs, config), **result_columns)


def drop_repeated_chunks(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Deduplicate like `remove_repeated_chunks`, but add no column and drop rows that become empty."""
    retained_docs = _with_deduplicated_text(docs, config).where(
        "removed_lines = 0 or text != ''"
    )
    return unpack_documents(retained_docs, text=F.col("text"))
