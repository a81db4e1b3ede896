"""Cluster near-duplicate documents by the similarity of their word shingle multisets.

BagMinHash signatures are split into LSH bands, and documents that match in a band share a bucket.
Buckets with the same minimum document id form a neighbourhood, so a text is shuffled once for all
of them. Each task verifies the exact multiset overlap within a neighbourhood and returns a spanning
forest instead of all matching pairs.

Identical multisets are deduplicated before banding. A neighbourhood too large for one task is
hash-partitioned into blocks twice, independently, which connects a large near-duplicate cluster in
linear time. Documents that could still match another duplicate class are then compared in tiles
(block pairs), so no candidate is missed.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.llm.bag_minhash import (
    ROUNDING,
    band_hashes,
    shingle_bag,
    compute_signatures,
    spanning_edges,
)
from pagetide.llm.batches import map_sorted_groups, map_text_groups, encode_utf8
from pagetide.llm.joins import join_lookup, unpack_documents, join_document_attributes
from pagetide.llm.private_tokens import private_token_counts
from pagetide.operators.graphs import connected_components
from pagetide.operators.ranking import first_per_group
from pagetide.storage import (
    materialize,
    materialize_measured,
    row_count,
    short_lived_tables,
)

# Approximate block size limits, in shingles or documents, whichever is reached first.
BLOCK_SHINGLES = 300_000
BLOCK_DOCUMENTS = 128
_SKETCH = "digest binary, size bigint, buckets array<bigint>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity s shares no bucket with probability (1 - s ** band_rows) ** bands, which
    is 3 in a million at the default threshold and falls quickly above it.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 5

    def tokens(self, text: bytes) -> np.ndarray:
        return shingle_bag(text, self.shingle_words).tokens()

    def sketches(self, texts: list[bytes]) -> Iterator[tuple]:
        """Yield each shingle bag's digest, size and buckets. Empty bags digest the raw text."""
        bags = [shingle_bag(text, self.shingle_words) for text in texts]
        all_buckets = band_hashes(
            compute_signatures(bags, self.bands * self.band_rows), self.bands
        )
        for text, bag, buckets in zip(texts, bags, all_buckets):
            size = int(bag.counts.sum())
            content = bag.shingles.tobytes() + bag.counts.tobytes() if size else text
            yield xxhash.xxh3_128_digest(content), size, buckets if size else []


def _verified_edges(rows: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return edges (`a`, `b`) connecting the labels of all similar texts within each `tile`."""

    def verify_tile(_: tuple, members: Iterator[tuple]) -> Iterator[tuple[int, int]]:
        labels, texts = zip(*dict.fromkeys(members))
        return spanning_edges(
            labels, list(map(similarity.tokens, texts)), similarity.threshold
        )

    tiled = rows.select("tile", "label", encode_utf8("text").alias("text"))
    return materialize(
        map_sorted_groups(tiled, ["tile"], [], verify_tile, "a bigint, b bigint")
    )


def _block_weight() -> Column:
    """Return the fraction of a block's capacity that a document uses, capped at 1."""
    return F.greatest(
        F.least(F.col("size") / BLOCK_SHINGLES, F.lit(1)), F.lit(1 / BLOCK_DOCUMENTS)
    )


def _neighbourhoods(unique_sketches: DataFrame) -> DataFrame:
    """Map each `doc_id` to the `hub` (minimum id) of each shared bucket and its `blocks` count."""
    members = unique_sketches.select(
        "doc_id", "size", F.explode("buckets").alias("bucket")
    )
    hubs = (
        members.groupBy("bucket")
        .agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("highest"))
        .filter("hub < highest")
        .drop("highest")
    )
    neighbours = materialize(
        join_lookup(members, hubs, ["bucket"]).drop("bucket").distinct()
    )
    num_blocks = F.ceil(F.sum(_block_weight())).alias("blocks")
    return join_lookup(neighbours, neighbours.groupBy("hub").agg(num_blocks), ["hub"])


def _join_block_assignments(texts: DataFrame, assignments: DataFrame) -> DataFrame:
    """Collect each document's assignments into a `places` array, so its text is joined once."""
    assignment = F.struct(*[name for name in assignments.columns if name != "doc_id"])
    assignments_by_doc = assignments.groupBy("doc_id").agg(
        F.collect_set(assignment).alias("places")
    )
    return join_lookup(texts.select("doc_id", "text"), assignments_by_doc, ["doc_id"])


def _assign_candidate_blocks(texts: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Hash-partition neighbourhoods into blocks and materialize the texts and assignments."""
    rounds = F.sequence(F.lit(0), F.least(F.col("blocks") - 1, F.lit(1)))
    block = F.pmod(F.xxhash64("doc_id", "hub", "deal"), "blocks")
    replicated = neighbours.withColumn("deal", F.explode(rounds))
    assignments = replicated.select(
        "doc_id", F.xxhash64("hub", "deal", block).alias("tile")
    )
    return materialize(_join_block_assignments(texts, assignments))


def _links_within_blocks(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    rows = candidates.select(F.col("doc_id").alias("label"), "text", F.inline("places"))
    return _verified_edges(rows, similarity)


def _with_shared_shingle_bound(
    texts: DataFrame, labelled_docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each document's `label` and an upper bound on shingles `shared` with other classes."""
    labelled_docs, total_tokens = materialize_measured(labelled_docs, F.sum("size"))
    labelled_texts = join_lookup(texts, labelled_docs, ["doc_id"])
    private_counts = private_token_counts(
        labelled_texts, similarity.tokens, total_tokens
    )
    return (
        labelled_docs.join(private_counts, "doc_id", "left")
        .withColumn("shared", F.col("size") - F.zeroifnull("private"))
        .select("doc_id", "label", "shared")
    )


def _cross_class_candidates(
    texts: DataFrame,
    oversized_groups: DataFrame,
    labels: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Filter oversized neighbourhoods to documents that could still match another class.

    Similar bags must overlap by a minimum fraction of each bag's size and of their combined size.
    Pruning on these bounds prevents widely repeated boilerplate from triggering comparisons.
    """
    labelled_docs = (
        oversized_groups.select("doc_id", "size")
        .distinct()
        .join(labels.toDF("doc_id", "label"), "doc_id", "left")
        .withColumn("label", F.coalesce("label", "doc_id"))
    )
    threshold = similarity.threshold - ROUNDING
    shared = F.col("shared")
    size = F.col("size")
    candidates = oversized_groups.join(
        _with_shared_shingle_bound(texts, labelled_docs, similarity), "doc_id"
    )
    candidates = materialize(candidates.filter(shared >= threshold * size))
    min_sizes = candidates.groupBy("hub").agg(F.min(size).alias("smallest"))
    min_overlap = threshold / (1 + threshold) * (size + F.col("smallest"))
    return join_lookup(candidates, min_sizes, ["hub"]).filter(shared >= min_overlap)


def _links_across_blocks(
    texts: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find cross-class edges that the within-block pass missed in oversized neighbourhoods.

    A neighbourhood's largest class and its remaining documents go into separate blocks. Each block
    of the remainder is paired with every block; the largest class is never compared with itself.
    """
    layouts = (
        candidates.groupBy("hub", "label")
        .agg(F.sum(_block_weight()).alias("weight"))
        .groupBy("hub")
        .agg(
            F.count("*").alias("classes"),
            F.max_by("label", "weight").alias("main"),
            F.ceil(F.max("weight")).alias("main_blocks"),
            F.ceil(F.sum("weight") - F.max("weight")).alias("rest_blocks"),
        )
        .filter("classes > 1")
    )
    main_blocks = F.col("main_blocks")
    rest_blocks = F.col("rest_blocks")
    doc_hash = F.xxhash64("doc_id")
    is_main = F.col("label") == F.col("main")
    assignments = join_lookup(candidates, layouts, ["hub"]).select(
        "doc_id",
        "hub",
        "label",
        F.when(is_main, rest_blocks + F.pmod(doc_hash, main_blocks))
        .otherwise(F.pmod(doc_hash, rest_blocks))
        .alias("block"),
        F.when(is_main, rest_blocks)
        .otherwise(rest_blocks + main_blocks)
        .alias("partners"),
    )
    tile = F.xxhash64(
        "hub", F.least("block", "partner"), F.greatest("block", "partner")
    )
    rows = (
        _join_block_assignments(texts, assignments)
        .select("text", F.inline("places"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("partners") - 1)))
        .withColumn("tile", tile)
    )
    return _verified_edges(rows, similarity)


def _merge_classes(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Update `labels` by merging the classes connected by `edges`, including singleton classes."""
    merged = connected_components(edges)
    members = labels.filter("node > label")
    members = join_lookup(members, merged.toDF("label", "new"), ["label"], "left")
    return members.select("node", F.coalesce("new", "label").alias("label")).union(
        merged
    )


def _sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each text's `size`, `buckets` and `original` (lowest id with an identical bag)."""
    sketch = map_text_groups(similarity.sketches, "text", _SKETCH).alias("sketch")
    sketches = materialize(texts.select("doc_id", sketch).select("doc_id", "sketch.*"))
    duplicate_digests = (
        sketches.groupBy("digest")
        .agg(F.min("doc_id").alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    joined = join_lookup(sketches, duplicate_digests.drop("copies"), ["digest"], "left")
    return joined.withColumn("original", F.coalesce("original", "doc_id"))


def _class_labels(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Label each `node` with the lowest id in its class. That lowest node may be omitted."""
    texts = docs.select(F.col("doc_id").cast("bigint"), "text").dropna(subset="doc_id")
    with short_lived_tables(docs.sparkSession) as retain:
        sketches = _sketches(texts, similarity)
        duplicate_edges = sketches.filter("original < doc_id").select(
            "doc_id", "original"
        )
        neighbours, has_oversized_groups = materialize_measured(
            _neighbourhoods(sketches.filter("original = doc_id")), F.max("blocks") > 1
        )
        candidates = _assign_candidate_blocks(texts, neighbours)
        labels = connected_components(
            _links_within_blocks(candidates, similarity).union(duplicate_edges)
        )
        if has_oversized_groups:
            cross_candidates = _cross_class_candidates(
                candidates, neighbours.filter("blocks > 1"), labels, similarity
            )
            labels = _merge_classes(
                labels, _links_across_blocks(candidates, cross_candidates, similarity)
            )
        return retain(labels)


def with_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add `class_id`, the lowest id in each document's connected component of near duplicates.

    Ids must be integers. Rows that share an id count as one document, which can match on any of
    their texts. Rows with a null id are not compared and get a null class. A text with no words
    matches only byte-identical texts, and null text is treated as empty.
    """
    labels = _class_labels(docs, similarity).toDF("key", "label")
    joined = join_document_attributes(docs, labels, F.col("doc_id").cast("bigint"))
    return unpack_documents(joined, class_id=F.coalesce("label", "key"))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the lowest-id row of each class from `with_duplicate_classes`, unchanged.

    Ties on id are broken by ascending text. All rows with a null id are kept.
    """
    key = F.col("doc_id").cast("bigint").alias("key")
    near_duplicates = (
        _class_labels(docs, similarity).toDF("key", "label").filter("label < key")
    )
    duplicate_ids = materialize(
        docs.select(key).dropna().groupBy("key").count().filter("count > 1")
    )
    deduped = join_document_attributes(
        docs, near_duplicates.join(duplicate_ids, "key", "full"), key
    ).filter("label is null")
    if row_count(duplicate_ids):
        first_rows = first_per_group(deduped.filter("count > 1"), ["key"], ["doc.text"])
        deduped = deduped.filter("count is null").union(first_rows)
    return unpack_documents(deduped)
