"""Approximate nearest neighbour search by Euclidean distance, using sharded LSH forests.

Vectors are hash-partitioned by id into shards and queries into blocks, both of bounded size, so
heavily duplicated vectors do not cause skew. Each task indexes one shard and searches it for one
query block. Per-shard results are pruned to the top k before the shuffle that merges them.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.llm.prefix_forest import PrefixForest
from pagetide.operators.ranking import first_per_group, top_per_group
from pagetide.operators.skew import repartition_fixed
from pagetide.storage import materialize_measured, row_count

# Approximate size limit per shard or block, so high-dimensional vectors get fewer rows in each.
_MAX_PART_BYTES = 64 * 2**20
_TILE_KEYS = ["shard", "block", "dimensions"]

Search = Callable[
    [np.ndarray, np.ndarray, int], Iterator[tuple[np.ndarray, np.ndarray]]
]


@dataclass(frozen=True)
class LSHForestConfig:
    """Index and partitioning parameters for the LSH forest.

    Every vector is indexed. Each shard then tunes the number of candidates ranked per query to
    reach the target `recall`, using at most `probes` of its own vectors as sample queries.
    """

    trees: int = 128
    recall: float = 0.98
    probes: int = 128
    shard_rows: int = 8_192
    block_rows: int = 16_384
    seed: int = 0

    def search(self, vectors: np.ndarray, queries: np.ndarray, k: int):
        index = PrefixForest(vectors, self.trees, self.seed)
        return index.search(queries, k, index.budget_for(k, self.recall, self.probes))


def _scan(vectors: np.ndarray, queries: np.ndarray, k: int):
    for query in queries:
        distances = np.sqrt(np.square(vectors - query).sum(axis=1))
        top_k = np.argsort(distances, kind="stable")[:k]
        yield top_k, distances[top_k]


def _assign_partitions(
    df: DataFrame, rows_per_partition: int
) -> tuple[DataFrame, Column, Column]:
    """Return the valid vectors, a partition id expression, and a generator of all partition ids."""
    vector = F.col("embedding")
    is_valid = F.forall(vector, lambda x: F.abs(x) < math.inf) & F.exists(
        vector, lambda x: x != 0
    )
    df = df.select(F.col("vec_id").cast("bigint"), vector).dropna().filter(is_valid)
    deduped, num_components = materialize_measured(
        first_per_group(df, ["vec_id"], [vector]), F.zeroifnull(F.sum(F.size(vector)))
    )
    num_partitions = math.ceil(
        max(
            row_count(deduped) / rows_per_partition,
            8 * num_components / _MAX_PART_BYTES,
            1,
        )
    )
    partition_id = F.pmod(F.xxhash64("vec_id"), num_partitions).cast("int")
    return (
        deduped,
        partition_id,
        F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1))),
    )


def _to_numpy_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    table = table.sort_by("vec_id")
    components = table["embedding"].combine_chunks().flatten().to_numpy()
    return table["vec_id"].to_numpy(), components.astype(np.float64).reshape(
        len(table), -1
    )


def _blockwise_knn_search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    config: LSHForestConfig,
    search: Search,
) -> DataFrame:
    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        results = []
        if len(shard) and len(block):
            (ids, shard_vectors), (query_ids, query_vectors) = _to_numpy_arrays(
                shard
            ), _to_numpy_arrays(block)
            # Fetch k + 1 results because a query may match itself.
            for query_id, (rows, distances) in zip(
                query_ids, search(shard_vectors, query_vectors, k + 1)
            ):
                hits = zip(ids[rows], distances)
                results += [
                    (query_id, vec_id, score)
                    for vec_id, score in hits
                    if vec_id != query_id
                ]
        hit_type = pa.struct(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        )
        return pa.Table.from_struct_array(pa.array(results, hit_type))

    vectors, shard_id, all_shard_ids = _assign_partitions(vectors, config.shard_rows)
    queries, block_id, all_block_ids = _assign_partitions(queries, config.block_rows)
    dimensions = F.size("embedding").alias("dimensions")
    shards = vectors.select(
        "*", shard_id.alias("shard"), all_block_ids.alias("block"), dimensions
    )
    blocks = queries.select(
        "*", all_shard_ids.alias("shard"), block_id.alias("block"), dimensions
    )
    hits = (
        repartition_fixed(shards, _TILE_KEYS)
        .groupBy(*_TILE_KEYS)
        .cogroup(repartition_fixed(blocks, _TILE_KEYS).groupBy(*_TILE_KEYS))
        .applyInArrow(search_tile, "query_id bigint, vec_id bigint, score double")
    )
    ranked = top_per_group(hits, ["query_id"], ["score", "vec_id"], k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    config: LSHForestConfig = LSHForestConfig(),
) -> DataFrame:
    """Find the approximate `k` nearest `vectors` per query; both need `vec_id` and `embedding`.

    Returns `query_id`, a one-based `rank`, `vec_id` and the exact distance as `score`, breaking
    ties by lowest id. A query never matches its own id, and matches all other vectors if there are
    at most `k`. Only vectors of the same dimension are compared. Rows with a null id are dropped,
    as are vectors that are null, all zero, or contain a null or non-finite component. Duplicate
    ids are resolved by keeping the vector that sorts first.
    """
    return _blockwise_knn_search(vectors, queries, k, config, config.search)


def measure_recall(
    results: DataFrame, vectors: DataFrame, queries: DataFrame, k: int = 10
) -> float:
    """Compute recall@k of `results` against an exact brute-force search for `queries`."""
    join_keys = ["query_id", "vec_id"]
    exact = _blockwise_knn_search(vectors, queries, k, LSHForestConfig(), _scan).select(
        *join_keys
    )
    num_expected, num_found = (
        exact.join(results, join_keys, "left")
        .agg(F.count("*"), F.count("rank"))
        .collect()[0]
    )
    return num_found / num_expected if num_expected else 1.0
