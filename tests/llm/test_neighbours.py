"""Tests for LSH forest approximate nearest neighbour search against brute force."""

import math

import numpy as np
import pytest

from pagetide.llm import plans
from pagetide.llm.neighbours import LSHForestConfig, measure_recall, nearest_neighbours
from pagetide.llm.prefix_forest import PrefixForest
from pagetide.llm.tables import read_corpus_table
from pagetide.sources.tables import literal_table
from tests.comparison import assert_rows


def table(spark, rows):
    return literal_table(spark, rows, "vec_id bigint, embedding array<double>")


def generate_vectors(distribution: str, count: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    noise = rng.standard_normal((count, 32))
    if distribution == "clustered":
        return (
            noise + 6 * rng.standard_normal((count // 40, 32)).repeat(40, axis=0) + 100
        )
    if distribution == "rays":
        return noise[:8].repeat(count // 8, axis=0) * rng.uniform(1, 100, (count, 1))
    if distribution == "a third equal":
        noise[::3] = noise[0]
    return noise


@pytest.mark.parametrize("shape", ["shapeless", "clustered", "rays", "a third equal"])
def test_recall_ranking_and_exact_scores_across_shards_and_blocks(spark, shape):
    points = generate_vectors(shape, 2000)
    vectors = table(spark, enumerate(points.tolist()))
    queries = vectors.filter("vec_id % 20 = 0")
    result = nearest_neighbours(
        vectors, queries, 10, LSHForestConfig(shard_rows=800, block_rows=60)
    )
    rows, hits = sorted(result.collect()), 0
    assert len(rows) == 1000
    for query_id in range(0, 2000, 20):
        distances = np.linalg.norm(points - points[query_id], axis=1)
        top_k = [row for row in rows if row.query_id == query_id]
        assert [row["rank"] for row in top_k] == list(range(1, 11))
        assert [row.score for row in top_k] == pytest.approx(
            distances[[r.vec_id for r in top_k]], 1e-12
        )
        assert top_k == sorted(top_k, key=lambda row: (row.score, row.vec_id))
        distances[query_id] = math.inf
        hits += len(
            {row.vec_id for row in top_k}
            & set(np.argsort(distances, kind="stable")[:10])
        )
    assert hits >= 950
    assert measure_recall(spark.createDataFrame(rows), vectors, queries) == hits / 1000


def test_clustered_data_needs_few_candidates():
    budgets = [
        PrefixForest(generate_vectors(shape, 4000), trees=128, seed=0).budget_for(
            10, 0.98, probes=64
        )
        for shape in ("clustered", "shapeless")
    ]
    assert budgets[0] <= 100 < budgets[1] < 2000


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (3, [1.0, 1.0]),
        (2, [1.0, 0.0]),
        (2, [1.0, 0.0]),
        (2, [9.0, 9.0]),
        (1, [0.0, 1.0]),
    ]
    rows = [
        *enumerate(invalid_vectors, 10),
        *valid_rows,
        (None, [1.0, 1.0]),
        (4, [1.0, 1.0, 1.0]),
    ]
    vectors = table(spark, rows).selectExpr("*", "0 AS shard", "0 AS score")
    assert_rows(
        nearest_neighbours(vectors, vectors),
        [(1, 1, 3, 1.0), (1, 2, 2, 2**0.5), (2, 1, 3, 1.0), (2, 2, 1, 2**0.5)]
        + [(3, 1, 1, 1.0), (3, 2, 2, 1.0)],
    )
    for inputs in [(vectors.limit(0), vectors), (vectors, vectors.limit(0))]:
        assert nearest_neighbours(*inputs).collect() == []


def test_schema_and_recall_on_standard_corpus_embeddings(spark, data_dir):
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    neighbours_df = plans.embedding_neighbours(spark, data_dir)
    assert neighbours_df.columns == ["query_id", "rank", "vec_id", "score"]
    assert [dtype for _, dtype in neighbours_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert (
        measure_recall(neighbours_df, vectors, vectors.filter("vec_id % 100 = 0"))
        >= 0.9
    )
