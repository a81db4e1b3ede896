"""Test the skew-safe operators against naive, single-task reference implementations."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from pagetide.operators import sampling, set_joins, skew
from pagetide.operators.graphs import connected_components, follow_links
from pagetide.operators.ranking import top_per_group
from pagetide.operators.sampling import stratified_sample
from pagetide.operators.timeline import Timeline, highest, nearest, number_rows, total
from pagetide.sources.tables import literal_table
from tests.comparison import assert_rows

pytestmark = pytest.mark.usefixtures("small_slices")

NO_BROADCAST_OR_COALESCE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "64",
}


def largest_task_share(df) -> float:
    partition_sizes = Counter(
        row[0] for row in df.select(F.spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_timeline_matches_sequential_scan_per_group(spark):
    rng = random.Random(0)
    keys = [("hot", None)] * 6 + [(None, "hot"), ("cold", "x")]
    rows = [
        (
            *rng.choice(keys),
            rng.choice([None, 1, 1, 1, 2]),
            n,
            rng.choice([None] * 8 + [-n, n]),
        )
        for n in range(400)
    ]
    df = literal_table(spark, rows, "a string, b string, time int, seq int, value int")
    aggregates = [agg(F.col("value")) for agg in (total, highest, nearest)]
    timeline = (
        Timeline.of(df, ["a", "b"], ["time", "seq"])
        .before(**dict(zip("uvw", aggregates)))
        .after(**dict(zip("xyz", aggregates)))
    )

    def aggregate_frame(rows_nearest_first):
        values = [row[4] for row in rows_nearest_first if row[4] is not None]
        return sum(values), max(values, default=None), next(iter(values), None)

    expected = []
    for key in set(keys):
        group = sorted(
            (r for r in rows if r[:2] == key), key=lambda r: (r[2] or 0, r[3])
        )
        for i, row in enumerate(group):
            expected.append(
                (
                    *row,
                    *aggregate_frame(group[:i][::-1]),
                    *aggregate_frame(group[i + 1 :]),
                )
            )
    assert_rows(timeline.rows, expected)


def test_number_rows_is_correct_and_balanced_with_many_slices(
    spark, monkeypatch, settings
):
    settings(NO_BROADCAST_OR_COALESCE_SETTINGS)
    monkeypatch.setattr(skew, "MAX_SLICE_ROWS", 1)
    numbered_df = number_rows(spark.range(30_000), [], ["id"], "number")
    assert numbered_df.filter("number = id + 1").count() == 30_000
    assert largest_task_share(numbered_df) < 0.05


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    df = spark.range(600).selectExpr(
        "id", "nullif(if(id % 2 = 0, 0, id % 7), 3) AS key"
    )
    lookup_df = spark.range(5).selectExpr("id AS key", "-id AS value")
    expected_df = df.join(lookup_df, "key", how)
    assert_rows(skew.salted_join(df, lookup_df, ["key"], how), expected_df.collect())


def test_salted_join_distributes_hot_key_across_partitions(spark, settings):
    settings(NO_BROADCAST_OR_COALESCE_SETTINGS)
    df = spark.range(9000).selectExpr("id", "if(id % 10 = 0, id, 0) AS key")
    joined_df = skew.salted_join(df, spark.range(9000).toDF("key"), ["key"])
    assert largest_task_share(joined_df) < 0.25


def test_partitioned_rows_are_not_shuffled_again(spark, settings, capsys):
    settings(NO_BROADCAST_OR_COALESCE_SETTINGS)
    df = spark.range(900).selectExpr("id", "if(id % 10 = 0, id, 0) AS key")
    with skew.SaltedRows.of(df, ["key"]).partitioned() as partitioned:
        joined_df = partitioned.join(spark.range(900).toDF("key"))
        assert len(joined_df.collect()) == 900
        joined_df.explain()
    final_plan = capsys.readouterr().out.split("\n+- == Initial Plan ==")[0]
    assert final_plan.count("ENSURE_REQUIREMENTS") == 1


def test_follow_links_handles_long_chains_and_hubs(spark):
    chain = [(n, n - 1) for n in range(300)]
    leaves = [(n, 150) for n in range(1000, 1100)]
    links = literal_table(
        spark, [*chain, *leaves, (500, None)], "node bigint, next bigint"
    )
    expected = (
        [(n, 0, n) for n, _ in chain]
        + [(n, 0, 151) for n, _ in leaves]
        + [(500, 500, 0)]
    )
    assert_rows(follow_links(links), expected)


def test_follow_links_raises_on_cycle(spark):
    with pytest.raises(ValueError, match="cycle"):
        follow_links(literal_table(spark, [(1, 2), (2, 1)], "node bigint, next bigint"))


def test_connected_components_of_long_path_star_and_pair(spark):
    edges = [(n, n + 1) for n in range(200)] + [(500, n) for n in range(501, 600)]
    edges += [(700, 701), (701, 700), (800, 800)]
    labels = connected_components(literal_table(spark, edges, "a bigint, b bigint"))
    components = labels.groupBy("label").agg(F.min("node"), F.max("node"), F.count("*"))
    assert_rows(
        components.drop("label"), [(0, 200, 201), (500, 599, 100), (700, 701, 2)]
    )


@pytest.fixture
def sets(monkeypatch):
    monkeypatch.setattr(set_joins, "TILE_SIDE", 7)
    monkeypatch.setattr(set_joins, "CHUNK_MEMBERS", 3)
    rng = random.Random(2)
    weights = [1 / rank for rank in range(1, 16)]
    return {
        n: set(rng.choices(range(15), weights, k=rng.randrange(1, 14)))
        for n in range(70)
    }


def make_memberships_df(spark, sets):
    rows = [(set_id, member) for set_id, members in sets.items() for member in members]
    return literal_table(spark, rows, "set_id bigint, member bigint")


def normalize_pairs(pairs_df):
    id_cols = ["set_a", "set_b"]
    return pairs_df.select(
        F.least(*id_cols), F.greatest(*id_cols), *pairs_df.columns[2:]
    )


@pytest.mark.parametrize("min_shared", [2, 3, 5])
def test_overlapping_pairs_match_brute_force(spark, sets, min_shared):
    pairs = [(a, b, len(sets[a] & sets[b])) for a, b in combinations(sets, 2)]
    actual_df = set_joins.overlapping_pairs(
        make_memberships_df(spark, sets), min_shared
    )
    assert_rows(
        normalize_pairs(actual_df), [pair for pair in pairs if pair[2] >= min_shared]
    )


@pytest.mark.parametrize(("min_jaccard", "min_size"), [(0.6, 5), (0.3, 1), (1.0, 1)])
def test_similar_pairs_match_brute_force(spark, sets, min_jaccard, min_size):
    eligible_ids = [set_id for set_id in sets if len(sets[set_id]) >= min_size]
    pairs = [(a, b, len(sets[a] & sets[b])) for a, b in combinations(eligible_ids, 2)]
    scored_pairs = [
        (a, b, overlap, overlap / len(sets[a] | sets[b])) for a, b, overlap in pairs
    ]
    expected = [pair for pair in scored_pairs if pair[3] >= min_jaccard]
    actual_df = set_joins.similar_pairs(
        make_memberships_df(spark, sets), min_jaccard, min_size
    )
    assert expected
    assert_rows(normalize_pairs(actual_df), expected)


def test_members_common_to_all_sets_do_not_cause_join_explosion(spark):
    """A self-join of these 50,000 sets on their two common members would exceed 10**9 rows."""
    members = F.explode(F.expr("array(-1, -2, id div 2, 100000 + id, 200000 + id)"))
    df = spark.range(50_000).select("id", members).toDF("set_id", "member")
    assert set_joins.overlapping_pairs(df, 3).count() == 25_000
    assert set_joins.similar_pairs(df, 0.6).count() == 0


def test_sample_is_deterministic_subset_of_exact_size(spark):
    rows = (
        [("big", n % 300) for n in range(1000)]
        + [(None, 1)] * 3
        + [("copies", None)] * 80
    )
    df = literal_table(spark, rows, "stratum string, value int")
    sample = stratified_sample(df, ["stratum"], 50).collect()
    sizes = Counter((row.stratum, row.sample_weight) for row in sample)
    assert sizes == {("big", 20.0): 50, (None, 1.0): 3, ("copies", 1.6): 50}
    assert not Counter(row[:2] for row in sample) - Counter(rows)
    assert_rows(stratified_sample(df.repartition(5, "value"), ["stratum"], 50), sample)
    assert Counter(stratified_sample(df, ["stratum"], 50, seed=1).collect()) != Counter(
        sample
    )


def test_insufficient_oversampling_does_not_change_sample(spark, monkeypatch):
    df = spark.range(5000).selectExpr("id % 2 AS stratum", "id % 999 AS value")
    sample = stratified_sample(df, ["stratum"], 40).collect()
    monkeypatch.setattr(sampling, "OVERSAMPLING", 0.1)
    assert_rows(stratified_sample(df, ["stratum"], 40), sample)


def test_duplicate_and_unique_rows_have_equal_sampling_probability(spark):
    """In each of 300 strata, 300 of the 1,000 rows are identical."""
    df = spark.range(300_000).selectExpr(
        "id % 300 AS stratum", "greatest(id div 300, 299) AS n"
    )
    duplicate_count = stratified_sample(df, ["stratum"], 20).filter("n = 299").count()
    expected = 6000 * 0.3
    stddev = (6000 * 0.3 * 0.7) ** 0.5
    assert abs(duplicate_count - expected) < 4 * stddev


def test_sample_shuffle_size_grows_sublinearly_with_input(spark, monkeypatch):
    materialized, shuffle_sizes = [], []
    materialize = sampling.materialize
    monkeypatch.setattr(
        sampling,
        "materialize",
        lambda df: materialized.append(materialize(df)) or materialized[-1],
    )
    for size in (20_000, 2_000_000):
        stratified_sample(
            spark.range(size).selectExpr("id", "id % 2 AS stratum"), ["stratum"], 100
        )
        bands, full_bands = materialized[-2:]
        candidate_count_df = bands.join(full_bands, ["_stratum", "_band"]).agg(
            F.sum("_rows")
        )
        shuffle_sizes.append(bands.count() + candidate_count_df.first()[0])
    assert shuffle_sizes[1] < 2 * shuffle_sizes[0] < 12_000


def test_top_per_group_distributes_hot_key_for_large_k(spark, settings, capsys):
    settings(NO_BROADCAST_OR_COALESCE_SETTINGS)
    df = spark.range(40_000).selectExpr("id", "least(id, 3) AS key")
    top_df = top_per_group(df, ["key"], [F.desc("id")], 5000)
    top_df.explain()
    assert re.findall(r"hashpartitioning\(key#\w+, (\D?)", capsys.readouterr().out) == [
        "",
        "_",
    ]
    hot_key_rows = [(40_000 - rank, 3, rank) for rank in range(1, 5001)]
    assert_rows(top_df, [(0, 0, 1), (1, 1, 1), (2, 2, 1), *hot_key_rows])
