"""Exact set similarity joins that avoid enumerating every pair of sets with a common member.

The input is a materialized table of distinct `set_id` and `member`, both bigints. Sets are never
collected into arrays. Both joins use prefix filtering (Chaudhuri, Ganti and Kaushik, 2006): with
members sorted by ascending frequency, two sets that overlap enough must share a prefix member. The
most frequent members, which would pair almost all sets, are only used to count the overlap.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.operators.ranking import top_per_group
from pagetide.operators.skew import salted_join, repartition_fixed
from pagetide.operators.timeline import Timeline, total
from pagetide.storage import materialize

TILE_SIDE = 1_000
CHUNK_MEMBERS = 10_000


def _with_member_frequency(memberships: DataFrame) -> DataFrame:
    """Add `frequency`, the number of sets that contain each member."""
    frequencies = memberships.groupBy("member").agg(F.count("*").alias("frequency"))
    return salted_join(memberships, frequencies, ["member"])


def _self_join_on_member(
    prefixes: DataFrame, left_filter: Column, condition: Column
) -> DataFrame:
    """Self-join the materialized prefixes on `member`, returning the sides as structs `a` and `b`.

    Each member's cross product is split into tiles of about `TILE_SIDE` by `TILE_SIDE`, which are
    distributed across tasks.
    """
    side = F.col("side")
    grid_sizes = (
        prefixes.groupBy("member")
        .count()
        .filter(F.col("count") > 1)
        .select("member", F.ceil(F.col("count") / TILE_SIDE).alias("side"))
    )
    tiled = salted_join(prefixes, grid_sizes, ["member"])
    salt = F.pmod(F.xxhash64("set_id"), side)
    all_salts = F.explode(F.sequence(F.lit(0), side - 1))
    keys = ["member", "row", "column"]
    left = (
        tiled.filter(left_filter)
        .select("member", salt, all_salts, F.struct("*"))
        .toDF(*keys, "a")
    )
    right = tiled.select("member", all_salts, salt, F.struct("*")).toDF(*keys, "b")
    return (
        repartition_fixed(left, keys)
        .join(repartition_fixed(right, keys), keys)
        .filter(condition)
    )


def _count_members_in_set_b(probes: DataFrame, memberships: DataFrame) -> DataFrame:
    """Count the `member` values found in `set_b`, grouped by all other columns of `probes`."""
    probes = materialize(probes)
    lookup = memberships.select(
        F.col("set_id").alias("set_b"), "member", F.lit(1).alias("hit")
    )
    return (
        salted_join(probes, lookup, ["set_b", "member"], "left")
        .groupBy(*[name for name in probes.columns if name != "member"])
        .agg(F.count("hit").alias("present"))
    )


def overlapping_pairs(memberships: DataFrame, min_shared: int) -> DataFrame:
    """Find pairs `set_a`, `set_b` with at least `min_shared` common members, counted in `shared`.

    A set's suffix (`tail`) is its `min_shared - 1` most frequent members, and its prefix is the
    rest. Joining the prefixes counts the common members up to whichever suffix starts first, so
    only the members of that suffix remain to be looked up.
    """
    if min_shared < 2:
        raise ValueError(
            "min_shared must be at least 2, or all sets of a member would pair up"
        )
    members = materialize(
        _with_member_frequency(memberships).filter(F.col("frequency") > 1)
    )
    sort_key = F.struct("frequency", "member")
    in_suffix = F.col("place") < min_shared
    suffixes = (
        top_per_group(
            members, ["set_id"], [F.desc("frequency"), F.desc("member")], min_shared
        )
        .groupBy("set_id")
        .agg(
            F.collect_list(F.when(in_suffix, F.col("member"))).alias("tail"),
            F.max(F.when(~in_suffix, sort_key)).alias("prefix_end"),
        )
    )
    prefixes = materialize(
        salted_join(members, suffixes, ["set_id"]).filter(
            sort_key <= F.col("prefix_end")
        )
    )
    a_ends_first = F.struct("a.prefix_end", "a.set_id") < F.struct(
        "b.prefix_end", "b.set_id"
    )
    suffix_cols = [F.col("a.tail")[i].alias(f"tail_{i}") for i in range(min_shared - 1)]
    candidates = (
        _self_join_on_member(prefixes, F.lit(True), a_ends_first)
        .groupBy(
            F.col("a.set_id").alias("set_a"),
            F.col("b.set_id").alias("set_b"),
            *suffix_cols,
        )
        .agg(F.count("*").alias("in_prefixes"))
    )
    suffix_member = F.explode(F.array(*[f"tail_{i}" for i in range(min_shared - 1)]))
    probes = candidates.select(
        "set_a", "set_b", "in_prefixes", suffix_member.alias("member")
    )
    return (
        _count_members_in_set_b(probes, members)
        .select(
            "set_a", "set_b", (F.col("in_prefixes") + F.col("present")).alias("shared")
        )
        .filter(F.col("shared") >= min_shared)
    )


def _join_set_a_members(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand each pair to one row per `member` of `set_a`. Large sets are joined in chunks."""

    def num_chunks(size_col: str) -> Column:
        return F.ceil(F.col(size_col) / CHUNK_MEMBERS)

    chunked = members.select(
        "set_id", F.pmod(F.xxhash64("member"), num_chunks("size")), "member"
    )
    exploded = pairs.withColumn(
        "chunk", F.explode(F.sequence(F.lit(0), num_chunks("size_a") - 1))
    )
    keys = ["set_a", "chunk"]
    return salted_join(exploded, chunked.toDF(*keys, "member"), keys).drop("chunk")


def similar_pairs(
    memberships: DataFrame, min_jaccard: float, min_size: int = 1
) -> DataFrame:
    """Find pairs of sets with at least `min_size` members and Jaccard similarity >= `min_jaccard`.

    Returns `set_a`, `set_b`, the number of `shared` members and their `jaccard` similarity.
    Candidates are pruned with the length and positional filters of Xiao, Wang, Lin and Yu (2008).
    """
    if not 0 < min_jaccard <= 1:
        raise ValueError("min_jaccard must be above 0 and at most 1")
    numerator, denominator = (
        Fraction(min_jaccard).limit_denominator(10**6).as_integer_ratio()
    )

    def meets_threshold(shared: Column, size_a: Column, size_b: Column) -> Column:
        return shared * denominator >= (size_a + size_b - shared) * numerator

    size, max_shared = F.col("size"), F.col("onward")
    members = materialize(
        Timeline.of(
            _with_member_frequency(memberships), ["set_id"], ["frequency", "member"]
        )
        .before(rarer=total(F.lit(1)))
        .after(commoner=total(F.lit(1)))
        .rows.withColumn("onward", F.col("commoner") + 1)
        .select(
            "set_id",
            "member",
            "frequency",
            max_shared,
            (F.col("rarer") + max_shared).alias("size"),
        )
        .filter((size >= min_size) & (F.col("frequency") > 1))
    )
    # `max_shared` is an upper bound on a pair's overlap if this is its first common member.
    prefixes = members.filter(max_shared * denominator >= size * numerator)
    is_candidate = (
        F.struct("a.size", "a.set_id") < F.struct("b.size", "b.set_id")
    ) & meets_threshold(
        F.least("a.onward", "b.onward"), F.col("a.size"), F.col("b.size")
    )
    candidates = materialize(
        _self_join_on_member(
            prefixes, meets_threshold(max_shared, size, size), is_candidate
        )
        .select("a.set_id", "b.set_id", "a.size", "b.size")
        .toDF("set_a", "set_b", "size_a", "size_b")
        .distinct()
    )
    shared = F.col("present")
    size_a = F.col("size_a")
    size_b = F.col("size_b")
    jaccard = shared / (size_a + size_b - shared)
    return (
        _count_members_in_set_b(_join_set_a_members(candidates, members), members)
        .filter(meets_threshold(shared, size_a, size_b))
        .select("set_a", "set_b", shared.alias("shared"), jaccard.alias("jaccard"))
    )
