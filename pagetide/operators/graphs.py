"""Iterative graph algorithms on DataFrames.

Every pass is materialized to shared storage, which truncates lineage and limits recomputation after
executor loss to one pass. Joins are salted wherever sampling detects a high-degree node.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.operators.skew import SaltedRows, salted_join
from pagetide.storage import (
    materialize,
    materialize_measured,
    row_count,
    short_lived_tables,
)

JUMPS_PER_PASS = 3


def _extend_walks(walks: DataFrame) -> DataFrame:
    """Extend each walk with `ahead`, the walk that starts at its `next` node."""
    return walks.select(
        "node",
        F.coalesce("ahead.last", "last").alias("last"),
        (F.col("hops") + F.zeroifnull(F.col("ahead.hops") + 1)).alias("hops"),
        F.col("ahead.next").alias("next"),
    )


def _jump_pointers(walks: DataFrame, all_walks: DataFrame) -> DataFrame:
    """At least double the length of unfinished walks; quadruple it if `next` has no hot keys."""
    successors = all_walks.select("node", F.struct("last", "hops", "next"))
    salted = SaltedRows.of(walks, ["next"])
    walks = _extend_walks(salted.join(successors.toDF("next", "ahead"), "left"))
    # Finished walks join on their own node to avoid shuffling all null keys to one task.
    join_condition = (F.coalesce("next", "node") == F.col("entry")) & F.col(
        "next"
    ).isNotNull()
    for _ in range(0 if salted.has_hot_keys else JUMPS_PER_PASS - 1):
        walks = _extend_walks(
            walks.join(successors.toDF("entry", "ahead"), join_condition, "left")
        )
    return walks


def follow_links(links: DataFrame) -> DataFrame:
    """Follow `next` from each `node`, returning the `last` node reached and the number of `hops`.

    A walk ends where `next` is null or refers to a missing node. Uses pointer jumping: each pass
    rewrites only the unfinished walks, and a chain of a million links takes ten to twenty passes.
    """
    has_next = F.col("next").isNotNull()
    walks = links.select(
        "node",
        F.col("node").alias("last"),
        F.lit(0).cast("bigint").alias("hops"),
        "next",
    )
    with short_lived_tables(links.sparkSession) as retain:
        walks, link_count = materialize_measured(walks, F.count("next"))
        finished, remaining = [], link_count
        while remaining:
            if 2 ** len(finished) > link_count:
                raise ValueError("The links form a cycle")
            extended = _jump_pointers(
                walks.filter(has_next), reduce(DataFrame.union, finished, walks)
            )
            finished.append(walks.filter(~has_next))
            walks, remaining = materialize_measured(extended, F.count("next"))
        return retain(reduce(DataFrame.union, finished, walks).drop("next"))


def _relabel(materialized_df: DataFrame, labels: DataFrame, *columns: str) -> DataFrame:
    """Replace the nodes in the given columns with their labels, where they have one."""
    df = materialized_df
    for column in columns:
        salted = SaltedRows.of(df, [column], sampled=materialized_df)
        df = salted.join(labels.toDF(column, "_label"), "left")
        df = df.withColumn(column, F.coalesce("_label", column)).select(
            *materialized_df.columns
        )
    return df


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
    return edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _label_by_local_minimum(edges: DataFrame) -> DataFrame:
    """Label each node with the local minimum reached by following the smallest neighbours."""
    symmetric_edges = F.stack(F.lit(2), "a", "b", "b", "a").alias("node", "neighbour")
    min_neighbour = F.min("neighbour")
    links = (
        edges.select(symmetric_edges)
        .groupBy("node")
        .agg(F.when(min_neighbour < F.col("node"), min_neighbour).alias("next"))
    )
    return follow_links(links).select("node", F.col("last").alias("label"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with the smallest node of its connected component as `label`.

    Edges are given as `a`-`b`; self-loops are ignored. Each step contracts the trees formed by
    linking every node to its smallest neighbour. This at least halves the node count every two
    steps, regardless of the graph's diameter.
    """
    contractions = []
    with short_lived_tables(edges.sparkSession) as retain:
        while row_count(edges := materialize(_normalize_edges(edges))):
            contractions.append(_label_by_local_minimum(edges))
            edges = _relabel(edges, contractions[-1], "a", "b")
        labels = edges.toDF("node", "label")
        for contraction in reversed(contractions):
            labels = _relabel(contraction, labels, "label")
        return retain(labels)


def _normalize_link_weights(links: DataFrame) -> DataFrame:
    """Compute each link's `share` of the total outgoing weight of its source `node`."""
    links = materialize(links.withColumnRenamed("source", "node"))
    out_weights = links.groupBy("node").agg(F.sum("weight").alias("out_weight"))
    share = (F.col("weight") / F.col("out_weight")).alias("share")
    return materialize(
        salted_join(links, out_weights, ["node"]).select("node", "target", share)
    )


def page_rank(
    nodes: DataFrame, links: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Add the PageRank `score` to `nodes`, given `links` of `source`, `target` and `weight`.

    Dangling nodes distribute their score evenly over all nodes. Together with teleportation, this
    gives every node the same `base_score`: an equal share of the score not propagated along links.
    The links are salted and partitioned once, so an iteration shuffles only scores.
    """
    node_count = max(nodes.count(), 1)
    incoming_scores = nodes.select("node", F.lit(0.0).alias("received")).limit(0)
    base_score = 1 / node_count
    with (
        short_lived_tables(nodes.sparkSession) as retain,
        SaltedRows.of(
            _normalize_link_weights(links), ["node"]
        ).partitioned() as salted_links,
    ):
        for _ in range(iterations):
            contribution = (
                damping * F.col("share") * (F.zeroifnull("received") + base_score)
            )
            incoming_scores, total_propagated = materialize_measured(
                salted_links.join(incoming_scores, "left")
                .groupBy(F.col("target").alias("node"))
                .agg(F.sum(contribution).alias("received")),
                F.zeroifnull(F.sum("received")),
            )
            base_score = (1 - total_propagated) / node_count
        scored = nodes.join(retain(incoming_scores), "node", "left")
    return scored.withColumn("score", F.zeroifnull("received") + base_score).drop(
        "received"
    )
