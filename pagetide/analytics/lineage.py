"""Lineage of revisions and page moves, reconstructed from chains of linked events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.operators import changes
from pagetide.operators.changes import WIKI_PAGE
from pagetide.operators.graphs import follow_links
from pagetide.operators.skew import salted_join
from pagetide.operators.timeline import Timeline, nearest
from pagetide.storage import materialize


def chain_revisions(events: DataFrame) -> DataFrame:
    """Return each revision's root revision, distance from the root and chain size.

    A chain breaks wherever a parent revision was never received, so roots indicate lost events.
    """
    parent = F.min_by("parent_rev_id", "seq")
    edges = (
        changes.filter_complete_events(events, "rev_id")
        .groupBy(F.col("rev_id").alias("node"))
        .agg(F.when(parent < F.col("rev_id"), parent).alias("next"))
    )
    roots = follow_links(edges)
    chain_sizes = roots.groupBy("last").agg(F.count("*").alias("chain_size"))
    return salted_join(roots, chain_sizes, ["last"]).select(
        F.col("node").alias("rev_id"),
        F.col("last").alias("root_rev_id"),
        "hops",
        "chain_size",
    )


def resolve_final_titles(events: DataFrame) -> DataFrame:
    """For each page move, return the page's final title and the number of moves to reach it."""
    moves = materialize(
        changes.filter_complete_events(events, *WIKI_PAGE, "move_target", "event_time")
        .filter(changes.is_log_entry("move"))
        .groupBy(*WIKI_PAGE, "move_target", "event_time")
        .agg(F.min("seq").alias("seq"))
    )
    # Link each move to the next move out of its target title. Its own outbound row sorts first.
    sort_keys = ["event_time", "seq", "arrives"]
    outbound = moves.withColumn("arrives", F.lit(False)).select(*WIKI_PAGE, *sort_keys)
    inbound = moves.withColumn("arrives", F.lit(True)).select(
        "wiki", "move_target", *sort_keys
    )
    edges = (
        Timeline.of(outbound.union(inbound), WIKI_PAGE, sort_keys)
        .after(next=nearest(F.when(~F.col("arrives"), F.col("seq"))))
        .rows.filter("arrives")
        .select(F.col("seq").alias("node"), "next")
    )
    targets = moves.select(
        F.col("seq").alias("last"), F.col("move_target").alias("final_title")
    )
    return (
        salted_join(follow_links(edges), targets, ["last"])
        .join(moves, F.col("node") == F.col("seq"))
        .select(
            "seq",
            "event_time",
            *WIKI_PAGE,
            "final_title",
            (F.col("hops") + 1).alias("hops")
        )
    )


def merge_renamed_edits(events: DataFrame) -> DataFrame:
    """Count edits by each page's final title.

    An edit is attributed through the next move out of its title. Edits made after that move belong
    to whichever page reuses the title, and are not merged with the moved page's edits.
    """
    sort_keys = ["event_time", "seq"]
    edits = changes.edits(events, *WIKI_PAGE, "event_time").select(
        *WIKI_PAGE, *sort_keys
    )
    history = edits.unionByName(
        resolve_final_titles(events).drop("hops"), allowMissingColumns=True
    )
    return (
        Timeline.of(history, WIKI_PAGE, sort_keys)
        .after(renamed_to=nearest(F.col("final_title")))
        .rows.filter(F.isnull("final_title"))
        .groupBy("wiki", F.coalesce("renamed_to", "title").alias("final_title"))
        .agg(
            F.count("*").alias("edits"),
            F.count_if(F.col("renamed_to") != F.col("title")).alias(
                "edits_under_other_titles"
            ),
        )
    )
