"""Page and editor activity reports, built from the decoded change events table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagetide.functions.dates import week_start
from pagetide.operators import changes
from pagetide.operators.changes import WIKI_PAGE
from pagetide.operators.ranking import (
    deduplicate_events,
    first_per_group,
    top_per_group,
)
from pagetide.operators.skew import salted_join
from pagetide.operators.timeline import Timeline, nearest, total
from pagetide.storage import materialize

# Maps each known change type to the name of its count column.
TYPE_COUNTS = {
    "edit": "edits",
    "new": "new_pages",
    "categorize": "categorizations",
    "log": "log_events",
}


def top_edited_pages(events: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` most edited pages per wiki and day, breaking ties by earliest edit.

    Bot edits are excluded and redelivered events are deduplicated.
    """
    edits = changes.human_edits(events, *WIKI_PAGE, "event_time")
    page_stats = (
        deduplicate_events(edits, "event_id", "seq")
        .groupBy("wiki", F.col("event_time").cast("date").alias("edit_date"), "title")
        .agg(
            F.count("*").alias("edits"),
            F.count_distinct("user_name").alias("editors"),
            F.min("seq").alias("first_seq"),
        )
    )
    top = top_per_group(
        page_stats, ["wiki", "edit_date"], [F.desc("edits"), "first_seq"], k
    )
    return top.select("wiki", "edit_date", "place", "title", "edits", "editors")


def wiki_activity(events: DataFrame) -> DataFrame:
    """Count events by type per wiki and day, with editors, bot share and byte changes for edits."""
    change_type = F.col("change_type")
    is_edit = change_type == "edit"
    byte_delta = F.when(is_edit, changes.byte_change())
    return events.groupBy(
        "wiki", F.col("meta.dt").cast("date").alias("event_date")
    ).agg(
        *[
            F.count_if(change_type == name).alias(column)
            for name, column in TYPE_COUNTS.items()
        ],
        F.count_if(change_type.isNull() | ~change_type.isin(*TYPE_COUNTS)).alias(
            "other_events"
        ),
        F.count_distinct(F.when(is_edit, F.col("user_name"))).alias("editors"),
        F.try_divide(F.count_if(is_edit & F.col("is_bot")), F.count_if(is_edit)).alias(
            "bot_share"
        ),
        F.sum(F.greatest(byte_delta, F.lit(0))).alias("bytes_added"),
        F.sum(F.greatest(-byte_delta, F.lit(0))).alias("bytes_removed"),
    )


def mutual_reverts(events: DataFrame) -> DataFrame:
    """Find pairs of editors who have reverted each other on the same page.

    An edit counts as a revert if its parent revision changed the page size and it restores the
    previous size.
    """
    edits = changes.edits(
        events, *WIKI_PAGE, "user_name", "rev_id", "old_bytes", "new_bytes"
    )
    revisions = materialize(
        first_per_group(edits, ["rev_id"], ["seq"]).select(
            *WIKI_PAGE, "user_name", "rev_id", "parent_rev_id", "old_bytes", "new_bytes"
        )
    )
    revertible_parents = revisions.filter(changes.byte_change() != 0).select(
        *WIKI_PAGE,
        F.col("rev_id").alias("parent_rev_id"),
        F.col("old_bytes").alias("new_bytes"),
        F.col("user_name").alias("reverted_user"),
    )
    child_revisions = revisions.filter(F.col("parent_rev_id").isNotNull())
    reverter = F.col("user_name")
    reverted = F.col("reverted_user")
    return (
        salted_join(
            child_revisions,
            revertible_parents,
            [*WIKI_PAGE, "parent_rev_id", "new_bytes"],
        )
        .groupBy(
            *WIKI_PAGE,
            F.least(reverter, reverted).alias("user_a"),
            F.greatest(reverter, reverted).alias("user_b"),
        )
        .agg(
            F.count_if(reverter < reverted).alias("reverts_by_a"),
            F.count_if(reverter > reverted).alias("reverts_by_b"),
        )
        .filter(F.least("reverts_by_a", "reverts_by_b") > 0)
    )


def size_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of page sizes by event time; current rows are open-ended."""
    valid_events = changes.filter_complete_events(
        events, *WIKI_PAGE, "event_time", "new_bytes"
    )
    size_snapshots = (
        valid_events.filter(F.col("change_type").isin("edit", "new"))
        .groupBy(*WIKI_PAGE, F.col("event_time").alias("valid_from"))
        .agg(F.max_by("new_bytes", "seq").alias("page_bytes"))
    )
    size_changes = (
        Timeline.of(size_snapshots, WIKI_PAGE, ["valid_from"])
        .before(previous_bytes=nearest(F.col("page_bytes")))
        .rows.filter(~F.col("page_bytes").eqNullSafe(F.col("previous_bytes")))
        .drop("previous_bytes")
    )
    return (
        Timeline.of(size_changes, WIKI_PAGE, ["valid_from"])
        .before(earlier_versions=total(F.lit(1)))
        .after(valid_to=nearest(F.col("valid_from")))
        .rows.withColumn("version_no", F.col("earlier_versions") + 1)
        .select(*WIKI_PAGE, "version_no", "page_bytes", "valid_from", "valid_to")
    )


def weekly_retention(events: DataFrame) -> DataFrame:
    """Compute weekly editor retention, with cohorts defined by the week of the first edit."""
    weeks_later = (F.date_diff("week", "cohort_week") / 7).cast("int")
    # Every editor is active in their first week, so the maximum weekly count is the cohort size.
    cohort_size = F.max("active_editors").over(Window.partitionBy("cohort_week"))
    return (
        changes.human_edits(events, "user_name", "event_time")
        .select("user_name", week_start(F.col("event_time")).alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_name")))
        .groupBy("cohort_week", weeks_later.alias("weeks_later"))
        .agg(F.count("*").alias("active_editors"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", F.col("active_editors") / F.col("cohort_size"))
    )


def shared_stories(events: DataFrame) -> DataFrame:
    """Find titles edited in multiple wikis on the same day, and the wiki with the first edit."""
    return (
        changes.edits(events, *WIKI_PAGE, "event_time")
        .groupBy(F.col("event_time").cast("date").alias("edit_date"), "title", "wiki")
        .agg(
            F.count("*").alias("edits"),
            F.min(F.struct("event_time", "seq")).alias("first"),
        )
        .groupBy("edit_date", "title")
        .agg(
            F.count("*").alias("wiki_count"),
            F.sum("edits").alias("edits"),
            F.min("first.event_time").alias("first_edit_at"),
            F.min_by("wiki", "first").alias("first_wiki"),
        )
        .filter(F.col("wiki_count") > 1)
    )
