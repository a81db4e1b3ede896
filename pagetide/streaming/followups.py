"""Matches new pages with follow-up edits by other users in the first hour after creation.

Creations and edits may arrive out of order and arbitrarily far apart, so both are stored. Each
batch computes results for its own creations and for any stored ones that its edits could affect.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.functions.dates import MINUTE_MICROS, epoch_micros, from_epoch_micros
from pagetide.operators import changes
from pagetide.operators.changes import WIKI_PAGE
from pagetide.operators.timeline import Timeline, nearest, total
from pagetide.sinks.merged_table import MergedTable, upsert_by
from pagetide.storage import materialize
from pagetide.streaming.history import LAYOUT_COLUMNS, PageTimeRanges, page_bucket
from pagetide.streaming.runner import MicroBatch, run_batches

# `at` is the event time in microseconds.
ACTIONS_SCHEMA = (
    "seq bigint, wiki string, title string, user_name string, at bigint, creates boolean, "
    "bucket int"
)
NEW_PAGES_SCHEMA = (
    "seq bigint, wiki string, title string, created_at timestamp_ntz, followups bigint, "
    "first_followup_at timestamp_ntz"
)
# Row kinds on a page's timeline. Their order breaks timestamp ties, making both bounds inclusive.
OPENS, EDIT, CLOSES = -1, 0, 1


def _filter_to_time_range(
    actions: DataFrame, reference_actions: DataFrame, before: int, after: int
) -> DataFrame:
    """Filter to the per-page time range of `reference_actions`, padded by `before` and `after`."""
    range_start = (F.min("at") - before).alias("first")
    range_end = (F.max("at") + after).alias("last")
    return PageTimeRanges(
        reference_actions.groupBy(*WIKI_PAGE).agg(range_start, range_end)
    ).select(actions)


def match_followups(
    creations: DataFrame, edits: DataFrame, period_micros: int
) -> DataFrame:
    """Count edits by other users within `period_micros` of each creation, and find the earliest.

    To avoid a range join, each creation adds a start and an end marker to its page's timeline. The
    number of edits between the markers is the difference between their running counts.
    """
    event_time = F.col("at")
    kind = F.col("kind")
    user = F.col("user_name")
    is_edit = kind == EDIT
    edit_count = total(is_edit.cast("int"))
    markers = creations.withColumn("kind", F.explode(F.lit([OPENS, CLOSES])))
    timeline_rows = markers.unionByName(
        edits.withColumn("kind", F.lit(EDIT))
    ).withColumn(
        "position",
        F.when(kind == CLOSES, event_time + period_micros).otherwise(event_time),
    )
    order_by = ["position", "kind", "seq"]

    # If the creator made the next edit, the first follow-up is at the next change of editor.
    next_other_user_time = F.when(F.col("next.user_name") != user, F.col("next.at"))
    page_rows = (
        Timeline.of(timeline_rows, WIKI_PAGE, order_by)
        .after(
            all_edits=edit_count,
            next=nearest(F.when(is_edit, F.struct(event_time, user))),
        )
        .after(handover=nearest(F.when(is_edit, next_other_user_time)))
        .rows.withColumn("first_other", F.coalesce(next_other_user_time, "handover"))
        .drop("next", "handover")
    )
    user_timeline = Timeline.of(page_rows, [*WIKI_PAGE, "user_name"], order_by)
    other_user_edits = F.col("all_edits") - F.col("own_edits")
    has_followup = (kind == OPENS) & (
        F.col("first_other") <= event_time + period_micros
    )
    first_followup = F.min(F.when(has_followup, F.col("first_other")))
    return (
        user_timeline.after(own_edits=edit_count)
        .rows.filter(~is_edit)
        .groupBy("seq", *WIKI_PAGE, from_epoch_micros(event_time).alias("created_at"))
        .agg(
            F.sum(
                F.when(kind == OPENS, other_user_edits).otherwise(-other_user_edits)
            ).alias("followups"),
            from_epoch_micros(first_followup).alias("first_followup_at"),
        )
    )


def new_pages_table(spark: SparkSession, job_dir: str) -> MergedTable:
    """Return the table of new pages that `track_followups` maintains in `job_dir`."""
    return MergedTable(
        spark, f"{job_dir}/new_pages", NEW_PAGES_SCHEMA, upsert_by("seq")
    )


def track_followups(
    events: DataFrame,
    job_dir: str,
    *,
    period_minutes: int = 60,
    every: str | None = None,
) -> DataFrame:
    """Maintain the table of new pages and their follow-ups from an event stream, and return it."""
    spark = events.sparkSession
    period_micros = period_minutes * MINUTE_MICROS
    history = MergedTable(
        spark, f"{job_dir}/actions", ACTIONS_SCHEMA, sort_by=LAYOUT_COLUMNS
    )
    new_pages = new_pages_table(spark, job_dir)

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        new_actions = history.add(batch_df, batch.number)
        all_actions = history.read()
        creations = materialize(
            _filter_to_time_range(
                all_actions.filter("creates"),
                new_actions,
                before=period_micros,
                after=0,
            )
        )
        edits = _filter_to_time_range(
            all_actions.filter(~F.col("creates")),
            creations,
            before=0,
            after=period_micros,
        )
        new_pages.add(match_followups(creations, edits, period_micros), batch.number)

    actions = (
        changes.filter_complete_events(events, *WIKI_PAGE, "user_name", "event_time")
        .filter(F.col("change_type").isin("new", "edit"))
        .select(
            "seq",
            *WIKI_PAGE,
            "user_name",
            epoch_micros(F.col("event_time")).alias("at"),
            (F.col("change_type") == "new").alias("creates"),
            page_bucket(),
        )
    )
    run_batches(actions, job_dir, process_batch, every)
    return new_pages.read()
