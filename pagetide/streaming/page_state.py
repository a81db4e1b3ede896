"""Tracks each page's current revision by merging creations, edits and deletions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.operators import changes
from pagetide.operators.changes import WIKI_PAGE
from pagetide.operators.ranking import first_per_group
from pagetide.sinks.merged_table import MergedTable
from pagetide.streaming.runner import MicroBatch, run_batches

PAGE_STATES_SCHEMA = (
    "wiki string, title string, changed_at timestamp_ntz, rev_id bigint, page_bytes bigint, "
    "user_name string, seq bigint, is_deleted boolean"
)


def _get_latest_states(states: DataFrame) -> DataFrame:
    return first_per_group(states, WIKI_PAGE, [F.desc("changed_at"), F.desc("seq")])


def _table(spark: SparkSession, job_dir: str) -> MergedTable:
    return MergedTable(
        spark, f"{job_dir}/pages", PAGE_STATES_SCHEMA, _get_latest_states
    )


def read_pages(spark: SparkSession, job_dir: str) -> DataFrame:
    """Return the latest state of each page, excluding deleted pages."""
    return (
        _table(spark, job_dir)
        .read()
        .filter(~F.col("is_deleted"))
        .drop("seq", "is_deleted")
    )


def track_pages(
    events: DataFrame, job_dir: str, *, every: str | None = None
) -> DataFrame:
    """Merge an event stream into the pages table, and return the table.

    Changes are ordered by event time, not arrival time. Deletions are stored as tombstones, so an
    older edit that arrives late cannot restore a deleted page.
    """
    spark = events.sparkSession
    table = _table(spark, job_dir)
    is_upsert = F.col("change_type").isin("edit", "new")
    states = (
        changes.filter_complete_events(events, *WIKI_PAGE, "event_time")
        .filter(is_upsert | changes.is_log_entry("delete"))
        .select(
            *WIKI_PAGE,
            F.col("event_time").alias("changed_at"),
            "rev_id",
            F.col("new_bytes").alias("page_bytes"),
            "user_name",
            "seq",
            (~is_upsert).alias("is_deleted"),
        )
    )

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        table.add(_get_latest_states(batch_df), batch.number)

    run_batches(states, job_dir, process_batch, every)
    return read_pages(spark, job_dir)
