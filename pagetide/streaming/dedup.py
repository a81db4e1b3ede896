"""Deduplicates events, regardless of how often or how late they are redelivered."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.operators import changes
from pagetide.sinks.merged_table import MergedTable
from pagetide.streaming.upserts import upsert_stream

DEDUPLICATED_EVENTS_SCHEMA = (
    "seq bigint, event_id string, event_time timestamp_ntz, change_type string, wiki string, "
    "title string"
)


def deduplicated_events_table(spark: SparkSession, job_dir: str) -> MergedTable:
    """Return the events table that `deduplicate_events` maintains in `job_dir`."""
    return MergedTable(spark, f"{job_dir}/events", DEDUPLICATED_EVENTS_SCHEMA)


def _filter_new_events(batch: DataFrame) -> DataFrame:
    """Return the first event for each new ID, plus the events without an ID.

    An ID is new if this batch's events account for its entire running `deliveries` count.
    """
    fallback_key = F.when(F.isnull("event_id"), F.col("event.seq"))
    already_seen = F.max("deliveries") > F.count("event")
    return (
        batch.groupBy("event_id", fallback_key)
        .agg(F.min("event").alias("event"), already_seen.alias("is_known"))
        .filter(~F.col("is_known").eqNullSafe(True))
        .select("event.*")
    )


def deduplicate_events(
    events: DataFrame, job_dir: str, *, every: str | None = None
) -> DataFrame:
    """Append the first delivery of each event ID, and every event without an ID, to a table.

    The first delivery is the lowest `seq` in the first batch containing the ID. `dropDuplicates`
    would keep an arbitrary row and shuffle all duplicates to one task, so this uses a stateful
    aggregation that stores only a count per ID.
    """
    event_struct = F.struct(
        "seq", "event_id", "event_time", "change_type", "wiki", "title"
    )
    events = changes.filter_complete_events(events).select(
        "event_id", event_struct.alias("event")
    )
    events_with_id = events.dropna(subset="event_id")
    delivery_counts = events_with_id.groupBy("event_id").agg(
        F.count("*").alias("deliveries")
    )
    events_and_counts = events.unionByName(delivery_counts, allowMissingColumns=True)
    table = deduplicated_events_table(events.sparkSession, job_dir)
    return upsert_stream(
        events_and_counts, table, job_dir, every, prepare=_filter_new_events
    )
