"""Sessionizes edits by editor.

Spark's session windows require a watermark to emit results, and shuffle all of an editor's events
to one task. Instead, each batch is sessionized independently and the table merges overlapping or
adjacent sessions. A late edit can therefore merge two sessions, regardless of their age.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagetide.functions.dates import floor_time, minutes
from pagetide.operators import changes
from pagetide.sinks.merged_table import MergedTable
from pagetide.streaming.runner import MicroBatch, run_batches

GAP_MINUTES = 30
SESSIONS_SCHEMA = (
    "user_name string, session_start timestamp_ntz, session_end timestamp_ntz, edits bigint, "
    "net_bytes bigint"
)


def _merge_sessions(spans: DataFrame, group_key: Column) -> DataFrame:
    return (
        spans.withColumn("_group", group_key)
        .groupBy("user_name", "_group")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("edits").alias("edits"),
            F.sum("net_bytes").alias("net_bytes"),
        )
        .drop("_group")
    )


def join_sessions(spans: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge each editor's activity intervals that overlap or are at most `gap_minutes` apart."""
    user_window = Window.partitionBy("user_name").orderBy("session_start")
    previous_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_spans = spans.withColumn(
        "_opens", F.col("session_start") > previous_end + minutes(gap_minutes)
    )
    return _merge_sessions(flagged_spans, F.count_if("_opens").over(user_window))


def sessions_table(
    spark: SparkSession, job_dir: str, gap_minutes: int = GAP_MINUTES
) -> MergedTable:
    """Return the sessions table that `track_sessions` maintains in `job_dir`.

    `gap_minutes` must match the value used by the job.
    """
    merge = partial(join_sessions, gap_minutes=gap_minutes)
    return MergedTable(spark, f"{job_dir}/sessions", SESSIONS_SCHEMA, merge)


def track_sessions(
    events: DataFrame,
    job_dir: str,
    *,
    gap_minutes: int = GAP_MINUTES,
    every: str | None = None,
) -> DataFrame:
    """Maintain the sessions table from an event stream, and return it.

    Edits in the same `gap_minutes` time bucket always share a session, so they are pre-aggregated.
    This limits the window function's input to one row per bucket, even for the busiest bot.
    """
    table = sessions_table(events.sparkSession, job_dir, gap_minutes)
    time_bucket = floor_time(F.col("session_start"), gap_minutes)

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        table.add(
            join_sessions(_merge_sessions(batch_df, time_bucket), gap_minutes),
            batch.number,
        )

    spans = changes.edits(events, "user_name", "event_time").select(
        "user_name",
        F.col("event_time").alias("session_start"),
        F.col("event_time").alias("session_end"),
        F.lit(1).alias("edits"),
        F.zeroifnull(changes.byte_change()).alias("net_bytes"),
    )
    run_batches(spans, job_dir, process_batch, every)
    return table.read()
