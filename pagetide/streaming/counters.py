"""Streaming counts, written to tables that can be queried while the stream runs.

Each batch is partially aggregated before the shuffle, so a hot title or wiki emits one row per
task. No watermarks are used: an event that arrives days late still updates the correct count.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.analytics.estimates import distinct_sketch
from pagetide.functions.dates import floor_time, minutes
from pagetide.functions.json_fields import field_exists, field_text
from pagetide.operators import changes
from pagetide.operators.changes import WIKI_PAGE
from pagetide.operators.decoding import topic_edits
from pagetide.operators.ranking import top_per_group, top_rows
from pagetide.sinks.merged_table import MergedTable, upsert_by, sum_by
from pagetide.storage import cached, materialize
from pagetide.streaming.rejects import write_rejects
from pagetide.streaming.runner import MicroBatch, run_batches
from pagetide.streaming.upserts import upsert_stream

TITLE_COUNTS_SCHEMA = "title string, edits bigint, last_seen timestamp_ntz"
WINDOW_COUNTS_SCHEMA = "window_start timestamp_ntz, wiki string, title string, edits bigint, first_seq bigint"


def title_counts_table(spark: SparkSession, job_dir: str) -> MergedTable:
    """Return the edit counts table that `count_titles` maintains in `job_dir`."""
    return MergedTable(
        spark, f"{job_dir}/counts", TITLE_COUNTS_SCHEMA, upsert_by("title")
    )


def top_titles_table(spark: SparkSession, job_dir: str) -> MergedTable:
    """Return the top titles table that `count_titles` maintains in `job_dir`."""
    return MergedTable(
        spark, f"{job_dir}/top", f"place int, {TITLE_COUNTS_SCHEMA}", upsert_by("place")
    )


def count_titles(
    records: DataFrame, job_dir: str, *, k: int = 10, every: str | None = None
) -> DataFrame:
    """Maintain a running edit count per title from the topic, and publish the top `k` per batch.

    Counts never decrease, so only the previous top `k` and the titles updated in the current batch
    need to be ranked.
    """
    spark = records.sparkSession
    top_table = top_titles_table(spark, job_dir)

    def publish_top_titles(updates: DataFrame, batch_id: int) -> None:
        order_by = [F.desc("edits"), F.asc_nulls_last("title")]
        candidates = top_table.read(before=batch_id).unionByName(
            top_rows(updates, order_by, k)
        )
        latest_counts = candidates.groupBy("title").agg(
            F.max("edits").alias("edits"), F.max("last_seen").alias("last_seen")
        )
        top_table.add(top_rows(latest_counts, order_by, k), batch_id)

    counts = (
        topic_edits(records)
        .filter(field_exists("title"))
        .groupBy(field_text("title").alias("title"))
        .agg(F.count("*").alias("edits"), F.max("appended_at").alias("last_seen"))
    )
    return upsert_stream(
        counts, title_counts_table(spark, job_dir), job_dir, every, publish_top_titles
    )


def trending_table(spark: SparkSession, job_dir: str) -> MergedTable:
    """Return the rankings table that `track_trending_pages` maintains in `job_dir`."""
    schema = f"place int, {WINDOW_COUNTS_SCHEMA}"
    return MergedTable(
        spark, f"{job_dir}/top", schema, upsert_by("window_start", "place")
    )


def track_trending_pages(
    events: DataFrame, job_dir: str, *, k: int = 10, every: str | None = None
) -> DataFrame:
    """Maintain the `k` most edited pages per one-hour window, sliding every 15 minutes.

    Ties go to the page whose edit in that window arrived first. A page's sort key can only improve,
    so each batch ranks just its updated rows and the previous top `k` of their windows.
    """
    spark = events.sparkSession
    top_table = trending_table(spark, job_dir)
    order_by = [F.desc("edits"), "first_seq"]

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        batch_top = materialize(top_per_group(batch_df, ["window_start"], order_by, k))
        previous_top = top_table.read(before=batch.number).join(
            batch_top, "window_start", "left_semi"
        )
        latest_counts = (
            batch_top.unionByName(previous_top)
            .groupBy("window_start", *WIKI_PAGE)
            .agg(F.max("edits").alias("edits"), F.min("first_seq").alias("first_seq"))
        )
        top_table.add(
            top_per_group(latest_counts, ["window_start"], order_by, k), batch.number
        )

    counts = (
        changes.edits(events, *WIKI_PAGE, "event_time")
        .withColumn(
            "window_start", F.window("event_time", "1 hour", "15 minutes")["start"]
        )
        .groupBy("window_start", *WIKI_PAGE)
        .agg(F.count("*").alias("edits"), F.min("seq").alias("first_seq"))
    )
    run_batches(counts, job_dir, process_batch, every)
    return top_table.read().select("window_start", "place", *WIKI_PAGE, "edits")


def hourly_activity_table(spark: SparkSession, job_dir: str) -> MergedTable:
    """Return the hourly counts table that `count_hourly_activity` maintains in `job_dir`."""
    schema = "wiki string, hour_start timestamp_ntz, event_count bigint, edits bigint, bot_edits bigint"
    return MergedTable(spark, f"{job_dir}/hours", schema, sum_by("wiki", "hour_start"))


def count_hourly_activity(
    events: DataFrame, job_dir: str, *, every: str | None = None
) -> DataFrame:
    """Count events per wiki and event-time hour, rejecting late, early and untimestamped events.

    An event is on time if it arrived within an hour of its event time. Unlike a watermark, this
    check is independent of batching. Other events are written to the rejects table with a reason.
    """
    table = hourly_activity_table(events.sparkSession, job_dir)

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        with cached(batch_df):
            counts = (
                batch_df.filter(F.isnull("rejected"))
                .groupBy("wiki", "hour_start")
                .agg(
                    F.count("*").alias("event_count"),
                    F.count_if("is_edit").alias("edits"),
                    F.count_if(F.col("is_edit") & F.col("is_bot")).alias("bot_edits"),
                )
            )
            table.add(counts, batch.number)
            write_rejects(
                batch_df.filter(F.isnotnull("rejected")).select("rejected.*"),
                job_dir,
                batch,
            )

    delay = F.col("received_at") - F.col("meta.dt")
    reason = (
        F.when(delay.isNull(), "no_time")
        .when(delay > minutes(60), "late")
        .when(delay < minutes(-60), "early")
    )
    classified_events = events.select(
        "wiki",
        floor_time(F.col("meta.dt"), 60).alias("hour_start"),
        (F.col("change_type") == "edit").alias("is_edit"),
        "is_bot",
        F.when(reason.isNotNull(), F.struct("*", reason.alias("reason"))).alias(
            "rejected"
        ),
    )
    run_batches(classified_events, job_dir, process_batch, every)
    return table.read()


def active_editors_table(spark: SparkSession, job_dir: str) -> MergedTable:
    """Return the estimates table that `estimate_active_editors` maintains in `job_dir`."""
    schema = "wiki string, edit_date date, edits bigint, approx_editors bigint, approx_pages bigint"
    return MergedTable(
        spark, f"{job_dir}/estimates", schema, upsert_by("wiki", "edit_date")
    )


def estimate_active_editors(
    events: DataFrame, job_dir: str, *, every: str | None = None
) -> DataFrame:
    """Maintain approximate distinct editor and page counts per wiki and day using HLL sketches."""
    estimates = (
        changes.edits(events, *WIKI_PAGE, "event_time")
        .groupBy("wiki", F.col("event_time").cast("date").alias("edit_date"))
        .agg(
            F.count("*").alias("edits"),
            F.hll_sketch_estimate(distinct_sketch(F.col("user_name"))).alias(
                "approx_editors"
            ),
            F.hll_sketch_estimate(distinct_sketch(F.col("title"))).alias(
                "approx_pages"
            ),
        )
    )
    table = active_editors_table(events.sparkSession, job_dir)
    return upsert_stream(estimates, table, job_dir, every)
