"""Event stream health reports: schema profiling, reconciliation, arrival lag and outages."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.functions.dates import floor_div, micros_between
from pagetide.functions.frames import DEFAULT_FRAME_NAME
from pagetide.functions.json_fields import (
    field_instant,
    field_as_map,
    field_string,
    field_text,
    is_edit,
    json_type,
    object_as_map,
    variant_type,
)
from pagetide.operators import changes
from pagetide.operators.decoding import decode_archive, decode_feed, decode_records
from pagetide.operators.projection import with_computed_once
from pagetide.operators.quantiles import histogram, percentile
from pagetide.operators.ranking import top_rows
from pagetide.operators.timeline import Timeline, highest, nearest
from pagetide.storage import materialize, materialize_measured

LATE_AFTER_MS = 3_600_000
STAGE_COUNTS = ["feed_copies", "topic_copies", "archive_copies"]


def _event_schema() -> Column:
    """Return the path and type of each top-level event field and its direct children."""

    def describe_field(path: Column, value: Column) -> Column:
        return F.struct(path.alias("path"), variant_type(value).alias("type"))

    def describe_with_children(parent: Column) -> Column:
        parent_field = describe_field(parent["key"], parent["value"])
        prefix = F.concat(parent["key"], F.lit("/"))
        child_fields = F.transform(
            F.map_entries(object_as_map(parent["value"])),
            lambda child: describe_field(
                F.concat(prefix, child["key"]), child["value"]
            ),
        )
        return F.array_append(F.coalesce(child_fields, F.array()), parent_field)

    return F.flatten(F.transform(F.map_entries(field_as_map()), describe_with_children))


def profile_event_fields(records: DataFrame) -> DataFrame:
    """Profile a topic's event fields, two levels deep: type, frequency, and first and last seen.

    There are few distinct schemas, so events are aggregated by schema before fields are exploded.
    """
    schema_counts, record_count = materialize_measured(
        decode_records(records)
        .filter(F.col("defect").isNull())
        .groupBy(_event_schema().alias("shape"))
        .agg(
            F.count("*").alias("records"),
            F.min("appended_at").alias("first_seen"),
            F.max("appended_at").alias("last_seen"),
        ),
        F.zeroifnull(F.sum("records")),
    )
    fields = F.transform(
        "shape", lambda field: F.struct(field["path"], json_type(field["type"]))
    )
    return (
        schema_counts.select(
            "*", F.inline(F.array_distinct(fields)).alias("field_path", "json_type")
        )
        .groupBy("field_path", "json_type")
        .agg(
            F.sum("records").alias("record_count"),
            (F.sum("records") / record_count).alias("record_share"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def reconcile_stages(
    captures: DataFrame, records: DataFrame, archive: DataFrame
) -> DataFrame:
    """Find edits that do not appear exactly once in each of the feed, the topic and the archive.

    Retention differs between stages, so only event dates present in all three are compared.
    """
    stages = [
        decode_feed(captures).filter(F.col("frame_name") == DEFAULT_FRAME_NAME),
        decode_records(records),
        decode_archive(archive),
    ]
    stage_edits = [
        stage.filter(is_edit()).select(F.lit(name).alias("stage"), "parsed")
        for name, stage in zip(STAGE_COUNTS, stages, strict=True)
    ]
    all_edits = with_computed_once(
        reduce(DataFrame.union, stage_edits),
        event_id=field_string("meta", "id"),
        event_date=field_instant("meta", "dt").cast("date"),
    )
    stage_dates = [
        F.collect_set(F.when(F.col(n) > 0, F.col("event_date"))) for n in STAGE_COUNTS
    ]
    event_counts, common_dates = materialize_measured(
        all_edits.dropna(subset=["event_id", "event_date"])
        .groupBy("event_id", "event_date")
        .agg(
            *[F.count_if(F.col("stage") == name).alias(name) for name in STAGE_COUNTS]
        ),
        reduce(F.array_intersect, stage_dates),
    )
    archive_copies = F.col("archive_copies")
    verdict = F.when(archive_copies == 0, "lost").when(archive_copies > 1, "repeated")
    return (
        event_counts.filter(F.col("event_date").isin(common_dates))
        .groupBy("event_id")
        .agg(*[F.sum(name).alias(name) for name in STAGE_COUNTS])
        .filter((F.least(*STAGE_COUNTS) != 1) | (F.greatest(*STAGE_COUNTS) != 1))
        .withColumn("verdict", verdict.otherwise("upstream_mismatch"))
    )


def reconcile_deliveries(sent: DataFrame, received: DataFrame) -> DataFrame:
    """Reconcile a topic's published and consumed events by payload hash, with counts per type."""

    def hash_events(events: DataFrame, is_sent: bool) -> DataFrame:
        columns = [field_text("type"), F.sha2("event_json", 256), F.lit(is_sent)]
        return events.select(*columns).toDF("change_type", "digest", "is_sent")

    count_diff = F.col("consumed") - F.col("published")
    return (
        hash_events(sent, True)
        .union(hash_events(received, False))
        .groupBy("change_type", "digest")
        .agg(
            F.count_if(F.col("is_sent")).alias("published"),
            F.count_if(~F.col("is_sent")).alias("consumed"),
        )
        .groupBy("change_type")
        .agg(
            F.sum("published").alias("published"),
            F.sum("consumed").alias("consumed"),
            F.sum(F.greatest(-count_diff, F.lit(0))).alias("lost"),
            F.sum(F.greatest(count_diff, F.lit(0))).alias("repeated"),
        )
    )


def _millis_between(start: str, end: str) -> Column:
    return floor_div(micros_between(F.col(start), F.col(end)), 1000)


def arrival_lags(events: DataFrame) -> DataFrame:
    """Compute exact arrival lag percentiles and out-of-order event counts per wiki."""
    valid_events = changes.filter_complete_events(events, "event_time")
    out_of_order_counts = (
        Timeline.of(valid_events.select("wiki", "seq", "event_time"), ["wiki"], ["seq"])
        .before(newest=highest(F.col("event_time")))
        .rows.groupBy(F.col("wiki").alias("same_wiki"))
        .agg(
            F.count_if(F.col("event_time") < F.col("newest")).alias(
                "out_of_order_events"
            )
        )
    )
    lag, count = F.col("value"), F.col("count")
    lag_stats = (
        histogram(valid_events, ["wiki"], _millis_between("event_time", "received_at"))
        .groupBy("wiki")
        .agg(
            F.sum(count).alias("event_count"),
            F.sum(F.when(lag < 0, count).otherwise(0)).alias("early_events"),
            F.sum(F.when(lag > LATE_AFTER_MS, count).otherwise(0)).alias("late_events"),
            percentile(50).alias("p50_lag_ms"),
            percentile(99).alias("p99_lag_ms"),
            F.max(lag).alias("max_lag_ms"),
        )
    )
    return lag_stats.join(
        out_of_order_counts, F.col("wiki").eqNullSafe(F.col("same_wiki"))
    ).select(
        "wiki",
        "event_count",
        "early_events",
        "late_events",
        "out_of_order_events",
        "p50_lag_ms",
        "p99_lag_ms",
        "max_lag_ms",
    )


def longest_arrival_gaps(events: DataFrame, k: int = 20) -> DataFrame:
    """Return the `k` longest arrival gaps and the number of events delayed until each gap ended."""
    start, end = F.col("gap_start"), F.col("gap_end")
    arrivals = events.select(F.col("received_at").alias("gap_end")).distinct()
    gaps = (
        Timeline.of(arrivals, [], ["gap_end"])
        .before(gap_start=nearest(end))
        .rows.dropna()
    )
    gaps = materialize(top_rows(gaps, [(end - start).desc(), start], k))

    # The gaps do not overlap, so this has at most one row per calendar date plus one per gap.
    gap_dates = gaps.withColumn(
        "day", F.explode(F.sequence(start.cast("date"), end.cast("date")))
    )
    event_time = F.col("meta.dt")
    delayed_counts = (
        events.join(F.broadcast(gap_dates), event_time.cast("date") == F.col("day"))
        .filter(
            (start < event_time) & (event_time < end) & (F.col("received_at") >= end)
        )
        .groupBy("place")
        .agg(F.count("*").alias("held"))
    )
    return gaps.join(delayed_counts, "place", "left").select(
        "place",
        start,
        end,
        _millis_between("gap_start", "gap_end").alias("gap_ms"),
        F.zeroifnull("held").alias("held_events"),
    )
