"""Streaming detection of per-page edit bursts, with a cooldown after each alert.

A late edit can move an alert earlier and shift the alerts after it. Each micro-batch therefore
recomputes the alerts for every affected page, starting from the batch's earliest edit to that page,
and retracts alerts that are no longer valid.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.functions.dates import MINUTE_MICROS, epoch_micros, from_epoch_micros
from pagetide.operators import changes
from pagetide.operators.changes import WIKI_PAGE
from pagetide.operators.graphs import follow_links
from pagetide.operators.skew import salted_join
from pagetide.operators.timeline import Timeline, nearest, total
from pagetide.sinks.merged_table import MergedTable, upsert_by
from pagetide.storage import materialize
from pagetide.streaming.history import (
    UNBOUNDED_MICROS,
    LAYOUT_COLUMNS,
    PageTimeRanges,
    page_bucket,
)
from pagetide.streaming.runner import MicroBatch, run_batches

# One row per page and event time (`at`, in microseconds). `moment_id` is its edits' minimum `seq`.
EDIT_COUNTS_SCHEMA = (
    "wiki string, title string, at bigint, edits bigint, moment_id bigint, bucket int"
)
# A null `recent_edits` is a tombstone for a retracted alert.
ALERTS_SCHEMA = "wiki string, title string, at bigint, recent_edits bigint, bucket int"
PAGE_TIME_KEYS = [*WIKI_PAGE, "at"]


@dataclass(frozen=True)
class BurstRule:
    """Alert on `min_edits` within `window_minutes`, then suppress alerts for `quiet_minutes`."""

    min_edits: int = 5
    window_minutes: int = 10
    quiet_minutes: int = 60

    @property
    def window(self) -> int:
        return self.window_minutes * MINUTE_MICROS

    @property
    def quiet(self) -> int:
        return self.quiet_minutes * MINUTE_MICROS


def _merge_edit_counts(moments: DataFrame) -> DataFrame:
    return moments.groupBy("bucket", *PAGE_TIME_KEYS).agg(
        F.sum("edits").alias("edits"), F.min("moment_id").alias("moment_id")
    )


def _find_burst_candidates(moments: DataFrame, rule: BurstRule) -> DataFrame:
    """Return the rows whose trailing window contains at least `rule.min_edits` edits.

    The sliding count is a running sum: edits are added at their event time and subtracted one
    window later.
    """
    enters_window = F.col("enters")
    edits = F.col("edits")
    window_events = moments.withColumn(
        "enters", F.explode(F.lit([False, True]))
    ).withColumn(
        "position", F.col("at") + F.when(enters_window, 0).otherwise(rule.window)
    )
    return (
        Timeline.of(window_events, WIKI_PAGE, ["position", "enters"])
        .before(earlier_edits=total(F.when(enters_window, edits).otherwise(-edits)))
        .rows.withColumn("recent_edits", F.col("earlier_edits") + edits)
        .filter(enters_window & (F.col("recent_edits") >= rule.min_edits))
        .drop("enters", "position", "edits", "earlier_edits")
    )


def _apply_cooldown(candidates: DataFrame, cooldown: int) -> DataFrame:
    """Keep each page's first candidate, then each one at least `cooldown` after the last alert.

    To parallelize this sequential rule, link each candidate to the latest one at least `cooldown`
    microseconds earlier. The n-th alert is then the earliest candidate whose chain has n nodes.
    A gap of at least `cooldown` starts a new session (`episode`), which always begins with an
    alert, so chains do not need to cross session boundaries.
    """
    at, is_probe = F.col("at"), F.col("is_probe")
    with_probes = candidates.withColumn(
        "is_probe", F.explode(F.lit([False, True]))
    ).withColumn("position", F.when(is_probe, at - cooldown).otherwise(at))
    is_session_start = ~is_probe & F.coalesce(
        at - F.col("previous.at") >= cooldown, F.lit(True)
    )
    nodes = materialize(
        Timeline.of(with_probes, WIKI_PAGE, ["position", "is_probe"])
        .before(previous=nearest(F.when(~is_probe, F.struct(at, "moment_id"))))
        .before(opened=nearest(F.when(is_session_start, at)))
        .rows.groupBy(*candidates.columns)
        .agg(
            F.max(F.when(is_session_start, at).when(~is_probe, F.col("opened"))).alias(
                "episode"
            ),
            F.max(F.when(is_probe, F.col("previous.at"))).alias("linked_at"),
            F.max(F.when(is_probe, F.col("previous.moment_id"))).alias("linked_id"),
        )
        .withColumnRenamed("moment_id", "node")
    )
    predecessor_id = F.when(F.col("linked_at") >= F.col("episode"), F.col("linked_id"))
    return (
        nodes.join(follow_links(nodes.withColumn("next", predecessor_id)), "node")
        .groupBy(*WIKI_PAGE, "episode", "hops")
        .agg(F.min(at).alias("at"), F.min_by("recent_edits", at).alias("recent_edits"))
        .select(*PAGE_TIME_KEYS, "recent_edits")
    )


def _compute_alert_updates(
    new_counts: DataFrame, moments: DataFrame, alerts: DataFrame, rule: BurstRule
) -> DataFrame:
    """Return the alerts to upsert or retract after `new_counts` has been merged into `moments`."""
    at, since = F.col("at"), F.col("since")
    lookback_start = F.min(at) - max(rule.window, rule.quiet)
    affected_ranges = PageTimeRanges(
        new_counts.groupBy(*WIKI_PAGE).agg(
            F.min(at).alias("since"),
            lookback_start.alias("first"),
            F.lit(UNBOUNDED_MICROS).alias("last"),
        )
    )
    active_alerts = affected_ranges.select(alerts.dropna())
    last_alerts = (
        active_alerts.filter(at < since)
        .groupBy(*WIKI_PAGE)
        .agg(F.max(at).alias("last_alert"))
    )
    candidates = materialize(
        _find_burst_candidates(affected_ranges.select(moments), rule)
    )
    candidates = (
        salted_join(candidates, last_alerts, WIKI_PAGE, "left")
        .filter(at >= F.greatest(since, F.col("last_alert") + rule.quiet))
        .drop("since", "last_alert")
    )
    invalidated_keys = active_alerts.filter(at >= since).select(*PAGE_TIME_KEYS)
    return _apply_cooldown(candidates, rule.quiet).join(
        invalidated_keys, PAGE_TIME_KEYS, "full"
    )


def _alerts_table(spark: SparkSession, job_dir: str) -> MergedTable:
    return MergedTable(
        spark,
        f"{job_dir}/alerts",
        ALERTS_SCHEMA,
        upsert_by("bucket", *PAGE_TIME_KEYS),
        LAYOUT_COLUMNS,
    )


def read_alerts(spark: SparkSession, job_dir: str) -> DataFrame:
    """Read the current alerts, excluding retracted ones."""
    alerts = _alerts_table(spark, job_dir).read().dropna()
    alert_at = from_epoch_micros(F.col("at")).alias("alert_at")
    return alerts.select(*WIKI_PAGE, alert_at, "recent_edits")


def detect_bursts(
    events: DataFrame,
    job_dir: str,
    *,
    rule: BurstRule = BurstRule(),
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the alerts table from an event stream and return the current alerts."""
    spark = events.sparkSession
    edit_counts = MergedTable(
        spark,
        f"{job_dir}/moments",
        EDIT_COUNTS_SCHEMA,
        _merge_edit_counts,
        LAYOUT_COLUMNS,
    )
    alerts = _alerts_table(spark, job_dir)

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        new_counts = edit_counts.add(_merge_edit_counts(batch_df), batch.number)
        if batch.number == 0:
            updates = _apply_cooldown(
                _find_burst_candidates(new_counts, rule), rule.quiet
            )
        else:
            updates = _compute_alert_updates(
                new_counts, edit_counts.read(), alerts.read(batch.number), rule
            )
        alerts.add(updates.select("*", page_bucket()), batch.number)

    edits = changes.edits(events, *WIKI_PAGE, "event_time").select(
        *WIKI_PAGE,
        epoch_micros(F.col("event_time")).alias("at"),
        F.lit(1).alias("edits"),
        F.col("seq").alias("moment_id"),
        page_bucket(),
    )
    run_batches(edits, job_dir, process_batch, every)
    return read_alerts(spark, job_dir)
