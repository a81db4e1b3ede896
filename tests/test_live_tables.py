"""Tests that stateful stream results don't depend on batching, arrival order, restarts or crashes."""

import random
from pathlib import Path

import pytest

from pagetide.errors import UnsafeLocationError
from pagetide.plans import live
from pagetide.plans.catalog import sql_of
from pagetide.sinks import merged_table
from pagetide.sinks.merged_table import MergedTable
from pagetide.sources.tables import literal_table, read_tables
from pagetide.streaming import (
    bursts,
    counters,
    dedup,
    followups,
    history,
    page_state,
    sessions,
    watchlist,
)
from pagetide.streaming.rejects import read_rejects
from tests import samples
from tests.comparison import assert_matches_sql, assert_rows
from tests.samples import at, edit_json, event, records

# Sketch estimates are exact at this low cardinality, so they match count(DISTINCT).
ACTIVE_EDITORS_SQL = """
SELECT wiki, meta.dt::DATE AS edit_date, count(*) AS edits,
       count(DISTINCT user_name) AS approx_editors, count(DISTINCT title) AS approx_pages
FROM change_events
WHERE change_type = 'edit' AND wiki IS NOT NULL AND title IS NOT NULL AND meta.dt IS NOT NULL
GROUP BY ALL
"""

# (streaming job, output directory, reference SQL for the expected result)
JOBS = [
    (counters.count_hourly_activity, "hours", live.STREAM_HOURLY_ACTIVITY_SQL),
    (counters.track_trending_pages, "top", live.STREAM_TRENDING_PAGES_SQL),
    (counters.estimate_active_editors, "estimates", ACTIVE_EDITORS_SQL),
    (dedup.deduplicate_events, "events", live.STREAM_EVENT_DEDUP_SQL),
    (sessions.track_sessions, "sessions", live.STREAM_EDITOR_SESSIONS_SQL),
    (bursts.detect_bursts, "alerts", live.STREAM_EDIT_BURSTS_SQL),
    (page_state.track_pages, "pages", live.STREAM_PAGE_STATE_UPSERT_SQL),
    (followups.track_followups, "new_pages", live.STREAM_NEW_PAGE_FOLLOWUPS_SQL),
]


@pytest.fixture
def inbox(spark, tmp_path):
    return samples.TableStreamSource(spark, tmp_path, "change_events")


@pytest.mark.parametrize(
    ("job", "folder", "sql"), JOBS, ids=[job.__name__ for job, *_ in JOBS]
)
def test_tolerates_reordering_restarts_and_crashes(
    inbox, crash, small_slices, job, folder, sql
):
    events = samples.generate_edge_case_events(random.Random(1), 1200)
    if job is dedup.deduplicate_events:
        events.sort(key=lambda row: row[0])
    inbox.deliver(events[:700], [])
    assert_matches_sql(job(inbox.stream(), inbox.job_dir), sql, inbox.data_dir)
    inbox.deliver(events[700:1170], events[1170:])
    for when in ("before", "after"):
        with crash(folder, when):
            job(inbox.stream(), inbox.job_dir)
    result = job(inbox.stream(), inbox.job_dir)
    assert not result.isEmpty()
    assert_matches_sql(result, sql, inbox.data_dir)


@pytest.mark.parametrize(
    "plan",
    [live.stream_event_dedup, live.stream_edit_bursts, live.stream_new_page_followups],
)
def test_out_of_order_files_in_bounded_batches_match_reference_sql(
    spark, inbox, settings, plan
):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": str(
                plan is not live.stream_event_dedup
            )
        }
    )
    events = samples.generate_edge_case_events(random.Random(3), 1200)
    inbox.deliver(events[:400], events[400:800], events[800:])
    assert_matches_sql(
        plan(spark, inbox.data_dir, batch_bytes=1), sql_of(plan), inbox.data_dir
    )


def test_dedup_emits_event_once_when_duplicate_arrives_before_original(inbox):
    inbox.deliver(
        [event(9, event_id="x"), event(8, event_id="x")],
        [event(1, event_id="x"), event(2)],
    )
    assert_rows(
        dedup.deduplicate_events(inbox.stream(), inbox.job_dir).select("seq"),
        [(8,), (2,)],
    )


def test_late_event_does_not_rescan_history_of_other_pages(spark, tmp_path):
    table = MergedTable(
        spark, str(tmp_path), followups.ACTIONS_SCHEMA, sort_by=history.LAYOUT_COLUMNS
    )
    hour_micros = 3_600_000_000
    actions = spark.range(1_000_000).selectExpr(
        "id AS seq",
        "'enwiki' AS wiki",
        "string(id % 500) AS title",
        f"id div 500 * {hour_micros} AS at",
    )
    table.add(actions.select("*", history.page_bucket()), 0)
    late_and_on_time = [
        ("enwiki", "7", 0, history.UNBOUNDED_MICROS),
        ("enwiki", "8", 1999 * hour_micros, history.UNBOUNDED_MICROS),
    ]
    time_ranges = history.PageTimeRanges(
        literal_table(
            spark, late_and_on_time, "wiki string, title string, first long, last long"
        )
    )
    assert time_ranges.select(table.read()).count() == 2001

    filtered_df = table.read().filter(time_ranges.touched)
    filtered_df.collect()
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 20_000


def test_long_running_stream_is_correct_across_compactions(inbox, monkeypatch):
    monkeypatch.setattr(merged_table, "FOLDERS_PER_MERGE", 3)
    events = samples.generate_edge_case_events(random.Random(2), 440)
    inbox.deliver(*[events[start : start + 40] for start in range(0, len(events), 40)])
    result = sessions.track_sessions(inbox.stream(), inbox.job_dir)
    assert len({file.rpartition("/")[0] for file in result.inputFiles()}) == 3
    assert_matches_sql(result, live.STREAM_EDITOR_SESSIONS_SQL, inbox.data_dir)


def test_existing_output_without_checkpoint_is_rejected(inbox):
    Path(inbox.job_dir, "sessions").mkdir(parents=True)
    with pytest.raises(UnsafeLocationError, match="no checkpoint"):
        sessions.track_sessions(inbox.stream(), inbox.job_dir)


def test_count_titles_publishes_top_k_after_each_batch(spark, tmp_path, crash):
    source = samples.TableStreamSource(spark, tmp_path, "topic_records")
    source.deliver(
        records(*map(edit_json, "AAABBC")), records(*map(edit_json, "CCC"), first=6)
    )
    with crash("counts", "after"):
        counters.count_titles(source.stream(), source.job_dir, k=2)
    counts = counters.count_titles(source.stream(), source.job_dir, k=2)
    assert_rows(counts, [("A", 3, at(2)), ("B", 2, at(4)), ("C", 4, at(8))])
    top_titles = counters.top_titles_table(spark, source.job_dir)
    assert_rows(top_titles.read(before=1).drop("last_seen"), [(1, "A", 3), (2, "B", 2)])
    assert_rows(top_titles.read().drop("last_seen"), [(1, "C", 4), (2, "A", 3)])


def test_late_early_and_null_timestamp_events_go_to_rejects_table(spark, inbox):
    arrival_minutes = [60, -60, 60.01, -60.01]
    inbox.deliver(
        [event(n, 0, received_at=at(m)) for n, m in enumerate(arrival_minutes)]
    )
    inbox.deliver([event(4, None)])
    hourly_counts = counters.count_hourly_activity(inbox.stream(), inbox.job_dir)
    assert_rows(hourly_counts, [("enwiki", at(0), 2, 2, 0)])
    rejects = read_rejects(spark, inbox.job_dir).select("seq", "reason")
    assert_rows(rejects, [(2, "late"), (3, "early"), (4, "no_time")])


def test_late_edit_merges_two_sessions(inbox):
    inbox.deliver([event(1, 0), event(2, 60), event(3, 90.01)], [event(4, 30)])
    assert_rows(
        sessions.track_sessions(inbox.stream(), inbox.job_dir),
        [("Ada", at(0), at(60), 3, 0), ("Ada", at(90.01), at(90.01), 1, 0)],
    )


def test_late_edit_does_not_restore_deleted_page(inbox):
    deletion = event(2, 10, change_type="log", log_action="delete")
    inbox.deliver([event(1, 0)], [deletion], [event(3, 5)])
    assert_rows(page_state.track_pages(inbox.stream(), inbox.job_dir), [])
    inbox.deliver([event(4, 10, change_type="new", rev_id=9)])
    pages = page_state.track_pages(inbox.stream(), inbox.job_dir)
    assert_rows(pages, [("enwiki", "A", at(10), 9, None, "Ada")])


def test_late_edit_shifts_all_subsequent_alerts(inbox, small_slices):
    def get_alert_times():
        rule = bursts.BurstRule(min_edits=2)
        return bursts.detect_bursts(inbox.stream(), inbox.job_dir, rule=rule).select(
            "alert_at"
        )

    inbox.deliver([event(minute, minute) for minute in range(5, 1500, 5)])
    assert_rows(get_alert_times(), [(at(minute),) for minute in range(10, 1500, 60)])
    inbox.deliver([event(2000, 0)])
    assert_rows(get_alert_times(), [(at(minute),) for minute in range(5, 1500, 60)])
    inbox.deliver([event(2001, 1500), event(2002, 1505)])
    assert_rows(get_alert_times(), [(at(minute),) for minute in range(5, 1506, 60)])


def test_followups_match_in_any_arrival_order_with_inclusive_bounds(inbox):
    other_user_edits = [
        event(n, m, user_name="Bo") for n, m in enumerate([-0.01, 0, 60, 60.01])
    ]
    inbox.deliver(other_user_edits[2:], [event(10, 0, change_type="new"), event(11, 1)])
    pages = followups.track_followups(inbox.stream(), inbox.job_dir)
    assert_rows(pages, [(10, "enwiki", "A", at(0), 1, at(60))])
    inbox.deliver(other_user_edits[:2])
    pages = followups.track_followups(inbox.stream(), inbox.job_dir)
    assert_rows(pages, [(10, "enwiki", "A", at(0), 2, at(0))])


def test_flagged_edits_are_appended_once(spark, tmp_path, awkward_dir):
    source = samples.TableStreamSource(spark, tmp_path, "topic_records")
    static_tables = read_tables(spark, awkward_dir, "pageviews", "wiki_sites")
    for start_offset in (0, 2):
        edits = [edit_json(title, wiki="enwiki") for title in ("Hot page", "Unread")]
        source.deliver(records(*edits, first=start_offset))
        flagged = watchlist.flag_popular_edits(
            source.stream(), *static_tables, source.job_dir, k=1
        )
    assert_rows(flagged.select("record_offset", "view_rank"), [(0, 1), (2, 1)])
