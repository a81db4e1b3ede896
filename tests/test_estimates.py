"""Tests that approximate results stay within their stated error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pagetide.analytics.estimates import frequent_titles
from pagetide.plans import estimates, live
from pagetide.plans.sql_parts import ARCHIVE_EVENTS_SQL, edits_with, string
from tests.comparison import fetch


@pytest.fixture(params=["awkward_dir", "data_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_counts_close(result_df, exact_rows: list[tuple]) -> None:
    """Assert that keys (the first two columns) match and counts differ by at most 5% or 2."""
    estimated = {row[:2]: row[2:] for row in result_df.collect()}
    assert estimated == {
        row[:2]: pytest.approx(row[2:], rel=0.05, abs=2) for row in exact_rows
    }


def test_weekly_distinct_pages(spark, folder):
    exact_sql = """
    WITH used AS (SELECT DISTINCT view_date, project, page_title FROM pageviews
                  WHERE page_title IS NOT NULL)
    SELECT project, days.view_date,
           count(DISTINCT page_title) FILTER (used.view_date = days.view_date),
           count(DISTINCT page_title)
    FROM (SELECT DISTINCT project, view_date FROM used) days JOIN used USING (project)
    WHERE days.view_date - used.view_date BETWEEN 0 AND 6 GROUP BY ALL
    """
    assert_counts_close(
        estimates.approx_weekly_distinct_pages(spark, folder), fetch(exact_sql, folder)
    )


def test_active_editors(spark, folder):
    exact_sql = f"""
    SELECT wiki, event_time::DATE, count(*), count(DISTINCT user_name), count(DISTINCT title)
    FROM {edits_with("wiki", "title", "event_time")} GROUP BY ALL
    """
    assert_counts_close(
        live.stream_approx_active_editors(spark, folder), fetch(exact_sql, folder)
    )


def test_view_quantiles(spark, folder):
    sql = "SELECT project, list(view_counts) FROM pageviews WHERE view_counts NOT NULL GROUP BY ALL"
    views_by_project = {
        project: sorted(values) for project, values in fetch(sql, folder)
    }
    rows = estimates.approx_view_quantiles(spark, folder).collect()
    assert Counter(row.project for row in rows) == Counter(views_by_project.keys())
    for row in rows:
        values = views_by_project[row.project]
        assert (row.row_count, row.max_views) == (len(values), values[-1])
        for quantile, estimate in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            assert estimate in values
            assert bisect_left(values, estimate) <= (quantile + 0.002) * len(values) + 1
            assert (
                bisect_right(values, estimate) >= (quantile - 0.002) * len(values) - 1
            )


def assert_frequent(result_df, counts: Counter) -> None:
    total_events = counts.total()
    reported = {row.title: row for row in result_df.collect()}
    assert {
        title for title in counts if counts[title] > 0.005 * total_events
    } <= reported.keys()
    for title, row in reported.items():
        assert counts[title] >= 0.004 * total_events
        assert abs(row.approx_edits - counts[title]) <= 0.001 * total_events
        assert row.titled_events == total_events


def test_frequent_titles(spark, folder):
    titles = fetch(f"SELECT {string('title')} FROM {ARCHIVE_EVENTS_SQL}", folder)
    counts = Counter(title for (title,) in titles if title is not None)
    assert_frequent(estimates.approx_frequent_titles(spark, folder), counts)


def test_frequent_titles_when_cardinality_exceeds_sketch_capacity(spark):
    title = F.expr("if(id % 3 = 0, 'é' || int(log2(id + 1)), 'rare ' || id)").alias(
        "title"
    )
    titles_df = spark.range(300_000, numPartitions=5).select(title)
    archive_df = titles_df.select(F.to_json(F.struct("title")).alias("line_text"))
    assert_frequent(
        frequent_titles(archive_df), Counter(titles_df.toArrow()["title"].to_pylist())
    )


def test_stratified_sample_represents_every_project_and_date(spark, folder):
    rows = fetch("FROM pageviews", folder)
    row_counts = Counter(row[1] for row in rows)
    sample = estimates.sample_pageviews_by_project(spark, folder).collect()
    assert Counter(row.project for row in sample) == {
        p: min(n, 100) for p, n in row_counts.items()
    }
    assert not Counter(row[:4] for row in sample) - Counter(rows)

    observed = Counter(row.view_date for row in sample)
    expected = Counter()
    for day, project, *_ in rows:
        expected[day] += min(100 / row_counts[project], 1)
    assert all(
        abs(observed[day] - mean) <= 5 + 5 * mean**0.5 for day, mean in expected.items()
    )
