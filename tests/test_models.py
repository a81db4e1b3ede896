"""Test the models for held-out accuracy, recovery of synthetic patterns, and data leakage."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from pagetide.models import (
    bots,
    crawlers,
    forecast,
    recommendations,
    reverts,
    rhythms,
    topics,
)
from pagetide.models.classifier import content_features
from pagetide.plans.models import EDITS_CUTOFF, VIEWS_CUTOFF
from pagetide.plans.sql_parts import (
    DAILY_VIEWS_SQL,
    HOURLY_VIEWS_SQL,
    edits_with,
    human_edits_with,
)
from pagetide.sources.tables import read_table, stream_table
from pagetide.streaming.runner import append_to_table
from tests import samples
from tests.comparison import assert_rows, fetch
from tests.samples import event


@pytest.fixture(params=["awkward_dir", "data_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def roc_auc(rows) -> float:
    """Compute ROC AUC from (id, label, score) rows by comparing all positive-negative pairs."""
    positive, negative = (
        np.array([r[2] for r in rows if r[1] is label]) for label in (True, False)
    )
    return (np.sign(positive[:, None] - negative).mean() + 1) / 2


@pytest.mark.parametrize(
    ("model", "goal"), [(bots.score_bot_edits, 0.85), (reverts.score_revert_risk, 0.65)]
)
def test_classifiers_meet_target_and_report_correct_auc(spark, data_dir, model, goal):
    result = model(read_table(spark, data_dir, "change_events"), EDITS_CUTOFF)
    measured_auc = roc_auc(result.rows.collect())
    assert measured_auc >= goal
    assert result.roc_auc == pytest.approx(measured_auc, abs=0.005)


def test_bot_scores_cover_held_out_edits_and_use_only_content_features(
    spark, awkward_dir
):
    events = read_table(spark, awkward_dir, "change_events")
    scored_df = bots.score_bot_edits(events, EDITS_CUTOFF).rows
    held_out_sql = (
        f"SELECT seq, is_bot FROM {edits_with()} WHERE event_time >= '{EDITS_CUTOFF}'"
    )
    in_range_df = scored_df.filter("bot_score BETWEEN 0 AND 1")
    assert_rows(in_range_df.drop("bot_score"), fetch(held_out_sql, awkward_dir))

    flipped = F.expr(f"is_bot != (meta.dt >= TIMESTAMP_NTZ '{EDITS_CUTOFF}')")
    masked_df = events.withColumns(
        {"is_bot": flipped, "user_name": F.lit("x"), "wiki": F.lit("y")}
    )
    rescored_df = bots.score_bot_edits(masked_df, EDITS_CUTOFF).rows
    assert_rows(rescored_df.drop("is_bot"), scored_df.drop("is_bot").collect())


def test_streaming_scores_match_batch_scores(spark, awkward_dir, tmp_path):
    result = bots.score_bot_edits(
        read_table(spark, awkward_dir, "change_events"), EDITS_CUTOFF
    )
    events = stream_table(spark, awkward_dir, "change_events")
    stream_df = result.classifier.score(
        events.select("seq", content_features().alias("traits"))
    )
    sink_df = append_to_table(stream_df, str(tmp_path), "scores")
    assert_rows(
        sink_df.join(result.rows, "seq", "left_semi"),
        result.rows.drop("is_bot").collect(),
    )


def test_revert_labels(spark, folder):
    labels_sql = f"""
    WITH kept AS (FROM {edits_with("event_time", "rev_id", "old_bytes", "new_bytes")}
                  QUALIFY seq = min(seq) OVER (PARTITION BY rev_id))
    SELECT rev_id, old_bytes <> new_bytes AND EXISTS (
        FROM kept child WHERE child.parent_rev_id = e.rev_id AND child.new_bytes = e.old_bytes)
    FROM kept e WHERE event_time >= '{EDITS_CUTOFF}'
    """
    result = reverts.score_revert_risk(
        read_table(spark, folder, "change_events"), EDITS_CUTOFF
    )
    in_range_df = result.rows.filter("risk_score BETWEEN 0 AND 1")
    assert_rows(in_range_df.drop("risk_score"), fetch(labels_sql, folder))


def test_revert_scores_do_not_depend_on_later_events(spark, data_dir):
    def collect_scores(events):
        return dict(
            reverts.score_revert_risk(events, EDITS_CUTOFF)
            .rows.drop("reverted")
            .collect()
        )

    events = read_table(spark, data_dir, "change_events")
    full = collect_scores(events)
    truncated = collect_scores(events.filter("meta.dt < TIMESTAMP_NTZ '2024-02-24 12'"))
    assert truncated
    assert truncated == pytest.approx(
        {rev_id: full[rev_id] for rev_id in truncated}, abs=1e-6
    )


def test_forecast_covers_eligible_pages_and_beats_seasonal_naive_baseline(
    spark, folder
):
    views = {
        (p, title, day): n
        for day, p, title, n in fetch(f"FROM {DAILY_VIEWS_SQL}", folder)
    }
    cutoff = date.fromisoformat(VIEWS_CUTOFF)
    active_days = Counter(key[:2] for key in views if key[2] < cutoff)
    result = forecast.forecast_views(
        read_table(spark, folder, "pageviews"), cutoff, min_days=5
    )
    horizon = [cutoff + timedelta(days=n) for n in range(7)]
    keys = [
        (*page, day)
        for page, days in active_days.items()
        if days >= 5
        for day in horizon
    ]
    df = result.rows.filter("forecast_views >= 0")
    assert_rows(df.drop("forecast_views"), [(*key, views.get(key, 0)) for key in keys])

    def compute_rmsle(predict) -> float:
        errors = [
            math.log1p(predict(row)) - math.log1p(row.actual_views)
            for row in df.collect()
        ]
        return math.sqrt(np.mean(np.square(errors)))

    baseline = compute_rmsle(
        lambda row: views.get((*row[:2], row.view_date - timedelta(days=7)), 0)
    )
    assert result.error == pytest.approx(compute_rmsle(lambda row: row.forecast_views))
    assert result.baseline_error == pytest.approx(baseline)
    assert len(keys) < 7 * 200 or result.error <= 0.85 * baseline


def test_forecast_does_not_depend_on_held_out_week(spark, data_dir):
    views = read_table(spark, data_dir, "pageviews")
    full = forecast.forecast_views(views, VIEWS_CUTOFF)
    truncated = forecast.forecast_views(
        views.filter(F.col("view_date") < VIEWS_CUTOFF), VIEWS_CUTOFF
    )
    assert full.error <= 0.85 * full.baseline_error
    assert_rows(
        truncated.rows.drop("actual_views"), full.rows.drop("actual_views").collect()
    )


def test_recommendations_match_brute_force(spark, folder, small_slices, monkeypatch):
    monkeypatch.setattr(recommendations, "RANKS_PER_TASK", 4)
    edits_sql = human_edits_with("wiki", "title", "user_name", "event_time")
    train = defaultdict(set)
    held_out = defaultdict(set)
    sql = f"SELECT user_name, wiki, title, event_time FROM {edits_sql}"
    for user, wiki, title, time in fetch(sql, folder):
        (train if str(time) < EDITS_CUTOFF else held_out)[user].add((wiki, title))
    editors = Counter(page for pages in train.values() for page in pages)
    wiki_totals = Counter(wiki for wiki, _ in editors.elements())
    grand_total = editors.total()

    events = read_table(spark, folder, "change_events")
    result = recommendations.recommend_pages(events, EDITS_CUTOFF)
    expected, hits, baseline_hits = [], 0, 0
    for user, edited_pages in train.items():
        if len(edited_pages) >= 3:
            wiki_affinity = Counter(wiki for wiki, _ in edited_pages)
            scores = {
                page: wiki_affinity[page[0]] * (count / wiki_totals[page[0]])
                + count / grand_total
                for page, count in editors.items()
                if page not in edited_pages
            }
            recommended = sorted(scores, key=lambda page: (-scores[page], page))[:10]
            popular = sorted(scores, key=lambda page: (-editors[page], page))[:10]
            expected += [
                (user, rank, *page) for rank, page in enumerate(recommended, start=1)
            ]
            hits += not held_out[user].isdisjoint(recommended)
            baseline_hits += not held_out[user].isdisjoint(popular)
    assert_rows(result.rows, expected)
    assert (result.hits, result.baseline_hits) == (hits, baseline_hits)
    assert hits >= baseline_hits


def test_hourly_profile_clusters_are_compact(spark, data_dir):
    views = defaultdict(lambda: np.zeros(24))
    sql = f"SELECT project, page_title, hour(file_hour), view_counts FROM {HOURLY_VIEWS_SQL}"
    for project, title, hour, count in fetch(sql, data_dir):
        views[project, title][hour] += count
    rows = rhythms.cluster_hourly_profiles(
        read_table(spark, data_dir, "dump_lines")
    ).collect()
    totals = [
        (*page, counts.sum()) for page, counts in views.items() if counts.sum() >= 50
    ]
    assert sorted(row[:3] for row in rows) == sorted(totals)

    profiles = np.array([views[row[:2]] / row.total_views for row in rows])
    clusters = np.array([row.cluster_id for row in rows])
    assert set(clusters) == {0, 1, 2, 3}
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.square(profiles[:, None] - centroids).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == clusters) >= 0.9
    total_sum_of_squares = np.square(profiles - profiles.mean(axis=0)).sum()
    assert np.square(profiles - centroids[clusters]).sum() <= 0.9 * total_sum_of_squares


def dump_lines(spark, hourly_views: dict[str, list[int]]):
    lines = [
        (
            f"pageviews-2024030{1 + hour // 24}-{hour % 24:02}0000.gz",
            f"{page} {views} 0",
        )
        for page, counts in hourly_views.items()
        for hour, views in enumerate(counts)
    ]
    return samples.table(spark, "dump_lines", lines)


def test_fewer_distinct_profiles_than_clusters(spark):
    clusters = rhythms.cluster_hourly_profiles(
        dump_lines(spark, {f"en {t}": [60] for t in "ABCDE"})
    )
    assert_rows(clusters.select("cluster_id"), [(0,)] * 5)


def test_distinguishes_crawlers_from_human_traffic_across_time_zones(spark):
    rng = np.random.default_rng(0)
    daily_cycle = 1 + 0.85 * np.sin(np.arange(24) / 24 * 2 * np.pi)
    pages = {
        f"{project} Read_{n}": rng.poisson((3 + n) * np.roll(daily_cycle, shift))
        for project, shift in [("en", 0), ("unlisted", 11)]
        for n in range(40)
    }
    pages["en News"] = [5] * 6 + [900] + [5] * 17
    pages["en Crawled"], pages["unlisted Crawled"] = rng.poisson(9000, 24), rng.poisson(
        8, 24
    )
    sites = samples.table(spark, "wiki_sites", [("en", "enwiki", "en", "wiki", False)])
    flagged = crawlers.detect_crawled_pages(dump_lines(spark, pages), sites).filter(
        "is_automated"
    )
    assert {row[:2] for row in flagged.collect()} == {
        ("en", "Crawled"),
        ("unlisted", "Crawled"),
    }


def test_every_page_is_scored_and_slow_crawlers_are_flagged(spark):
    rng = np.random.default_rng(1)
    daily_cycle = 1 + 0.85 * np.sin(np.arange(96) / 24 * 2 * np.pi)
    pages = {
        f"en Read_{n}": rng.poisson(0.05 * 1.1**n * daily_cycle) for n in range(80)
    }
    pages["en Slow"], pages["en Sparse"] = rng.poisson(2, 96), [0, 1] * 48
    pages["en Once"] = [0] * 6 + [1]
    rows = crawlers.detect_crawled_pages(
        dump_lines(spark, pages), samples.table(spark, "wiki_sites", [])
    )
    rows = {row.page_title: row for row in rows.collect()}
    assert len(rows) == len(pages) and all(row.evidence != 0 for row in rows.values())
    assert {title for title, row in rows.items() if row.is_automated} == {
        "Slow",
        "Sparse",
    }
    assert rows["Read_79"].evidence < -100 and -1.5 < rows["Once"].evidence < 0


def test_topic_trends_count_nonblank_comments_and_zero_fill_missing_weeks(spark):
    # Synthetic comments as (wiki, week, text) tuples.
    cases = [
        ("enwiki", 0, text)
        for text in ["typo", "Typo!", "a typo typo", "?", "odd words", " "]
    ]
    cases += [("enwiki", 1, "once"), ("nowiki", 0, "typo"), (None, 0, "typo")]
    rows = [
        event(n, week * 7 * 1440, wiki=w, edit_comment=c)
        for n, (w, week, c) in enumerate(cases)
    ]
    sites = samples.table(spark, "wiki_sites", [("en", "enwiki", "en", "wiki", False)])
    trends = topics.topic_trends(samples.table(spark, "change_events", rows), sites)
    assert_rows(
        trends.select(
            "lang_code", "topic", F.day("week"), "comments", "share", "is_rising"
        ),
        [
            ("en", "typo", 19, 3, 0.6, False),
            ("en", "typo", 26, 0, 0.0, False),
            ("en", "(unassigned)", 19, 2, 0.4, False),
            ("en", "(unassigned)", 26, 1, 1.0, False),
            ("und", "typo", 19, 2, 1.0, False),
        ],
    )


def test_tokenization_preserves_order_and_repeated_tokens(spark):
    events = samples.table(
        spark, "change_events", [event(1, edit_comment="aa bb aa cc")]
    )
    comments = topics.tokenize_comments(events, samples.table(spark, "wiki_sites", []))
    assert comments.first().written == ["aa", "bb", "aa", "cc"]


def test_recovers_synthetic_topics_per_language_and_flags_rising_topic(
    spark, small_slices
):
    # Synthetic comments: six topics, mixed with stop words common to all of them.
    subjects = [
        "goal match league coach",
        "lava crater ash magma",
        "vote party seat poll",
    ]
    subjects += [
        "chord tempo choir solo",
        "sail mast keel harbour",
        "stem leaf root pollen",
    ]
    rng, rows = random.Random(0), []
    for wiki, week, weight in [("enwiki", 0, 1), ("enwiki", 1, 3), ("dewiki", 0, 1)]:
        for subject in subjects * 60 + subjects[:1] * 30 * (weight - 1):
            comment = " ".join(
                rng.sample(subject.split(), 3) + [rng.choice(["the", "and", "of"])]
            )
            rows.append(
                event(len(rows), week * 7 * 24 * 60, wiki=wiki, edit_comment=comment)
            )
    sites = [(code, f"{code}wiki", code, "wiki", False) for code in ("en", "de")]
    trends = topics.topic_trends(
        samples.table(spark, "change_events", rows),
        samples.table(spark, "wiki_sites", sites),
    ).collect()

    expected = {frozenset(subject.split()) for subject in subjects}
    for code in ("en", "de"):
        assert {
            frozenset(r.keywords.split()) for r in trends if r.lang_code == code
        } == expected
    (rising,) = [row for row in trends if row.is_rising]
    assert "goal" in rising.keywords
    assert (rising.week, rising.comments) == (date(2024, 2, 26), 120)
    assert rising.share_change == pytest.approx(120 / 420 - 60 / 360)
