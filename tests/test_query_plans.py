"""Test the physical plan properties that determine whether the queries scale."""

import re

import pytest

from pagetide.plans.catalog import all_plans

PLANS = all_plans()


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(name: str) -> str:
        PLANS[name](spark, data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    assert "PushedFilters: [Or(IsNull(project),IsNull(page_title))]" in plan_of(
        "null_key_rows"
    )
    plan = plan_of("editor_retention")
    assert "EqualTo(change_type,edit)" in plan
    (schema,) = re.findall(r"ReadSchema: (.*)", plan)
    assert re.findall(r"(\w+):", schema) == [
        "meta",
        "dt",
        "change_type",
        "user_name",
        "is_bot",
    ]


@pytest.mark.parametrize(
    "name",
    [
        "top_viewed_pages",
        "trending_viewed_pages",
        "daily_top_edited_pages",
        "popular_unedited_pages",
    ],
)
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))


@pytest.mark.parametrize(
    "name", ["feed_frame_outcomes", "views_by_revision", "approx_frequent_titles"]
)
def test_json_is_parsed_once_and_in_the_jvm(plan_of, name):
    plan = plan_of(name)
    assert plan.count("parseJson") == 1
    assert "Python" not in plan


def test_feed_splitting_does_not_shuffle(plan_of):
    assert "Exchange" not in plan_of("feed_frame_outcomes")


def test_streaks_reuse_page_partitioning(plan_of):
    assert plan_of("page_view_streaks").count("hashpartitioning") == 2


def test_streaks_shuffle_only_page_date_and_sum_columns(plan_of):
    assert re.findall(r"Exchange\nInput \[(\d+)\]", plan_of("page_view_streaks")) == [
        "4",
        "4",
    ]
