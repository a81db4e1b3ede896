"""Test each catalog query against its reference SQL on typical, edge-case and empty tables."""

import pytest

from pagetide.plans.catalog import all_plans, sql_of
from tests.comparison import assert_matches_sql

PLANS = all_plans()
PLANS_WITH_SQL = [name for name, plan in PLANS.items() if sql_of(plan)]
PLANS_WITHOUT_SQL = [name for name in PLANS if name not in PLANS_WITH_SQL]


def assert_plan_matches_sql(spark, name: str, folder: str) -> None:
    assert_matches_sql(PLANS[name](spark, folder), sql_of(PLANS[name]), folder)


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_typical_tables(spark, data_dir, name):
    assert_plan_matches_sql(spark, name, data_dir)


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_edge_case_tables(spark, awkward_dir, small_slices, name):
    assert_plan_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_empty_tables(spark, empty_dir, name):
    assert_plan_matches_sql(spark, name, empty_dir)


@pytest.mark.parametrize("name", PLANS_WITHOUT_SQL)
def test_queries_without_sql_handle_edge_case_and_empty_tables(
    spark, awkward_dir, empty_dir, small_slices, name
):
    edge_case_df = PLANS[name](spark, awkward_dir)
    empty_df = PLANS[name](spark, empty_dir)
    assert edge_case_df.dtypes == empty_df.dtypes
    assert all(
        val == val for row in edge_case_df.collect() for val in row
    ), "NaN in the result"
    assert empty_df.collect() == []
