"""Approximate aggregations and sampling for tables too large to query exactly."""

from pyspark.sql import DataFrame, SparkSession

from pagetide.analytics import estimates
from pagetide.operators.sampling import stratified_sample
from pagetide.sources.tables import read_table
from pagetide.storage import scratch_folder


def approx_weekly_distinct_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and rolling 7-day distinct pages per project from stored daily sketches."""
    views = read_table(spark, data_dir, "pageviews")
    sketches = estimates.write_page_sketches(
        views, scratch_folder(spark, "page-sketches")
    )
    return estimates.distinct_pages(sketches)


def approx_view_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of hourly view counts per project."""
    return estimates.view_quantiles(read_table(spark, data_dir, "pageviews"))


def approx_frequent_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the archive's frequently edited titles (heavy hitters) without counting every title."""
    return estimates.frequent_titles(read_table(spark, data_dir, "archive_lines"))


def sample_pageviews_by_project(
    spark: SparkSession, data_dir: str, size: int = 100, seed: int = 0
) -> DataFrame:
    """Return a reproducible stratified sample of `size` rows per project, with sampling weights."""
    return stratified_sample(
        read_table(spark, data_dir, "pageviews"), ["project"], size, seed
    )
