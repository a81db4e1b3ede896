"""Pre-aggregated rollup tables that let reports avoid scanning the hourly rows."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.analytics.traffic import (
    PAGE_KEYS,
    PAGE_DAY_KEYS,
    filter_valid_views,
    views_by_hour,
)
from pagetide.operators.decoding import hourly_views
from pagetide.sinks.merged_table import MergedTable
from pagetide.sinks.parquet import store_partitions

log = logging.getLogger(__name__)


def write_daily_views(views: DataFrame, table_dir: str) -> DataFrame:
    """Write one row per page and day, overwriting those partitions. Null keys are kept."""
    daily = views.groupBy(*PAGE_DAY_KEYS).agg(
        F.count("*").alias("source_rows"),
        F.sum("view_counts").alias("total_views"),
        F.max("view_counts").alias("peak_views"),
    )
    return store_partitions(daily, table_dir, "view_date")


def write_hourly_series(dump_lines: DataFrame, table_dir: str) -> DataFrame:
    """Write each page's 24 hourly counts per day, as the page-view table has no hour column."""
    hourly_counts = F.col("hours")
    series = (
        hourly_views(dump_lines)
        .groupBy(F.col("file_hour").cast("date").alias("view_date"), *PAGE_KEYS)
        .agg(views_by_hour().alias("hours"), F.sum("view_counts").alias("total_views"))
        .select(
            *PAGE_DAY_KEYS,
            F.array_join(hourly_counts.cast("array<string>"), ",").alias(
                "hourly_views"
            ),
            "total_views",
            (F.array_position(hourly_counts, F.array_max(hourly_counts)) - 1)
            .cast("int")
            .alias("peak_hour"),
        )
    )
    return store_partitions(series, table_dir, "view_date")


def _aggregate_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*PAGE_KEYS, "merged_date").agg(
        F.sum("total_views").alias("total_views"),
        F.sum("active_days").alias("active_days"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )


class PageTotals:
    """All-time totals per page, updated incrementally by merging in whole days.

    Each merge writes totals for its new days only, and these are combined with earlier totals on
    read. The same commit writes one marker row per `merged_date`, so totals and dates stay
    consistent and an interrupted merge leaves the previous totals intact.
    """

    _SCHEMA = (
        "project string, page_title string, merged_date date, total_views bigint, "
        "active_days bigint, first_date date, last_date date"
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = MergedTable(spark, path, self._SCHEMA, _aggregate_totals)

    def read(self) -> DataFrame:
        return self._table.read().filter("merged_date IS NULL").drop("merged_date")

    def merged_dates(self) -> list[date]:
        return self._dates_in(self._table.read())

    def merge(self, views: DataFrame) -> list[date]:
        """Add the dates in `views` that have not been merged before, and return them."""
        batch_id = self._table.next_batch()
        day = F.col("view_date")
        new_views = filter_valid_views(views).filter(~day.isin(self.merged_dates()))
        if new_views.isEmpty():
            return []
        totals = (
            new_views.groupBy(*PAGE_DAY_KEYS)
            .agg(F.sum("view_counts").alias("views"))
            .withColumn("merged_date", day)
            .groupingSets([PAGE_KEYS, ["merged_date"]], *PAGE_KEYS, "merged_date")
            .agg(
                F.sum("views").alias("total_views"),
                F.count("*").alias("active_days"),
                F.min(day).alias("first_date"),
                F.max(day).alias("last_date"),
            )
        )
        if self._table.has_batch(batch_id):
            raise FileExistsError(f"Another merge has just changed {self._table.path}")
        new_dates = self._dates_in(self._table.add(totals, batch_id))
        log.info("Merged %d dates into %s", len(new_dates), self._table.path)
        return new_dates

    @staticmethod
    def _dates_in(rows: DataFrame) -> list[date]:
        dates = rows.filter("merged_date IS NOT NULL").select("merged_date")
        return sorted(day for (day,) in dates.collect())
