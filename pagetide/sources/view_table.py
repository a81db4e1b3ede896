"""Readers for the page-view table written by the load job: Parquet, partitioned by `view_date`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide import storage
from pagetide.sources.tables import SCHEMAS, empty_table

COLUMNS = ["view_date", "project", "page_title", "view_counts"]


def date_folder(table_dir: str, day: date) -> str:
    return f"{table_dir}/view_date={day.isoformat()}"


def read_views(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read all date partitions with the declared schema."""
    storage.require_path(spark, table_dir, "page-view table")
    return spark.read.schema(SCHEMAS["pageviews"]).parquet(table_dir).select(*COLUMNS)


def read_with_inferred_schema(
    spark: SparkSession, table_dir: str, day: date | None = None
) -> DataFrame:
    """Read the table, or one date partition, with the schema inferred from its files.

    Reading one partition does not list the others. A missing partition returns an empty DataFrame.
    """
    storage.require_path(spark, table_dir, "page-view table")
    folder = date_folder(table_dir, day) if day else table_dir
    if all(name.startswith(("_", ".")) for name in storage.list_names(spark, folder)):
        return empty_table(spark, SCHEMAS["pageviews"])
    views = spark.read.option("basePath", table_dir).parquet(folder)
    return views.withColumn("view_date", F.col("view_date").cast("date"))
