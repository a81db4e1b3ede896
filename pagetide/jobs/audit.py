"""Data quality checks for the page-view table: schema, sample rows, top projects and null keys."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pagetide import storage
from pagetide.functions.dates import parse_day
from pagetide.operators.ranking import top_rows
from pagetide.operators.timeline import number_rows
from pagetide.sources.tables import literal_table
from pagetide.sources.view_table import read_with_inferred_schema

log = logging.getLogger(__name__)

TOP_PROJECTS = 10
PREVIEW_ROWS = 10


@dataclass(frozen=True)
class AuditReport:
    """Audit results for a table or a single date partition."""

    schema: StructType
    preview: list[Row]
    top_projects: DataFrame
    row_count: int
    null_project_count: int
    null_title_count: int

    def findings(self) -> DataFrame:
        """Return all results except the preview as `(check_name, place, item, amount)` rows."""
        columns = sorted(
            (field.name, field.dataType.simpleString()) for field in self.schema
        )
        summary_rows = [
            *[
                ("schema", position, ":".join(column), None)
                for position, column in enumerate(columns, 1)
            ],
            ("nulls", 1, "null_project_count", self.null_project_count),
            ("nulls", 2, "null_title_count", self.null_title_count),
            ("rows", 1, "row_count", self.row_count),
        ]
        schema = "check_name string, place int, item string, amount bigint"
        projects_df = self.top_projects.select(
            F.lit("top_project"), "place", "project", "row_count"
        )
        return literal_table(projects_df.sparkSession, summary_rows, schema).union(
            projects_df
        )


def _project_counts(views_df: DataFrame, *group_cols: str) -> DataFrame:
    return views_df.groupBy(*group_cols, "project").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("page_title").isNull()).alias("null_titles"),
    )


def _totals() -> list[Column]:
    """Return aggregate expressions that sum the row and null counts from `_project_counts`."""
    null_project_rows = F.when(F.col("project").isNull(), F.col("row_count"))
    return [
        F.zeroifnull(F.sum("row_count")).alias("row_count"),
        F.zeroifnull(F.sum(null_project_rows)).alias("null_project_count"),
        F.zeroifnull(F.sum("null_titles")).alias("null_title_count"),
    ]


def audit_views(views_df: DataFrame, top_n: int = TOP_PROJECTS) -> AuditReport:
    """Audit page-view rows in one scan. Projects are ranked by row count, not view count."""
    counts_df, totals = storage.materialize_measured(
        _project_counts(views_df), F.struct(*_totals())
    )
    top_projects_df = top_rows(
        counts_df, [F.desc("row_count"), F.asc_nulls_last("project")], top_n
    )
    return AuditReport(
        schema=views_df.schema,
        preview=views_df.take(PREVIEW_ROWS),
        top_projects=top_projects_df.select("place", "project", "row_count"),
        **totals.asDict(),
    )


def audit_table(
    spark: SparkSession,
    table_dir: str,
    day: date | str | None = None,
    top_n: int = TOP_PROJECTS,
) -> AuditReport:
    """Audit the stored table, or only the partition for `day`. Raise if the table is missing."""
    day = parse_day(day) if day else None
    report = audit_views(read_with_inferred_schema(spark, table_dir, day), top_n)
    if day and report.row_count == 0:
        log.warning("%s was never loaded into %s", day, table_dir)
    log.info(
        "%s has the schema %s and rows such as %s",
        table_dir,
        report.schema,
        report.preview,
    )
    return report


def audit_dates(views_df: DataFrame) -> DataFrame:
    """Compute the row count, null counts and top non-null project for each date in one scan."""
    sort_key = F.struct((-F.col("row_count")).alias("fewest"), "project", "row_count")
    top_project = F.min(F.when(F.col("project").isNotNull(), sort_key))
    return (
        _project_counts(views_df, "view_date")
        .groupBy("view_date")
        .agg(
            *_totals(),
            top_project["project"].alias("top_project"),
            F.zeroifnull(top_project["row_count"]).alias("top_project_rows"),
        )
    )


def rows_with_null_keys(views_df: DataFrame) -> DataFrame:
    """Return rows with a null project or title, with a `lacking` column naming the null key."""
    is_project_null = F.col("project").isNull()
    is_title_null = F.col("page_title").isNull()
    missing_key = (
        F.when(~is_title_null, "project")
        .when(~is_project_null, "page_title")
        .otherwise("both")
    )
    return views_df.filter(is_project_null | is_title_null).withColumn(
        "lacking", missing_key
    )


def rank_projects(views_df: DataFrame) -> DataFrame:
    """Rank all projects by descending row count, breaking ties by ascending name, nulls last."""
    counts_df = views_df.groupBy("project").agg(F.count("*").alias("row_count"))
    sort_keys = {"_fewest": -F.col("row_count"), "_unnamed": F.col("project").isNull()}
    ranked_df = number_rows(
        counts_df.withColumns(sort_keys), [], [*sort_keys, "project"], "place"
    )
    return ranked_df.select("place", "project", "row_count")
