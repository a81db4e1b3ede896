"""Data quality checks for the raw dumps, and reconciliation against the page-view table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide import storage
from pagetide.analytics.traffic import PAGE_DAY_KEYS, filter_valid_views
from pagetide.functions import dumps
from pagetide.jobs.fetch import create_dates_df, build_dump_manifest
from pagetide.operators.decoding import hourly_views
from pagetide.operators.projection import with_computed_once
from pagetide.sinks.parquet import truncate_partition, read_back, store_partitions
from pagetide.storage import materialize_measured

# Maps each violation type to the name of its count column.
VIOLATION_COUNT_COLUMNS = {
    "wrong_width": "wrong_width",
    "null_project": "null_projects",
    "null_title": "null_titles",
    "null_count": "null_counts",
}


def _with_violation_flags(dump_lines: DataFrame) -> DataFrame:
    """Add a flag per violation type and an overall `is_faulty`. Blank lines are never flagged."""
    line = F.col("line_text")
    fields = dumps.parse_dump_line(line)
    violations = {
        "wrong_width": F.regexp_count(line, F.lit(" ")) != len(dumps.DUMP_SCHEMA) - 1,
        "null_project": fields["project"].isNull(),
        "null_title": fields["page_title"].isNull(),
        "null_count": fields["view_counts"].isNull(),
    }
    flags = {
        name: condition & ~dumps.is_blank(line)
        for name, condition in violations.items()
    }
    return with_computed_once(dump_lines, **flags).withColumn(
        "is_faulty", F.greatest(*violations)
    )


def faulty_lines(dump_lines: DataFrame) -> DataFrame:
    """Return each invalid line unchanged, with its file path and an array of `reasons`."""
    reasons = F.array_compact(
        F.array(*[F.when(F.col(flag), flag) for flag in VIOLATION_COUNT_COLUMNS])
    )
    invalid_lines = _with_violation_flags(dump_lines).filter("is_faulty")
    return invalid_lines.select("file_path", "line_text", reasons.alias("reasons"))


def _quarantine_invalid_lines(
    dump_lines: DataFrame, files: DataFrame, quarantine_dir: str
) -> None:
    """Overwrite the quarantined lines for `files`, preserving those from all other files."""
    spark = files.sparkSession
    day = F.col("file_date")
    file_date = dumps.parse_filename_date(dumps.base_name(F.col("file_path"))).alias(
        "file_date"
    )
    invalid_lines = faulty_lines(dump_lines).select("*", file_date)
    dates = {row.file_date for row in files.select(file_date).distinct().collect()}
    stored = read_back(invalid_lines, storage.make_folder(spark, quarantine_dir))
    existing_lines = stored.filter(
        day.isin(*dates) | (day.isNull() & F.lit(None in dates))
    )
    with storage.short_lived_tables(spark):
        merged_lines, nonempty_partitions = materialize_measured(
            invalid_lines.unionByName(
                existing_lines.join(files, "file_path", "left_anti")
            ),
            F.collect_set(F.struct(day)),
        )
        store_partitions(merged_lines, quarantine_dir, "file_date")
    for empty_date in dates - {row.file_date for row in nonempty_partitions}:
        truncate_partition(invalid_lines, quarantine_dir, "file_date", empty_date)


def validate_dump_files(dump_lines: DataFrame, quarantine_dir: str) -> DataFrame:
    """Count each file's blank, invalid and duplicate lines, and quarantine the invalid ones.

    Revalidating a file replaces only that file's quarantined lines.
    """
    occurrences = F.col("copies")
    is_blank = dumps.is_blank(F.col("line_text"))

    def count_where(condition: Column, line_count: Column = occurrences) -> Column:
        return F.sum(F.when(condition, line_count).otherwise(0))

    distinct_lines = dump_lines.groupBy("file_path", "line_text").agg(
        F.count("*").alias("copies")
    )
    file_metrics = storage.materialize(
        _with_violation_flags(distinct_lines)
        .groupBy("file_path")
        .agg(
            F.sum(occurrences).alias("line_count"),
            count_where(is_blank).alias("blank_lines"),
            *[
                count_where(F.col(flag)).alias(name)
                for flag, name in VIOLATION_COUNT_COLUMNS.items()
            ],
            count_where(F.col("is_faulty")).alias("faulty_lines"),
            count_where(~is_blank, occurrences - 1).alias("repeated_lines"),
        )
    )
    _quarantine_invalid_lines(
        dump_lines, file_metrics.select("file_path"), quarantine_dir
    )
    return file_metrics


def check_completeness(
    files: DataFrame, views: DataFrame, days: Sequence[date]
) -> DataFrame:
    """For each day, report the hours missing from the archive and whether the day was loaded.

    `files` is the archive's file listing. Empty files count as missing.
    """
    nonempty_files = files.filter(F.col("size_bytes") > 0).select(
        "file_path", "size_bytes"
    )
    missing_hour = F.when(
        F.col("size_bytes").isNull(), F.format_string("%02d", "dump_hour")
    )
    archive_stats = (
        build_dump_manifest(create_dates_df(files.sparkSession, days))
        .join(nonempty_files, "file_path", "left")
        .groupBy(F.col("dump_date").alias("view_date"))
        .agg(
            F.count("size_bytes").cast("int").alias("hours_present"),
            F.array_join(F.sort_array(F.collect_list(missing_hour)), ",").alias(
                "missing_hours"
            ),
        )
    )
    load_stats = (
        views.filter(F.col("view_date").between(min(days), max(days)))
        .groupBy("view_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("project").alias("projects"),
        )
    )
    status = (
        F.when(F.col("row_count") == 0, "not_loaded")
        .when(F.col("missing_hours") != "", "partial")
        .otherwise("complete")
    )
    return (
        archive_stats.join(load_stats, "view_date", "left")
        .fillna(0)
        .withColumn("verdict", status)
    )


def diff_against_dumps(views: DataFrame, dump_lines: DataFrame) -> DataFrame:
    """Return the pages whose daily views a reload would change, for dates found in both inputs."""
    source, dump_dates = materialize_measured(
        hourly_views(dump_lines)
        .withColumn("view_date", F.col("file_hour").cast("date"))
        .groupBy(*PAGE_DAY_KEYS)
        .agg(F.sum("view_counts").alias("dump_views")),
        F.collect_set("view_date"),
    )
    # Filter on literal dates to enable partition pruning.
    valid_views = filter_valid_views(views).filter(F.col("view_date").isin(dump_dates))
    target = valid_views.groupBy(*PAGE_DAY_KEYS).agg(
        F.sum("view_counts").alias("stored_views")
    )
    target_dates = [
        row.view_date for row in valid_views.select("view_date").distinct().collect()
    ]
    change_type = (
        F.when(F.col("stored_views").isNull(), "added")
        .when(F.col("dump_views").isNull(), "removed")
        .otherwise("changed")
    )
    return (
        target.join(
            source.filter(F.col("view_date").isin(target_dates)), PAGE_DAY_KEYS, "full"
        )
        .filter(~F.col("stored_views").eqNullSafe(F.col("dump_views")))
        .withColumn("difference", change_type)
    )
