"""Loads gzip dump files into the date-partitioned page-view table.

A load runs in a single pass: each task decompresses, parses and writes its own files, and report
metrics are collected during the write. Only lines from oversized files are shuffled.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from pagetide.functions import dumps
from pagetide.functions.dates import resolve_day
from pagetide.operators.decoding import decode_dump_lines
from pagetide.sinks import parquet
from pagetide.sources.dump_archive import read_dump_lines, repartition_oversized_files
from pagetide.sources.view_table import COLUMNS

log = logging.getLogger(__name__)

# By default, loads run with a two-day lag, and a smoke test load reads only hour 10.
LOAD_LAG_DAYS = 2
SMOKE_HOUR = 10
# Number of subsequent daily folders that may hold a day's late-arriving files at load time.
LATE_DAYS = LOAD_LAG_DAYS
SAMPLE_ROWS = 10


@dataclass(frozen=True)
class LoadReport:
    """Summary of a load: `dates` were overwritten, and `empty_days` (YYYY/MM/DD) had no rows."""

    rows_loaded: int
    dates: list[date]
    empty_days: list[str]
    sample: list[Row]


def parse_view_rows(dump_lines: DataFrame, project: str | None = None) -> DataFrame:
    """Parse lines into typed rows dated by file name, keeping malformed and duplicate lines."""
    views = decode_dump_lines(dump_lines)
    if project is not None:
        views = views.filter(F.col("project") == project)
    return views.withColumn(
        "view_date", dumps.parse_filename_date(F.col("file_name"))
    ).select(*COLUMNS)


def _write(
    df: DataFrame, table_dir: str, replace_table: bool
) -> tuple[int, list[date]]:
    """Write the DataFrame and return its row count and sorted distinct dates."""
    metrics = Observation()
    df = df.observe(
        metrics, F.count("*").alias("rows"), F.collect_set("view_date").alias("dates")
    )
    write = parquet.replace_table if replace_table else parquet.replace_partitions
    write(df, table_dir, "view_date")
    return metrics.get["rows"], sorted(metrics.get["dates"])


def _warn_misplaced_files(lines: DataFrame, dates: Sequence[date]) -> None:
    """Warn about files in the folders for `dates` that are undated or dated outside `dates`."""
    in_date_folders = F.col("folder").isin(*map(dumps.day_folder, dates))
    date_matches = (
        dumps.parse_filename_date(F.col("file_name")).isin(*dates).eqNullSafe(True)
    )
    misplaced_files = (
        lines.filter(in_date_folders & ~date_matches).select("file_name").distinct()
    )
    if names := sorted(name for (name,) in misplaced_files.take(SAMPLE_ROWS)):
        log.warning(
            "Left out files of other dates or of none, such as %s", ", ".join(names)
        )


def load_folders(
    spark: SparkSession,
    archive_dir: str,
    table_dir: str,
    folders: Sequence[str] | None = None,
    *,
    dates: Sequence[date] | None = None,
    hour: int | None = None,
    project: str | None = None,
    replace_table: bool = False,
    quarantine_dir: str | None = None,
) -> LoadReport:
    """Load the given YYYY/MM/DD folders (by default, the whole archive) in one run.

    Date partitions that receive rows are fully overwritten, and the rest are preserved unless
    `replace_table` is set. A load with no rows or an unreadable file leaves the table unchanged.
    `dates`, `hour` and `project` filter the input. Lines from files without a date in their name
    go to `quarantine_dir` if one is given, and are otherwise loaded with a null date.
    """
    lines = read_dump_lines(spark, archive_dir, folders, hour)
    file_date = dumps.parse_filename_date(F.col("file_name"))
    if quarantine_dir:
        undated = lines.filter(file_date.isNull()).select(
            "folder", "file_name", "line_text"
        )
        parquet.replace_partitions(undated, quarantine_dir, "folder")
        lines = lines.filter(file_date.isNotNull())
    if dates is not None:
        _warn_misplaced_files(lines, dates)
        lines = lines.filter(file_date.isin(*dates))

    row_count, loaded_dates = 0, []
    if sample := parse_view_rows(lines, project).take(SAMPLE_ROWS):
        views = parse_view_rows(repartition_oversized_files(lines), project)
        row_count, loaded_dates = _write(views, table_dir, replace_table)

    requested = (
        set(folders or ()) if dates is None else set(map(dumps.day_folder, dates))
    )
    loaded = set(map(dumps.day_folder, loaded_dates))
    if empty_days := sorted(requested - loaded):
        log.warning("Nothing to load for %s", ", ".join(empty_days))
    if requested and (extra_days := sorted(loaded - requested)):
        log.warning(
            "Late files from other folders have replaced all of %s",
            ", ".join(extra_days),
        )
    log.info("Loaded %d rows into %s, such as %s", row_count, table_dir, sample)
    return LoadReport(row_count, loaded_dates, empty_days, sample)


def load_days(
    spark: SparkSession,
    archive_dir: str,
    table_dir: str,
    days: Sequence[date],
    *,
    late_days: int | None = None,
    **options,
) -> LoadReport:
    """Run `load_folders` on the folders for the given days.

    A late-arriving file lands in a later day's folder, and loading that folder would overwrite the
    file's date partition with that single hour. To avoid this, set `late_days`: files are then
    selected by the date in their name, from that date's folder and the next `late_days` folders.
    """
    offsets = range((late_days or 0) + 1)
    folders = sorted(
        {dumps.day_folder(day + timedelta(days=n)) for day in days for n in offsets}
    )
    dates = None if late_days is None else days
    return load_folders(spark, archive_dir, table_dir, folders, dates=dates, **options)


def load_day(
    spark: SparkSession,
    archive_dir: str,
    table_dir: str,
    day: date | str | None = None,
    *,
    single_hour: bool = False,
    today: date | None = None,
    **options,
) -> LoadReport:
    """Run the daily job: validate `day` (by default, two days before `today`) and load it."""
    day = resolve_day(day, today, LOAD_LAG_DAYS)
    if single_hour:
        options.setdefault("hour", SMOKE_HOUR)
    return load_days(spark, archive_dir, table_dir, [day], **options)
