"""Dump loading plans. Each load first restores the gzip archive from the `dump_lines` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.functions.dates import day_range
from pagetide.jobs import load
from pagetide.jobs.run_requests import process_load_requests
from pagetide.plans.sql_parts import DUMP_ROWS_SQL, requested_day
from pagetide.sinks.dump_files import write_dump_files
from pagetide.sources.dump_archive import day_folders, scan_dumps
from pagetide.sources.tables import read_table
from pagetide.sources.view_table import read_views
from pagetide.storage import scratch_folder
from pagetide.streaming.dump_ingest import ingest_dumps


def restored_archive(spark: SparkSession, data_dir: str) -> str:
    """Write `dump_lines` as gzip files to a new scratch directory and return its path."""
    lines = read_table(spark, data_dir, "dump_lines")
    return write_dump_files(lines, scratch_folder(spark, "archive"))


def partitioned_views(spark: SparkSession, data_dir: str) -> str:
    """Copy `pageviews` into the load job's date-partitioned layout and return the new path."""
    table_dir = f"{scratch_folder(spark, 'views')}/table"
    views = read_table(spark, data_dir, "pageviews").hint("rebalance", "view_date")
    views.write.partitionBy("view_date").parquet(table_dir)
    return table_dir


def scan_raw_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each archive line into a typed row with its source file and hour."""
    return scan_dumps(spark, restored_archive(spark, data_dir))


SCAN_RAW_DUMPS_SQL = f"""
SELECT file_name, file_hour, project, page_title, view_counts, response_size
FROM {DUMP_ROWS_SQL} WHERE file_name LIKE '%.gz'
"""

LOADABLE_ROWS_SQL = f"""
SELECT view_date, project, page_title, view_counts FROM {DUMP_ROWS_SQL} WHERE file_name LIKE '%.gz'
"""


def load_daily_pageviews(
    spark: SparkSession, data_dir: str, day: str = "2024-03-01"
) -> DataFrame:
    """Load one day's dump directory and return the resulting page-view table."""
    table_dir = scratch_folder(spark, "views")
    load.load_day(spark, restored_archive(spark, data_dir), table_dir, day)
    return read_views(spark, table_dir)


LOAD_DAILY_PAGEVIEWS_SQL = f"{LOADABLE_ROWS_SQL} AND folder = '2024/03/01'"


def load_with_late_files(
    spark: SparkSession, data_dir: str, day: str = "2024-03-02"
) -> DataFrame:
    """Load one date's page views, including late-arriving files in the next day's directory."""
    table_dir = scratch_folder(spark, "views")
    load.load_day(spark, restored_archive(spark, data_dir), table_dir, day, late_days=1)
    return read_views(spark, table_dir)


LOAD_WITH_LATE_FILES_SQL = f"""{LOADABLE_ROWS_SQL}
AND folder IN ('2024/03/02', '2024/03/03') AND view_date = DATE '2024-03-02'
"""


def load_single_hour(
    spark: SparkSession, data_dir: str, hour: int = load.SMOKE_HOUR
) -> DataFrame:
    """Load one hour of each day as a smoke test and return the resulting page-view table."""
    archive_dir = restored_archive(spark, data_dir)
    table_dir = scratch_folder(spark, "views")
    load.load_folders(
        spark, archive_dir, table_dir, day_folders(spark, archive_dir), hour=hour
    )
    return read_views(spark, table_dir)


LOAD_SINGLE_HOUR_SQL = rf"""{LOADABLE_ROWS_SQL}
AND regexp_full_match(folder, '\d{{4}}/\d\d/\d\d') AND file_name LIKE 'pageviews-%-100000.gz'
"""


def load_one_project(
    spark: SparkSession, data_dir: str, project: str = "en"
) -> DataFrame:
    """Load one project's rows from the full archive and return the resulting table."""
    table_dir = scratch_folder(spark, "views")
    load.load_folders(
        spark, restored_archive(spark, data_dir), table_dir, project=project
    )
    return read_views(spark, table_dir)


LOAD_ONE_PROJECT_SQL = f"{LOADABLE_ROWS_SQL} AND project = 'en'"


def run_load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all load requests and return the outcome of each."""
    requests = read_table(spark, data_dir, "run_requests")
    archive_dir = restored_archive(spark, data_dir)
    return process_load_requests(requests, archive_dir, scratch_folder(spark, "views"))


RUN_LOAD_REQUESTS_SQL = f"""
WITH calls AS (
    SELECT request_id, dev_mode, {requested_day(2)} AS load_date
    FROM run_requests WHERE job_name = 'load'
), counted AS (
    SELECT request_id, load_date, count(file_name) AS rows_loaded
    FROM calls LEFT JOIN {DUMP_ROWS_SQL} ON folder = strftime(load_date, '%Y/%m/%d')
     AND file_name LIKE CASE WHEN dev_mode THEN 'pageviews-%-100000.gz' ELSE '%.gz' END
    GROUP BY ALL
)
SELECT request_id, load_date,
       CASE WHEN load_date IS NULL THEN 'rejected' WHEN rows_loaded > 0 THEN 'loaded'
            ELSE 'no_data' END AS outcome,
       rows_loaded,
       request_id IN (SELECT max(request_id) FROM counted WHERE rows_loaded > 0 GROUP BY load_date)
           AS in_effect
FROM counted
"""


def backfill_pageviews(
    spark: SparkSession,
    data_dir: str,
    first: str = "2024-02-28",
    last: str = "2024-03-04",
) -> DataFrame:
    """Backfill a date range into a copy of `pageviews`, then aggregate by date and project."""
    archive_dir = restored_archive(spark, data_dir)
    table_dir = partitioned_views(spark, data_dir)
    days = day_range(first, last)
    quarantine_dir = scratch_folder(spark, "undated")
    load.load_days(spark, archive_dir, table_dir, days, quarantine_dir=quarantine_dir)
    return (
        read_views(spark, table_dir)
        .groupBy("view_date", "project")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("page_title").alias("distinct_titles"),
            F.sum("view_counts").alias("total_views"),
        )
    )


BACKFILL_PAGEVIEWS_SQL = f"""
WITH loaded AS (
    {LOADABLE_ROWS_SQL} AND view_date IS NOT NULL
    AND folder IN (SELECT strftime(DATE '2024-02-28' + n::INT, '%Y/%m/%d') FROM range(6) days(n))
), kept AS (
    SELECT * FROM pageviews ANTI JOIN loaded USING (view_date)
)
SELECT view_date, project, count(*) AS row_count, count(DISTINCT page_title) AS distinct_titles,
       sum(view_counts)::BIGINT AS total_views
FROM (FROM loaded UNION ALL FROM kept) GROUP BY ALL
"""


def stream_dump_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the dumps as a stream, then aggregate by date, hour and project."""
    views = ingest_dumps(
        spark, restored_archive(spark, data_dir), scratch_folder(spark, "ingest")
    )
    return views.groupBy("view_date", "view_hour", "project").agg(
        F.count("*").alias("row_count"), F.sum("view_counts").alias("total_views")
    )


STREAM_DUMP_INGEST_SQL = f"""
SELECT view_date, hour(file_hour)::INT AS view_hour, project, count(*) AS row_count,
       sum(view_counts)::BIGINT AS total_views
FROM {DUMP_ROWS_SQL} WHERE file_hour IS NOT NULL GROUP BY ALL
"""
