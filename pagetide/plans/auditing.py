"""Data quality checks for the pageview table and its source dumps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.functions.dates import day_range
from pagetide.jobs import audit, quality
from pagetide.plans.loading import partitioned_views
from pagetide.plans.sql_parts import DAILY_VIEWS_SQL, DUMP_ROWS_SQL, HOURLY_VIEWS_SQL
from pagetide.sources.tables import read_table
from pagetide.storage import scratch_folder


def audit_pageview_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the full table's schema, top projects by row count, null counts and row count."""
    return audit.audit_table(spark, partitioned_views(spark, data_dir)).findings()


AUDIT_PAGEVIEW_TABLE_SQL = """
SELECT 'schema' AS check_name, (row_number() OVER (ORDER BY column_name))::INT AS place,
       column_name || ':' || replace(lower(column_type), 'varchar', 'string') AS item,
       NULL::BIGINT AS amount
FROM (DESCRIBE pageviews)
UNION ALL
SELECT 'top_project',
       (row_number() OVER (ORDER BY count(*) DESC, project NULLS LAST))::INT AS place,
       project, count(*)
FROM pageviews GROUP BY project QUALIFY place <= 10
UNION ALL SELECT 'nulls', 1, 'null_project_count', count(*) - count(project) FROM pageviews
UNION ALL SELECT 'nulls', 2, 'null_title_count', count(*) - count(page_title) FROM pageviews
UNION ALL SELECT 'rows', 1, 'row_count', count(*) FROM pageviews
"""


def audit_pageview_date(
    spark: SparkSession, data_dir: str, day: str = "2024-02-15"
) -> DataFrame:
    """Return the top projects in one date partition, with the partition's row and null counts."""
    audit_result = audit.audit_table(spark, partitioned_views(spark, data_dir), day)
    totals = {
        "date_rows": audit_result.row_count,
        "null_project_count": audit_result.null_project_count,
        "null_title_count": audit_result.null_title_count,
    }
    return audit_result.top_projects.withColumns(
        {name: F.lit(count).cast("bigint") for name, count in totals.items()}
    )


AUDIT_PAGEVIEW_DATE_SQL = """
WITH audited AS (SELECT * FROM pageviews WHERE view_date = DATE '2024-02-15')
SELECT (row_number() OVER (ORDER BY count(*) DESC, project NULLS LAST))::INT AS place,
       project, count(*) AS row_count,
       (SELECT count(*) FROM audited) AS date_rows,
       (SELECT count(*) FROM audited WHERE project IS NULL) AS null_project_count,
       (SELECT count(*) FROM audited WHERE page_title IS NULL) AS null_title_count
FROM audited GROUP BY project QUALIFY place <= 10
"""


def audit_every_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of audit metrics per date, so bad loads can be spotted by comparison."""
    return audit.audit_dates(read_table(spark, data_dir, "pageviews"))


AUDIT_EVERY_DATE_SQL = """
WITH sized AS (
    SELECT *, count(project) OVER (PARTITION BY view_date, project) AS project_rows FROM pageviews
)
SELECT view_date, count(*) AS row_count, count(*) - count(project) AS null_project_count,
       count(*) - count(page_title) AS null_title_count,
       first(project ORDER BY project_rows DESC, project) AS top_project,
       max(project_rows) AS top_project_rows
FROM sized GROUP BY view_date
"""


def null_key_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pageview rows with a null project or title."""
    return audit.rows_with_null_keys(read_table(spark, data_dir, "pageviews"))


NULL_KEY_ROWS_SQL = """
SELECT *, CASE WHEN project IS NULL AND page_title IS NULL THEN 'both'
               WHEN project IS NULL THEN 'project' ELSE 'page_title' END AS lacking
FROM pageviews WHERE project IS NULL OR page_title IS NULL
"""


def project_row_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all projects by row count."""
    return audit.rank_projects(read_table(spark, data_dir, "pageviews"))


PROJECT_ROW_RANKING_SQL = """
SELECT row_number() OVER (ORDER BY count(*) DESC, project NULLS LAST) AS place,
       project, count(*) AS row_count
FROM pageviews GROUP BY project
"""


def dump_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blank, malformed and duplicate lines in each dump file."""
    lines = read_table(spark, data_dir, "dump_lines")
    return quality.validate_dump_files(lines, scratch_folder(spark, "faulty-lines"))


DUMP_FILE_QUALITY_SQL = f"""
WITH filled AS (
    SELECT file_path, count(*) AS lines, count(*) FILTER (width <> 4) AS wrong_width,
           count(*) - count(project) AS null_projects, count(*) - count(page_title) AS null_titles,
           count(*) - count(view_counts) AS null_counts,
           count(*) FILTER (width <> 4 OR project IS NULL OR page_title IS NULL
                            OR view_counts IS NULL) AS faulty_lines,
           count(*) - count(DISTINCT line_text) AS repeated_lines
    FROM (SELECT *, len(string_split(line_text, ' ')) AS width FROM {DUMP_ROWS_SQL}) GROUP BY ALL
)
SELECT file_path, line_count, line_count - coalesce(lines, 0) AS blank_lines,
       coalesce(wrong_width, 0) AS wrong_width, coalesce(null_projects, 0) AS null_projects,
       coalesce(null_titles, 0) AS null_titles, coalesce(null_counts, 0) AS null_counts,
       coalesce(faulty_lines, 0) AS faulty_lines, coalesce(repeated_lines, 0) AS repeated_lines
FROM (SELECT file_path, count(*) AS line_count FROM dump_lines GROUP BY ALL)
LEFT JOIN filled USING (file_path)
"""


def load_completeness(
    spark: SparkSession,
    data_dir: str,
    start_date: str = "2024-02-01",
    end_date: str = "2024-02-29",
) -> DataFrame:
    """Report missing hourly files and load status for each day in a date range."""
    landed_files = read_table(spark, data_dir, "landed_files")
    views = read_table(spark, data_dir, "pageviews")
    return quality.check_completeness(
        landed_files, views, day_range(start_date, end_date)
    )


LOAD_COMPLETENESS_SQL = """
WITH hours AS (
    SELECT start, strftime(start, '%Y/%m/%d/pageviews-%Y%m%d-%H0000.gz')
                      IN (SELECT file_path FROM landed_files WHERE size_bytes > 0) AS present
    FROM range(TIMESTAMP '2024-02-01', TIMESTAMP '2024-03-01', INTERVAL 1 HOUR) AS hours(start)
), days AS (
    SELECT start::DATE AS view_date, count_if(present)::INT AS hours_present,
           coalesce(string_agg(strftime(start, '%H'), ',' ORDER BY start) FILTER (NOT present), '')
               AS missing_hours
    FROM hours GROUP BY ALL
)
SELECT days.view_date, hours_present, missing_hours,
       count(pageviews.view_date) AS row_count, count(DISTINCT project) AS projects,
       CASE WHEN row_count = 0 THEN 'not_loaded' WHEN hours_present < 24 THEN 'partial'
            ELSE 'complete' END AS verdict
FROM days LEFT JOIN pageviews ON days.view_date = pageviews.view_date GROUP BY 1, 2, 3
"""


def reload_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pages whose stored daily view counts differ from the source dumps."""
    views = read_table(spark, data_dir, "pageviews")
    return quality.diff_against_dumps(views, read_table(spark, data_dir, "dump_lines"))


RELOAD_DIFF_SQL = f"""
WITH kept AS {DAILY_VIEWS_SQL}, dumped AS (
    SELECT view_date, project, page_title, sum(view_counts)::BIGINT AS dump_views
    FROM {HOURLY_VIEWS_SQL} GROUP BY ALL
)
SELECT view_date, project, page_title, total_views AS stored_views, dump_views,
       CASE WHEN total_views IS NULL THEN 'added' WHEN dump_views IS NULL THEN 'removed'
            ELSE 'changed' END AS difference
FROM kept FULL JOIN dumped USING (view_date, project, page_title)
WHERE total_views IS DISTINCT FROM dump_views
  AND view_date IN (SELECT view_date FROM kept INTERSECT SELECT view_date FROM dumped)
"""
