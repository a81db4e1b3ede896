"""Page-view reports and rollups."""

from pyspark.sql import DataFrame, SparkSession

from pagetide.analytics import traffic
from pagetide.jobs import rollups
from pagetide.plans.sql_parts import DAILY_VIEWS_SQL, HOURLY_VIEWS_SQL, USABLE_VIEWS_SQL
from pagetide.sources.tables import read_table
from pagetide.storage import scratch_folder


def compact_daily_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up hourly views and write a table with one row per page and day."""
    views = read_table(spark, data_dir, "pageviews")
    return rollups.write_daily_views(views, scratch_folder(spark, "daily-views"))


COMPACT_DAILY_VIEWS_SQL = """
SELECT view_date, project, page_title, count(*) AS source_rows,
       sum(view_counts)::BIGINT AS total_views, max(view_counts) AS peak_views
FROM pageviews GROUP BY ALL
"""


def hourly_page_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a table with the 24 hourly view counts per page and day."""
    lines = read_table(spark, data_dir, "dump_lines")
    return rollups.write_hourly_series(lines, scratch_folder(spark, "hourly-series"))


HOURLY_PAGE_SERIES_SQL = f"""
WITH hours AS (
    SELECT view_date, project, page_title, hour(file_hour) AS at_hour, sum(view_counts) AS seen
    FROM {HOURLY_VIEWS_SQL} GROUP BY ALL
), days AS (
    SELECT view_date, project, page_title, map(list(at_hour), list(seen)) AS by_hour,
           sum(seen)::BIGINT AS total_views,
           first(at_hour ORDER BY seen DESC, at_hour)::INT AS peak_hour
    FROM hours GROUP BY ALL
)
SELECT view_date, project, page_title,
       array_to_string([coalesce(by_hour[h], 0) FOR h IN range(24)], ',') AS hourly_views,
       total_views, peak_hour
FROM days
"""


def top_viewed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most viewed pages per project and day."""
    return traffic.top_pages(read_table(spark, data_dir, "pageviews"))


TOP_VIEWED_PAGES_SQL = f"""
SELECT view_date, project, (row_number() OVER ranking)::INT AS place, page_title, total_views
FROM {DAILY_VIEWS_SQL}
WINDOW ranking AS (PARTITION BY view_date, project ORDER BY total_views DESC, page_title)
QUALIFY place <= 10
"""


def project_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily views, traffic share, day-over-day change and 7-day rolling sum per project."""
    return traffic.project_traffic(read_table(spark, data_dir, "pageviews"))


PROJECT_DAILY_TRAFFIC_SQL = f"""
WITH days AS (
    SELECT project, view_date, sum(view_counts)::BIGINT AS total_views,
           count(DISTINCT page_title) AS distinct_titles
    FROM {USABLE_VIEWS_SQL} GROUP BY ALL
)
SELECT *, total_views / sum(total_views) OVER (PARTITION BY view_date) AS traffic_share,
       total_views - (SELECT total_views FROM days
                      WHERE project = d.project AND view_date = d.view_date - 1) AS change_views,
       (SELECT sum(total_views)::BIGINT FROM days
        WHERE project = d.project AND d.view_date - view_date BETWEEN 0 AND 6) AS week_views
FROM days d
"""


def site_traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by site family, language and device, with subtotals."""
    views = read_table(spark, data_dir, "pageviews")
    return traffic.site_rollup(views, read_table(spark, data_dir, "wiki_sites"))


SITE_TRAFFIC_ROLLUP_SQL = f"""
SELECT (3 - grouping(site_family) - grouping(lang_code) - grouping(is_mobile))::INT AS group_level,
       site_family, lang_code, is_mobile, sum(view_counts)::BIGINT AS total_views,
       count(DISTINCT page_title) AS distinct_titles
FROM {USABLE_VIEWS_SQL} LEFT JOIN wiki_sites USING (project)
GROUP BY ROLLUP (site_family, lang_code, is_mobile) HAVING count(*) > 0
"""


def trending_viewed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top twenty pages by lift in views over their previous seven days."""
    return traffic.trending_pages(read_table(spark, data_dir, "pageviews"))


TRENDING_VIEWED_PAGES_SQL = f"""
WITH days AS {DAILY_VIEWS_SQL}, compared AS (
    SELECT d.view_date, d.project, d.page_title, d.total_views AS day_views,
           coalesce(sum(p.total_views), 0)::BIGINT AS prior_views
    FROM days d LEFT JOIN days p ON p.project = d.project AND p.page_title = d.page_title
     AND d.view_date - p.view_date BETWEEN 1 AND 7
    WHERE d.view_date >= (SELECT min(view_date) + 7 FROM days) GROUP BY ALL
)
SELECT view_date, (row_number() OVER ranking)::INT AS place,
       project, page_title, day_views, prior_views, lift
FROM (SELECT *, 7 * (day_views + 10) / (prior_views + 70) AS lift FROM compared)
WINDOW ranking AS (PARTITION BY view_date ORDER BY lift DESC, project, page_title)
QUALIFY place <= 20
"""


def page_trend_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the least-squares slope of each page's daily views over the full period."""
    return traffic.trend_slopes(read_table(spark, data_dir, "pageviews"))


PAGE_TREND_SLOPES_SQL = f"""
WITH days AS {DAILY_VIEWS_SQL}, points AS (
    SELECT project, page_title, unnest((SELECT list(DISTINCT view_date) FROM days)) AS view_date
    FROM (SELECT DISTINCT project, page_title FROM days)
), series AS (
    SELECT project, page_title, view_date - DATE '1970-01-01' AS x, coalesce(total_views, 0) AS y
    FROM points LEFT JOIN days USING (project, page_title, view_date)
)
SELECT project, page_title, avg(y) AS mean_views,
       (count(*) * sum(x * y::HUGEINT) - sum(x) * sum(y))
           / nullif(count(*) * sum(x * x) - sum(x) * sum(x), 0) AS slope
FROM series GROUP BY ALL
"""


def page_view_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's longest streak of consecutive days with views."""
    return traffic.view_streaks(read_table(spark, data_dir, "pageviews"))


PAGE_VIEW_STREAKS_SQL = f"""
WITH marked AS (
    SELECT *, CASE WHEN lag(view_date) OVER page IS DISTINCT FROM view_date - 1 THEN view_date END
                  AS opened
    FROM {DAILY_VIEWS_SQL} WINDOW page AS (PARTITION BY project, page_title ORDER BY view_date)
), runs AS (
    SELECT project, page_title, start_date, count(*) AS streak_days,
           sum(total_views)::BIGINT AS streak_views
    FROM (SELECT *, max(opened) OVER (PARTITION BY project, page_title ORDER BY view_date)
                        AS start_date FROM marked)
    GROUP BY ALL
)
SELECT project, page_title, count(*) OVER page AS streaks, start_date, streak_days, streak_views
FROM runs WINDOW page AS (PARTITION BY project, page_title)
QUALIFY row_number() OVER (page ORDER BY streak_days DESC, start_date) = 1
"""


def daily_page_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and churned pages per project and day."""
    return traffic.page_turnover(read_table(spark, data_dir, "pageviews"))


DAILY_PAGE_TURNOVER_SQL = f"""
WITH days AS (
    SELECT *, list(view_date) OVER (PARTITION BY project, page_title) AS dates
    FROM {DAILY_VIEWS_SQL}
), present AS (
    SELECT project, view_date, count(*) FILTER (view_date = list_min(dates)) AS new_pages,
           count(*) FILTER (view_date - 1 IN dates) AS kept_pages,
           count(*) - new_pages - kept_pages AS returned_pages
    FROM days GROUP BY project, view_date
)
SELECT *, (SELECT count(*) FROM days WHERE project = p.project AND view_date = p.view_date - 1
                                       AND p.view_date NOT IN dates) AS gone_pages
FROM present p
"""


def view_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each project's traffic is in its most viewed pages."""
    return traffic.concentration(read_table(spark, data_dir, "pageviews"))


VIEW_CONCENTRATION_SQL = f"""
WITH ranked AS (
    SELECT *, row_number() OVER ranking AS place, sum(seen) OVER ranking AS reached,
           count(*) OVER (PARTITION BY project) AS page_count,
           (sum(seen) OVER (PARTITION BY project))::BIGINT AS total_views
    FROM (SELECT project, page_title, sum(view_counts) AS seen FROM {USABLE_VIEWS_SQL} GROUP BY ALL)
    WINDOW ranking AS (PARTITION BY project ORDER BY seen DESC, page_title)
)
SELECT project, page_count, total_views,
       min(place) FILTER (reached * 2 >= total_views) AS pages_for_half,
       min(place) FILTER (reached * 10 >= total_views::HUGEINT * 9) AS pages_for_ninety,
       sum(seen) FILTER (place <= ceil(page_count / 100)) / total_views AS top_percent_share
FROM ranked GROUP BY project, page_count, total_views
"""


def canonical_title_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate views by canonical title, normalizing the variants used in requests."""
    return traffic.views_by_canonical_title(read_table(spark, data_dir, "pageviews"))


CANONICAL_TITLE_VIEWS_SQL = f"""
WITH decoded AS (
    SELECT *, CASE WHEN regexp_full_match(page_title, '([^%]|%[0-9A-Fa-f]{{2}})*')
                   THEN try(url_decode(page_title)) END AS plain
    FROM {USABLE_VIEWS_SQL}
)
SELECT project,
       trim(regexp_replace(nfc_normalize(coalesce(plain, page_title)), '[ _]+', '_', 'g'), '_')
           AS canonical_title,
       count(DISTINCT page_title) AS spellings, sum(view_counts)::BIGINT AS total_views
FROM decoded WHERE canonical_title <> '' GROUP BY ALL
"""
