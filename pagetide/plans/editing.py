"""Reports on edit activity and its relationship to pageviews."""

from pyspark.sql import DataFrame, SparkSession

from pagetide.analytics import categories, editing, readership
from pagetide.jobs.event_tables import write_size_history
from pagetide.plans.sql_parts import (
    ARCHIVE_EDITS_SQL,
    EVENT_TIME_SQL,
    HOURLY_VIEWS_SQL,
    USABLE_VIEWS_SQL,
    edits_with,
    events_where,
    human_edits_with,
    string,
)
from pagetide.sources.tables import read_table, read_tables
from pagetide.storage import scratch_folder


def daily_top_edited_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 pages by non-bot edit count per wiki and day."""
    return editing.top_edited_pages(read_table(spark, data_dir, "change_events"))


DAILY_TOP_EDITED_PAGES_SQL = f"""
WITH kept AS (
    SELECT *, event_time::DATE AS edit_date FROM {human_edits_with("wiki", "title", "event_time")}
    QUALIFY event_id IS NULL OR seq = min(seq) OVER (PARTITION BY event_id)
)
SELECT wiki, edit_date, (row_number() OVER ranking)::INT AS place, title, count(*) AS edits,
       count(DISTINCT user_name) AS editors
FROM kept GROUP BY wiki, edit_date, title
WINDOW ranking AS (PARTITION BY wiki, edit_date ORDER BY count(*) DESC, min(seq))
QUALIFY place <= 10
"""


def wiki_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events by type, distinct editors, bot share and bytes changed per wiki and day."""
    return editing.wiki_activity(read_table(spark, data_dir, "change_events"))


WIKI_DAILY_ACTIVITY_SQL = """
SELECT wiki, meta.dt::DATE AS event_date, count(*) FILTER (is_edit) AS edits,
       count(*) FILTER (change_type = 'new') AS new_pages,
       count(*) FILTER (change_type = 'categorize') AS categorizations,
       count(*) FILTER (change_type = 'log') AS log_events,
       count(*) - edits - new_pages - categorizations - log_events AS other_events,
       count(DISTINCT user_name) FILTER (is_edit) AS editors,
       avg((is_bot IS TRUE)::INT) FILTER (is_edit) AS bot_share,
       coalesce(sum(growth) FILTER (is_edit AND growth > 0), 0)::BIGINT AS bytes_added,
       coalesce(sum(-growth) FILTER (is_edit AND growth < 0), 0)::BIGINT AS bytes_removed
FROM (SELECT *, change_type = 'edit' AS is_edit, new_bytes - old_bytes AS growth FROM change_events)
GROUP BY wiki, event_date
"""


def edit_wars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages where two editors have reverted each other."""
    return editing.mutual_reverts(read_table(spark, data_dir, "change_events"))


EDIT_WARS_SQL = f"""
WITH kept AS (
    SELECT * FROM {edits_with("wiki", "title", "user_name", "rev_id", "old_bytes", "new_bytes")}
    QUALIFY seq = min(seq) OVER (PARTITION BY rev_id)
), reverts AS (
    SELECT a.wiki, a.title, b.user_name AS reverter, a.user_name AS reverted, count(*) AS times
    FROM kept a JOIN kept b ON b.parent_rev_id = a.rev_id AND b.wiki = a.wiki AND b.title = a.title
    WHERE a.new_bytes <> a.old_bytes AND b.new_bytes = a.old_bytes GROUP BY ALL
)
SELECT a.wiki, a.title, a.reverter AS user_a, b.reverter AS user_b,
       a.times AS reverts_by_a, b.times AS reverts_by_b
FROM reverts a JOIN reverts b ON a.wiki = b.wiki AND a.title = b.title
 AND a.reverter = b.reverted AND b.reverter = a.reverted AND a.reverter < b.reverter
"""


def page_size_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an SCD Type 2 table of page sizes for point-in-time lookups."""
    events = read_table(spark, data_dir, "change_events")
    return write_size_history(events, f"{scratch_folder(spark, 'size-history')}/table")


PAGE_SIZE_HISTORY_SQL = f"""
WITH moments AS (
    FROM {events_where("change_type IN ('edit', 'new')", "wiki", "title", "event_time")}
    WHERE new_bytes IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY wiki, title, event_time)
), starts AS (
    FROM moments WINDOW page AS (PARTITION BY wiki, title ORDER BY event_time)
    QUALIFY new_bytes IS DISTINCT FROM lag(new_bytes) OVER page
)
SELECT wiki, title, row_number() OVER versions AS version_no, new_bytes AS page_bytes,
       event_time AS valid_from, lead(event_time) OVER versions AS valid_to
FROM starts WINDOW versions AS (PARTITION BY wiki, title ORDER BY event_time)
"""


def editor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute editor retention by weekly cohort."""
    return editing.weekly_retention(read_table(spark, data_dir, "change_events"))


EDITOR_RETENTION_SQL = f"""
WITH weeks AS (
    SELECT user_name, date_trunc('week', event_time)::DATE AS monday,
           min(monday) OVER (PARTITION BY user_name) AS cohort_week
    FROM {human_edits_with("user_name", "event_time")}
), cohorts AS (
    SELECT cohort_week, count(DISTINCT user_name) AS cohort_size FROM weeks GROUP BY ALL
)
SELECT cohort_week, ((monday - cohort_week) // 7)::INT AS weeks_later,
       count(DISTINCT user_name) AS active_editors, cohort_size,
       active_editors / cohort_size AS retention
FROM weeks JOIN cohorts USING (cohort_week) GROUP BY cohort_week, weeks_later, cohort_size
"""


def cross_wiki_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles edited in multiple wikis on the same day, with the wiki of the first edit."""
    return editing.shared_stories(read_table(spark, data_dir, "change_events"))


CROSS_WIKI_TITLES_SQL = f"""
SELECT event_time::DATE AS edit_date, title, count(DISTINCT wiki) AS wiki_count, count(*) AS edits,
       min(event_time) AS first_edit_at, first(wiki ORDER BY event_time, seq) AS first_wiki
FROM {edits_with("wiki", "title", "event_time")} GROUP BY ALL HAVING wiki_count >= 2
"""


def edits_versus_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each page's daily edit count to its views on the previous, same and next day."""
    tables = read_tables(spark, data_dir, "change_events", "pageviews", "wiki_sites")
    return readership.views_around_edits(*tables)


EDITS_VERSUS_VIEWS_SQL = f"""
WITH e AS (
    SELECT wiki, title, event_time::DATE AS edit_date, count(*) AS edits
    FROM {edits_with("wiki", "title", "event_time")} GROUP BY ALL
), v AS (SELECT * FROM {USABLE_VIEWS_SQL} JOIN wiki_sites USING (project))
SELECT e.*,
       coalesce(sum(view_counts) FILTER (view_date = edit_date - 1), 0)::BIGINT AS views_before,
       coalesce(sum(view_counts) FILTER (view_date = edit_date), 0)::BIGINT AS views_on,
       coalesce(sum(view_counts) FILTER (view_date = edit_date + 1), 0)::BIGINT AS views_after
FROM e LEFT JOIN v ON v.wiki = e.wiki AND page_title = replace(title, ' ', '_') GROUP BY ALL
"""


def popular_unedited_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wiki's 20 most viewed pages that have no edit events."""
    tables = read_tables(spark, data_dir, "pageviews", "change_events", "wiki_sites")
    return readership.most_viewed_unedited(*tables)


POPULAR_UNEDITED_PAGES_SQL = f"""
WITH totals AS (
    SELECT wiki, page_title, sum(view_counts)::BIGINT AS total_views
    FROM {USABLE_VIEWS_SQL} JOIN wiki_sites USING (project) WHERE wiki IS NOT NULL GROUP BY ALL
)
SELECT wiki, (row_number() OVER ranking)::INT AS place, page_title, total_views
FROM totals
WHERE NOT EXISTS (FROM {edits_with()} e
                  WHERE e.wiki = totals.wiki AND replace(e.title, ' ', '_') = page_title)
WINDOW ranking AS (PARTITION BY wiki ORDER BY total_views DESC, page_title)
QUALIFY place <= 20
"""


def views_by_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute pageviews to the revision that was current at the time."""
    tables = read_tables(spark, data_dir, "archive_lines", "dump_lines", "wiki_sites")
    return readership.views_per_revision(*tables)


VIEWS_BY_REVISION_SQL = f"""
WITH e AS (
    SELECT line_seq, {string("wiki")} AS wiki, {string("title")} AS title,
           {EVENT_TIME_SQL} AS edited_at
    FROM {ARCHIVE_EDITS_SQL}
), versions AS (
    SELECT *, replace(title, ' ', '_') AS page_title FROM e WHERE edited_at IS NOT NULL
    QUALIFY line_seq = max(line_seq) OVER (PARTITION BY wiki, page_title, edited_at)
), credited AS (
    SELECT e.*, file_hour, view_counts
    FROM (FROM {HOURLY_VIEWS_SQL} JOIN wiki_sites USING (project)) v
    ASOF JOIN versions e ON v.wiki = e.wiki AND v.page_title = e.page_title
     AND file_hour >= edited_at
)
SELECT line_seq, wiki, title, edited_at, sum(view_counts)::BIGINT AS total_views,
       count(DISTINCT file_hour) AS hours_seen
FROM credited GROUP BY ALL
"""


def category_daily_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum daily views per category, using category membership as of each day."""
    tables = read_tables(spark, data_dir, "change_events", "pageviews", "wiki_sites")
    return categories.category_views(*tables)


CATEGORY_DAILY_VIEWS_SQL = rf"""
WITH filings AS (
    SELECT wiki, title AS category, event_time, seq, edit_comment LIKE '%filed here' AS filed,
           replace(regexp_extract(edit_comment, '(?s)^\[\[(.+)\]\] (filed here|taken out)$', 1),
                   ' ', '_') AS page_title
    FROM {events_where("change_type = 'categorize'", "wiki", "title", "event_time")}
), daily AS (
    SELECT wiki, page_title, view_date, sum(view_counts) AS views
    FROM {USABLE_VIEWS_SQL} JOIN wiki_sites USING (project) GROUP BY ALL
), members AS (
    SELECT wiki, category, page_title, view_date
    FROM filings JOIN (SELECT DISTINCT view_date FROM daily) ON event_time::DATE <= view_date
    WHERE page_title <> '' GROUP BY ALL HAVING last(filed ORDER BY event_time, seq)
)
SELECT wiki, category, view_date, count(*) AS member_pages, count(views) AS viewed_pages,
       sum(views)::BIGINT AS total_views
FROM members LEFT JOIN daily USING (wiki, page_title, view_date)
GROUP BY ALL HAVING viewed_pages > 0
"""
