"""Stateful streaming queries that return their output tables after consuming all input."""

from pyspark.sql import DataFrame, SparkSession

from pagetide.plans.sql_parts import (
    TOPIC_EDITS_SQL,
    USABLE_VIEWS_SQL,
    edits_with,
    events_where,
    member,
    text,
)
from pagetide.sources.tables import (
    BATCH_BYTES,
    read_table,
    read_tables,
    stream_in_order,
    stream_table,
)
from pagetide.storage import scratch_folder
from pagetide.streaming import (
    bursts,
    counters,
    dedup,
    followups,
    page_state,
    sessions,
    watchlist,
)


def stream_title_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count edits per title in the topic."""
    records = stream_table(spark, data_dir, "topic_records")
    return counters.count_titles(records, scratch_folder(spark, "title-counts"))


STREAM_TITLE_COUNTS_SQL = f"""
SELECT {text("title")} AS title, count(*) AS edits, max(appended_at) AS last_seen
FROM {TOPIC_EDITS_SQL} WHERE {member("event", "title")} IS NOT NULL GROUP BY ALL
"""


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time events per wiki in hourly event-time windows."""
    events = stream_table(spark, data_dir, "change_events")
    return counters.count_hourly_activity(
        events, scratch_folder(spark, "hourly-activity")
    )


STREAM_HOURLY_ACTIVITY_SQL = """
SELECT wiki, date_trunc('hour', meta.dt) AS hour_start, count(*) AS event_count,
       count(*) FILTER (change_type = 'edit') AS edits,
       count(*) FILTER (change_type = 'edit' AND is_bot) AS bot_edits
FROM change_events WHERE abs(epoch_us(received_at) - epoch_us(meta.dt)) <= 3600000000 GROUP BY ALL
"""


def stream_trending_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most edited pages per one-hour window, sliding every 15 minutes."""
    events = stream_table(spark, data_dir, "change_events")
    return counters.track_trending_pages(events, scratch_folder(spark, "trending"))


STREAM_TRENDING_PAGES_SQL = f"""
WITH windows AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTES, event_time) - to_minutes(unnest([0, 15, 30, 45]))
                  AS window_start
    FROM {edits_with("wiki", "title", "event_time")}
)
SELECT window_start, (row_number() OVER ranking)::INT AS place, wiki, title, count(*) AS edits
FROM windows GROUP BY window_start, wiki, title
WINDOW ranking AS (PARTITION BY window_start ORDER BY count(*) DESC, min(seq))
QUALIFY place <= 10
"""


def stream_event_dedup(
    spark: SparkSession, data_dir: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Replay the event stream in arrival order and deduplicate it by event ID."""
    source_df = read_table(spark, data_dir, "change_events")
    projected_df = source_df.select("seq", "meta", "change_type", "wiki", "title")
    events = stream_in_order(projected_df, "seq", batch_bytes)
    return dedup.deduplicate_events(events, scratch_folder(spark, "dedup"))


STREAM_EVENT_DEDUP_SQL = """
SELECT seq, meta.id AS event_id, meta.dt AS event_time, change_type, wiki, title
FROM change_events QUALIFY event_id IS NULL OR seq = min(seq) OVER (PARTITION BY event_id)
"""


def stream_editor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize edits by editor."""
    events = stream_table(spark, data_dir, "change_events")
    return sessions.track_sessions(events, scratch_folder(spark, "sessions"))


STREAM_EDITOR_SESSIONS_SQL = f"""
WITH pauses AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY user_name ORDER BY event_time, seq)
                  AS pause
    FROM {edits_with("user_name", "event_time")}
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTES)
                  OVER (PARTITION BY user_name ORDER BY event_time, seq) AS session_no
    FROM pauses
)
SELECT user_name, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS edits, coalesce(sum(new_bytes - old_bytes), 0)::BIGINT AS net_bytes
FROM numbered GROUP BY user_name, session_no
"""


def stream_edit_bursts(
    spark: SparkSession, data_dir: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Alert on pages with at least 5 edits in 10 minutes, at most once per hour per page."""
    events = stream_table(spark, data_dir, "change_events", batch_bytes)
    return bursts.detect_bursts(events, scratch_folder(spark, "bursts"))


STREAM_EDIT_BURSTS_SQL = f"""
WITH RECURSIVE hot AS (
    SELECT DISTINCT wiki, title, event_time AS alert_at, count(*) OVER recent AS recent_edits
    FROM {edits_with("wiki", "title", "event_time")}
    WINDOW recent AS (PARTITION BY wiki, title ORDER BY epoch_us(event_time)
                      RANGE 599999999 PRECEDING)
    QUALIFY recent_edits >= 5
), alerts AS (
    SELECT wiki, title, min(alert_at) AS alert_at FROM hot GROUP BY wiki, title
    UNION ALL
    SELECT wiki, title, min(hot.alert_at) FROM alerts JOIN hot USING (wiki, title)
    WHERE hot.alert_at >= alerts.alert_at + INTERVAL 60 MINUTES GROUP BY wiki, title
)
SELECT * FROM alerts JOIN hot USING (wiki, title, alert_at)
"""


def stream_page_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert change events into a table of each non-deleted page's latest revision."""
    events = stream_table(spark, data_dir, "change_events")
    return page_state.track_pages(events, scratch_folder(spark, "page-state"))


STREAM_PAGE_STATE_UPSERT_SQL = """
SELECT wiki, title, meta.dt AS changed_at, rev_id, new_bytes AS page_bytes, user_name
FROM change_events
WHERE wiki IS NOT NULL AND title IS NOT NULL AND meta.dt IS NOT NULL
  AND (change_type IN ('edit', 'new') OR (change_type = 'log' AND log_action = 'delete'))
QUALIFY row_number() OVER (PARTITION BY wiki, title ORDER BY meta.dt DESC, seq DESC) = 1
    AND change_type <> 'log'
"""


def stream_new_page_followups(
    spark: SparkSession, data_dir: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Count edits by other users to each new page within an hour of its creation."""
    events = stream_table(spark, data_dir, "change_events", batch_bytes)
    return followups.track_followups(events, scratch_folder(spark, "followups"))


STREAM_NEW_PAGE_FOLLOWUPS_SQL = f"""
SELECT n.seq, n.wiki, n.title, n.event_time AS created_at, count(e.seq) AS followups,
       min(e.event_time) AS first_followup_at
FROM {events_where("change_type = 'new'", "wiki", "title", "user_name", "event_time")} n
LEFT JOIN {edits_with()} e ON e.wiki = n.wiki AND e.title = n.title AND e.user_name <> n.user_name
 AND e.event_time BETWEEN n.event_time AND n.event_time + INTERVAL 1 HOUR
GROUP BY ALL
"""


def stream_popular_page_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's edits to each wiki's 100 most viewed pages."""
    records = stream_table(spark, data_dir, "topic_records")
    views, sites = read_tables(spark, data_dir, "pageviews", "wiki_sites")
    return watchlist.flag_popular_edits(
        records, views, sites, scratch_folder(spark, "watchlist")
    )


STREAM_POPULAR_PAGE_EDITS_SQL = f"""
WITH popular AS (
    SELECT wiki, page_title, sum(view_counts)::BIGINT AS total_views,
           row_number() OVER (PARTITION BY wiki ORDER BY total_views DESC, page_title) AS place
    FROM {USABLE_VIEWS_SQL} JOIN wiki_sites USING (project) GROUP BY wiki, page_title
), e AS (
    SELECT partition_id, record_offset, {text("wiki")} AS wiki, {text("title")} AS title
    FROM {TOPIC_EDITS_SQL}
)
SELECT e.*, place::INT AS view_rank, total_views
FROM e JOIN popular ON popular.wiki = e.wiki AND page_title = replace(title, ' ', '_')
WHERE place <= 100
"""


def stream_approx_active_editors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct editors and edited pages per wiki and day."""
    events = stream_table(spark, data_dir, "change_events")
    return counters.estimate_active_editors(
        events, scratch_folder(spark, "active-editors")
    )
