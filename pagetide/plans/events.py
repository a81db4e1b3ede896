"""Reports on raw events and their delivery quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.analytics import delivery
from pagetide.functions.json_fields import field_integer, field_as_map, field_string
from pagetide.jobs import compaction, edit_report, event_tables
from pagetide.operators.decoding import decode_archive
from pagetide.operators.timeline import number_rows
from pagetide.plans.sql_parts import (
    ARCHIVE_EDITS_SQL,
    ARCHIVE_EVENTS_SQL,
    EVENT_TIME_SQL,
    FRAMES_SQL,
    TOPIC_EDITS_SQL,
    TOPIC_EVENTS_SQL,
    member,
    string,
    text,
)
from pagetide.sinks.text import append_ndjson, encode_json, write_line_files
from pagetide.sources.edit_archive import read_archive, read_archive_with_line_numbers
from pagetide.sources.tables import read_table
from pagetide.storage import scratch_folder


def top_edited_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most edited titles in the edit archive."""
    return edit_report.most_edited_titles(read_table(spark, data_dir, "archive_lines"))


TOP_EDITED_TITLES_SQL = f"""
WITH lines AS {ARCHIVE_EVENTS_SQL}, ranked AS (
    SELECT (row_number() OVER (ORDER BY count(*) DESC, min(line_seq)))::INT AS place,
           {text("title")} AS title, count(*) AS edits
    FROM lines WHERE {member("event", "title")} IS NOT NULL GROUP BY title
)
SELECT *, lpad(place::VARCHAR, 2, ' ') || '. ' || rpad(title, greatest(60, length(title))::INT, ' ')
              || ' | Edits: ' || edits AS report_line,
       (SELECT count(event) FROM lines) AS total_events
FROM ranked WHERE place <= 10
"""


def malformed_archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed archive lines that `top_edited_titles` skips."""
    return edit_report.malformed_lines(read_table(spark, data_dir, "archive_lines"))


MALFORMED_ARCHIVE_LINES_SQL = f"""
SELECT line_seq, line_text FROM {ARCHIVE_EVENTS_SQL} WHERE event IS NULL
"""


def compact_edit_archive(
    spark: SparkSession,
    data_dir: str,
    target_bytes: int = 262_144,
    lines_per_file: int = 150,
) -> DataFrame:
    """Write the archive as small files, compact them and return numbered lines with their files."""
    folder = scratch_folder(spark, "edits")
    lines = number_rows(
        read_table(spark, data_dir, "archive_lines"), [], ["line_seq"], "line_no"
    )
    file_name = F.format_string(
        "%012d.jsonl", F.floor(F.col("line_no") / lines_per_file)
    )
    write_line_files(lines, folder, file_name)
    compaction.compact_archive(spark, folder, target_bytes)
    return read_archive_with_line_numbers(spark, folder)


def topic_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write topic records without a valid event to a dead-letter table and report them."""
    records = read_table(spark, data_dir, "topic_records")
    dead_letters = event_tables.write_dead_letters(
        records, scratch_folder(spark, "dead-letters")
    )
    payload_bytes = F.zeroifnull(F.length("payload")).cast("bigint")
    return dead_letters.withColumn("payload_bytes", payload_bytes).drop(
        "payload", "appended_on"
    )


TOPIC_DEAD_LETTERS_SQL = f"""
SELECT partition_id, record_offset,
       CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'no_payload'
            WHEN decoded IS NULL THEN 'bad_utf8' WHEN event IS NULL THEN 'bad_json'
            ELSE 'not_object' END AS reason,
       coalesce(octet_length(payload), 0) AS payload_bytes
FROM {TOPIC_EVENTS_SQL} WHERE json_type(event) IS DISTINCT FROM 'OBJECT'
"""


def edit_progress_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's edits with a sequence number, event ID and title."""
    return event_tables.number_edits(read_table(spark, data_dir, "topic_records"))


EDIT_PROGRESS_LOG_SQL = f"""
SELECT partition_id, record_offset,
       row_number() OVER (ORDER BY appended_at, partition_id, record_offset) AS edit_no,
       if({member("event", "meta", "id")} IS NULL, 'N/A', {text("meta", "id")}) AS event_id,
       if({member("event", "title")} IS NULL, 'N/A', {text("title")}) AS title
FROM {TOPIC_EDITS_SQL}
"""


def archive_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the JSON archive into a typed, deduplicated table and return it."""
    lines = read_table(spark, data_dir, "archive_lines")
    folder = scratch_folder(spark, "edits")
    edits = event_tables.write_edit_table(
        lines, f"{folder}/table", f"{folder}/quarantine"
    )
    return edits.drop("event_date")


ARCHIVE_TO_TABLE_SQL = f"""
SELECT line_seq, {text("meta", "id")} AS event_id, {EVENT_TIME_SQL} AS event_time,
       {text("wiki")} AS wiki, {text("title")} AS title, {text("user")} AS user_name,
       CASE WHEN json_type(old_size) LIKE '%INT' AND json_type(new_size) LIKE '%INT'
            THEN try(new_size::BIGINT - old_size::BIGINT) END AS byte_change
FROM (SELECT *, {member("event", "length", "old")} AS old_size,
             {member("event", "length", "new")} AS new_size FROM {ARCHIVE_EDITS_SQL})
QUALIFY event_id IS NULL OR line_seq = min(line_seq) OVER (PARTITION BY event_id)
"""


def export_events_ndjson(
    spark: SparkSession, data_dir: str, cutoff: str = "2024-02-15"
) -> DataFrame:
    """Append events to NDJSON in two batches split at arrival time `cutoff`, and read them back."""
    events = read_table(spark, data_dir, "change_events")
    folder = scratch_folder(spark, "export")
    is_before_cutoff = F.col("received_at") < F.lit(cutoff).cast("timestamp_ntz")
    for batch_filter in (is_before_cutoff, ~is_before_cutoff):
        append_ndjson(encode_json(events.filter(batch_filter)), folder)
    null_fields = F.map_filter(
        field_as_map(), lambda _, value: F.is_variant_null(value)
    )
    return decode_archive(read_archive(spark, folder)).select(
        field_integer("seq").alias("seq"),
        field_string("meta", "id").alias("event_id"),
        field_string("meta", "dt").cast("timestamp_ntz").alias("event_time"),
        field_string("title").alias("title"),
        field_string("edit_comment").alias("edit_comment"),
        F.size(null_fields).alias("null_keys"),
    )


EXPORT_EVENTS_NDJSON_SQL = """
SELECT seq, meta.id AS event_id, meta.dt AS event_time, title, edit_comment,
       len([kind FOR kind IN json_type(to_json(e), '$.*') IF kind = 'NULL'])::INT AS null_keys
FROM change_events e
"""


def event_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the topic's event fields: JSON type, frequency, and first and last seen times."""
    return delivery.profile_event_fields(read_table(spark, data_dir, "topic_records"))


EVENT_FIELD_CENSUS_SQL = f"""
WITH objects AS (
    SELECT [partition_id, record_offset] AS record, appended_at, event
    FROM {TOPIC_EVENTS_SQL} WHERE json_type(event) = 'OBJECT'
), parents AS (
    SELECT record, appended_at, field.key AS field_path, field.value AS content, field.type AS kind
    FROM objects, json_each(event) field
    QUALIFY field.id = max(field.id) OVER (PARTITION BY record, field.key)
), children AS (
    SELECT record, appended_at, field_path || '/' || field.key, field.value, field.type
    FROM (FROM parents WHERE kind = 'OBJECT'), json_each(content) field
    QUALIFY field.id = max(field.id) OVER (PARTITION BY record, field_path, field.key)
)
SELECT field_path,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(DISTINCT record) AS record_count,
       count(DISTINCT record) / (SELECT count(*) FROM objects) AS record_share,
       min(appended_at) AS first_seen, max(appended_at) AS last_seen
FROM (FROM parents UNION ALL FROM children) GROUP BY 1, 2
"""


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find edits that were lost or duplicated between the feed, topic and archive."""
    stage_tables = ["feed_captures", "topic_records", "archive_lines"]
    return delivery.reconcile_stages(
        *[read_table(spark, data_dir, name) for name in stage_tables]
    )


DELIVERY_RECONCILIATION_SQL = f"""
WITH copies AS (
    SELECT stage, {string("meta", "id")} AS event_id, {EVENT_TIME_SQL}::DATE AS event_date
    FROM (SELECT 'feed' AS stage, event FROM {FRAMES_SQL} WHERE frame_name = 'message'
          UNION ALL SELECT 'topic', event FROM {TOPIC_EVENTS_SQL}
          UNION ALL SELECT 'archive', event FROM {ARCHIVE_EVENTS_SQL})
    WHERE {text("type")} = 'edit' AND event_id IS NOT NULL
)
SELECT event_id, count(*) FILTER (stage = 'feed') AS feed_copies,
       count(*) FILTER (stage = 'topic') AS topic_copies,
       count(*) FILTER (stage = 'archive') AS archive_copies,
       CASE archive_copies WHEN 0 THEN 'lost' WHEN 1 THEN 'upstream_mismatch' ELSE 'repeated' END
           AS verdict
FROM copies
WHERE event_date IN (SELECT event_date FROM copies GROUP BY 1 HAVING count(DISTINCT stage) = 3)
GROUP BY event_id HAVING NOT (feed_copies = 1 AND topic_copies = 1 AND archive_copies = 1)
"""


def arrival_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize arrival lag and out-of-order events per wiki."""
    return delivery.arrival_lags(read_table(spark, data_dir, "change_events"))


ARRIVAL_LAG_PROFILE_SQL = """
WITH lags AS (
    SELECT wiki, floor((epoch_us(received_at) - epoch_us(meta.dt)) / 1000)::BIGINT AS lag_ms,
           meta.dt < max(meta.dt) OVER (PARTITION BY wiki ORDER BY seq) AS overtaken
    FROM change_events WHERE meta.dt IS NOT NULL
)
SELECT wiki, count(*) AS event_count, count(*) FILTER (lag_ms < 0) AS early_events,
       count(*) FILTER (lag_ms > 3600000) AS late_events,
       count(*) FILTER (overtaken) AS out_of_order_events,
       list(lag_ms ORDER BY lag_ms)[(count(*) + 1) // 2] AS p50_lag_ms,
       list(lag_ms ORDER BY lag_ms)[(count(*) * 99 + 99) // 100] AS p99_lag_ms,
       max(lag_ms) AS max_lag_ms
FROM lags GROUP BY wiki
"""


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's 20 longest arrival gaps and the number of events delayed by each."""
    return delivery.longest_arrival_gaps(read_table(spark, data_dir, "change_events"))


FEED_OUTAGES_SQL = """
WITH gaps AS (
    SELECT received_at AS gap_start, lead(received_at) OVER (ORDER BY received_at) AS gap_end
    FROM (SELECT DISTINCT received_at FROM change_events) QUALIFY gap_end IS NOT NULL
), longest AS (
    SELECT (row_number() OVER (ORDER BY gap_end - gap_start DESC, gap_start))::INT AS place, *
    FROM gaps QUALIFY place <= 20
)
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000 AS gap_ms,
       (SELECT count(*) FROM change_events
        WHERE meta.dt > gap_start AND meta.dt < gap_end AND received_at >= gap_end) AS held_events
FROM longest
"""
