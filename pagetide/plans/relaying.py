"""Event pipeline plans: relay the captured feed to a topic and consume it into the edit archive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.analytics.delivery import reconcile_deliveries
from pagetide.functions.json_fields import field_text
from pagetide.operators.decoding import decode_archive, decode_feed, decode_records
from pagetide.plans.sql_parts import (
    FRAMES_SQL,
    RELAYED_SQL,
    TOPIC_EDITS_SQL,
    TOPIC_EVENTS_SQL,
    member,
    text,
)
from pagetide.sources.edit_archive import list_archive_entries, read_archive
from pagetide.sources.tables import literal_table, read_table, read_tables, stream_table
from pagetide.sources.text import read_csv_export
from pagetide.storage import scratch_folder
from pagetide.streaming.archiver import archive_edits
from pagetide.streaming.event_flow import report_from_feed
from pagetide.streaming.relay import relay_feed
from pagetide.streaming.topics import FileHandOff, FolderTopic, KafkaTopic, copy_topic
from pagetide.streaming.writers import (
    CsvWriter,
    EventWriter,
    NdjsonWriter,
    PerWikiWriter,
)

BROKER_SETTING = "spark.pagetide.kafka.servers"

# Maps each header field of the CSV export to its column name when read back.
CSV_COLUMNS = {
    "id": "change_id",
    "wiki": "wiki",
    "title": "title",
    "user": "user_name",
    "comment": "edit_comment",
    "meta.dt": "meta_dt",
}


def _event_id() -> Column:
    return field_text("meta", "id").alias("event_id")


def _archive_topic(spark: SparkSession, data_dir: str, writer: EventWriter) -> None:
    records = stream_table(spark, data_dir, "topic_records")
    archive_edits(records, writer, scratch_folder(spark, "archiver"))


def feed_frame_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each frame of the captured feed with its relay outcome."""
    frames = decode_feed(read_table(spark, data_dir, "feed_captures"))
    return frames.select(
        "capture_id", "frame_no", "frame_name", "frame_data", "outcome"
    )


FEED_FRAME_OUTCOMES_SQL = f"""
SELECT capture_id, frame_no, frame_name, frame_data, outcome FROM {FRAMES_SQL}
"""


def stream_feed_relay(
    spark: SparkSession, data_dir: str, wiki: str | None = None
) -> DataFrame:
    """Relay the captured feed to a topic and return the published events."""
    topic = FolderTopic(scratch_folder(spark, "topic"))
    captures = stream_table(spark, data_dir, "feed_captures")
    relay_feed(captures, topic, scratch_folder(spark, "relay"), wiki=wiki)
    return decode_records(topic.read(spark)).select(
        _event_id(),
        field_text("type").alias("change_type"),
        field_text("title").alias("title"),
        "event_json",
    )


STREAM_FEED_RELAY_SQL = f"""
SELECT {text("meta", "id")} AS event_id, {text("type")} AS change_type, {text("title")} AS title,
       frame_data AS event_json
FROM {RELAYED_SQL}
"""


def stream_wiki_relay(
    spark: SparkSession, data_dir: str, wiki: str = "enwiki"
) -> DataFrame:
    """Relay the captured feed to a topic, filtered to one wiki, and return the published events."""
    return stream_feed_relay(spark, data_dir, wiki).drop("event_json")


STREAM_WIKI_RELAY_SQL = f"""
SELECT {text("meta", "id")} AS event_id, {text("type")} AS change_type, {text("title")} AS title
FROM {RELAYED_SQL} WHERE {text("wiki")} = 'enwiki'
"""


def stream_edit_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic into an NDJSON archive and return the archived edits."""
    writer = NdjsonWriter(scratch_folder(spark, "edits"))
    _archive_topic(spark, data_dir, writer)
    return decode_archive(read_archive(spark, writer.path)).select(
        _event_id(),
        field_text("wiki").alias("wiki"),
        field_text("title").alias("title"),
        "event_json",
    )


STREAM_EDIT_ARCHIVE_SQL = rf"""
SELECT {text("meta", "id")} AS event_id, {text("wiki")} AS wiki, {text("title")} AS title,
       trim(regexp_replace(decoded, '[\r\n]', ' ', 'g'), ' ') AS event_json
FROM {TOPIC_EDITS_SQL}
"""


def stream_archive_resume(
    spark: SparkSession, data_dir: str, stop_at: str = "2024-03-02 12:00:00"
) -> DataFrame:
    """Return counts for three incremental runs: before `stop_at`, the rest, and no new input."""
    records, existing_lines = read_tables(
        spark, data_dir, "topic_records", "archive_lines"
    )
    work_dir = scratch_folder(spark, "resume")
    topic = FolderTopic(f"{work_dir}/topic")
    writer = NdjsonWriter(f"{work_dir}/archive")
    existing_lines.select("line_text").write.text(f"{writer.path}/0-earlier")

    is_before_stop = F.col("appended_at") < F.lit(stop_at).cast("timestamp_ntz")
    run_stats = []
    seen_entries = set()
    archive_total = 0
    for run_no, input_filter in enumerate(
        [is_before_stop, ~is_before_stop, None], start=1
    ):
        if input_filter is not None:
            records.filter(input_filter).write.parquet(
                f"{topic.path}/before-run-{run_no}"
            )
        run = archive_edits(topic.subscribe(spark), writer, f"{work_dir}/archiver")
        # Published archive directories are immutable, so each only needs to be counted once.
        if new_entries := list_archive_entries(spark, writer.path) - seen_entries:
            archive_total += read_archive(spark, writer.path, only=new_entries).count()
            seen_entries |= new_entries
        run_stats.append((run_no, run.records_read, run.edits_written, archive_total))
    schema = (
        "run_no int, records_read bigint, edits_written bigint, archive_total bigint"
    )
    return literal_table(spark, run_stats, schema)


STREAM_ARCHIVE_RESUME_SQL = f"""
WITH consumed AS (
    SELECT if(appended_at < TIMESTAMP '2024-03-02 12:00:00', 1, 2) AS run_no, record_offset,
           {text("type")} = 'edit' AS is_edit
    FROM {TOPIC_EVENTS_SQL}
), runs AS (
    SELECT run_no, count(record_offset) AS records_read, count(*) FILTER (is_edit) AS edits_written
    FROM (VALUES (1), (2), (3)) AS numbers(run_no) LEFT JOIN consumed USING (run_no) GROUP BY ALL
)
SELECT *, ((SELECT count(*) FROM archive_lines) + sum(edits_written) OVER (ORDER BY run_no))::BIGINT
              AS archive_total
FROM runs
"""


def stream_edit_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic into a CSV export and return the exported edits."""
    writer = CsvWriter(scratch_folder(spark, "csv"), list(CSV_COLUMNS))
    _archive_topic(spark, data_dir, writer)
    return read_csv_export(spark, writer.path, writer.header).toDF(
        *CSV_COLUMNS.values()
    )


STREAM_EDIT_CSV_SQL = f"""
SELECT {", ".join(f"nullif({text(key)}, '') AS {name}" for key, name in CSV_COLUMNS.items())}
FROM {TOPIC_EDITS_SQL}
"""


def stream_custom_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive edits with a writer that partitions by wiki and return the counts per wiki."""
    writer = PerWikiWriter(scratch_folder(spark, "edits-by-wiki"))
    _archive_topic(spark, data_dir, writer)
    return (
        decode_archive(read_archive(spark, writer.path))
        .select(field_text("wiki").alias("wiki"), _event_id())
        .groupBy(F.nullif("wiki", F.lit("")).alias("wiki"))
        .agg(
            F.count("*").alias("edits"),
            F.count_distinct("event_id").alias("distinct_events"),
        )
    )


STREAM_CUSTOM_SINK_SQL = f"""
SELECT nullif({text("wiki")}, '') AS wiki, count(*) AS edits,
       count(DISTINCT {text("meta", "id")}) AS distinct_events
FROM {TOPIC_EDITS_SQL} GROUP BY ALL
"""


def stream_broker_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the relay's expected output with what a consumer group received, per event type.

    Uses a new topic on the Kafka cluster configured by `spark.pagetide.kafka.servers`. If that is
    unset, falls back to a file-based transport, which does not exercise acknowledgements, retries
    or consumer groups. The `transport` column records which one was used.
    """
    work_dir = scratch_folder(spark, "delivery")
    servers = spark.conf.get(BROKER_SETTING, None)
    name = f"pagetide-{work_dir.rpartition('/')[2]}"
    topic = (
        KafkaTopic(servers, name, group=name)
        if servers
        else FileHandOff(f"{work_dir}/topic")
    )
    relay_feed(
        stream_table(spark, data_dir, "feed_captures"), topic, f"{work_dir}/relay"
    )
    received = copy_topic(spark, topic, f"{work_dir}/consumer")
    sent = decode_feed(read_table(spark, data_dir, "feed_captures")).filter(
        "outcome = 'relayed'"
    )
    transport = F.lit("kafka" if servers else "folder").alias("transport")
    return reconcile_deliveries(sent, decode_records(received)).select(transport, "*")


STREAM_BROKER_DELIVERY_SQL = f"""
SELECT 'folder' AS transport, {text("type")} AS change_type, count(*) AS published,
       count(*) AS consumed, 0::BIGINT AS lost, 0::BIGINT AS repeated
FROM {RELAYED_SQL} GROUP BY ALL
"""


def feed_to_edit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay and archive the captured feed, then return the ten most edited titles."""
    captures = stream_table(spark, data_dir, "feed_captures")
    return report_from_feed(captures, scratch_folder(spark, "event-flow"))


FEED_TO_EDIT_REPORT_SQL = f"""
WITH relayed AS {RELAYED_SQL}, archived AS (SELECT * FROM relayed WHERE {text("type")} = 'edit')
SELECT (row_number() OVER (ORDER BY edits DESC, title NULLS LAST))::INT AS place, title, edits,
       (SELECT count(*) FROM relayed) AS relayed_events,
       (SELECT count(*) FROM archived) AS archived_edits
FROM (SELECT {text("title")} AS title, count(*) AS edits
      FROM archived WHERE {member("event", "title")} IS NOT NULL GROUP BY ALL)
QUALIFY place <= 10
"""
