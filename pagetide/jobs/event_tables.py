"""Converts raw events into queryable tables and quarantines records that fail to decode."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide import storage
from pagetide.analytics.editing import size_history
from pagetide.functions.json_fields import (
    field_instant,
    field_integer,
    field_text,
    is_edit,
)
from pagetide.operators.decoding import decode_archive, decode_records, topic_edits
from pagetide.operators.ranking import deduplicate_events
from pagetide.operators.timeline import number_rows
from pagetide.sinks.parquet import read_back, store_table

# Placeholder shown in the progress log when an event is missing a key.
NOT_AVAILABLE = "N/A"


def write_edit_table(
    archive_lines: DataFrame, table_dir: str, quarantine_dir: str
) -> DataFrame:
    """Write archived edits as typed rows, deduplicated by event id and partitioned by `event_date`.

    Lines that are not JSON objects go to `quarantine_dir` with a reason. The archive is parsed
    once for both tables, and a rerun overwrites them.
    """
    is_malformed = F.col("defect").isNotNull()
    byte_change = F.try_subtract(
        field_integer("length", "new"), field_integer("length", "old")
    )
    parsed = (
        decode_archive(archive_lines)
        .filter(is_malformed | is_edit())
        .select(
            "line_seq",
            field_text("meta", "id").alias("event_id"),
            field_instant("meta", "dt").alias("event_time"),
            field_text("wiki").alias("wiki"),
            field_text("title").alias("title"),
            field_text("user").alias("user_name"),
            byte_change.alias("byte_change"),
            "defect",
            F.when(is_malformed, F.col("line_text")).alias("line_text"),
        )
    )
    with storage.short_lived_tables(archive_lines.sparkSession):
        parsed = storage.materialize(parsed)
        rejects = parsed.filter(is_malformed).select("line_seq", "line_text", "defect")
        store_table(
            rejects.withColumnRenamed("defect", "reason"), quarantine_dir, "reason"
        )

        edits = parsed.filter(~is_malformed).drop("defect", "line_text")
        edits = deduplicate_events(edits, "event_id", "line_seq")
        edits = edits.withColumn("event_date", F.col("event_time").cast("date"))
        return store_table(edits, table_dir, "event_date")


def write_size_history(events: DataFrame, table_dir: str) -> DataFrame:
    """Write every page's `size_history` to a new table, since a late event can change any row."""
    history = size_history(events)
    history.write.parquet(table_dir)
    return read_back(history, table_dir)


def dead_letters(decoded_records: DataFrame, *further: Column) -> DataFrame:
    """Return the partition, offset, failure reason and raw payload of each undecodable record."""
    return decoded_records.filter(F.col("defect").isNotNull()).select(
        "partition_id",
        "record_offset",
        F.col("defect").alias("reason"),
        "payload",
        *further,
    )


def write_dead_letters(records: DataFrame, quarantine_dir: str) -> DataFrame:
    """Idempotently append a topic's undecodable records to the quarantine table and return it.

    The table is append-only, so dead letters are kept beyond the topic's retention period.
    """
    spark = records.sparkSession
    join_keys = ["appended_on", "partition_id", "record_offset"]
    append_date = F.col("appended_at").cast("date").alias("appended_on")
    rejects = dead_letters(decode_records(records), append_date)
    with storage.short_lived_tables(spark):
        batch, dates = storage.materialize_measured(
            rejects, F.collect_set("appended_on")
        )
        stored = read_back(rejects, storage.make_folder(spark, quarantine_dir))
        new_rows = batch.join(
            stored.filter(F.col("appended_on").isin(dates)), join_keys, "left_anti"
        )
        writer = new_rows.hint("rebalance", "appended_on").write.mode("append")
        writer.parquet(quarantine_dir, partitionBy="appended_on")
    return read_back(rejects, quarantine_dir)


def number_edits(records: DataFrame) -> DataFrame:
    """Return a topic's edits with a sequential `edit_no`, assigned in append order."""
    order_cols = ["appended_at", "partition_id", "record_offset"]
    edits = topic_edits(records).select(
        *order_cols,
        field_text("meta", "id", if_missing=NOT_AVAILABLE).alias("event_id"),
        field_text("title", if_missing=NOT_AVAILABLE).alias("title"),
    )
    return number_rows(edits, [], order_cols, "edit_no").select(
        "partition_id", "record_offset", "edit_no", "event_id", "title"
    )
