"""Decodes raw text and bytes into typed rows, using narrow, streaming-compatible transformations.

Malformed input never raises: it is kept with null fields or labelled with the failure reason.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.functions import dumps, frames
from pagetide.functions.json_fields import (
    field_exists,
    field_is_object,
    is_edit,
    has_valid_checksum,
    parse_with_checksum,
)
from pagetide.operators.projection import with_computed_once


def decode_dump_lines(lines: DataFrame) -> DataFrame:
    """Replace `line_text` with the four dump fields, dropping blank lines."""
    line = F.col("line_text")
    return (
        lines.filter(~dumps.is_blank(line))
        .withColumns(dumps.parse_dump_line(line))
        .drop("line_text")
    )


def hourly_views(dump_lines: DataFrame) -> DataFrame:
    """Parse regular hourly files, adding `file_hour` and keeping complete rows with views > 0."""
    file_hour = dumps.parse_filename_hour(dumps.base_name(F.col("file_path")))
    fields = dumps.parse_dump_line(F.col("line_text"))
    del fields["response_size"]
    parsed_df = with_computed_once(dump_lines, file_hour=file_hour, **fields)
    return (
        parsed_df.select("file_hour", *fields).dropna().filter(F.col("view_counts") > 0)
    )


def decode_json(df: DataFrame, text: Column) -> DataFrame:
    """Parse JSON, adding `event_json` and `parsed` (both read by `json_fields`) and `defect`.

    `defect` is `bad_json` unless the text is exactly one standard JSON value, `not_object` for a
    non-object value, and null for a valid event. Duplicate keys resolve to the last value. Spark
    supports that only through a session setting, which this function enables.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    event_json = F.col("event_json")
    attempt = F.col("_attempt")
    df = df.withColumn("event_json", text).withColumn(
        "_attempt", parse_with_checksum(event_json)
    )
    df = with_computed_once(
        df, parsed=F.when(has_valid_checksum(attempt, event_json), attempt)
    )
    defect = F.when(F.isnull("parsed"), "bad_json").when(
        ~field_is_object(), "not_object"
    )
    return df.drop("_attempt").withColumn("defect", defect)


def decode_archive(archive_lines: DataFrame) -> DataFrame:
    """Apply `decode_json` to the lines of an edit archive."""
    return decode_json(archive_lines, F.col("line_text"))


def decode_records(records: DataFrame) -> DataFrame:
    """Apply `decode_json` to topic records, also flagging `no_payload` and `bad_utf8` defects."""
    payload = F.col("payload")
    defect = (
        F.when(payload.isNull() | (F.length(payload) == 0), "no_payload")
        .when(F.col("event_json").isNull(), "bad_utf8")
        .otherwise(F.col("defect"))
    )
    events = decode_json(records, F.try_validate_utf8(payload.cast("string")))
    return events.withColumn("defect", defect)


def topic_edits(records: DataFrame) -> DataFrame:
    """Decode topic records and keep only the edits."""
    return decode_records(records).filter(is_edit())


def decode_feed(captures: DataFrame) -> DataFrame:
    """Split `feed_text` into frames and classify each by its relay outcome.

    Adds `frame_no` (1-based within each capture), `frame_name`, `frame_data`, the columns of
    `decode_json`, and `outcome`: `relayed`, or the first matching rejection reason.
    """
    blocks = captures.select(
        "*",
        F.posexplode(frames.frame_blocks(F.col("feed_text"))).alias("_index", "_block"),
    )
    frames_df = with_computed_once(
        blocks.drop("feed_text"),
        frame_no=F.col("_index") + 1,
        frame_name=frames.frame_name(F.col("_block")),
        frame_data=frames.frame_data(F.col("_block")),
    ).drop("_index", "_block")
    outcome = (
        F.when(F.col("frame_name") == "error", "error")
        .when(F.col("frame_name") != frames.DEFAULT_FRAME_NAME, "ignored")
        .when(F.col("frame_data") == "", "empty")
        .when(F.col("defect").isNotNull(), F.col("defect"))
        .when(field_exists("meta") & ~field_is_object("meta"), "bad_meta")
        .otherwise("relayed")
    )
    return decode_json(frames_df, F.col("frame_data")).withColumn("outcome", outcome)
