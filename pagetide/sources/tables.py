"""Schemas and readers for a data directory's standard tables, each stored as `<name>.parquet`."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from pagetide import storage

# All timestamps are UTC and stored without a time zone.
SCHEMAS = {
    "pageviews": "view_date date, project string, page_title string, view_counts bigint",
    "dump_lines": "file_path string, line_text string",
    "landed_files": "file_path string, size_bytes bigint, modified_at timestamp_ntz",
    "run_requests": (
        "request_id bigint, job_name string, date_arg string, dev_mode boolean, run_day date"
    ),
    "wiki_sites": (
        "project string, wiki string, lang_code string, site_family string, is_mobile boolean"
    ),
    "feed_captures": "capture_id bigint, captured_at timestamp_ntz, feed_text string",
    "topic_records": (
        "partition_id bigint, record_offset bigint, appended_at timestamp_ntz, payload binary"
    ),
    "archive_lines": "line_seq bigint, line_text string",
    "change_events": (
        "seq bigint, received_at timestamp_ntz, meta struct<id: string, dt: timestamp_ntz>, "
        "wiki string, change_type string, ns int, title string, user_name string, "
        "is_bot boolean, is_minor boolean, edit_comment string, old_bytes bigint, "
        "new_bytes bigint, parent_rev_id bigint, rev_id bigint, log_action string, "
        "move_target string"
    ),
    "dead_letter_repairs": (
        "repair_id bigint, submitted_at timestamp_ntz, partition_id bigint, record_offset bigint, "
        "payload binary"
    ),
}

BATCH_BYTES = 64 * 2**30
# By default, file streams ignore files modified over a week before the newest one, which could
# drop files that are copied in late.
UNLIMITED_FILE_AGE = "36500d"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table with its declared schema. Raise `MissingInputError` if it is absent."""
    path = f"{data_dir}/{name}.parquet"
    storage.require_path(spark, path, f"table {name}")
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def file_stream(
    spark: SparkSession, batch_bytes: int = BATCH_BYTES
) -> DataStreamReader:
    """Create a reader for files of any age, oldest first, up to `batch_bytes` per micro-batch."""
    return spark.readStream.options(
        maxFileAge=UNLIMITED_FILE_AGE, maxBytesPerTrigger=batch_bytes
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream a table using `file_stream`. File modification times do not imply any row order."""
    storage.require_path(spark, f"{data_dir}/{name}.parquet", f"table {name}")
    reader = file_stream(spark, batch_bytes).schema(SCHEMAS[name])
    # File streams reject a single-file path, but accept a glob matching a file or a directory.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def stream_in_order(
    df: DataFrame, order_column: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Replay a batch DataFrame as a stream of micro-batches in ascending ranges of `order_column`.

    Each range partition is written to one file, with modification times one second apart.
    """
    spark = df.sparkSession
    folder = storage.scratch_folder(spark, "ranges")
    writer = df.repartitionByRange(order_column).write.option("maxRecordsPerFile", 0)
    writer.mode("append").parquet(folder)
    for name in storage.list_names(spark, folder):
        if name.startswith("part-"):
            storage.set_modification_time(
                spark, f"{folder}/{name}", int(name.split("-")[1]) + 1
            )
    return file_stream(spark, batch_bytes).schema(df.schema).parquet(folder)


def literal_table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so reading it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    null_struct = F.lit(None).cast(StructType.fromDDL(schema)).alias("row")
    return spark.range(0).limit(0).select(null_struct).select("row.*")
