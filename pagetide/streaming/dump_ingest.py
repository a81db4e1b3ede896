"""Incrementally ingests hourly dump files as they land in the archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide import storage
from pagetide.functions import dumps
from pagetide.operators.decoding import decode_dump_lines
from pagetide.operators.projection import with_computed_once
from pagetide.sources.dump_archive import (
    read_dump_files,
    repartition_oversized_files,
    stream_dump_files,
)
from pagetide.streaming.runner import MicroBatch, run_batches

FILES_PER_BATCH = 4096
VIEWS_SCHEMA = "view_date date, view_hour int, project string, page_title string, view_counts bigint"


def _parse_pageviews(lines: DataFrame) -> DataFrame:
    lines_with_hour = with_computed_once(
        lines, file_hour=dumps.parse_filename_hour(F.col("file_name"))
    )
    return decode_dump_lines(lines_with_hour).select(
        F.col("file_hour").cast("date").alias("view_date"),
        F.hour("file_hour").alias("view_hour"),
        "project",
        "page_title",
        "view_counts",
    )


def ingest_dumps(
    spark: SparkSession,
    archive_dir: str,
    job_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Append each validly named dump file exactly once to `job_dir/views`, and return the table.

    Date and hour are parsed from the file name, so files may arrive late and in any directory. The
    table is partitioned by batch and then by `view_date`. Each batch is committed atomically.
    """
    table_dir = f"{job_dir}/views"

    def process_batch(files: DataFrame, batch: MicroBatch) -> None:
        lines = read_dump_files(spark, archive_dir, dict(files.collect()))
        writer = _parse_pageviews(repartition_oversized_files(lines)).write.partitionBy(
            "view_date"
        )
        storage.publish_once(spark, table_dir, f"batch={batch.name}", writer.parquet)

    run_batches(
        stream_dump_files(spark, archive_dir, files_per_batch),
        job_dir,
        process_batch,
        every,
    )
    views = spark.read.schema(VIEWS_SCHEMA).parquet(
        storage.make_folder(spark, table_dir)
    )
    return views.select(
        "view_date", "view_hour", "project", "page_title", "view_counts"
    )
