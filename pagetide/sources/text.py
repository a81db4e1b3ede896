"""Readers for text-based event sources: CSV exports and change feed captures."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from pagetide import storage
from pagetide.sources.tables import file_stream


def read_csv_export(
    spark: SparkSession, export_dir: str, header: Sequence[str]
) -> DataFrame:
    """Read a CSV export with one string column per name in `header`. Empty fields become null."""
    storage.require_path(spark, export_dir, "CSV export")
    schema = StructType([StructField(name, StringType()) for name in header])
    reader = spark.read.schema(schema).option("recursiveFileLookup", True)
    return reader.csv(
        export_dir,
        header=True,
        multiLine=True,
        escape='"',
        lineSep="\r\n",
        mode="FAILFAST",
    )


def stream_captures(spark: SparkSession, capture_dir: str) -> DataFrame:
    """Stream a directory of feed captures as `feed_text` rows containing complete frames.

    Captures with the feed's native LF line endings can be any size, since they are split on blank
    lines and read in parallel. A CRLF capture is read as a single row, so keep it to a few
    megabytes. The recorder should end each file on a frame boundary before moving it into the
    directory.
    """
    storage.require_path(spark, capture_dir, "folder of feed captures")
    reader = file_stream(spark)
    return reader.text(capture_dir, lineSep="\n\n", recursiveFileLookup=True).toDF(
        "feed_text"
    )
