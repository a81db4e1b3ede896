"""Fetches hourly dump files from the publisher into the archive, on the executors."""

import logging
from collections.abc import Iterable
from datetime import date
from functools import partial
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide import storage, transfer
from pagetide.errors import PagetideError
from pagetide.functions import dumps
from pagetide.sources.tables import empty_table, literal_table

log = logging.getLogger(__name__)

# By default, fetch yesterday's files and time out a request after 30 seconds of inactivity.
FETCH_LAG_DAYS = 1
TIMEOUT_SECONDS = 30
CONNECTIONS = 8

# Failed downloads are recorded in this table inside the archive.
FAILURES_FOLDER = "_failed_downloads"
FAILURES = (
    "failed_at timestamp, address string, file_path string, reason string, error string"
)


def create_dates_df(spark: SparkSession, days: Iterable[date]) -> DataFrame:
    """Create a DataFrame with a single `dump_date` column from the given dates."""
    return literal_table(spark, [(day,) for day in days], "dump_date date")


def build_dump_manifest(days: DataFrame) -> DataFrame:
    """Return the source and archive paths of the 24 hourly files for each distinct `dump_date`."""
    day, hour = F.col("dump_date"), F.col("dump_hour")
    hours = F.explode(F.sequence(F.lit(0), F.lit(23))).alias("dump_hour")
    return (
        days.select(day)
        .dropna()
        .distinct()
        .select(day, hours)
        .select(
            dumps.archive_path(day, hour).alias("file_path"),
            day,
            hour,
            dumps.publisher_path(day, hour).alias("source_path"),
        )
    )


def landed_files(days: DataFrame, archive_dir: str) -> DataFrame:
    """List archived files for the given days, including empty files that Spark's readers skip."""
    archive_uri = storage.qualified_uri(days.sparkSession, archive_dir)
    folders = days.select(
        F.date_format("dump_date", dumps.ARCHIVE_DIR_FORMAT).alias("folder")
    )
    list_files = partial(transfer.list_folders, archive_uri=archive_uri)
    return (
        folders.dropna()
        .distinct()
        .mapInArrow(list_files, "file_path string, size_bytes bigint")
    )


def validate_base_url(base_url: str) -> None:
    if not urlsplit(base_url).scheme:
        raise PagetideError(
            f"{base_url!r} is no address; it should start like https://"
        )


def download_files(
    files: DataFrame,
    base_url: str,
    archive_dir: str,
    *,
    connections: int = CONNECTIONS,
    timeout: float = TIMEOUT_SECONDS,
) -> DataFrame:
    """Download each `source_path` to its `file_path` and return the rows with their results.

    Successful downloads have a `line_count`. Failed ones have an `error` and a `reason` (not_found,
    damaged_copy or request_failed) and are recorded for `failed_downloads`. A request times out
    after `timeout` seconds of inactivity, and a failure does not stop other downloads. Concurrent
    requests are limited to `connections` to avoid overloading the publisher.
    """
    spark = files.sparkSession
    base_url = base_url.rstrip("/")
    archive_uri = storage.qualified_uri(
        spark, storage.require_shared_storage(spark, archive_dir)
    )
    download = partial(
        transfer.download_batches,
        base_url=base_url,
        archive_uri=archive_uri,
        timeout=timeout,
    )
    attempts = files.repartition(connections).mapInArrow(
        download,
        f"{files.schema.toDDL()}, line_count bigint, reason string, error string",
    )
    attempts, num_failed = storage.materialize_measured(attempts, F.count("error"))
    if num_failed:
        url = F.concat(F.lit(f"{base_url}/"), "source_path").alias("address")
        failed = attempts.filter("error IS NOT NULL").select(
            F.current_timestamp().alias("failed_at"),
            url,
            "file_path",
            "reason",
            "error",
        )
        failed.hint("rebalance").write.mode("append").parquet(
            f"{archive_dir}/{FAILURES_FOLDER}"
        )
        log.warning(
            "%d downloads failed; see %s/%s", num_failed, archive_dir, FAILURES_FOLDER
        )
    return attempts


def failed_downloads(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the archive's full history of failed downloads, with timestamp, URL and reason."""
    if not storage.exists(spark, f"{archive_dir}/{FAILURES_FOLDER}"):
        return empty_table(spark, FAILURES)
    return spark.read.schema(FAILURES).parquet(
        f"{archive_dir}/{FAILURES_FOLDER}/*.parquet"
    )


def fetch_dumps(
    days: DataFrame, base_url: str, archive_dir: str, **options
) -> DataFrame:
    """Fetch the files missing from the archive for each `dump_date` and return each file's status.

    The result is the manifest with an `outcome` (skipped, fetched or failed), the `line_count` of
    each fetched file and the `error` of each failed one. `options` are passed to `download_files`.
    """
    validate_base_url(base_url)
    # Materialize before downloading so a retried task cannot treat this run's files as preexisting.
    manifest = storage.materialize(
        build_dump_manifest(days).join(
            landed_files(days, archive_dir), "file_path", "left"
        )
    )
    is_missing = F.col("size_bytes").isNull()
    missing = manifest.filter(is_missing).drop("size_bytes")
    outcome = F.when(F.col("error").isNull(), "fetched").otherwise("failed")
    skipped = manifest.filter(~is_missing).withColumn("outcome", F.lit("skipped"))
    return (
        download_files(missing, base_url, archive_dir, **options)
        .withColumn("outcome", outcome)
        .unionByName(skipped, allowMissingColumns=True)
        .select(*missing.columns, "outcome", "line_count", "error")
    )
