"""Detects missing and corrupt files in the dump archive and downloads them again."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide import storage, transfer
from pagetide.jobs.fetch import validate_base_url, download_files, build_dump_manifest


def _with_integrity_status(files: DataFrame, archive_uri: str) -> DataFrame:
    """Add each file's integrity status as `found`, and a `line_count` for valid files."""
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    inspect = partial(transfer.inspect_files, archive_uri=archive_uri)
    schema = f"{files.schema.toDDL()}, found string, line_count bigint"
    return storage.materialize(
        files.repartition(parallelism).mapInArrow(inspect, schema)
    )


def repair_archive(
    days: DataFrame, base_url: str, archive_dir: str, **options
) -> DataFrame:
    """Make the 24 files of each `dump_date` complete gzip files, as far as the publisher allows.

    Every file is decompressed to its end on the executors, and `found` to be sound, missing, empty,
    not_gzip or cut_off. Sound ones are left untouched. Damaged ones are renamed to end in
    `.damaged`, so that their day loads even if no sound copy arrives. The `outcome` is kept,
    repaired or failed; a failed file has a `reason` and an `error_text`, and any other the
    `line_count` of what is now in the archive. The `options` are those of `download_files`.
    """
    validate_base_url(base_url)
    archive_uri = storage.qualified_uri(days.sparkSession, archive_dir)
    # Materialized before any changes so a retried task cannot report a file's post-repair status.
    files = _with_integrity_status(build_dump_manifest(days), archive_uri)
    corrupt = files.filter(~F.col("found").isin("sound", "missing")).select("file_path")
    quarantine_files = partial(transfer.set_aside_files, archive_uri=archive_uri)
    corrupt.mapInArrow(quarantine_files, corrupt.schema).write.format("noop").mode(
        "append"
    ).save()

    to_download = files.filter("found != 'sound'").select(
        "file_path", "source_path", "found"
    )
    attempts = download_files(to_download, base_url, archive_dir, **options)
    downloaded = attempts.filter("error IS NULL").select(
        "file_path", F.col("found").alias("was")
    )
    repaired = (
        _with_integrity_status(downloaded, archive_uri)
        .drop("found")
        .withColumnRenamed("was", "found")
    )
    failed = attempts.filter("error IS NOT NULL").withColumnRenamed(
        "error", "error_text"
    )
    return (
        files.filter("found = 'sound'")
        .withColumn("outcome", F.lit("kept"))
        .unionByName(
            repaired.withColumn("outcome", F.lit("repaired")), allowMissingColumns=True
        )
        .unionByName(
            failed.withColumn("outcome", F.lit("failed")), allowMissingColumns=True
        )
        .select("file_path", "found", "outcome", "reason", "error_text", "line_count")
    )
