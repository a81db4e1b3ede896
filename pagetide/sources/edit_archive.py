"""Readers for the edit archive: newline-delimited files ordered by their path components.

Compaction writes merged files to a directory that sorts in the same position as the files it
replaces. Until those files are moved out, a manifest in that directory tells readers to skip them.
"""

import re
from collections.abc import Collection, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide import storage
from pagetide.operators.timeline import Timeline, total
from pagetide.sinks.text import ROW_BITS, row_index_in_partition
from pagetide.sources.tables import literal_table

# A file name with this suffix sorts before any other name that extends the same file name.
MERGED_MARKER = "!merged"
REPLACED_FILES_MANIFEST = "_replaces"
TASK_BYTES = 64 * 2**20


def file_sizes(spark: SparkSession, archive_dir: str) -> dict[str, int]:
    """Map each file URI to its byte size. Collects no more than Spark's own file index holds."""
    with storage.listing_per_core(spark):
        listing = spark.read.load(archive_dir, "binaryFile", recursiveFileLookup=True)
    sizes = listing.select("_metadata.file_path", "length")
    return dict(sizes.coalesce(spark.sparkContext.defaultParallelism).collect())


def coalesce_by_size(lines: DataFrame, total_bytes: int) -> DataFrame:
    """Coalesce by actual input size, since Spark adds megabytes of open cost for every file."""
    cores = lines.sparkSession.sparkContext.defaultParallelism
    return lines.coalesce(max(cores, total_bytes // TASK_BYTES))


def relative_paths(
    spark: SparkSession, archive_dir: str, uris: Sequence[str]
) -> dict[str, str]:
    """The path inside the archive of each of its files' URIs, in the archive's order."""
    root = storage.strip_scheme_and_host(
        unquote(storage.qualified_uri(spark, archive_dir))
    )
    paths = {
        uri: storage.strip_scheme_and_host(unquote(uri))[len(root) + 1 :]
        for uri in uris
    }
    return dict(sorted(paths.items(), key=lambda item: item[1].split("/")))


def replaced_files(
    spark: SparkSession, archive_dir: str, paths: Sequence[str]
) -> dict[str, list[str]]:
    """Map the output directory of each unfinished compaction to the files it replaces."""
    merged_dirs = {
        match[0] for path in paths if (match := re.match(f".*{MERGED_MARKER}", path))
    }
    manifests = {
        folder: f"{archive_dir}/{folder}/{REPLACED_FILES_MANIFEST}"
        for folder in merged_dirs
    }
    return {
        folder: storage.read_text(spark, path).split("\n")
        for folder, path in manifests.items()
        if storage.exists(spark, path)
    }


def number_lines(
    scan: DataFrame, uris: Sequence[str], skipped_uris: Sequence[str] = ()
) -> DataFrame:
    """Return each `line_text` in `uris` with its `file_no` and an increasing bigint `line_seq`.

    `line_seq` packs the file number, the split index within the file and the row index within the
    partition, so it needs neither a line count nor a shuffle. Lines from `skipped_uris` are
    dropped, and any other unlisted file in the scan raises an error.
    """
    splits_per_file = 2 ** (63 - ROW_BITS) // max(len(uris), 1)
    start = F.col("_metadata.file_block_start")
    length = F.col("_metadata.file_block_length")
    # All splits of a file have the same length, except for the last.
    split_index = (
        F.when(start + length >= F.col("_metadata.file_size"), splits_per_file - 1)
        .when(start / length < splits_per_file - 1, F.floor(start / length))
        .otherwise(
            F.raise_error(
                "Too many splits to number; raise spark.sql.files.maxPartitionBytes"
            )
        )
    )
    lines = scan.select(
        F.col("_metadata.file_path").alias("uri"),
        (F.shiftleft(split_index, ROW_BITS) + row_index_in_partition()).alias(
            "in_file"
        ),
        F.col("value").alias("line_text"),
    )
    # Normalize the join key: a hostless URI is `file:///a` in a listing but `file:/a` in a scan.
    indexed_uris = [*enumerate(uris), *((-1, uri) for uri in skipped_uris)]
    indexed_uris = [
        (file_no, uri.replace(":///", ":/", 1)) for file_no, uri in indexed_uris
    ]
    files = literal_table(scan.sparkSession, indexed_uris, "file_no bigint, uri string")
    unlisted_error = F.raise_error(
        F.concat(F.lit("This file was read but not listed: "), "uri")
    )
    line_seq = F.shiftleft(F.col("file_no") * splits_per_file, ROW_BITS) + F.col(
        "in_file"
    )
    return (
        lines.join(F.broadcast(files), "uri", "left")
        .filter(F.coalesce("file_no", unlisted_error) >= 0)
        .select("file_no", line_seq.alias("line_seq"), "line_text")
    )


def list_archive_entries(spark: SparkSession, archive_dir: str) -> set[str]:
    """Return the names of the archive's top-level files and directories, excluding hidden ones."""
    names = storage.list_names(spark, archive_dir)
    return {name for name in names if not name.startswith(("_", "."))}


def read_archive_files(
    spark: SparkSession, archive_dir: str, *, only: Collection[str] | None = None
) -> DataFrame:
    """Read the same lines as `read_archive`, including each line's zero-based `file_no`."""
    storage.require_path(spark, archive_dir, "edit archive")
    roots = [archive_dir]
    if only is not None:
        roots = [f"{archive_dir}/{storage.escape_glob(name)}" for name in only]
    with storage.listing_per_core(spark):
        scan = spark.read.text(roots, recursiveFileLookup=True)
    paths = relative_paths(spark, archive_dir, scan.inputFiles())
    replaced = set().union(
        *replaced_files(spark, archive_dir, list(paths.values())).values()
    )
    active_uris = [uri for uri, path in paths.items() if path not in replaced]
    return number_lines(scan, active_uris, list(paths.keys() - active_uris))


def read_archive(
    spark: SparkSession, archive_dir: str, *, only: Collection[str] | None = None
) -> DataFrame:
    """Read lines from a newline-delimited JSON file, or recursively from a directory of them.

    `line_seq` orders lines by file path, then by position in the file. The archiver names its
    directories so that this matches batch arrival order.
    `only` restricts the read to a subset of `list_archive_entries`. Note that compaction moves
    lines between entries.
    """
    return read_archive_files(spark, archive_dir, only=only).drop("file_no")


def read_archive_with_line_numbers(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return each `line_text` with its archive-wide `line_no` and its `file_no`, both one-based.

    `line_seq` is consecutive within a split, so a running total of per-split line counts gives
    every line's number without shuffling the text.
    """
    lines = read_archive_files(spark, archive_dir)
    lines = coalesce_by_size(lines, sum(file_sizes(spark, archive_dir).values()))
    # Materialize, because a second scan could split the files differently and change `line_seq`.
    lines = storage.materialize(lines).withColumn(
        "split", F.shiftright("line_seq", ROW_BITS)
    )
    splits = lines.groupBy("split").agg(
        F.min("line_seq").alias("first"), F.count("*").alias("n")
    )
    split_offsets = (
        Timeline.of(splits, [], ["split"]).before(earlier=total(F.col("n"))).rows
    )
    return lines.join(F.broadcast(split_offsets), "split", "left").select(
        (F.col("line_seq") - F.col("first") + F.col("earlier") + 1).alias("line_no"),
        (F.col("file_no") + 1).alias("file_no"),
        "line_text",
    )
