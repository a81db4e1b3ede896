"""Readers for the archive of hourly gzip dump files, which has one directory per day."""

import re
from collections.abc import Mapping, Sequence
from fnmatch import fnmatchcase
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide import storage
from pagetide.functions import dumps
from pagetide.operators.decoding import decode_dump_lines
from pagetide.sources import gzip_files
from pagetide.sources.tables import UNLIMITED_FILE_AGE, empty_table, literal_table

LINES_SCHEMA = "folder string, file_name string, is_oversized boolean, line_text string"
# A file is oversized above twice the load's bytes per core, with that threshold clamped to:
SMALL_FILE_BYTES = 2**20
LARGE_FILE_BYTES = 2**27
LINES_PER_RUN = 4096


def _decode_file_name(name: Column) -> Column:
    """Percent-decode a file name, which Spark reports in URI-encoded form."""
    decoded = F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    return F.when(name.contains("%"), decoded).otherwise(name)


def _day_folder(path: Column) -> Column:
    """Extract the last three directories (YYYY/MM/DD) from a file path."""
    return F.substring_index(F.substring_index(path, "/", -4), "/", 3)


def repartition_oversized_files(lines: DataFrame) -> DataFrame:
    """Repartition the lines of oversized files across all cores, without shuffling other lines.

    Gzip is not splittable, so one task must decompress a whole file. Downstream processing costs
    more, so it is distributed in chunks of consecutive lines. Files are always read in the same
    order, so a retried task produces the same chunks. Streaming DataFrames cannot generate row IDs
    and use round-robin partitioning instead.
    """
    cores = lines.sparkSession.sparkContext.defaultParallelism
    chunk_keys = (
        []
        if lines.isStreaming
        else [F.floor(F.monotonically_increasing_id() / LINES_PER_RUN)]
    )
    oversized = lines.filter("is_oversized").repartition(cores, *chunk_keys)
    return lines.filter(~F.col("is_oversized")).union(oversized).drop("is_oversized")


def day_folders(spark: SparkSession, archive_dir: str) -> list[str]:
    """List the archive's YYYY/MM/DD directories in date order."""

    def list_numeric_names(folder: str, digits: int) -> list[str]:
        names = storage.list_names(spark, f"{archive_dir}/{folder}")
        return [name for name in names if re.fullmatch(f"[0-9]{{{digits}}}", name)]

    return [
        f"{year}/{month}/{day}"
        for year in list_numeric_names("", 4)
        for month in list_numeric_names(year, 2)
        for day in list_numeric_names(f"{year}/{month}", 2)
    ]


def _find_unsupported_paths(
    spark: SparkSession, archive_uri: str, paths: Sequence[str]
) -> set[str]:
    """Return the paths that Spark's text reader cannot handle, opening files only on executors."""
    if not paths:
        return set()
    files = literal_table(spark, [(path,) for path in paths], "file_path string")
    repartitioned = files.repartition(
        min(len(paths), spark.sparkContext.defaultParallelism)
    )
    find_unsupported = partial(gzip_files.unusual_files, root_uri=archive_uri)
    return {
        row.file_path
        for row in repartitioned.mapInArrow(find_unsupported, files.schema).collect()
    }


def read_dump_files(
    spark: SparkSession, archive_dir: str, sizes: Mapping[str, int]
) -> DataFrame:
    """Read raw lines from the files in `sizes`, a mapping of archive-relative path to byte size.

    Supported files use Spark's text reader, which prunes files using filters on `folder` or
    `file_name`. The few unsupported files are streamed by Python workers.
    """
    archive_uri = storage.qualified_uri(spark, archive_dir)
    cores = spark.sparkContext.defaultParallelism
    size_threshold = min(
        max(2 * sum(sizes.values()) // cores, SMALL_FILE_BYTES), LARGE_FILE_BYTES
    )
    lines = empty_table(spark, LINES_SCHEMA)
    unsupported = _find_unsupported_paths(spark, archive_uri, list(sizes))
    if supported := sorted(sizes.keys() - unsupported):
        paths = [storage.escape_glob(f"{archive_dir}/{path}") for path in supported]
        text = spark.read.options(
            recursiveFileLookup=True, ignoreCorruptFiles=False
        ).text(paths)
        lines = lines.union(
            text.select(
                _day_folder(F.col("_metadata.file_path")),
                _decode_file_name(F.col("_metadata.file_name")),
                F.col("_metadata.file_size") > size_threshold,
                "value",
            )
        )
    if unsupported:
        rows = [(path, sizes[path] > size_threshold) for path in sorted(unsupported)]
        files = literal_table(spark, rows, "file_path string, is_oversized boolean")
        text = files.repartition(len(rows)).mapInArrow(
            partial(gzip_files.read_lines, root_uri=archive_uri),
            f"{files.schema.toDDL()}, value binary",
        )
        path_columns = _day_folder(F.col("file_path")), dumps.base_name(
            F.col("file_path")
        )
        lines = lines.union(
            text.select(*path_columns, "is_oversized", F.col("value").cast("string"))
        )
    return lines


def read_dump_lines(
    spark: SparkSession,
    archive_dir: str,
    folders: Sequence[str] | None = None,
    hour: int | None = None,
) -> DataFrame:
    """Read lines from the `.gz` files directly in `folders`, or from the whole archive if None.

    Only the requested day directories are listed, and missing ones are treated as empty. If `hour`
    is given, only files for that hour are opened.
    """
    entries = gzip_files.list_entries(
        storage.qualified_uri(spark, archive_dir), folders
    )
    sizes = {
        path: entry.size
        for path, entry in entries.items()
        if entry.is_file and fnmatchcase(entry.base_name, dumps.name_glob(hour))
    }
    return read_dump_files(spark, archive_dir, sizes)


def scan_dumps(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the whole archive as typed rows, including each row's source file name and hour."""
    storage.require_path(spark, archive_dir, "dump archive")
    return decode_dump_lines(
        repartition_oversized_files(read_dump_lines(spark, archive_dir))
    ).select(
        "file_name",
        dumps.parse_filename_hour(F.col("file_name")).alias("file_hour"),
        *dumps.DUMP_SCHEMA.names,
    )


def stream_dump_files(
    spark: SparkSession, archive_dir: str, files_per_batch: int
) -> DataFrame:
    """Stream the path and size of hourly files landing anywhere in the archive, regardless of age.

    Spark skips hidden directories such as `_old` unless they are passed explicitly. They are listed
    when the stream starts, so one created later is only picked up after a restart.
    """
    storage.require_path(spark, archive_dir, "dump archive")
    archive_uri = storage.qualified_uri(spark, archive_dir)
    hidden_dirs = [
        f"/{path}"
        for path, entry in gzip_files.list_entries(archive_uri, None).items()
        if not entry.is_file and entry.base_name.startswith(gzip_files.HIDDEN_PREFIXES)
    ]
    root = unquote(archive_uri).replace(":///", ":/", 1)
    parent, _, name = storage.escape_glob(root).rpartition("/")
    roots = [
        (name + storage.escape_glob(path)).replace(",", r"\,")
        for path in ["", *hidden_dirs]
    ]
    files = spark.readStream.load(
        f"{parent}/{{{','.join(roots)}}}",
        "binaryFile",
        "path string, modificationTime timestamp, length bigint, content binary",
        recursiveFileLookup=True,
        pathGlobFilter=dumps.NAME_GLOB,
        maxFilesPerTrigger=files_per_batch,
        maxFileAge=UNLIMITED_FILE_AGE,
    )
    is_hourly = dumps.parse_filename_hour(dumps.base_name(F.col("path"))).isNotNull()
    return files.filter(is_hourly).select(
        F.substr("path", F.lit(len(root) + 2)), "length"
    )
