"""Compact an edit archive's small files into larger ones, preserving line order."""

import logging
import math
import re
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide import storage, transfer
from pagetide.operators.timeline import Timeline, total
from pagetide.sinks.text import write_line_files
from pagetide.sources import edit_archive
from pagetide.sources.edit_archive import MERGED_MARKER, REPLACED_FILES_MANIFEST
from pagetide.sources.tables import literal_table

log = logging.getLogger(__name__)

TARGET_BYTES = 256 * 2**20
# Replaced files are moved to this directory, which readers ignore. Cleanup is left to the operator.
REPLACED_FOLDER = "_replaced"
# Up to this many files, moving them on the driver is faster than launching a Spark job.
FEW_FILES = 32


class _ArchiveFile(NamedTuple):
    uri: str
    path: str
    size: int

    def fits(self, target_bytes: int) -> bool:
        """Check whether the file size is between 50% and 100% of `target_bytes`.

        Merged files use the planned size in their name, as the actual size can be off by a line.
        """
        size_match = re.search(rf"{MERGED_MARKER}/\d+-of-(\d+)-bytes[^/]*$", self.path)
        return (
            target_bytes / 2
            <= (int(size_match[1]) if size_match else self.size)
            <= target_bytes
        )


@dataclass(frozen=True)
class CompactionResult:
    """Number of files replaced and written by a compaction."""

    files_replaced: int
    files_written: int


def _list_files(spark: SparkSession, archive_dir: str) -> list[_ArchiveFile]:
    sizes = edit_archive.file_sizes(spark, archive_dir)
    paths = edit_archive.relative_paths(spark, archive_dir, list(sizes))
    return [_ArchiveFile(uri, path, sizes[uri]) for uri, path in paths.items()]


def _runs_to_merge(
    files: list[_ArchiveFile], target_bytes: int
) -> list[list[_ArchiveFile]]:
    """Group consecutive files outside the target size range into runs to compact.

    An undersized run is extended to include the next file.
    """
    runs, run_bytes = [[]], 0
    for file in files:
        if not file.fits(target_bytes) or 0 < run_bytes < target_bytes / 2:
            runs[-1].append(file)
            run_bytes += file.size
        elif run_bytes:
            runs.append([])
            run_bytes = 0
    return [run for run in runs if len(run) > 1 or run and run[0].size > target_bytes]


def _plan_output_files(run: list[_ArchiveFile], target_bytes: int) -> tuple[int, int]:
    """Return the number of output files for a run and the planned size of each, in bytes."""
    run_bytes = sum(file.size for file in run)
    num_files = math.ceil(run_bytes / target_bytes)
    return num_files, math.ceil(run_bytes / num_files)


def _read_lines(
    spark: SparkSession, archive_dir: str, files: list[_ArchiveFile]
) -> DataFrame:
    paths = [storage.escape_glob(f"{archive_dir}/{file.path}") for file in files]
    with storage.listing_per_core(spark):
        raw_df = spark.read.text(paths, recursiveFileLookup=True)
    lines_df = edit_archive.number_lines(raw_df, [file.uri for file in files])
    return edit_archive.coalesce_by_size(lines_df, sum(file.size for file in files))


def _write_merged(
    lines_df: DataFrame, runs: list[list[_ArchiveFile]], target_bytes: int, folder: str
) -> None:
    """Split each run into evenly sized files in `folder/<run index>`, using a distributed running total."""
    run_plans = [
        (run_index, *_plan_output_files(run, target_bytes))
        for run_index, run in enumerate(runs)
    ]
    file_plans = (plan for plan, run in zip(run_plans, runs) for _ in run)
    rows = [(file_no, *plan) for file_no, plan in enumerate(file_plans)]
    plan_df = literal_table(
        lines_df.sparkSession, rows, "file_no long, run long, count long, aim long"
    )
    lines_df = lines_df.join(F.broadcast(plan_df), "file_no", "left")
    cumulative_bytes = total(F.octet_length("line_text") + 1)
    offsets_df = (
        Timeline.of(lines_df, ["run"], ["line_seq"])
        .before(offset=cumulative_bytes)
        .rows
    )
    output_index = F.least(F.floor(F.col("offset") / F.col("aim")), F.col("count") - 1)
    output_path = F.format_string(
        "%d/%09d-of-%d-bytes.jsonl", "run", output_index, "aim"
    )
    write_line_files(offsets_df, folder, output_path)


def _publish(
    spark: SparkSession, archive_dir: str, run: list[_ArchiveFile], staging_dir: str
) -> str:
    """Publish `staging_dir` as the replacement for a run and return its archive-relative path."""
    merged_path = run[-1].path + MERGED_MARKER
    parent, _, name = f"{archive_dir}/{merged_path}".rpartition("/")
    storage.write_text(
        spark,
        f"{staging_dir}/{REPLACED_FILES_MANIFEST}",
        "\n".join(file.path for file in run),
    )
    if not storage.publish_once(
        spark, parent, name, partial(storage.move, spark, staging_dir)
    ):
        raise FileExistsError(f"Another compaction has published {parent}/{name}")
    return merged_path


def _move_to_replaced(spark: SparkSession, archive_dir: str, paths: list[str]) -> None:
    """Move files to `REPLACED_FOLDER`, skipping any that no longer exist."""
    moves = [(path, f"{REPLACED_FOLDER}/{path}") for path in paths]
    archive_uri = storage.qualified_uri(spark, archive_dir)
    if len(moves) > FEW_FILES and transfer.can_reach(archive_uri):
        moves_df = literal_table(spark, moves, "source string, target string")
        moves_df = moves_df.repartition(spark.sparkContext.defaultParallelism, "source")
        move_files = partial(transfer.move_files, root_uri=archive_uri)
        moves_df.mapInArrow(move_files, moves_df.schema).write.format("noop").mode(
            "append"
        ).save()
    else:
        for source, target in moves:
            if storage.exists(spark, f"{archive_dir}/{source}"):
                storage.move(
                    spark, f"{archive_dir}/{source}", f"{archive_dir}/{target}"
                )


def _finalize_compactions(
    spark: SparkSession, archive_dir: str, paths: list[str]
) -> bool:
    """Finalize compactions whose merged files are published. Return whether any were pending."""
    pending = edit_archive.replaced_files(spark, archive_dir, paths)
    _move_to_replaced(
        spark,
        archive_dir,
        [path for replaced_paths in pending.values() for path in replaced_paths],
    )
    # Move the manifests last: readers need them until every file they list has been moved.
    _move_to_replaced(
        spark,
        archive_dir,
        [f"{folder}/{REPLACED_FILES_MANIFEST}" for folder in pending],
    )
    return bool(pending)


def compact_archive(
    spark: SparkSession, archive_dir: str, target_bytes: int = TARGET_BYTES
) -> CompactionResult:
    """Compact files to between 50% and 100% of `target_bytes`, with a tolerance of one line.

    Files already in that range are skipped, as is a trailing small file. Each run of other files is
    replaced atomically, so `read_archive` sees every line exactly once and in order even if the job
    is interrupted. The archiver may append concurrently, but only one compaction may run at a time.
    """
    storage.require_path(spark, archive_dir, "edit archive")
    files = _list_files(spark, archive_dir)
    if _finalize_compactions(spark, archive_dir, [file.path for file in files]):
        files = _list_files(spark, archive_dir)
    runs = _runs_to_merge(files, target_bytes)
    if runs:
        lines_df = _read_lines(
            spark, archive_dir, [file for run in runs for file in run]
        )
        with storage.own_folder(spark, archive_dir, "_staging") as staging_dir:
            with storage.short_lived_tables(spark):
                _write_merged(lines_df, runs, target_bytes, staging_dir)
            merged_paths = [
                _publish(spark, archive_dir, run, f"{staging_dir}/{run_index}")
                for run_index, run in enumerate(runs)
            ]
        _finalize_compactions(spark, archive_dir, merged_paths)
    files_replaced = sum(map(len, runs))
    files_written = sum(_plan_output_files(run, target_bytes)[0] for run in runs)
    log.info(
        "Merged %d files of %s into %d", files_replaced, archive_dir, files_written
    )
    return CompactionResult(files_replaced, files_written)
