"""Restore an archive of gzip dump files from a table of dump lines."""

from functools import partial

from pyspark.sql import DataFrame

from pagetide import storage, transfer


def write_dump_files(dump_lines: DataFrame, archive_dir: str) -> str:
    """Write one gzip file per `file_path` under `archive_dir` and return that directory.

    The gzip format allows concatenated members, so each task compresses the lines it reads.
    Only the compressed members are shuffled, then streamed into their output file.
    """
    archive_uri = storage.qualified_uri(dump_lines.sparkSession, archive_dir)
    files = (
        dump_lines.select("file_path", "line_text")
        .mapInArrow(transfer.compress_lines, "file_path string, member binary")
        .repartition("file_path")
        .sortWithinPartitions("file_path")
        .mapInArrow(
            partial(transfer.join_members, archive_uri=archive_uri), "file_path string"
        )
    )
    files.write.format("noop").mode("append").save()
    return archive_dir
