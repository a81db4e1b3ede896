"""File transfers that run inside Spark tasks, against storage that all executors share.

Transfers stream their data and are idempotent, since Spark may run a task more than once.
"""

import gzip
import sys
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, suppress
from http.client import HTTPException, IncompleteRead
from itertools import groupby
from operator import itemgetter
from pathlib import PurePosixPath
from typing import BinaryIO
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import cloudpickle

USER_AGENT = "pagetide"
CHUNK_BYTES = 2**20
GATHER_BYTES = 2**24
GZIP_MAGIC = b"\x1f\x8b"
DAMAGE_ERRORS = (gzip.BadGzipFile, EOFError, zlib.error, IncompleteRead)
TRANSFER_ERRORS = (*DAMAGE_ERRORS, OSError, HTTPException)


def resolve(root_uri: str, relative: str = "") -> tuple[fs.FileSystem, str]:
    """Return the filesystem for `root_uri` and the full path of `relative` under that root."""
    relative_path = PurePosixPath(relative)
    if relative_path.is_absolute() or ".." in relative_path.parts:
        raise ValueError(f"{relative!r} is not a path inside the archive")
    filesystem, root = fs.FileSystem.from_uri(root_uri.replace("s3a://", "s3://", 1))
    return filesystem, "/".join([root, *relative_path.parts])


def can_reach(folder_uri: str) -> bool:
    """Return whether Arrow can access the folder. Some mounts and credentials are Hadoop-only."""
    try:
        filesystem, path = resolve(folder_uri)
        return filesystem.get_file_info(path).type == fs.FileType.Directory
    except (OSError, pa.ArrowException):
        return False


@contextmanager
def _open_atomic(
    root_uri: str, relative: str, attempt_prefix: str = ""
) -> Iterator[BinaryIO]:
    """Open a unique temporary file for writing and rename it to the final path only on success."""
    filesystem, path = resolve(root_uri, relative)
    folder, _, name = path.rpartition("/")
    filesystem.create_dir(folder)
    temp_path = f"{folder}/{attempt_prefix}{name}.{uuid.uuid4().hex}.tmp"
    try:
        with filesystem.open_output_stream(temp_path, compression=None) as output:
            yield output
        filesystem.move(temp_path, path)
    except BaseException:
        with suppress(OSError):
            filesystem.delete_file(temp_path)
        raise


class _TeeReader:
    """Reads from `source` and writes each chunk it reads to `copy`."""

    def __init__(self, source: BinaryIO, copy: BinaryIO):
        self._source, self._copy = source, copy

    def read(self, size: int) -> bytes:
        chunk = self._source.read(size)
        self._copy.write(chunk)
        return chunk


def _count_lines(gzip_stream) -> int:
    line_count, last_byte = 0, b"\n"
    with gzip.GzipFile(fileobj=gzip_stream, mode="rb") as reader:
        while chunk := reader.read(CHUNK_BYTES):
            line_count, last_byte = line_count + chunk.count(b"\n"), chunk[-1:]
    return line_count + (last_byte != b"\n")


def download(url: str, archive_uri: str, file_path: str, timeout: float) -> int:
    """Download a gzip file unchanged and return its line count.

    Counting lines decompresses the stream, so a truncated or corrupt file is never committed.
    """
    response = urlopen(
        Request(url, headers={"User-Agent": USER_AGENT}), timeout=timeout
    )
    with response, _open_atomic(archive_uri, file_path) as output:
        line_count = _count_lines(_TeeReader(response, output))
        content_length = response.headers.get("Content-Length", "")
        if content_length.isdigit() and int(content_length) != output.tell():
            raise EOFError(f"Received {output.tell()} of {content_length} bytes")
        if not output.tell():
            raise EOFError("Received no bytes")
    return line_count


def _classify_failure(error: Exception) -> str:
    is_http_not_found = isinstance(error, HTTPError) and error.code in (404, 410)
    if is_http_not_found or isinstance(
        getattr(error, "reason", None), FileNotFoundError
    ):
        return "not_found"
    return "damaged_copy" if isinstance(error, DAMAGE_ERRORS) else "request_failed"


def download_batches(
    batches: Iterable[pa.RecordBatch], base_url: str, archive_uri: str, timeout: float
) -> Iterator[pa.RecordBatch]:
    """Download each `source_path` to its `file_path`; add `line_count`, or `reason` and `error`."""
    result_fields = {
        "line_count": pa.int64(),
        "reason": pa.string(),
        "error": pa.string(),
    }

    def try_download(row: dict) -> tuple:
        url = f"{base_url}/{row['source_path']}"
        try:
            return download(url, archive_uri, row["file_path"], timeout), None, None
        except TRANSFER_ERRORS as error:
            return None, _classify_failure(error), f"{type(error).__name__}: {error}"

    return (
        _append_result_columns(batch, try_download, result_fields) for batch in batches
    )


def _append_result_columns(
    batch: pa.RecordBatch,
    process_row: Callable[[dict], tuple],
    result_fields: dict[str, pa.DataType],
) -> pa.RecordBatch:
    results = pa.array(
        list(map(process_row, batch.to_pylist())), pa.struct(result_fields)
    )
    return pa.record_batch(
        batch.columns + results.flatten(), [*batch.schema.names, *result_fields]
    )


def inspect_files(
    batches: Iterable[pa.RecordBatch], archive_uri: str
) -> Iterator[pa.RecordBatch]:
    """Validate each `file_path`, adding its status as `found` and, if valid, its `line_count`."""

    def inspect_file(row: dict) -> tuple:
        filesystem, path = resolve(archive_uri, row["file_path"])
        if not filesystem.get_file_info(path).is_file:
            return "missing", None
        with filesystem.open_input_file(path) as input_file:
            header = input_file.read_at(len(GZIP_MAGIC), 0)
            if not header or not GZIP_MAGIC.startswith(header):
                return "not_gzip" if header else "empty", None
            try:
                input_file.seek(0)
                return "sound", _count_lines(input_file)
            except DAMAGE_ERRORS:
                return "cut_off", None

    result_fields = {"found": pa.string(), "line_count": pa.int64()}
    return (
        _append_result_columns(batch, inspect_file, result_fields) for batch in batches
    )


def set_aside_files(
    batches: Iterable[pa.RecordBatch], archive_uri: str
) -> Iterator[pa.RecordBatch]:
    """Quarantine each existing `file_path` by renaming it with a suffix that loads ignore."""
    for batch in batches:
        for file_path in batch["file_path"].to_pylist():
            filesystem, path = resolve(archive_uri, file_path)
            with suppress(FileNotFoundError):
                filesystem.move(path, f"{path}.{uuid.uuid4().hex}.damaged")
        yield batch


def move_files(
    batches: Iterable[pa.RecordBatch], root_uri: str
) -> Iterator[pa.RecordBatch]:
    """Move each existing `source` to its `target`, raising if the target already exists."""
    # Without this check, a task that cannot access the folder would treat all its files as moved.
    if not can_reach(root_uri):
        raise FileNotFoundError(f"This executor cannot reach {root_uri}")
    filesystem, root = resolve(root_uri)
    for batch in batches:
        for row in batch.to_pylist():
            source = f"{root}/{row['source']}"
            target = f"{root}/{row['target']}"
            target_info, source_info = filesystem.get_file_info([target, source])
            if source_info.is_file:
                if target_info.type != fs.FileType.NotFound:
                    raise FileExistsError(f"Could not move {source} to {target}")
                filesystem.create_dir(target.rpartition("/")[0])
                filesystem.move(source, target)
            if isinstance(filesystem, fs.LocalFileSystem):
                with suppress(FileNotFoundError):
                    filesystem.move(_checksum_path(source), _checksum_path(target))
        yield batch


def _checksum_path(path: str) -> str:
    """Return the path of the `.crc` checksum file that Hadoop writes next to a local file."""
    folder, _, name = path.rpartition("/")
    return f"{folder}/.{name}.crc"


def list_folders(
    batches: Iterable[pa.RecordBatch], archive_uri: str
) -> Iterator[pa.RecordBatch]:
    """List the `file_path` and `size_bytes` of every file in each `folder`, non-recursively."""
    schema = pa.schema({"file_path": pa.string(), "size_bytes": pa.int64()})
    for batch in batches:
        for folder in batch["folder"].to_pylist():
            filesystem, path = resolve(archive_uri, folder)
            files = [
                {"file_path": f"{folder}/{entry.base_name}", "size_bytes": entry.size}
                for entry in filesystem.get_file_info(
                    fs.FileSelector(path, allow_not_found=True)
                )
                if entry.is_file
            ]
            yield pa.RecordBatch.from_pylist(files, schema)


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine record batches into tables of roughly `GATHER_BYTES` each."""
    buffered_batches, buffered_bytes = [], 0
    for batch in batches:
        buffered_batches.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= GATHER_BYTES:
            yield pa.Table.from_batches(buffered_batches)
            buffered_batches, buffered_bytes = [], 0
    if buffered_batches:
        yield pa.Table.from_batches(buffered_batches)


def compress_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress each chunk of lines into one gzip `member` per `file_path`."""
    for table in _coalesce_batches(batches):
        by_file = table.group_by("file_path", use_threads=False).aggregate(
            [("line_text", "list")]
        )
        texts = pc.binary_join(by_file["line_text_list"], "\n").cast(pa.binary())
        members = [
            gzip.compress(text.as_py() + b"\n", compresslevel=1, mtime=0)
            for text in texts
        ]
        yield pa.record_batch(
            {"file_path": by_file["file_path"].to_pylist(), "member": members}
        )


def join_members(
    batches: Iterable[pa.RecordBatch], archive_uri: str
) -> Iterator[pa.RecordBatch]:
    """Concatenate gzip members into their target files. Input must be sorted by `file_path`."""
    members = (row for batch in batches for row in batch.to_pylist())
    for file_path, rows in groupby(members, itemgetter("file_path")):
        with _open_atomic(archive_uri, file_path) as output:
            for row in rows:
                output.write(row["member"])
        yield pa.record_batch({"file_path": [file_path]})


def _join_lines_by_file(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Buffer]]:
    """Yield each `file_path` in each batch with its `line` values joined by newlines."""
    for batch in batches:
        path_runs = pc.run_end_encode(batch["file_path"])
        lines = batch["line"]
        by_file = pa.ListArray.from_arrays([0, *path_runs.run_ends.to_pylist()], lines)
        texts = pc.binary_join(by_file, pa.scalar(b"\n", lines.type))
        yield from zip(
            path_runs.values.to_pylist(), (text.as_buffer() for text in texts)
        )


def write_lines(
    batches: Iterable[pa.RecordBatch], root_uri: str
) -> Iterator[pa.RecordBatch]:
    """Write the bytes of each `line` to its target file. Input must be sorted by `file_path`."""
    for file_path, chunks in groupby(_join_lines_by_file(batches), itemgetter(0)):
        # The dot prefix makes Spark readers skip any temporary file left by a killed task.
        with _open_atomic(root_uri, file_path, attempt_prefix=".") as output:
            for _, text in chunks:
                output.writelines([text, b"\n"])
        yield pa.record_batch({"file_path": [file_path]})


# Serialize this module with each task so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
