"""Detection and fallback reading of gzip files that Spark's text reader would skip or alter.

Spark skips files whose names start with `_` or `.`, and strips a leading byte-order mark (BOM).
"""

import gzip
import io
import sys
import zlib
from codecs import BOM_UTF8
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

from pagetide.transfer import CHUNK_BYTES, resolve

HIDDEN_PREFIXES = ("_", ".")


def list_entries(
    root_uri: str, folders: Sequence[str] | None
) -> dict[str, fs.FileInfo]:
    """List entries by relative path: those directly in `folders`, or all under the root if None."""
    filesystem, root = resolve(root_uri)
    paths = [root] if folders is None else [f"{root}/{folder}" for folder in folders]
    selectors = [
        fs.FileSelector(path, True, recursive=folders is None) for path in paths
    ]
    entries = (
        entry for selector in selectors for entry in filesystem.get_file_info(selector)
    )
    return {entry.path.removeprefix(f"{root}/"): entry for entry in entries}


def unusual_files(
    batches: Iterable[pa.RecordBatch], root_uri: str
) -> Iterator[pa.RecordBatch]:
    """Keep rows whose `file_path` needs `read_lines` because the file is hidden or has a BOM."""
    filesystem, root = resolve(root_uri)

    def needs_fallback(file_path: str) -> bool:
        if file_path.rpartition("/")[2].startswith(HIDDEN_PREFIXES):
            return True
        try:
            with filesystem.open_input_stream(
                f"{root}/{file_path}", compression=None
            ) as file:
                return (
                    gzip.GzipFile(fileobj=file, mode="rb").read(len(BOM_UTF8))
                    == BOM_UTF8
                )
        except (gzip.BadGzipFile, EOFError, zlib.error):
            # Defer to Spark's reader, which reports the corrupt file by name if a query reads it.
            return False

    for batch in batches:
        mask = [
            needs_fallback(file_path) for file_path in batch["file_path"].to_pylist()
        ]
        yield batch.filter(pa.array(mask, pa.bool_()))


def read_lines(
    batches: Iterable[pa.RecordBatch], root_uri: str
) -> Iterator[pa.RecordBatch]:
    """Explode each row into one row per line of its `file_path`, with the raw bytes in `value`."""
    filesystem, root = resolve(root_uri)
    for batch in batches:
        for row_index, file_path in enumerate(batch["file_path"].to_pylist()):
            with filesystem.open_input_stream(
                f"{root}/{file_path}", compression=None
            ) as file:
                # Latin-1 round-trips every byte, while text mode splits lines on LF, CR or CRLF.
                reader = io.TextIOWrapper(
                    gzip.GzipFile(fileobj=file, mode="rb"), "latin-1"
                )
                while lines := reader.readlines(CHUNK_BYTES):
                    values = pa.array(
                        [line.removesuffix("\n").encode("latin-1") for line in lines]
                    )
                    yield batch.take([row_index] * len(lines)).append_column(
                        "value", values
                    )


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
