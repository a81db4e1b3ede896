"""Shared file system utilities: directory listing, atomic publishing and intermediate tables."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from functools import partial
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pagetide.errors import MissingInputError, UnsafeLocationError

_table_folder: ContextVar[str | None] = ContextVar("table_folder", default=None)
_row_counts: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()
_shared_folders: set[tuple[str, str]] = set()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    # getattr needs one JVM lookup, whereas dotted access would do a class lookup per segment.
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def require_path(spark: SparkSession, path: str, what: str) -> None:
    """Raise `MissingInputError` if `path` does not exist. `what` describes the expected input."""
    if not exists(spark, path):
        raise MissingInputError(f"There is no {what} at {path}")


def make_folder(spark: SparkSession, path: str) -> str:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.mkdirs(hadoop_path)
    return path


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the absolute, percent-encoded URI of `path`, which resolves the same on every node."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().toASCIIString().rstrip("/")


def strip_scheme_and_host(uri: str) -> str:
    """Remove the scheme and host from a URI."""
    return re.sub(r"^[\w+.-]+:(//[^/]*)?", "", uri)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in `path`, since Spark's readers treat paths as glob patterns."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def move(spark: SparkSession, source: str, target: str) -> None:
    filesystem, target_path = _resolve_hadoop_path(spark, target)
    filesystem.mkdirs(target_path.getParent())
    if not filesystem.rename(_resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"Could not move {source} to {target}")


def set_modification_time(spark: SparkSession, path: str, epoch_seconds: int) -> None:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.setTimes(hadoop_path, epoch_seconds * 1000, -1)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(filesystem.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(filesystem.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names directly in `folder`, or an empty list if it does not exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in filesystem.listStatus(hadoop_path)
    )


@contextmanager
def listing_per_core(spark: SparkSession) -> Iterator[None]:
    """Cap file listing at one task per core, rather than per path, for readers in this context."""
    conf_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    previous = spark.conf.get(conf_key)
    spark.conf.set(conf_key, min(spark.sparkContext.defaultParallelism, int(previous)))
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous)


@contextmanager
def own_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Create a uniquely named temporary directory and delete it on exit."""
    path = make_folder(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
    try:
        yield path
    finally:
        filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
        filesystem.delete(hadoop_path, True)


def publish_once(
    spark: SparkSession, parent: str, name: str, write: Callable[[str], None]
) -> bool:
    """Publish the directory `parent/name` atomically and at most once.

    `write` populates a hidden staging directory, which Spark's readers skip, and the output is then
    renamed into place. Returns False without calling `write` if the target already exists. Like a
    streaming checkpoint, this requires a file system with atomic renames.
    """
    filesystem, target = _resolve_hadoop_path(spark, f"{parent}/{name}")
    if filesystem.exists(target):
        return False
    with own_folder(spark, parent, "_staging") as staging_dir:
        write(f"{staging_dir}/{name}")
        _, staged_path = _resolve_hadoop_path(spark, f"{staging_dir}/{name}")
        # Check again: if the target was created concurrently, the rename would nest inside it.
        if filesystem.exists(target) or not filesystem.rename(staged_path, target):
            raise OSError(f"Could not publish {parent}/{name}")
    return True


def _is_one_machine(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def require_shared_storage(spark: SparkSession, folder: str) -> str:
    """Return `folder`, raising if it is a local path whose files an executor cannot read."""
    cache_key = spark.sparkContext.applicationId, folder
    if _is_one_machine(spark) or cache_key in _shared_folders:
        return folder
    if qualified_uri(spark, folder).startswith("file:"):
        with own_folder(spark, folder, "probe") as probe_dir:
            write_text(spark, f"{probe_dir}/probe", "probe")
            if spark.read.option("ignoreMissingFiles", True).text(probe_dir).isEmpty():
                raise UnsafeLocationError(
                    f"The executors do not share the folder {folder}"
                )
    _shared_folders.add(cache_key)
    return folder


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not _is_one_machine(spark):
            raise UnsafeLocationError(
                "Set spark.checkpoint.dir to a folder all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="pagetide-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/pagetide-{sc.applicationId}"


def _scratch_parent(spark: SparkSession) -> str:
    return _table_folder.get() or require_shared_storage(spark, _scratch_root(spark))


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new, empty folder below `spark.checkpoint.dir`."""
    return make_folder(spark, f"{_scratch_parent(spark)}/{label}-{uuid.uuid4().hex}")


@contextmanager
def short_lived_tables(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Scope scratch tables and directories to this context, deleting them on exit.

    Yields a function for materializing results that must outlive the context. Iterative and
    streaming jobs use this so intermediate tables do not accumulate in the checkpoint directory.
    """
    parent_dir = _scratch_parent(spark)
    with own_folder(spark, parent_dir, "steps") as folder:
        token = _table_folder.set(folder)
        try:
            yield partial(_store, folder=parent_dir)
        finally:
            _table_folder.reset(token)


def _store_with_metric(
    rows: DataFrame, folder: str, metric: Column
) -> tuple[DataFrame, Any]:
    path = f"{folder}/table-{uuid.uuid4().hex}"
    observation = Observation()
    rows.observe(observation, F.count("*"), metric.alias("value")).write.parquet(path)
    materialized = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _row_counts[materialized], metric_value = observation.get.values()
    return materialized, metric_value


def _store(rows: DataFrame, folder: str) -> DataFrame:
    return _store_with_metric(rows, folder, F.count("*"))[0]


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once into a table below `spark.checkpoint.dir` and return that table.

    The copy cuts the lineage, outlives any executor and tells the optimizer its true size.
    """
    return (
        rows
        if rows in _row_counts
        else _store(rows, _scratch_parent(rows.sparkSession))
    )


def materialize_measured(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize `rows` and return the table with an aggregate `metric` observed on write."""
    if rows in _row_counts:
        return rows, rows.agg(metric).collect()[0][0]
    return _store_with_metric(rows, _scratch_parent(rows.sparkSession), metric)


def row_count(rows: DataFrame) -> int:
    """Return the row count, using the cached count of a materialized table to avoid a Spark job."""
    return _row_counts[rows] if rows in _row_counts else rows.count()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` and unpersist on exit. Partitions lost with an executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
