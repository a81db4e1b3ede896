"""Starts streaming queries and waits for them to terminate."""

import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from pagetide import storage
from pagetide.errors import UnsafeLocationError
from pagetide.sinks.parquet import read_back

# Late events are never dropped, so state is never evicted. Use RocksDB to keep it on disk.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class MicroBatch:
    """Identifies a micro-batch. Both fields stay the same when it is replayed after a restart.

    `number` is the zero-based batch ID within a stream. `name` is unique across streams and sorts
    in arrival order, so multiple streams can use it as a directory name under a shared path.
    """

    number: int
    name: str


@contextmanager
def _use_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _run_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    job_dir: str,
    every: str | None = None,
) -> None:
    """Run a streaming query with its checkpoint in `job_dir`.

    By default, the query processes all available input and stops. If `every` is set, such as
    "10 seconds", it triggers at that interval until it is stopped or interrupted.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = writer.trigger(**trigger).option(
        "checkpointLocation", f"{job_dir}/_checkpoint"
    )
    with _use_default_settings(spark, STATE_STORE_SETTINGS):
        query = writer.start()
    # Wait in a separate thread, because an interrupt would break this thread's in-flight JVM call.
    with ThreadPoolExecutor(max_workers=1) as pool:
        try:
            pool.submit(query.awaitTermination).result()
        finally:
            query.stop()


def append_to_table(
    stream: DataFrame,
    job_dir: str,
    table_name: str,
    *partition_by: str,
    every: str | None = None,
) -> DataFrame:
    """Append a stream exactly once to the Parquet table `job_dir/table_name`, and return the table."""
    table_dir = f"{job_dir}/{table_name}"
    writer = stream.writeStream.format("parquet").option("path", table_dir)
    _run_query(stream.sparkSession, writer.partitionBy(*partition_by), job_dir, every)
    return read_back(stream, table_dir)


def _get_or_create_stream_name(spark: SparkSession, job_dir: str) -> str:
    """Return the stream name stored in the checkpoint, generating it on the job's first run."""
    name_dir = f"{job_dir}/_checkpoint/name"
    if not storage.list_names(spark, name_dir):
        # Without a checkpoint, batch IDs would restart at 0 and collide with stored batches.
        if set(storage.list_names(spark, job_dir)) - {"_checkpoint"}:
            raise UnsafeLocationError(
                f"{job_dir} has content but no checkpoint; use a new folder"
            )
        started_at = datetime.now(timezone.utc)
        storage.make_folder(
            spark, f"{name_dir}/{started_at:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        )
    return storage.list_names(spark, name_dir)[0]


def run_batches(
    stream: DataFrame,
    job_dir: str,
    process_batch: Callable[[DataFrame, MicroBatch], object],
    every: str | None = None,
) -> None:
    """Call `process_batch` on each micro-batch of `stream`. Aggregations emit only updated rows.

    The last batch is replayed after a failure, so `process_batch` must be idempotent.
    """
    spark = stream.sparkSession
    stream_name = _get_or_create_stream_name(spark, job_dir)

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        with storage.short_lived_tables(spark):
            process_batch(
                batch_df, MicroBatch(batch_id, f"{stream_name}-{batch_id:010d}")
            )

    writer = stream.writeStream.outputMode("update").foreachBatch(on_batch)
    _run_query(spark, writer, job_dir, every)
