"""Event topics between the relay and its consumers, backed by Kafka or, without a broker, by files.

Both backends accept rows with a binary `payload` and return streams of `partition_id`,
`record_offset`, `appended_at` and `payload`. `FileHandOff` carries only the `payload`.
"""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide import storage
from pagetide.functions.dates import from_epoch_micros
from pagetide.sinks.text import row_index_in_partition
from pagetide.sources.tables import BATCH_BYTES, SCHEMAS, file_stream
from pagetide.streaming.runner import MicroBatch, append_to_table

# Require acks from all in-sync replicas; retry a send up to three times with a one-second backoff.
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "3",
    "kafka.retry.backoff.ms": "1000",
}


def _as_utc(timestamp: Column) -> Column:
    return from_epoch_micros(F.unix_micros(timestamp))


class Topic(Protocol):
    """Publish/subscribe interface used by the relay and its consumers."""

    def publish(self, records: DataFrame, batch: MicroBatch) -> None:
        """Append the `payload` of each row as one unkeyed record."""

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Stream records from the earliest offset, or resume from the consumer's checkpoint."""


@dataclass(frozen=True)
class FileHandOff:
    """Passes payloads between streams as Parquet files, without partitions or offsets."""

    path: str

    def publish(self, records: DataFrame, batch: MicroBatch) -> None:
        write = records.select("payload").write.parquet
        storage.publish_once(records.sparkSession, self.path, batch.name, write)

    def subscribe(self, spark: SparkSession) -> DataFrame:
        reader = file_stream(spark, BATCH_BYTES).schema("payload binary")
        return reader.parquet(
            storage.make_folder(spark, self.path), recursiveFileLookup=True
        )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet on shared storage. A replayed batch is published exactly once."""

    path: str
    batch_bytes: int = BATCH_BYTES

    def publish(self, records: DataFrame, batch: MicroBatch) -> None:
        records_with_offsets = records.select(
            F.spark_partition_id().cast("bigint").alias("partition_id"),
            (row_index_in_partition() + (batch.number << 33)).alias("record_offset"),
            _as_utc(F.current_timestamp()).alias("appended_at"),
            "payload",
        )
        storage.publish_once(
            records.sparkSession,
            self.path,
            batch.name,
            records_with_offsets.write.parquet,
        )

    def subscribe(self, spark: SparkSession) -> DataFrame:
        return self._open(spark, file_stream(spark, self.batch_bytes))

    def read(self, spark: SparkSession) -> DataFrame:
        """Return all records published so far as a batch DataFrame."""
        return self._open(spark, spark.read)

    def _open(self, spark: SparkSession, reader) -> DataFrame:
        reader = reader.schema(SCHEMAS["topic_records"]).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(storage.make_folder(spark, self.path))


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster. Requires Spark's Kafka connector on the classpath.

    A replayed batch is republished, so delivery is at-least-once. Consumer offsets are stored in
    the checkpoint; `group` is the consumer group ID reported to the brokers.
    """

    servers: str
    name: str
    group: str | None = None
    batch_records: int = 50_000_000

    def publish(self, records: DataFrame, batch: MicroBatch) -> None:
        values = records.select(F.col("payload").alias("value"))
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **PRODUCER_OPTIONS,
        }
        values.write.format("kafka").options(**options).mode("append").save()

    def subscribe(self, spark: SparkSession) -> DataFrame:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": self.batch_records,
            # Allow a large topic partition to be split across multiple tasks.
            "minPartitions": spark.sparkContext.defaultParallelism,
            **({"kafka.group.id": self.group} if self.group else {}),
        }
        return spark.readStream.load(format="kafka", **options).select(
            F.col("partition").cast("bigint").alias("partition_id"),
            F.col("offset").alias("record_offset"),
            _as_utc(F.col("timestamp")).alias("appended_at"),
            F.col("value").alias("payload"),
        )


def copy_topic(
    spark: SparkSession, topic: Topic, job_dir: str, *, every: str | None = None
) -> DataFrame:
    """Copy a topic to the table `job_dir/records` to keep it past the broker's retention period."""
    return append_to_table(topic.subscribe(spark), job_dir, "records", every=every)
