"""Reads and writes the rejects table, where a streaming job quarantines invalid input."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from pagetide import storage
from pagetide.streaming.runner import MicroBatch


def write_rejects(rows: DataFrame, job_dir: str, batch: MicroBatch) -> bool:
    """Append a batch's rejected rows to the rejects table. Return False if already written."""
    table_dir = f"{job_dir}/rejects"
    return storage.publish_once(
        rows.sparkSession, table_dir, batch.name, rows.write.parquet
    )


def write_rejects_with_metrics(
    rows: DataFrame,
    filter_rejects: Callable[[DataFrame], DataFrame],
    job_dir: str,
    batch: MicroBatch,
    **metrics: Column,
) -> dict[str, int]:
    """Write a batch's rejects, and return metrics computed over all its rows in the same pass."""
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    observation = Observation()
    if write_rejects(
        filter_rejects(rows.observe(observation, *metric_columns)), job_dir, batch
    ):
        return observation.get
    # The rejects were already written before a restart, so there was no write to observe.
    return rows.agg(*metric_columns).first().asDict()


def read_rejects(spark: SparkSession, job_dir: str) -> DataFrame:
    """Return all rows rejected by the job in `job_dir`, each with its `reason`."""
    storage.require_path(spark, f"{job_dir}/rejects", "table of rejects")
    return spark.read.option("recursiveFileLookup", True).parquet(f"{job_dir}/rejects")
