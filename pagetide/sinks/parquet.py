"""Idempotent Parquet writers that overwrite tables or partitions on a rerun."""

from datetime import date

from pyspark.sql import DataFrame

from pagetide import storage
from pagetide.errors import UnsafeLocationError

# Spark's directory name placeholder for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def replace_partitions(rows: DataFrame, table_dir: str, partition_by: str) -> None:
    """Overwrite only the partitions present in `rows`, committing once all tasks succeed."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(partition_by).parquet(table_dir)


def store_partitions(rows: DataFrame, table_dir: str, partition_by: str) -> DataFrame:
    """Overwrite partitions with a few evenly sized files and return the full stored table.

    Unlike `repartition`, rebalancing splits a large partition across several tasks.
    """
    replace_partitions(rows.hint("rebalance", partition_by), table_dir, partition_by)
    return read_back(rows, table_dir)


def truncate_partition(
    template: DataFrame, table_dir: str, partition_by: str, day: date | None
) -> None:
    """Truncate one date partition, which `replace_partitions` (dynamic overwrite) cannot do."""
    partition_dir = f"{table_dir}/{partition_by}={day or NULL_PARTITION}"
    if storage.exists(template.sparkSession, partition_dir):
        template.drop(partition_by).limit(0).write.mode("overwrite").parquet(
            partition_dir
        )


def replace_table(rows: DataFrame, table_dir: str, partition_by: str) -> None:
    """Overwrite the entire table with `rows`.

    Spark's overwrite clears the directory before computing any rows, so the new data is
    materialized before an existing table is modified. Raises `UnsafeLocationError` if the
    directory contains anything that is not part of the table.
    """
    entries = storage.list_names(rows.sparkSession, table_dir)
    allowed_prefixes = ("_SUCCESS", "_temporary", ".spark-", f"{partition_by}=")
    if unknown := [name for name in entries if not name.startswith(allowed_prefixes)]:
        raise UnsafeLocationError(
            f"{table_dir} holds {unknown[0]}, which is no part of the table"
        )
    if entries:
        rows = storage.materialize(rows)
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(table_dir, partitionBy=partition_by)


def store_table(rows: DataFrame, table_dir: str, partition_by: str) -> DataFrame:
    """Overwrite the table with a few evenly sized files and return it as stored."""
    replace_table(rows.hint("rebalance", partition_by), table_dir, partition_by)
    return read_back(rows, table_dir)


def read_back(source: DataFrame, table_dir: str) -> DataFrame:
    """Read the table with the schema and column order of the `source` that was written to it."""
    table = source.sparkSession.read.schema(source.schema).parquet(table_dir)
    return table.select(*source.columns)
