"""Sample-based hot key detection, and salted joins that spread hot keys across tasks.

Sampling affects only how rows are partitioned. It never changes a result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide import storage

# Smaller slices do not justify the task overhead, and larger ones may not sort in memory.
MIN_SLICE_ROWS = 50_000
MAX_SLICE_ROWS = 2_000_000
SLICES_PER_CORE = 8
MAX_SLICES = 20_000
SAMPLES_PER_SLICE = 32


@dataclass(frozen=True)
class HotKeys:
    """The keys that hold more than one task's share of a table, and how to split each.

    A key is hot only if it holds more than one slice's worth of the sample, so `table` has at most
    about `MAX_SLICES` keys and slice boundaries, regardless of data size. That bound makes it safe
    to collect and broadcast.
    """

    keys: Sequence[str]
    table: DataFrame
    most_slices: int

    def mark(self, rows: DataFrame) -> DataFrame:
        """Add `_slices` and, if available, `_cuts`. Both are null unless the row's key is hot."""
        join_condition = F.xxhash64(*self.keys) == F.col("_key_hash")
        return rows.join(F.broadcast(self.table), join_condition, "left").drop(
            "_key_hash"
        )


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], sort_key: Column | None = None
) -> HotKeys | None:
    """Estimate how many `_slices` each hot key needs, or return None if there are no hot keys.

    With `sort_key`, also compute `_cuts`, the sorted boundaries that split a key's rows evenly.
    """
    spark = rows.sparkSession
    row_count = storage.row_count(rows)
    num_cores = spark.sparkContext.defaultParallelism
    num_slices = max(SLICES_PER_CORE * num_cores, row_count // MAX_SLICE_ROWS)
    num_slices = min(num_slices, row_count // MIN_SLICE_ROWS, MAX_SLICES)
    if num_slices < 2:
        return None
    sample_size = min(row_count, num_slices * SAMPLES_PER_SLICE)
    step = -(-sample_size // num_slices)

    aggs = [F.ceil(F.count("*") / step).cast("int").alias("_slices")]
    if sort_key is not None:
        sorted_keys = F.sort_array(F.collect_list(sort_key))
        aggs.append(
            F.filter(sorted_keys, lambda _, i: (i > 0) & (i % step == 0)).alias("_cuts")
        )
    hot_keys_df = (
        rows.sample(fraction=sample_size / row_count, seed=0)
        .groupBy(F.xxhash64(*keys).alias("_key_hash"))
        .agg(*aggs)
        .filter(F.col("_slices") > 1)
    )
    arrow_table = hot_keys_df.toArrow()
    if arrow_table.num_rows == 0:
        return None
    max_key_slices = max(arrow_table["_slices"].to_pylist())
    return HotKeys(
        keys, spark.createDataFrame(arrow_table, hot_keys_df.schema), max_key_slices
    )


@dataclass(frozen=True)
class SaltedRows:
    """The large side of a many-to-one join, with its hot keys salted."""

    _rows: DataFrame
    _join_keys: list[str]
    _hot: HotKeys | None

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], sampled: DataFrame | None = None
    ) -> SaltedRows:
        """Salt the hot keys of `rows`.

        Hot keys are detected by scanning `sampled` (default: `rows`), which should be materialized.
        The salt is a hash of the whole row, so partitioning is deterministic across task retries.
        """
        hot = find_hot_keys(rows if sampled is None else sampled, keys)
        if not hot:
            return cls(rows, list(keys), None)
        salt = F.zeroifnull(F.pmod(F.xxhash64(*rows.columns), "_slices")).cast("int")
        return cls(
            hot.mark(rows).withColumn("_salt", salt).drop("_slices"),
            [*keys, "_salt"],
            hot,
        )

    @property
    def has_hot_keys(self) -> bool:
        return self._hot is not None

    @contextmanager
    def partitioned(self) -> Iterator[SaltedRows]:
        """Repartition, sort and cache the rows so repeated joins shuffle only the other side."""
        rows = repartition_fixed(self._rows, self._join_keys).sortWithinPartitions(
            *self._join_keys
        )
        with storage.cached(rows):
            rows.count()
            yield replace(self, _rows=rows)

    def join(self, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Run an inner, left, semi or anti join against a lookup table with few rows per key."""
        if self._hot:
            salts = F.explode(F.sequence(F.lit(0), F.zeroifnull(F.col("_slices") - 1)))
            lookup = self._hot.mark(lookup).withColumn("_salt", salts).drop("_slices")
        return self._rows.join(lookup, self._join_keys, how).drop("_salt")


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a many-to-one join, salting hot keys to spread their rows across tasks."""
    return SaltedRows.of(rows, keys).join(lookup, how)


def repartition_fixed(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by `keys` with an explicit partition count, so that AQE does not coalesce them.

    AQE sizes partitions by their input, which underestimates tasks with high output fan-out.
    """
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )
