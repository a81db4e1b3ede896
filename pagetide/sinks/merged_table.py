"""A keyed, merge-on-read Parquet table that is updated by appending batches of changes.

The cost of appending a batch is independent of the table size. Each batch is committed atomically
as an immutable directory, so writes are idempotent and a failed write leaves the previous state
readable.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pagetide import storage
from pagetide.operators.ranking import first_per_group
from pagetide.sources.tables import empty_table

Merge = Callable[[DataFrame], DataFrame]

FOLDERS_PER_MERGE = 16
MERGE_LEVELS = 6
# Row limit per Parquet page in sorted files, which sets the granularity of data skipping.
SORTED_PAGE_ROWS = 2_000


def _batch_spans() -> list[int]:
    """Return the number of batches per directory at each compaction level."""
    return [FOLDERS_PER_MERGE**level for level in range(MERGE_LEVELS)]


def _batch_folder_name(first: int, span: int) -> str:
    return f"batches-{first:010d}-{first + span - 1:010d}"


def upsert_by(*keys: str) -> Merge:
    """Return an upsert merge function that keeps the row from the latest batch for each key."""
    return lambda rows: first_per_group(rows, keys, [F.desc("batch_no")])


def sum_by(*keys: str) -> Merge:
    """Return a merge function that sums partial counts by key."""

    def merge(rows: DataFrame) -> DataFrame:
        count_cols = [name for name in rows.columns if name not in (*keys, "batch_no")]
        return rows.groupBy(*keys).agg(
            *[F.sum(name).alias(name) for name in count_cols]
        )

    return merge


@dataclass(frozen=True)
class MergedTable:
    """A merge-on-read table with the given `schema`, stored at `path`.

    `merge` combines rows across batches and must be associative. If it is omitted, the table is
    append-only. Files are sorted by `sort_by` to enable data skipping for filters on those columns.
    """

    spark: SparkSession
    path: str
    schema: str
    merge: Merge | None = None
    sort_by: tuple[str, ...] = ()

    def add(self, changes: DataFrame, batch_no: int) -> DataFrame:
        """Write a batch whose rows are already merged by key, and return it as stored.

        Batches must be numbered consecutively from 0. Every 16 batches are also compacted into one
        directory, every 16 of those into another, and so on. This tiered compaction means readers
        open few directories and each row is rewritten only O(log n) times.
        """
        self._publish(changes, batch_no, span=1)
        for span in _batch_spans()[1:]:
            if (batch_no + 1) % span == 0:
                first = batch_no + 1 - span
                self._publish(
                    self._read_merged(self._cover(first, batch_no + 1)), first, span
                )
        return self._read_merged([_batch_folder_name(batch_no, span=1)])

    def has_batch(self, batch_no: int) -> bool:
        return self._exists(batch_no, span=1)

    def next_batch(self) -> int:
        """Return the next batch number."""
        batch_dirs = self._cover(0, math.inf)
        return int(batch_dirs[-1].rpartition("-")[2]) + 1 if batch_dirs else 0

    def read(self, before: float = math.inf) -> DataFrame:
        """Read the current table, or its snapshot just prior to batch number `before`."""
        return self._read_merged(self._cover(0, before))

    def _exists(self, first: int, span: int) -> bool:
        return storage.exists(
            self.spark, f"{self.path}/{_batch_folder_name(first, span)}"
        )

    def _publish(self, rows: DataFrame, first: int, span: int) -> None:
        conformed = rows.to(StructType.fromDDL(self.schema))
        batch = conformed.withColumn("batch_no", F.lit(first).cast("bigint"))
        options = {}
        if self.sort_by:
            batch = batch.hint("rebalance", self.sort_by[0]).sortWithinPartitions(
                *self.sort_by
            )
            options = {"parquet.page.row.count.limit": SORTED_PAGE_ROWS}
        write = batch.write.options(**options).parquet
        storage.publish_once(
            self.spark, self.path, _batch_folder_name(first, span), write
        )

    def _cover(self, first: int, stop: float) -> list[str]:
        """Return the fewest directories covering batches [first, stop), without listing storage."""
        for span in reversed(_batch_spans()):
            if first % span == 0 and first + span <= stop and self._exists(first, span):
                return [
                    _batch_folder_name(first, span),
                    *self._cover(first + span, stop),
                ]
        return []

    def _read_merged(self, batch_dirs: list[str]) -> DataFrame:
        if not batch_dirs:
            return empty_table(self.spark, self.schema)
        reader = self.spark.read.schema(f"{self.schema}, batch_no bigint")
        rows = reader.parquet(*[f"{self.path}/{name}" for name in batch_dirs])
        return (self.merge(rows) if self.merge and len(batch_dirs) > 1 else rows).drop(
            "batch_no"
        )
