"""Looks up the stored history of selected pages without a full table scan.

The history is sorted by the page's hash `bucket` and then by the event time `at`, so predicate
pushdown can use Parquet statistics to skip data outside the requested buckets and days.
"""

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.functions.dates import MINUTE_MICROS
from pagetide.operators.changes import WIKI_PAGE
from pagetide.operators.skew import salted_join
from pagetide.storage import materialize

LAYOUT_COLUMNS = ("bucket", "at")
NUM_PAGE_BUCKETS = 1024
UNBOUNDED_MICROS = 2**62
_DAY_MICROS = 24 * 60 * MINUTE_MICROS


def page_bucket() -> Column:
    return F.pmod(F.xxhash64(*WIKI_PAGE), NUM_PAGE_BUCKETS).cast("int").alias("bucket")


class PageTimeRanges:
    """Per-page time ranges from `first` to `last`, inclusive."""

    def __init__(self, time_ranges: DataFrame) -> None:
        self.table = materialize(time_ranges)
        bounds = self.table.groupBy(page_bucket()).agg(F.min("first"), F.max("last"))
        buckets_by_day_range = defaultdict(list)
        for bucket, min_time, max_time in bounds.collect():
            buckets_by_day_range[
                min_time // _DAY_MICROS, max_time // _DAY_MICROS + 1
            ].append(str(bucket))
        predicates = [
            f"bucket IN ({','.join(buckets)}) "
            f"AND at >= {start_day * _DAY_MICROS} AND at < {end_day * _DAY_MICROS}"
            for (start_day, end_day), buckets in buckets_by_day_range.items()
        ]
        self.touched = F.expr(" OR ".join(predicates) or "false")

    def select(self, history: DataFrame) -> DataFrame:
        """Return the `history` rows within their page's time range, plus that range's extra columns."""
        candidates = materialize(history.filter(self.touched).drop("bucket"))
        in_range = F.col("at").between(F.col("first"), F.col("last"))
        return (
            salted_join(candidates, self.table, WIKI_PAGE)
            .filter(in_range)
            .drop("first", "last")
        )
