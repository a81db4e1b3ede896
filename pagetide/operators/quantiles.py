"""Exact percentiles from a histogram, without sorting any group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.operators.timeline import Timeline, total


def histogram(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Return each distinct `value` per group, its `count`, and the counts `below` and `above`."""
    counts = df.groupBy(*keys, value.alias("value")).count()
    timeline = Timeline.of(counts, keys, ["value"])
    return (
        timeline.before(below=total(F.col("count")))
        .after(above=total(F.col("count")))
        .rows
    )


def percentile(percent: int) -> Column:
    """Aggregate a histogram to the smallest value whose cumulative share reaches `percent`."""
    cum_count = F.col("below") + F.col("count")
    return F.min(
        F.when(
            cum_count * 100 >= (cum_count + F.col("above")) * percent, F.col("value")
        )
    )
