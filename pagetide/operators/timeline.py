"""Running totals, running maxima and as-of lookups over groups of any size.

A window function sorts each group in one task, which fails when one wiki, page or editor holds a
third of the data. A `Timeline` range-partitions such groups into slices, runs the window within
each, and propagates one summary row per slice across boundaries. The result matches a plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pagetide.operators.projection import with_computed_once
from pagetide.operators.skew import HotKeys, find_hot_keys
from pagetide.storage import materialize


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of `value` that can be merged from partial results.

    `running` is its window function. `summarize(value, sort_key, backwards)` reduces one slice, and
    `combine(local, carry)` merges the result within a row's slice with that of the other slices.
    """

    value: Column
    running: Callable[[Column], Column]
    summarize: Callable[[Column, Column, bool], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column) -> RunningAggregate:
    """Build a running sum, which is 0 if there are no values."""
    return RunningAggregate(
        value,
        running=F.sum,
        summarize=lambda values, sort_key, backwards: F.sum(values),
        combine=lambda local, carry: F.zeroifnull(local) + F.zeroifnull(carry),
    )


def highest(value: Column) -> RunningAggregate:
    """Build a running maximum, which is null if there are no values."""
    return RunningAggregate(
        value,
        running=F.max,
        summarize=lambda values, sort_key, backwards: F.max(values),
        combine=F.greatest,
    )


def nearest(value: Column) -> RunningAggregate:
    """Build an aggregate for the nearest non-null value: a lag, a lead or an as-of lookup."""

    def last_non_null(values: Column, sort_key: Column, backwards: bool) -> Column:
        agg_func = F.max_by if backwards else F.min_by
        return agg_func(values, F.when(values.isNotNull(), sort_key))

    return RunningAggregate(
        value,
        running=lambda values: F.last(values, ignorenulls=True),
        summarize=last_non_null,
        combine=F.coalesce,
    )


def _preceding_rows_window(
    keys: Sequence[str], order_by: Sequence[str], backwards: bool
) -> WindowSpec:
    direction = F.asc_nulls_first if backwards else F.desc_nulls_last
    return (
        Window.partitionBy(*keys)
        .orderBy(*[direction(name) for name in order_by])
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _with_slice_id(df: DataFrame, hot_keys: HotKeys, sort_key: Column) -> DataFrame:
    """Assign each row a slice id by binary search over its group's slice boundaries.

    A group's ids start at its hash, so sorting by slice id approximates sorting by group while
    comparing only one integer.
    """
    slice_index = F.col("_found")
    df = hot_keys.mark(df).withColumn("_found", F.when(F.col("_cuts").isNotNull(), 0))
    for power in reversed(range((hot_keys.most_slices - 1).bit_length())):
        reached_boundary = F.try_element_at("_cuts", slice_index + 2**power) <= sort_key
        df = df.withColumn(
            "_found", slice_index + F.when(reached_boundary, 2**power).otherwise(0)
        )
    slice_id = F.shiftright(F.xxhash64(*hot_keys.keys), 1) + F.zeroifnull(slice_index)
    df = with_computed_once(df, _slice=slice_id, _is_cut=slice_index.isNotNull())
    return df.drop("_found", "_cuts", "_slices")


@dataclass(frozen=True)
class Timeline:
    """Rows grouped by `keys` and sorted by `order_by`, ascending with nulls first."""

    _rows: DataFrame
    _keys: list[str]
    _order: list[str]
    _sliced: bool

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> Timeline:
        """Materialize `df` and slice its hot groups. Without keys, all rows form one group.

        The `order_by` columns must uniquely identify each row within its group.
        """
        if not keys:
            df = df.withColumn("_everything", F.lit(0))
            keys = ["_everything"]
        df = materialize(df)
        sort_key = F.struct(*order_by)
        hot_keys = find_hot_keys(df, keys, sort_key)
        if hot_keys:
            df = _with_slice_id(df, hot_keys, sort_key)
        return cls(df, list(keys), list(order_by), hot_keys is not None)

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop("_slice", "_is_cut", "_everything")

    def before(self, **aggs: RunningAggregate) -> Timeline:
        """Add a column for each aggregate, computed over the preceding rows of the group."""
        return replace(self, _rows=self._scan(aggs, backwards=True))

    def after(self, **aggs: RunningAggregate) -> Timeline:
        """Add a column for each aggregate, computed over the following rows of the group."""
        return replace(self, _rows=self._scan(aggs, backwards=False))

    @property
    def _partition(self) -> list[str]:
        """Window partition keys. Including `_is_cut` lets a filter on it run before the shuffle."""
        return ["_slice", "_is_cut", *self._keys] if self._sliced else self._keys

    def _scan(self, aggs: dict[str, RunningAggregate], backwards: bool) -> DataFrame:
        window = _preceding_rows_window(self._partition, self._order, backwards)
        df = self._rows.withColumns(
            {name: agg.running(agg.value).over(window) for name, agg in aggs.items()}
        )
        if self._sliced:
            # Safe to broadcast: one row per slice of a hot group, which `HotKeys` bounds.
            carry_df = F.broadcast(self._carried(aggs, backwards))
            df = df.join(
                carry_df, F.struct(*self._partition) == F.col("_partition"), "left"
            )
        carry = {
            name: F.col("_beyond")[name] if self._sliced else F.lit(None)
            for name in aggs
        }
        return df.withColumns(
            {name: agg.combine(F.col(name), carry[name]) for name, agg in aggs.items()}
        ).drop("_partition", "_beyond")

    def _carried(self, aggs: dict[str, RunningAggregate], backwards: bool) -> DataFrame:
        """For each slice, aggregate all preceding slices if `backwards`, else all following."""
        sort_key = F.struct(*self._order)
        summaries = [
            agg.summarize(agg.value, sort_key, backwards).alias(name)
            for name, agg in aggs.items()
        ]
        window = _preceding_rows_window(self._keys, ["_slice"], backwards)
        carry_cols = [
            agg.running(F.col(name)).over(window).alias(name)
            for name, agg in aggs.items()
        ]
        return (
            self._rows.filter("_is_cut")
            .groupBy(*self._partition)
            .agg(*summaries)
            .select(
                F.struct(*self._partition).alias("_partition"),
                F.struct(*carry_cols).alias("_beyond"),
            )
        )


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based bigint row number per group, without sorting a group in one task."""
    numbered = Timeline.of(df, keys, order_by).before(**{name: total(F.lit(1))})
    return numbered.rows.withColumn(name, F.col(name) + 1)
