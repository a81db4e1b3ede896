"""Projections that evaluate expensive expressions only once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters reuse their values.

    Predicate pushdown inlines projected expressions into the filter, which would reparse each row
    for every condition. A single-row generator acts as a barrier to that pushdown.
    """
    values = F.struct(*[column.alias(name) for name, column in columns.items()])
    # Use a separate projection so that common subexpression elimination applies.
    computed = rows.withColumn("_values", values)
    return computed.select("*", F.inline(F.array("_values"))).drop("_values")
