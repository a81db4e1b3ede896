"""Shared filters and expressions for decoded change events. All support streaming DataFrames."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.functions.dates import parse_day

WIKI_PAGE = ["wiki", "title"]


def filter_complete_events(events: DataFrame, *required_cols: str) -> DataFrame:
    """Extract `event_id` and `event_time`, and drop events with a null in `required_cols`."""
    events = events.withColumns(
        {"event_id": F.col("meta.id"), "event_time": F.col("meta.dt")}
    )
    for name in required_cols:
        events = events.filter(F.col(name).isNotNull())
    return events


def edits(events: DataFrame, *required_cols: str) -> DataFrame:
    """Return events of type `edit` with no nulls in `required_cols`."""
    return filter_complete_events(
        events.filter(F.col("change_type") == "edit"), *required_cols
    )


def human_edits(events: DataFrame, *required_cols: str) -> DataFrame:
    """Return non-bot edits, treating a null `is_bot` as human."""
    return edits(events.filter(~F.col("is_bot").eqNullSafe(True)), *required_cols)


def before(cutoff: date | str, time_col: str = "event_time") -> Column:
    """Check whether `time_col` is before the start of the `cutoff` date."""
    return F.col(time_col) < F.lit(parse_day(cutoff)).cast("timestamp_ntz")


def is_log_entry(action: str) -> Column:
    return (F.col("change_type") == "log") & (F.col("log_action") == action)


def byte_change() -> Column:
    """Return an edit's page size delta in bytes, or null if either size is null."""
    return F.col("new_bytes") - F.col("old_bytes")
