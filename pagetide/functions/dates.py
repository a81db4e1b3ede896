"""Strict date parsing and time arithmetic that does not depend on the session's time zone."""

import re
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from pagetide.errors import InvalidDateError

ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
HOUR = r"(?:[01][0-9]|2[0-3])"
ISO_INSTANT = rf"{ISO_DATE}T{HOUR}:[0-5][0-9]:[0-5][0-9]Z"
MINUTE_MICROS = 60_000_000


def parse_day(day: date | str) -> date:
    """Parse a date argument. Strings must be valid dates in strict YYYY-MM-DD format."""
    if isinstance(day, date):
        return date(day.year, day.month, day.day)
    if not re.fullmatch(ISO_DATE, day):
        raise InvalidDateError(f"{day!r} is not written as YYYY-MM-DD")
    try:
        return date.fromisoformat(day)
    except ValueError as error:
        raise InvalidDateError(f"{day!r} is not a real date") from error


def resolve_day(
    day: date | str | None, today: date | str | None, lag_days: int
) -> date:
    """Return the parsed `day`, defaulting to `lag_days` before today."""
    return (
        parse_day(day)
        if day
        else parse_day(today or date.today()) - timedelta(days=lag_days)
    )


def day_range(start: date | str, end: date | str) -> list[date]:
    """Return all dates from `start` to `end`, inclusive."""
    start, end = parse_day(start), parse_day(end)
    if end < start:
        raise InvalidDateError(f"The range from {start} to {end} runs backwards")
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def strict_date(text: Column) -> Column:
    """Parse a date in strict YYYY-MM-DD format, returning null if invalid."""
    return F.when(text.rlike(rf"^{ISO_DATE}\z"), text.try_cast("date"))


def parse_utc_timestamp(text: Column) -> Column:
    """Parse a UTC timestamp in strict YYYY-MM-DDTHH:MM:SSZ format, returning null if invalid."""
    return F.regexp_extract(text, rf"^{ISO_INSTANT}\z", 0).try_cast("timestamp_ntz")


def resolve_request_date(text: Column, today: Column, lag_days: int) -> Column:
    """Resolve a column of requested dates like `resolve_day`, returning null for invalid dates."""
    return F.when(text != "", strict_date(text)).otherwise(F.date_sub(today, lag_days))


def week_start(timestamp: Column) -> Column:
    """Truncate a date or `timestamp_ntz` to the Monday of its week."""
    return F.trunc(timestamp.cast("date"), "week")


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds elapsed between two `timestamp_ntz` values."""
    return ((end - start).cast("decimal(18, 6)") * 1_000_000).cast("bigint")


def _epoch() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")


def epoch_micros(timestamp: Column) -> Column:
    """Convert a `timestamp_ntz` to microseconds since the Unix epoch."""
    return micros_between(_epoch(), timestamp)


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a `timestamp_ntz`."""
    return _epoch() + micros * F.expr("INTERVAL '0.000001' SECOND")


def minutes(count: int) -> Column:
    """Return an interval of `count` minutes."""
    return F.make_dt_interval(mins=F.lit(count))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def floor_time(timestamp: Column, bucket_minutes: int) -> Column:
    """Round a `timestamp_ntz` down to the start of its `bucket_minutes` time bucket."""
    bucket_micros = bucket_minutes * MINUTE_MICROS
    return from_epoch_micros(
        floor_div(epoch_micros(timestamp), bucket_micros) * bucket_micros
    )
