"""File naming conventions and line parsing for hourly dumps."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from pagetide.functions.dates import HOUR

# The space-separated fields of a dump line, in order.
DUMP_SCHEMA = (
    StructType()
    .add("project", StringType())
    .add("page_title", StringType())
    .add("view_counts", LongType())
    .add("response_size", LongType())
)

# Hourly files are named pageviews-YYYYMMDD-HH0000.gz. The publisher uses one directory per month,
# while the archive uses one per day.
NAME_FORMAT = "pageviews-%s-%02d0000.gz"
NAME_GLOB = "pageviews-????????-??0000.gz"
NAME_PATTERN = rf"^pageviews-[0-9]{{8}}-{HOUR}0000\.gz\z"
SOURCE_DIR_FORMAT = "yyyy/yyyy-MM"
ARCHIVE_DIR_FORMAT = "yyyy/MM/dd"


def day_folder(day: date) -> str:
    """Return the directory for `day`, relative to the archive root."""
    return day.isoformat().replace("-", "/")


def name_glob(hour: int | None = None) -> str:
    """Return a glob matching fully downloaded dump files, optionally for a single hour."""
    return "*.gz" if hour is None else NAME_FORMAT % ("*", hour)


def _path(dir_format: str, day: Column, hour: Column) -> Column:
    filename = F.format_string(NAME_FORMAT, F.date_format(day, "yyyyMMdd"), hour)
    return F.concat(F.date_format(day, dir_format), F.lit("/"), filename)


def publisher_path(day: Column, hour: Column) -> Column:
    """Where an hour's file is served, relative to the publisher's base address."""
    return _path(SOURCE_DIR_FORMAT, day, hour)


def archive_path(day: Column, hour: Column) -> Column:
    """Return the path of an hourly file, relative to the archive root."""
    return _path(ARCHIVE_DIR_FORMAT, day, hour)


def base_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def parse_filename_date(filename: Column) -> Column:
    """Parse the first eight consecutive digits as a date. Return null if invalid or in year 0."""
    return F.try_to_date(
        F.regexp_extract(filename, "0000[0-9]{4}|([0-9]{8})", 1), "yyyyMMdd"
    )


def parse_filename_hour(filename: Column) -> Column:
    """Parse the hour's start timestamp, or return null if the name doesn't match `NAME_PATTERN`."""
    hour = F.substring(filename, -len("HH0000.gz"), 2).try_cast("int")
    hour_start = parse_filename_date(filename).cast("timestamp_ntz") + hour * F.expr(
        "INTERVAL 1 HOUR"
    )
    return F.when(filename.rlike(NAME_PATTERN), hour_start)


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces. Such lines are not records."""
    return F.ltrim(line) == ""


def parse_dump_line(line: Column) -> dict[str, Column]:
    """Parse a line into typed columns keyed by name. Missing, empty and malformed fields are null.

    Titles may contain quotes, backslashes and control characters, all of which a CSV reader would
    interpret, so lines are split on spaces only.
    """
    parts = F.split(line, " ", len(DUMP_SCHEMA) + 1)
    fields = {}
    for index, field in enumerate(DUMP_SCHEMA):
        raw_value = F.get(parts, index)
        if field.dataType == LongType():
            fields[field.name] = F.when(
                raw_value.rlike(r"^[+-]?[0-9]+\z"), raw_value.try_cast("bigint")
            )
        else:
            fields[field.name] = F.when(raw_value != "", raw_value)
    return fields
