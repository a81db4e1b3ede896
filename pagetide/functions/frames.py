"""Parsing of server-sent events (SSE): blocks of `field: value` lines, separated by empty lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_FRAME_NAME = "message"


def _field_line_pattern(field: str) -> str:
    """Build a regex for a field's lines. Only LF ends a line; the colon and value are optional."""
    return rf"\n{field}(?:: ?([^\n]*))?(?![^\n])"


def _field_values(block: Column, field: str) -> Column:
    return F.regexp_extract_all(block, F.lit(_field_line_pattern(field)), 1)


def frame_blocks(feed_text: Column) -> Column:
    """Extract the blocks that have a `data` line, in order, with every line prefixed by LF."""
    normalized = F.concat(F.lit("\n"), F.replace(feed_text, F.lit("\r\n"), F.lit("\n")))
    blocks = F.split(normalized, r"\n(?=\n)")
    return F.filter(blocks, lambda block: block.rlike(_field_line_pattern("data")))


def frame_name(block: Column) -> Column:
    """Return the block's last `event` value, or the default if it is missing or empty."""
    name = F.try_element_at(_field_values(block, "event"), F.lit(-1))
    return F.when(name != "", name).otherwise(DEFAULT_FRAME_NAME)


def frame_data(block: Column) -> Column:
    """Return the block's `data` values, joined by LF."""
    return F.array_join(_field_values(block, "data"), "\n")
