"""Report the most edited titles in an edit archive."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.functions.json_fields import field_exists, field_text
from pagetide.operators.decoding import decode_archive
from pagetide.operators.ranking import top_rows
from pagetide.storage import materialize_measured

log = logging.getLogger(__name__)

# Report length and line format: rank, padded title, edit count.
REPORT_SIZE = 10
TITLE_WIDTH = 60
LINE_FORMAT = "%2d. %s | Edits: %d"


def report_line(rank: Column, title: Column, edits: Column) -> Column:
    """Format a report line. The title is padded by code point count and never truncated."""
    padded_title = F.concat(title, F.repeat(F.lit(" "), TITLE_WIDTH - F.length(title)))
    return F.when(
        title.isNotNull(), F.format_string(LINE_FORMAT, rank, padded_title, edits)
    )


def malformed_lines(archive_lines: DataFrame) -> DataFrame:
    """Return the lines that the report skips because they are not exactly one JSON value."""
    decoded_df = decode_archive(archive_lines)
    return decoded_df.filter(F.col("defect") == "bad_json").select(
        *archive_lines.columns
    )


@dataclass(frozen=True)
class TitleCounts:
    """Edit counts per title, along with the archive's valid and malformed line counts."""

    titles: DataFrame
    total_events: int
    malformed_lines: int

    def top(self, size: int = REPORT_SIZE) -> DataFrame:
        is_ordered = "first_seen" in self.titles.columns
        tie_breaker = F.asc("first_seen") if is_ordered else F.asc_nulls_last("title")
        return top_rows(self.titles, [F.desc("edits"), tie_breaker], size).select(
            "place",
            "title",
            "edits",
            report_line(F.col("place"), F.col("title"), F.col("edits")).alias(
                "report_line"
            ),
            F.lit(self.total_events).cast("bigint").alias("total_events"),
        )


def count_titles(archive_lines: DataFrame, *, ordered: bool = True) -> TitleCounts:
    """Count events per title across all wikis, reading and parsing the archive once.

    Every event with a `title` key is counted, and JSON null titles form their own group. Malformed
    lines are counted, logged and skipped.
    """
    first_seen_aggs = [F.min("line_seq").alias("first_seen")] if ordered else []
    counts_df = (
        decode_archive(archive_lines)
        .groupBy(
            F.col("parsed").isNotNull().alias("is_valid"),
            field_exists("title").alias("has_title"),
            field_text("title").alias("title"),
        )
        .agg(F.count("*").alias("edits"), *first_seen_aggs)
    )
    line_count_aggs = F.struct(
        F.zeroifnull(F.sum(F.when(F.col("is_valid"), F.col("edits")))).alias("valid"),
        F.zeroifnull(F.sum(F.when(~F.col("is_valid"), F.col("edits")))).alias(
            "malformed"
        ),
    )
    counts_df, line_counts = materialize_measured(counts_df, line_count_aggs)
    if line_counts["malformed"]:
        log.warning(
            "Skipped %d malformed lines of the edit archive", line_counts["malformed"]
        )
    return TitleCounts(
        counts_df.filter("has_title"), line_counts["valid"], line_counts["malformed"]
    )


def most_edited_titles(
    archive_lines: DataFrame, size: int = REPORT_SIZE, *, ordered: bool = True
) -> DataFrame:
    """Return the top titles from `count_titles`, with the valid line count as `total_events`.

    Ties are broken by first occurrence, or by ascending title if `ordered` is false.
    """
    return count_titles(archive_lines, ordered=ordered).top(size)
