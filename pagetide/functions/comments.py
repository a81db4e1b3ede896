"""Column expressions for cleaning and tokenizing free-text edit comments."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[\p{L}\p{M}]{2,}"
# MediaWiki prefixes a comment with the edited section's name, e.g. "/* History */ typo".
SECTION_MARKER_PATTERN = r"/\*[^*]*\*/"


def strip_section_marker(comment: Column) -> Column:
    """Remove auto-generated section markers from a comment."""
    return F.regexp_replace(comment, SECTION_MARKER_PATTERN, "")


def tokenize_comment(comment: Column) -> Column:
    """Split a comment into lowercase words, preserving order. Supports any Unicode script."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(comment, F.lit(""))), F.lit(WORD_PATTERN), 0
    )


def comment_words(comment: Column) -> Column:
    """Return the distinct words in a comment, in order of first occurrence."""
    return F.array_distinct(tokenize_comment(comment))
