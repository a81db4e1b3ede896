"""Page title normalization. Events use spaces; requests use underscores and percent-encoding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

REPLACEMENT_CHARACTER = "\ufffd"


def to_pageview_title(title: Column) -> Column:
    """Convert an event title to the underscore format used by the page-view tables."""
    return F.replace(title, F.lit(" "), F.lit("_"))


def percent_decode(text: Column) -> Column:
    """Percent-decode text once. Text with a malformed escape or invalid UTF-8 is left unchanged."""
    escaped = F.replace(text, F.lit("+"), F.lit("%2B"))
    # The decoder replaces invalid bytes with U+FFFD, so mask existing occurrences before checking.
    masked = F.regexp_replace(escaped, f"(?i)%EF%BF%BD|{REPLACEMENT_CHARACTER}", "x")
    is_decodable = (
        text.contains("%")
        & ~text.rlike("%(?![0-9A-Fa-f]{2})")
        & ~F.try_url_decode(masked).contains(REPLACEMENT_CHARACTER)
    )
    return F.when(is_decodable, F.try_url_decode(escaped)).otherwise(text)


def normalize_nfc(text: Column) -> Column:
    """Normalize to Unicode NFC, using Spark's bundled ICU library for non-ASCII text."""
    normalizer = F.lit("com.ibm.icu.text.Normalizer")
    normalized = F.java_method(normalizer, F.lit("compose"), text, F.lit(False))
    return F.when(F.octet_length(text) > F.length(text), normalized).otherwise(text)


def canonical_title(page_title: Column) -> Column:
    """Normalize a requested title to its canonical form, preserving case."""
    normalized = F.regexp_replace(
        normalize_nfc(percent_decode(page_title)), "[ _]+", "_"
    )
    return F.btrim(normalized, F.lit("_"))
