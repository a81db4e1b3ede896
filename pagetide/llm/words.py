"""Word tokenization, implemented both as column expressions and as Python for use inside tasks.

A word is a run of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased, so
results do not depend on the locale or Unicode version.
"""

import string
from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java compiles individually listed characters to a bit set. Ranges are checked in turn, far slower.
_SEPARATORS = "".join(
    rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum()
)
WORD = f"[^{_SEPARATORS}]+"
GAP = f"[{_SEPARATORS}]*"

PIECE_BYTES = 2**20
_FOLDED = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def words(text: Column | str) -> Column:
    """Split text into lowercased words. Null text gives an empty array."""
    lowercased = F.translate(
        null_to_empty(text), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(WORD), 0)


def word_count(text: Column | str) -> Column:
    return F.regexp_count(null_to_empty(text), F.lit(WORD)).cast("bigint")


def iter_word_chunks(text: bytes) -> Iterator[list[bytes]]:
    """Yield the lowercased words of a UTF-8 text in chunks of about 1 MB to bound memory use."""
    normalised, start = text.translate(_FOLDED), 0
    while start < len(normalised):
        end = normalised.find(b" ", start + PIECE_BYTES)
        end = len(normalised) if end < 0 else end
        if chunk := normalised[start:end].split():
            yield chunk
        start = end
