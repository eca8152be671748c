"""Text measures and cleaners for search documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Emoji code points removed from search documents: Miscellaneous Symbols and
# Dingbats, Miscellaneous Symbols and Arrows, the supplementary emoji blocks,
# the emoji variation selector and the zero-width joiner. Digits, '#', '*'
# and Hangul are outside these ranges and stay.
EMOJI_PATTERN = r"[\x{2600}-\x{27BF}\x{2B00}-\x{2BFF}\x{1F000}-\x{1FAFF}\x{FE0F}\x{200D}]"

# A token is a maximal run of Unicode letters and digits.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf16_length(c: Column | str) -> Column:
    """Length in UTF-16 code units (a supplementary character counts twice)."""
    return F.floor(F.octet_length(F.encode(_c(c), "UTF-16BE")) / 2).cast("bigint")


def strip_emoji(c: Column | str) -> Column:
    """Remove the emoji code points of :data:`EMOJI_PATTERN`."""
    return F.regexp_replace(_c(c), EMOJI_PATTERN, "")


def tokens(c: Column | str) -> Column:
    """Lower-cased tokens (runs of letters and digits) of a text, in order, repeats kept."""
    return F.transform(F.regexp_extract_all(_c(c), F.lit(TOKEN_PATTERN), F.lit(0)), lambda t: F.lower(t))
