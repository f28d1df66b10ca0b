"""Whitespace handling that matches Unicode ``str.strip()`` semantics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The whitespace set: every code point for which Python's ``str.isspace()`` is true
# (Unicode White_Space plus the four ASCII information separators 0x1C-0x1F).
WHITESPACE_CODEPOINTS = tuple(c for c in range(0x110000) if chr(c).isspace())



WHITESPACE_CHARS = "".join(chr(c) for c in WHITESPACE_CODEPOINTS)

#: Finds a character that :func:`strip_ws` keeps.
NOT_BLANK = "[^" + "".join(f"\\x{{{c:x}}}" for c in WHITESPACE_CODEPOINTS) + "]"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode whitespace (tabs, newlines, NBSP, ...). NULL stays NULL.

    Uses Spark's native character-set trim (no regular expression per row).
    """
    return F.btrim(col, F.lit(WHITESPACE_CHARS))


def stripped_or_empty(col: Column) -> Column:
    """Stripped text with NULL read as the empty string, the way a CSV reader sees a missing value."""
    return F.coalesce(strip_ws(col), F.lit(""))


def empty_to_null(col: Column) -> Column:
    """Empty text becomes NULL; all other values are kept exactly (no trimming)."""
    return F.when(col == F.lit(""), F.lit(None).cast("string")).otherwise(col)
