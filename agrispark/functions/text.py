"""Text helpers for decoding message payloads and matching whole values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(c) -> Column:
    """Binary payload to text; invalid UTF-8 byte sequences become U+FFFD."""
    c = F.col(c) if isinstance(c, str) else c
    return F.make_valid_utf8(c.cast("string"))


def strip_one_trailing_cr(c) -> Column:
    """Remove a single trailing carriage return (CRLF line ends)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, "\r\\z", "")


def full_match(c, pattern: str) -> Column:
    """True when the whole value matches ``pattern`` (no trailing line break allowed)."""
    c = F.col(c) if isinstance(c, str) else c
    return c.rlike(f"^(?:{pattern})\\z")
