"""Canonical forms of loosely typed text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A value counts as blank when it is NULL or only holds characters up to U+0020.
BLANK_TEXT = r"\A[\x00-\x20]*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(value: Column | str) -> Column:
    """NULL, empty, or only spaces, tabs, newlines and other controls (not Unicode spaces)."""
    v = _col(value)
    return v.isNull() | v.rlike(BLANK_TEXT)


def blank_to_null(value: Column | str) -> Column:
    v = _col(value)
    return F.when(~is_blank(v), v)


def canonical_hex(value: Column | str) -> Column:
    """Lower-case, drop a leading ``0x`` when more follows, then delete every non-hex character."""
    lowered = F.lower(_col(value))
    without_prefix = F.regexp_replace(lowered, r"^0x(?=[\s\S])", "")
    return F.regexp_replace(without_prefix, r"[^0-9a-f]", "")


def full_match(value: Column | str, pattern: str) -> Column:
    """Whole-string regex match; ``\\z`` so a trailing newline is not an end.  NULL for NULL."""
    return _col(value).rlike(f"\\A(?:{pattern})\\z")
