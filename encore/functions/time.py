"""Timestamp helpers for cursors and watermarks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts_literal(value: str) -> Column:
    """A TIMESTAMP_NTZ literal from 'yyyy-MM-dd[ HH:mm:ss]' text."""
    return F.lit(value).cast("timestamp_ntz")


def parse_cursor_text(c: str | Column) -> Column:
    """Parse a stored cursor: yyyy-MM-dd, yyyy-MM-dd HH:mm:ss or ISO with 'T'
    and an optional fraction. A bare date means midnight; unreadable text is NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.trim(col).try_cast("timestamp_ntz")


def as_watermark_ts(c: str, is_date: bool) -> Column:
    """A watermark column as TIMESTAMP_NTZ; a DATE counts as its midnight."""
    col = F.col(c)
    return col.cast("timestamp_ntz") if is_date else col
