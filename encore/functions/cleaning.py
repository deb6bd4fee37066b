"""Silver-layer cleaning rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def upper_name(c: str) -> Column:
    """Full Unicode upper-casing, without trimming."""
    return F.upper(F.col(c))


def clean_track_name(c: str = "track_name") -> Column:
    """Replace every hyphen with one space; nothing else changes."""
    return F.regexp_replace(F.col(c), "-", " ")


def duration_band(c: str = "duration_sec") -> Column:
    """'low' up to 150 s, 'medium' strictly between 150 and 300, else 'high'.

    300, longer tracks and a missing duration are all 'high'.
    """
    d = F.col(c)
    return F.when(d <= 150, "low").when((d > 150) & (d < 300), "medium").otherwise("high")
