"""Column expressions: hashing, cleaning and time parsing (all JVM-side)."""

from encore.functions.cleaning import clean_track_name, duration_band, upper_name
from encore.functions.hashing import hash_diff
from encore.functions.time import as_watermark_ts, parse_cursor_text, ts_literal

__all__ = [
    "as_watermark_ts",
    "clean_track_name",
    "duration_band",
    "hash_diff",
    "parse_cursor_text",
    "ts_literal",
    "upper_name",
]
