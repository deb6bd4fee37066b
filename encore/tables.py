"""Table specifications of the listening warehouse.

Each source table lands in daily extracts. A spec names its key, the
watermark column that drives incremental extraction, its data columns in
source order (the row hash depends on that order) and whether a type 2
history is kept for it.
"""

from __future__ import annotations

from dataclasses import dataclass

EXTRACTED_AT = "extracted_at"

# Floor value of an extraction cursor: the first run extracts everything above it.
CURSOR_FLOOR = "1900-01-01 00:00:00"


@dataclass(frozen=True)
class TableSpec:
    """One source table. ``key`` is a column, or several for a composite key.

    ``ignored`` columns are stored, but neither hashed nor compared. With
    ``refuse_older`` a row is refused if an earlier extract brought its key with a
    higher watermark.
    """

    name: str
    key: str | tuple[str, ...]
    watermark: str
    columns: tuple[str, ...]
    keeps_history: bool
    load_order: int
    watermark_is_date: bool = False
    ignored: tuple[str, ...] = ()
    refuse_older: bool = False

    @property
    def keys(self) -> tuple[str, ...]:
        return (self.key,) if isinstance(self.key, str) else self.key

    @property
    def data_columns(self) -> tuple[str, ...]:
        """Columns other than the key, in source order."""
        return tuple(c for c in self.columns if c not in self.keys)

    @property
    def history_name(self) -> str:
        return self.name


LISTENERS = TableSpec(
    "listeners",
    "user_id",
    "updated_at",
    ("user_id", "user_name", "country", "subscription_type", "start_date", "end_date", "updated_at"),
    True,
    1,
)
ARTISTS = TableSpec(
    "artists",
    "artist_id",
    "updated_at",
    ("artist_id", "artist_name", "genre", "country", "updated_at"),
    True,
    2,
)
TRACKS = TableSpec(
    "tracks",
    "track_id",
    "updated_at",
    ("track_id", "track_name", "artist_id", "album_name", "duration_sec", "release_date", "updated_at"),
    True,
    3,
)
CALENDAR_DAYS = TableSpec(
    "calendar_days",
    "date_key",
    "date",
    ("date_key", "date", "day", "month", "year", "weekday"),
    False,
    4,
    watermark_is_date=True,
)
PLAYS = TableSpec(
    "plays",
    "stream_id",
    "stream_timestamp",
    ("stream_id", "user_id", "track_id", "date_key", "listen_duration", "device_type", "stream_timestamp"),
    True,
    5,
)

SPECS: dict[str, TableSpec] = {s.name: s for s in (LISTENERS, ARTISTS, TRACKS, CALENDAR_DAYS, PLAYS)}

# Source tables with a mutable row per key; the calendar is append-only.
KEYED_SOURCES = ("listeners", "artists", "tracks", "plays")

# The plan values a listener row may carry.
ALLOWED_PLANS = ("Free", "Premium", "Family")
