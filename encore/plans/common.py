"""Shared loaders: current rows of the landed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from encore.operators.current import current_rows
from encore.operators.keys import together
from encore.sources.landing import read_table
from encore.operators.conform import silver_columns
from encore.tables import EXTRACTED_AT, SPECS


def _kept(name: str, columns: Sequence[str] | None) -> list[str]:
    spec = SPECS[name]
    if columns is None:
        return [*spec.columns, EXTRACTED_AT]
    # Ties are broken column by column in table order, so the columns up to the last needed one settle its value.
    last = max((spec.columns.index(c) for c in columns if c in spec.columns), default=0)
    return [*[c for i, c in enumerate(spec.columns) if i <= last or c == spec.watermark], EXTRACTED_AT]


def current(spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Per key, the landed row with the latest watermark, then latest extract.

    ``columns`` limits the row to what the caller needs and what decides ties
    (key, watermark, extract time and the columns before the last needed one),
    so the scan reads and the shuffle moves only those, and every caller sees
    the values of the same landed row.

    Rows meet by key before one of them is chosen: few repeat, so choosing among
    those of a large file first would only sort it whole, in one task's memory.
    """
    landed = read_table(spark, data_dir, name)
    spec = SPECS[name]
    return current_rows(together(landed.select(*_kept(name, columns)), spec.keys, landed.count()), spec)


# DuckDB spelling of the same choice, used by the jobs' DuckDB statements.
def current_sql(name: str, columns: Sequence[str] | None = None) -> str:
    spec = SPECS[name]
    kept = _kept(name, columns)
    wm = f"CAST({spec.watermark} AS TIMESTAMP)" if spec.watermark_is_date else spec.watermark
    # Remaining ties are broken by the other kept columns, greatest first with
    # NULL lowest, as the Spark side does.
    rest = ", ".join(f"{c} DESC NULLS LAST" for c in kept if c not in (spec.key, EXTRACTED_AT))
    return (
        f"(SELECT {', '.join(kept)} FROM {name} QUALIFY row_number() OVER (PARTITION BY {spec.key} "
        f"ORDER BY {wm} DESC NULLS LAST, extracted_at DESC, {rest}) = 1)"
    )


def cur(name: str, *columns: str) -> str:
    return current_sql(name, columns)


CUR_PLAYS = current_sql("plays")
CUR_LISTENERS = current_sql("listeners")
CUR_TRACKS = current_sql("tracks")
CUR_ARTISTS = current_sql("artists")


# DuckDB statements of the silver and history rules, restated independently:
# clean, hash, pick one row per key (and per extract for a replay), keep a row
# as a version when it differs from the key's previous chosen row, and close
# it where the next version starts.
SQL_RUN_TS = "2026-01-02 00:00:00"


# DuckDB upper-cases 'ß' to 'ẞ'; full Unicode casing, as Spark applies it, gives 'SS'.
def _upper(c: str) -> str:
    return f"upper(replace({c}, 'ß', 'SS'))"


def _clean_select(name: str, replay: bool = False) -> str:
    if name == "listeners":
        return f"SELECT user_id, {_upper('user_name')} AS user_name, country, subscription_type, start_date, end_date, updated_at, extracted_at FROM listeners"
    if name == "artists":
        return f"SELECT artist_id, {_upper('artist_name')} AS artist_name, genre, country, updated_at, extracted_at FROM artists"
    if name == "tracks":
        return (
            "SELECT track_id, replace(track_name, '-', ' ') AS track_name, artist_id, album_name, duration_sec, release_date, updated_at, "
            "CASE WHEN duration_sec <= 150 THEN 'low' WHEN duration_sec > 150 AND duration_sec < 300 THEN 'medium' ELSE 'high' END AS durationFlag, "
            "extracted_at FROM tracks"
        )
    if name == "calendar_days":
        return "SELECT * FROM calendar_days"
    if name == "plays":
        cols = "p.stream_id, p.user_id, p.track_id, p.date_key, p.listen_duration, p.device_type, p.stream_timestamp"
        if replay:
            # The artist of the track version in force at the play's extract.
            return (
                f"SELECT {cols}, t.artist_id, p.extracted_at FROM plays p LEFT JOIN ({history_sql('tracks')}) t "
                "ON p.track_id = t.track_id AND t.active_start_date_time <= p.extracted_at "
                "AND (t.active_end_date_time IS NULL OR p.extracted_at < t.active_end_date_time)"
            )
        return f"SELECT {cols}, t.artist_id, p.extracted_at FROM plays p LEFT JOIN ({silver_sql('tracks')}) t ON p.track_id = t.track_id"
    raise ValueError(name)


def _hashed(name: str, body: str) -> str:
    spec = SPECS[name]
    cols = [c for c in silver_columns(spec) if c != spec.key]
    parts = ", ".join(f"coalesce(CAST({c} AS VARCHAR), '')" for c in cols)
    return f"SELECT *, sha256(concat_ws('~', {parts})) AS hash_diff FROM ({body})"


def _order(name: str, per_extract: bool) -> str:
    spec = SPECS[name]
    rest = ", ".join(f"{c} DESC NULLS LAST" for c in silver_columns(spec) if c != spec.key)
    lead = f"{spec.watermark} DESC NULLS LAST" + ("" if per_extract else ", extracted_at DESC")
    return f"{lead}, hash_diff DESC, {rest}"


def landed_sql(name: str) -> str:
    """All landed rows, cleaned and hashed."""
    return _hashed(name, _clean_select(name))


def silver_sql(name: str) -> str:
    spec = SPECS[name]
    cols = ", ".join(silver_columns(spec))
    h = _hashed(name, _clean_select(name))
    if not spec.keeps_history:
        return f"SELECT {cols}, hash_diff, TIMESTAMP '{SQL_RUN_TS}' AS ingested_at FROM ({h})"
    return (
        f"SELECT {cols}, hash_diff, TIMESTAMP '{SQL_RUN_TS}' AS ingested_at FROM ({h}) "
        f"QUALIFY row_number() OVER (PARTITION BY {spec.key} ORDER BY {_order(name, False)}) = 1"
    )


def history_sql(name: str) -> str:
    """All versions of a replay of every extract, surrogate key left out."""
    spec = SPECS[name]
    cols = silver_columns(spec)
    h = _hashed(name, _clean_select(name, replay=True))
    chosen = f"SELECT * FROM ({h}) QUALIFY row_number() OVER (PARTITION BY {spec.key}, extracted_at ORDER BY {_order(name, True)}) = 1"
    diff = " OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in cols if c != spec.key)
    flagged = (
        f"SELECT *, (lag({spec.key}) OVER w IS NULL OR {diff}) AS changed FROM ({chosen}) "
        f"WINDOW w AS (PARTITION BY {spec.key} ORDER BY extracted_at)"
    )
    col_list = ", ".join(cols)
    return (
        f"SELECT {col_list}, hash_diff, extracted_at AS ingested_at, "
        f"lead(extracted_at) OVER (PARTITION BY {spec.key} ORDER BY extracted_at) IS NULL AS is_current, "
        f"extracted_at AS active_start_date_time, lead(extracted_at) OVER (PARTITION BY {spec.key} ORDER BY extracted_at) AS active_end_date_time "
        f"FROM ({flagged}) WHERE changed"
    )


