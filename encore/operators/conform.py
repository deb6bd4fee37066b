"""Silver conformance: cleaning, derived columns and the content hash.

The hash covers every non-key column after cleaning, in silver column order,
and never the audit columns (``extracted_at``, ``ingested_at``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.cleaning import clean_track_name, duration_band, upper_name
from encore.functions.hashing import hash_diff
from encore.functions.time import as_watermark_ts
from encore.operators.current import latest_per_key
from encore.tables import EXTRACTED_AT, TableSpec

HASH = "hash_diff"
INGESTED_AT = "ingested_at"


def silver_columns(spec: TableSpec) -> list[str]:
    """Silver data columns in order: the source columns plus derived ones."""
    cols = list(spec.columns)
    if spec.name == "tracks":
        cols.append("durationFlag")
    if spec.name == "plays":
        cols.append("artist_id")
    return cols


def compare_columns(spec: TableSpec, columns: Sequence[str] | None = None) -> list[str]:
    """Columns compared by the merge: every silver column except the key, the
    audit columns and ignored ones (the hash is derived from the others).

    ``columns`` are those of a conformed frame, which may hold more than the table's own."""
    audit = (*spec.keys, *spec.ignored, HASH, INGESTED_AT, EXTRACTED_AT)
    return [c for c in columns or silver_columns(spec) if c not in audit]


def with_artists(plays: DataFrame, track_artists: DataFrame) -> DataFrame:
    """Plays with the ``artist_id`` of their track, NULL for unknown tracks."""
    ta = track_artists.select(F.col("track_id").alias("_tid"), F.col("artist_id"))
    return plays.join(ta, plays["track_id"] == ta["_tid"], "left").drop("_tid")


def conform(df: DataFrame, spec: TableSpec, track_artists: DataFrame | None = None) -> DataFrame:
    """Clean a landed frame and add derived columns and ``hash_diff``.

    Columns that the source has added follow those of the table and take part in
    the hash; columns that the landed files still lack are left out.
    ``extracted_at`` is kept for choosing among versions; callers drop it.
    Plays need ``track_artists`` (track_id, artist_id; one row per track),
    left-joined so that plays of unknown or NULL tracks are kept with a NULL
    artist.
    """
    out = df
    if spec.name == "listeners":
        out = out.withColumn("user_name", upper_name("user_name"))
    elif spec.name == "artists":
        out = out.withColumn("artist_name", upper_name("artist_name"))
    elif spec.name == "tracks":
        out = out.withColumn("track_name", clean_track_name("track_name")).withColumn("durationFlag", duration_band("duration_sec"))
    elif spec.name == "plays" and "artist_id" not in df.columns:
        if track_artists is None:
            raise ValueError("plays need the silver track table for artist_id")
        out = with_artists(out, track_artists)
    cols = [c for c in silver_columns(spec) if c in out.columns]
    cols += [c for c in df.columns if c not in (*cols, EXTRACTED_AT)]
    out = out.select(*cols, EXTRACTED_AT)
    return out.withColumn(HASH, hash_diff(compare_columns(spec, cols)))


class RepeatedKeyError(ValueError):
    """An extract that should hold every key once repeats one."""


def choose_per_key(conformed: DataFrame, spec: TableSpec, per_extract: bool, on_duplicate: str = "latest") -> DataFrame:
    """One row per key (and per extract when ``per_extract``): the latest
    watermark, NULL lowest, then the latest extract, then the greater hash.

    With ``on_duplicate="error"`` an extract that repeats a key raises
    ``RepeatedKeyError`` instead, before anything is written."""
    if on_duplicate == "error" and not conformed.groupBy(*spec.keys, EXTRACTED_AT).count().where("count > 1").isEmpty():
        raise RepeatedKeyError(f"an extract of {spec.name} holds a key more than once")
    keys = [*spec.keys, EXTRACTED_AT] if per_extract else list(spec.keys)
    order = [as_watermark_ts(spec.watermark, spec.watermark_is_date), F.col(EXTRACTED_AT), F.col(HASH)]
    return latest_per_key(conformed, keys, order)


def without_older(chosen: DataFrame, spec: TableSpec) -> DataFrame:
    """Refuse rows with a lower watermark than any that their key had in an earlier extract.

    ``chosen`` has one row per key and extract, the one with the extract's highest
    watermark. NULL is lower than any time; equal watermarks pass.
    """
    highest = F.max(spec.watermark).over(Window.partitionBy(*spec.keys).orderBy(EXTRACTED_AT).rowsBetween(Window.unboundedPreceding, -1))
    passes = F.col("_highest").isNull() | F.coalesce(F.col(spec.watermark) >= F.col("_highest"), F.lit(False))
    return chosen.withColumn("_highest", highest).where(passes).drop("_highest")
