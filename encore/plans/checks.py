"""Data checks and validation reports over the landed tables.

Every check is an aggregate over current rows (or all landed rows where the
check is about deliveries); unions of per-table aggregates give one report.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions.time import as_watermark_ts
from encore.operators.conform import HASH, conform
from encore.plans.common import CUR_LISTENERS, CUR_PLAYS, cur, current
from encore.sources.landing import read_table
from encore.tables import ALLOWED_PLANS, EXTRACTED_AT, KEYED_SOURCES, SPECS, TRACKS

LANDING = ("listeners", "artists", "tracks", "calendar_days", "plays")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows and distinct keys per table."""
    keys = {
        "listeners": ["user_id"],
        "artists": ["artist_id"],
        "tracks": ["track_id"],
        "calendar_days": ["date_key"],
        "plays": ["stream_id"],
        "extract_cursors": ["schema_name", "table_name"],
        "source_specs": ["table_name"],
    }
    frames = []
    for name, k in keys.items():
        df = read_table(spark, data_dir, name)
        key = F.struct(*k) if len(k) > 1 else F.col(k[0])
        frames.append(
            df.agg(F.count(F.lit(1)).alias("record_count"), F.count_distinct(key).alias("distinct_keys")).select(
                F.lit(name).alias("table_name"), "record_count", "distinct_keys"
            )
        )
    return _union(frames)


TABLE_ROW_COUNTS_SQL = """
SELECT 'listeners' AS table_name, count(*) AS record_count, count(DISTINCT user_id) AS distinct_keys FROM listeners
UNION ALL SELECT 'artists', count(*), count(DISTINCT artist_id) FROM artists
UNION ALL SELECT 'tracks', count(*), count(DISTINCT track_id) FROM tracks
UNION ALL SELECT 'calendar_days', count(*), count(DISTINCT date_key) FROM calendar_days
UNION ALL SELECT 'plays', count(*), count(DISTINCT stream_id) FROM plays
UNION ALL SELECT 'extract_cursors', count(*), count(DISTINCT (schema_name, table_name)) FROM extract_cursors
UNION ALL SELECT 'source_specs', count(*), count(DISTINCT table_name) FROM source_specs
"""


def _wm(name: str) -> F.Column:
    spec = SPECS[name]
    return as_watermark_ts(spec.watermark, spec.watermark_is_date)


def recent_update_counts(spark: SparkSession, data_dir: str, now: str = "2026-01-01 00:00:00") -> DataFrame:
    """Current rows per source table whose watermark is within a day before ``now`` or later."""
    since = F.lit(now).cast("timestamp_ntz") - F.expr("INTERVAL 1 DAY")
    frames = [
        current(spark, data_dir, n, []).agg(F.count_if(_wm(n) >= since).alias("recent_updates")).select(
            F.lit(n).alias("table_name"), "recent_updates"
        )
        for n in KEYED_SOURCES
    ]
    return _union(frames)


RECENT_UPDATE_COUNTS_SQL = f"""
SELECT 'listeners' AS table_name, count(*) FILTER (WHERE updated_at >= TIMESTAMP '2025-12-31 00:00:00') AS recent_updates FROM {cur("listeners")}
UNION ALL SELECT 'artists', count(*) FILTER (WHERE updated_at >= TIMESTAMP '2025-12-31 00:00:00') FROM {cur("artists")}
UNION ALL SELECT 'tracks', count(*) FILTER (WHERE updated_at >= TIMESTAMP '2025-12-31 00:00:00') FROM {cur("tracks")}
UNION ALL SELECT 'plays', count(*) FILTER (WHERE stream_timestamp >= TIMESTAMP '2025-12-31 00:00:00') FROM {cur("plays")}
"""


def watermark_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The greatest watermark value per source table over all landed rows."""
    frames = [
        read_table(spark, data_dir, n).agg(F.max(_wm(n)).alias("max_watermark")).select(F.lit(n).alias("table_name"), "max_watermark")
        for n in LANDING
    ]
    return _union(frames)


WATERMARK_REPORT_SQL = """
SELECT 'listeners' AS table_name, max(updated_at) AS max_watermark FROM listeners
UNION ALL SELECT 'artists', max(updated_at) FROM artists
UNION ALL SELECT 'tracks', max(updated_at) FROM tracks
UNION ALL SELECT 'calendar_days', CAST(max(date) AS TIMESTAMP) FROM calendar_days
UNION ALL SELECT 'plays', max(stream_timestamp) FROM plays
"""


def change_counts(spark: SparkSession, data_dir: str, since: str = "2025-12-01 00:00:00") -> DataFrame:
    """One row: current rows changed after ``since``, one column per table."""
    s = F.lit(since).cast("timestamp_ntz")
    cols = []
    # Four one-row aggregates side by side; each is a scalar, so they are
    # gathered as scalar subqueries rather than joined.
    values = {n: current(spark, data_dir, n, []).agg(F.count_if(_wm(n) > s)).collect()[0][0] for n in KEYED_SOURCES}
    for n in KEYED_SOURCES:
        cols.append(F.lit(values[n]).cast("bigint").alias(f"{n}_changed"))
    return spark.range(1).select(*cols)


CHANGE_COUNTS_SQL = f"""
SELECT (SELECT count(*) FROM {cur("listeners")} WHERE updated_at > TIMESTAMP '2025-12-01 00:00:00') AS listeners_changed,
       (SELECT count(*) FROM {cur("artists")} WHERE updated_at > TIMESTAMP '2025-12-01 00:00:00') AS artists_changed,
       (SELECT count(*) FROM {cur("tracks")} WHERE updated_at > TIMESTAMP '2025-12-01 00:00:00') AS tracks_changed,
       (SELECT count(*) FROM {cur("plays")} WHERE stream_timestamp > TIMESTAMP '2025-12-01 00:00:00') AS plays_changed
"""


def required_column_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts per column of each source table's current rows."""
    frames = []
    for n in KEYED_SOURCES:
        cols = list(SPECS[n].columns)
        agg = current(spark, data_dir, n).agg(
            F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_n_{c}") for c in cols]
        )
        stack = "stack({}, {}) as (column_name, null_count)".format(len(cols), ", ".join(f"'{c}', `_n_{c}`" for c in cols))
        frames.append(agg.select(F.lit(n).alias("table_name"), F.expr(stack), F.col("_rows").alias("row_count")))
    return _union(frames)


def subscription_domain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each plan value among current listeners and flag values off the list."""
    users = current(spark, data_dir, "listeners", ["subscription_type"])
    return users.groupBy("subscription_type").agg(F.count(F.lit(1)).alias("user_count")).withColumn(
        "allowed", F.coalesce(F.col("subscription_type").isin(*ALLOWED_PLANS), F.lit(False))
    )


SUBSCRIPTION_DOMAIN_CHECK_SQL = f"""
SELECT subscription_type, count(*) AS user_count, coalesce(subscription_type IN ('Free', 'Premium', 'Family'), false) AS allowed
FROM {cur("listeners", "subscription_type")} GROUP BY subscription_type
"""


def orphan_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current tracks whose artist is missing; a NULL artist counts."""
    tracks = current(spark, data_dir, "tracks", ["artist_id"]).select("artist_id")
    artists = current(spark, data_dir, "artists", []).select(F.col("artist_id").alias("_a"), F.lit(True).alias("_hit"))
    j = tracks.join(artists, tracks["artist_id"] == artists["_a"], "left")
    return j.agg(
        F.count_if(F.col("_hit").isNull()).alias("orphan_tracks"), F.count_if(F.col("artist_id").isNull()).alias("null_artist")
    )


ORPHAN_TRACKS_SQL = f"""
SELECT count(*) FILTER (WHERE a.artist_id IS NULL) AS orphan_tracks, count(*) FILTER (WHERE t.artist_id IS NULL) AS null_artist
FROM {cur("tracks", "artist_id")} t LEFT JOIN {cur("artists")} a ON t.artist_id = a.artist_id
"""


def _ref_counts(child: DataFrame, ref: str, parent_keys: DataFrame, relation: str) -> DataFrame:
    p = parent_keys.select(F.col(parent_keys.columns[0]).alias("_pk")).distinct().withColumn("_hit", F.lit(True))
    # Child rows per reference value first, so a hot value is one row in the join.
    per_ref = child.groupBy(ref).agg(F.count(F.lit(1)).alias("_n"))
    j = per_ref.join(p, F.col(ref) == F.col("_pk"), "left")
    return j.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("child_rows"),
        F.coalesce(F.sum(F.when(F.col(ref).isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_refs"),
        F.coalesce(F.sum(F.when(F.col(ref).isNotNull() & F.col("_hit").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("dangling_refs"),
    ).select(F.lit(relation).alias("relation"), "child_rows", "null_refs", "dangling_refs")


def referential_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and dangling references for every foreign key of the star schema."""
    plays = current(spark, data_dir, "plays", ["user_id", "track_id", "date_key"])
    tracks = current(spark, data_dir, "tracks", ["artist_id"])
    users = current(spark, data_dir, "listeners", []).select("user_id")
    artists = current(spark, data_dir, "artists", []).select("artist_id")
    cal = read_table(spark, data_dir, "calendar_days").select("date_key")
    return _union(
        [
            _ref_counts(plays, "user_id", users, "plays.user_id->listeners"),
            _ref_counts(plays, "track_id", tracks.select("track_id"), "plays.track_id->tracks"),
            _ref_counts(plays, "date_key", cal, "plays.date_key->calendar_days"),
            _ref_counts(tracks, "artist_id", artists, "tracks.artist_id->artists"),
        ]
    )


REFERENTIAL_INTEGRITY_REPORT_SQL = f"""
WITH p AS {cur("plays", "user_id", "track_id", "date_key")}, t AS {cur("tracks", "artist_id")}, u AS {cur("listeners")}, a AS {cur("artists")},
     c AS (SELECT DISTINCT date_key FROM calendar_days)
SELECT 'plays.user_id->listeners' AS relation, count(*) AS child_rows, count(*) FILTER (WHERE p.user_id IS NULL) AS null_refs,
       count(*) FILTER (WHERE p.user_id IS NOT NULL AND p.user_id NOT IN (SELECT user_id FROM u)) AS dangling_refs FROM p
UNION ALL SELECT 'plays.track_id->tracks', count(*), count(*) FILTER (WHERE track_id IS NULL),
       count(*) FILTER (WHERE track_id IS NOT NULL AND track_id NOT IN (SELECT track_id FROM t)) FROM p
UNION ALL SELECT 'plays.date_key->calendar_days', count(*), count(*) FILTER (WHERE date_key IS NULL),
       count(*) FILTER (WHERE date_key IS NOT NULL AND date_key NOT IN (SELECT date_key FROM c)) FROM p
UNION ALL SELECT 'tracks.artist_id->artists', count(*), count(*) FILTER (WHERE artist_id IS NULL),
       count(*) FILTER (WHERE artist_id IS NOT NULL AND artist_id NOT IN (SELECT artist_id FROM a)) FROM t
"""


def batch_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys delivered more than once within one extract, with distinct versions."""
    frames = []
    for n in LANDING:
        spec = SPECS[n]
        df = read_table(spark, data_dir, n)
        # Two-level aggregation: identical rows collapse on the map side first.
        versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        g = versions.groupBy(EXTRACTED_AT, spec.key).agg(
            F.sum("_copies").alias("copies"), F.count(F.lit(1)).alias("distinct_versions")
        )
        frames.append(
            g.where(F.col("copies") > 1).select(
                F.lit(n).alias("table_name"),
                F.col(EXTRACTED_AT).alias("extracted_at"),
                F.col(spec.key).cast("bigint").alias("key_value"),
                "copies",
                "distinct_versions",
            )
        )
    return _union(frames)


def _batch_dup_sql(n: str, key: str) -> str:
    return f"""SELECT '{n}' AS table_name, extracted_at, CAST({key} AS BIGINT) AS key_value, sum(c) AS copies, count(*) AS distinct_versions
FROM (SELECT *, count(*) AS c FROM (SELECT * FROM {n}) GROUP BY ALL) GROUP BY extracted_at, {key} HAVING sum(c) > 1"""


BATCH_DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join(
    _batch_dup_sql(n, k)
    for n, k in [("listeners", "user_id"), ("artists", "artist_id"), ("tracks", "track_id"), ("calendar_days", "date_key"), ("plays", "stream_id")]
)


def rows_changed_since(spark: SparkSession, data_dir: str, since: str = "2025-12-24 00:00:00") -> DataFrame:
    """Current listener rows changed after ``since``, newest first."""
    users = current(spark, data_dir, "listeners").drop(EXTRACTED_AT)
    return users.where(F.col("updated_at") > F.lit(since).cast("timestamp_ntz")).orderBy(F.col("updated_at").desc(), "user_id")


ROWS_CHANGED_SINCE_SQL = f"""
SELECT user_id, user_name, country, subscription_type, start_date, end_date, updated_at
FROM {CUR_LISTENERS} WHERE updated_at > TIMESTAMP '2025-12-24 00:00:00' ORDER BY updated_at DESC, user_id
"""


def new_keys_above(spark: SparkSession, data_dir: str, before: str = "2025-01-01 00:00:00", n: int | None = None) -> DataFrame:
    """Current tracks whose key exceeds the largest key that existed before ``before``."""
    tracks = read_table(spark, data_dir, "tracks")
    if n is None:
        n = tracks.where(F.col("updated_at") < F.lit(before).cast("timestamp_ntz")).agg(F.max("track_id")).collect()[0][0]
    rows = current(spark, data_dir, "tracks", ["track_name", "artist_id"])
    if n is not None:
        rows = rows.where(F.col("track_id") > F.lit(n))
    return rows.select("track_id", "track_name", "artist_id", "updated_at")


NEW_KEYS_ABOVE_SQL = f"""
SELECT track_id, track_name, artist_id, updated_at FROM {cur("tracks", "track_name", "artist_id")}
WHERE track_id > (SELECT max(track_id) FROM tracks WHERE updated_at < TIMESTAMP '2025-01-01 00:00:00')
"""


def out_of_order_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows older than a version of the same key landed in an earlier extract."""
    frames = []
    for n in KEYED_SOURCES:
        spec = SPECS[n]
        df = read_table(spark, data_dir, n).select(
            F.col(spec.key).alias("key_value"), F.col(EXTRACTED_AT).alias("extracted_at"), F.col(spec.watermark).alias("watermark")
        )
        # One row per (key, extract): the window then holds at most one row per
        # extract of a key, however many copies landed.
        per_extract = df.groupBy("key_value", "extracted_at").agg(F.max("watermark").alias("_max"))
        w = Window.partitionBy("key_value").orderBy("extracted_at").rowsBetween(Window.unboundedPreceding, -1)
        prior = per_extract.withColumn("newer_watermark", F.max("_max").over(w)).select("key_value", "extracted_at", "newer_watermark")
        rows = df.where(F.col("watermark").isNotNull()).distinct()
        j = rows.join(prior, ["key_value", "extracted_at"]).where(F.col("watermark") < F.col("newer_watermark"))
        frames.append(j.select(F.lit(n).alias("table_name"), "key_value", "extracted_at", "watermark", "newer_watermark"))
    return _union(frames)


def _ooo_sql(n: str, key: str, wm: str) -> str:
    return f"""SELECT DISTINCT '{n}' AS table_name, r.{key} AS key_value, r.extracted_at, r.{wm} AS watermark,
  (SELECT max(e.{wm}) FROM {n} e WHERE e.{key} = r.{key} AND e.extracted_at < r.extracted_at) AS newer_watermark
FROM {n} r WHERE r.{wm} IS NOT NULL AND r.{wm} < (SELECT max(e.{wm}) FROM {n} e WHERE e.{key} = r.{key} AND e.extracted_at < r.extracted_at)"""


OUT_OF_ORDER_VERSIONS_SQL = "\nUNION ALL\n".join(
    _ooo_sql(n, k, w)
    for n, k, w in [("listeners", "user_id", "updated_at"), ("artists", "artist_id", "updated_at"), ("tracks", "track_id", "updated_at"), ("plays", "stream_id", "stream_timestamp")]
)


def bronze_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns and watermark range of every landed extract."""
    frames = []
    for n in LANDING:
        df = read_table(spark, data_dir, n)
        ncols = len([c for c in df.columns if c != EXTRACTED_AT])
        frames.append(
            df.groupBy(EXTRACTED_AT).agg(
                F.count(F.lit(1)).alias("row_count"), F.min(_wm(n)).alias("min_watermark"), F.max(_wm(n)).alias("max_watermark")
            ).select(
                F.lit(n).alias("table_name"), "extracted_at", "row_count", F.lit(ncols).cast("int").alias("column_count"), "min_watermark", "max_watermark"
            )
        )
    return _union(frames)


BRONZE_FILE_INVENTORY_SQL = """
SELECT 'listeners' AS table_name, extracted_at, count(*) AS row_count, 7 AS column_count, min(updated_at) AS min_watermark, max(updated_at) AS max_watermark FROM listeners GROUP BY extracted_at
UNION ALL SELECT 'artists', extracted_at, count(*), 5, min(updated_at), max(updated_at) FROM artists GROUP BY extracted_at
UNION ALL SELECT 'tracks', extracted_at, count(*), 7, min(updated_at), max(updated_at) FROM tracks GROUP BY extracted_at
UNION ALL SELECT 'calendar_days', extracted_at, count(*), 6, CAST(min(date) AS TIMESTAMP), CAST(max(date) AS TIMESTAMP) FROM calendar_days GROUP BY extracted_at
UNION ALL SELECT 'plays', extracted_at, count(*), 7, min(stream_timestamp), max(stream_timestamp) FROM plays GROUP BY extracted_at
"""


def latest_version_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest landed version of every play."""
    return current(spark, data_dir, "plays")


LATEST_VERSION_PER_KEY_SQL = f"SELECT * FROM {CUR_PLAYS}"


def row_hash_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change-detection hash of every landed track row after cleaning."""
    tracks = read_table(spark, data_dir, "tracks")
    return conform(tracks, TRACKS).select("track_id", "updated_at", EXTRACTED_AT, HASH)


ROW_HASH_DIFF_SQL = """
SELECT track_id, updated_at, extracted_at,
  sha256(concat_ws('~', coalesce(replace(track_name, '-', ' '), ''), coalesce(CAST(artist_id AS VARCHAR), ''),
    coalesce(album_name, ''), coalesce(CAST(duration_sec AS VARCHAR), ''), coalesce(CAST(release_date AS VARCHAR), ''),
    coalesce(CAST(updated_at AS VARCHAR), ''),
    CASE WHEN duration_sec <= 150 THEN 'low' WHEN duration_sec > 150 AND duration_sec < 300 THEN 'medium' ELSE 'high' END)) AS hash_diff
FROM tracks
"""


def listener_quality_quarantine(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Validate current listeners; write passing rows to the clean table and
    failing rows, with the names of the failed checks, to quarantine."""
    from encore.session import new_work_dir

    users = current(spark, data_dir, "listeners").drop(EXTRACTED_AT)
    checks = [
        ("null_user_name", F.col("user_name").isNull()),
        ("null_updated_at", F.col("updated_at").isNull()),
        ("bad_plan", ~F.coalesce(F.col("subscription_type").isin(*ALLOWED_PLANS), F.lit(False))),
    ]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull())
    tagged = users.withColumn("reasons", reasons)
    work = work_dir or new_work_dir(spark, "quarantine")
    tagged.where(F.size("reasons") == 0).drop("reasons").write.mode("overwrite").parquet(f"{work}/clean")
    tagged.where(F.size("reasons") > 0).write.mode("overwrite").parquet(f"{work}/quarantine")
    return spark.read.parquet(f"{work}/quarantine").select("user_id", "reasons")


def _nulls_sql(name: str) -> str:
    spec = SPECS[name]
    rows = " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, count(*) AS row_count "
        f"FROM {cur(name, *spec.columns)}"
        for c in spec.columns
    )
    return rows


REQUIRED_COLUMN_NULLS_SQL = "\nUNION ALL\n".join(_nulls_sql(n) for n in KEYED_SOURCES)

LISTENER_QUALITY_QUARANTINE_SQL = f"""
WITH u AS {CUR_LISTENERS},
r AS (SELECT user_id, list_filter([CASE WHEN user_name IS NULL THEN 'null_user_name' END,
                                   CASE WHEN updated_at IS NULL THEN 'null_updated_at' END,
                                   CASE WHEN coalesce(subscription_type IN ('Free', 'Premium', 'Family'), false) THEN NULL ELSE 'bad_plan' END],
                                  lambda x: x IS NOT NULL) AS reasons FROM u)
SELECT user_id, reasons FROM r WHERE len(reasons) > 0
"""
