"""Listening-behaviour jobs over the latest version of every play."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.operators import scd2
from encore.operators.asof import join_intervals
from encore.operators.current import latest_per_key
from encore.operators.sequence import session_starts
from encore.operators.sketches import heavy_hitters
from encore.plans.common import current
from encore.plans.history import replay_history, sk_column
from encore.sources.landing import read_table
from encore.tables import ARTISTS, EXTRACTED_AT, LISTENERS, TRACKS

SESSION_GAP_SECONDS = 30 * 60


def listener_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Listening sessions per listener; a gap over 30 minutes opens a new one."""
    plays = current(spark, data_dir, "plays", ["user_id", "track_id", "listen_duration"])
    plays = plays.where(F.col("user_id").isNotNull() & F.col("stream_timestamp").isNotNull())
    # Sessions don't depend on the order of plays of one moment.
    plays = plays.select("user_id", "track_id", "listen_duration", "stream_timestamp")
    s = session_starts(plays, "user_id", "stream_timestamp", "track_id", gap_seconds)
    return s.groupBy("user_id", "session_start").agg(
        F.max("stream_timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("play_count"),
        # Sets travel once; a distinct count would shuffle every play by track first.
        F.size(F.collect_set("track_id")).cast("bigint").alias("distinct_tracks"),
        F.sum(F.col("listen_duration").cast("bigint")).alias("listen_seconds"),
    )


def daily_play_anomalies(spark: SparkSession, data_dir: str, window_days: int = 28, threshold: float = 3.0) -> DataFrame:
    """Days whose play count departs from the preceding four weeks by more
    than three sample standard deviations."""
    plays = current(spark, data_dir, "plays", []).where(F.col("stream_timestamp").isNotNull())
    per_day = plays.groupBy(F.to_date("stream_timestamp").alias("play_date")).agg(F.count(F.lit(1)).alias("play_count"))
    days = per_day.agg(F.min("play_date").alias("a"), F.max("play_date").alias("b")).select(
        F.explode(F.sequence("a", "b")).alias("play_date")
    )
    full = days.join(per_day, "play_date", "left").withColumn("play_count", F.coalesce("play_count", F.lit(0)).cast("bigint"))
    # One row per calendar day: this window orders days, not plays.
    w = Window.orderBy("play_date").rowsBetween(-window_days, -1)
    full = full.withColumn("_n", F.count(F.lit(1)).over(w))
    mean = F.avg(F.col("play_count").cast("double")).over(w)
    std = F.stddev_samp(F.col("play_count").cast("double")).over(w)
    ok = F.col("_n") == window_days
    out = full.select(
        "play_date",
        "play_count",
        F.when(ok, mean).alias("baseline_mean"),
        F.when(ok, std).alias("baseline_std"),
    )
    anomaly = F.coalesce(F.abs(F.col("play_count") - F.col("baseline_mean")) > threshold * F.col("baseline_std"), F.lit(False))
    return out.withColumn("is_anomaly", anomaly)


def plays_star_at_play_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every play with the listener, track and artist versions in force when it happened.

    The artist is that of the track's version at the play. Keys are NULL where no version was in force.
    """
    rows = current(spark, data_dir, "plays").select("stream_id", "user_id", "track_id", "stream_timestamp", "listen_duration")
    latest = rows.agg(F.max(F.col("stream_timestamp").cast("timestamp"))).first()[0]
    for spec, start, more in ((LISTENERS, "listener_from", []), (TRACKS, "track_from", ["artist_id"]), (ARTISTS, "artist_from", [])):
        versions = replay_history(spark, data_dir, spec)[0].withColumnRenamed(scd2.START, start)
        rows = join_intervals(rows, versions, spec.key, "stream_timestamp", start, scd2.END, [sk_column(spec), start, *more], horizon=latest)
    return rows.select(
        "stream_id", "user_id", "track_id", "artist_id", "stream_timestamp", "listen_duration",
        "listeners_sk", "listener_from", "tracks_sk", "track_from", "artists_sk", "artist_from",
    )


def listener_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many listeners of each starting month still listen in each later month?"""
    plays = current(spark, data_dir, "plays", ["user_id"]).where("user_id is not null and stream_timestamp is not null")
    months = plays.select("user_id", F.to_date(F.date_trunc("month", "stream_timestamp")).alias("month")).distinct()
    cohorts = months.groupBy("user_id").agg(F.min("month").alias("cohort_month"))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    active = months.join(cohorts, "user_id").groupBy("cohort_month", since).agg(F.count(F.lit(1)).alias("active_listeners"))
    size = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("_size"))
    return active.join(size, "cohort_month").select("cohort_month", "months_since", "active_listeners", (F.col("active_listeners") / F.col("_size")).alias("retention"))


def plays_by_plan_at_play_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays per month by the plan the listener held when the play happened."""
    plays = current(spark, data_dir, "plays", ["user_id", "listen_duration"])
    plays = plays.where(F.col("user_id").isNotNull() & F.col("stream_timestamp").isNotNull())
    users = read_table(spark, data_dir, "listeners").where(F.col("updated_at").isNotNull())
    versions = latest_per_key(users, ["user_id", "updated_at"], [F.col(EXTRACTED_AT)])
    w = Window.partitionBy("user_id").orderBy("updated_at")
    intervals = versions.select("user_id", "updated_at", "subscription_type").withColumn("_to", F.lead("updated_at").over(w))
    j = join_intervals(
        plays.select("user_id", "stream_timestamp", "listen_duration"),
        intervals,
        "user_id",
        "stream_timestamp",
        "updated_at",
        "_to",
        ["subscription_type"],
        horizon=read_table(spark, data_dir, "plays").agg(F.max(F.col("stream_timestamp").cast("timestamp"))).first()[0],
    )
    return j.groupBy(F.trunc("stream_timestamp", "month").alias("play_month"), F.col("subscription_type").alias("plan")).agg(
        F.count(F.lit(1)).alias("play_count"), F.sum(F.col("listen_duration").cast("bigint")).alias("listen_seconds")
    )


PLAYS_BY_PLAN_AT_PLAY_TIME_SQL = """
WITH p AS (SELECT stream_id, user_id, listen_duration, stream_timestamp, extracted_at FROM plays
           QUALIFY row_number() OVER (PARTITION BY stream_id ORDER BY stream_timestamp DESC NULLS LAST,
             extracted_at DESC, user_id DESC NULLS LAST, track_id DESC NULLS LAST, date_key DESC NULLS LAST, listen_duration DESC NULLS LAST) = 1),
v AS (SELECT user_id, updated_at, subscription_type FROM listeners WHERE updated_at IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY user_id, updated_at ORDER BY extracted_at DESC, user_name DESC NULLS LAST,
        country DESC NULLS LAST, subscription_type DESC NULLS LAST, start_date DESC NULLS LAST, end_date DESC NULLS LAST) = 1)
SELECT CAST(date_trunc('month', p.stream_timestamp) AS DATE) AS play_month,
       (SELECT v.subscription_type FROM v WHERE v.user_id = p.user_id AND v.updated_at <= p.stream_timestamp
        ORDER BY v.updated_at DESC LIMIT 1) AS plan,
       count(*) AS play_count, CAST(sum(p.listen_duration) AS BIGINT) AS listen_seconds
FROM p WHERE p.user_id IS NOT NULL AND p.stream_timestamp IS NOT NULL GROUP BY ALL
"""


def approx_distinct_listeners_per_track(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct listeners per track.

    The sketch of a track with few listeners is a short list of them, so memory
    follows the number of listeners, not that of tracks. ``rsd`` is the relative
    standard error for tracks with many.
    """
    registers = math.ceil(2 * math.log2(1.04 / rsd))
    plays = current(spark, data_dir, "plays", ["track_id", "user_id"]).where(F.col("track_id").isNotNull() & F.col("user_id").isNotNull())
    return plays.groupBy("track_id").agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", registers)).cast("bigint").alias("approx_listeners"))


def listen_duration_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of listen time per device."""
    plays = current(spark, data_dir, "plays", ["device_type", "listen_duration"]).where(F.col("listen_duration").isNotNull())
    q = F.percentile_approx("listen_duration", [0.5, 0.9, 0.99], accuracy)
    g = plays.groupBy("device_type").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return g.select("device_type", "n", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def heavy_hitter_tracks(spark: SparkSession, data_dir: str, share: float = 0.01, counters: int = 2000) -> DataFrame:
    """Tracks with at least 1% of all plays, with estimated play counts, from
    one bounded-memory Misra-Gries pass."""
    plays = current(spark, data_dir, "plays", ["track_id"]).where(F.col("track_id").isNotNull()).select("track_id")
    n = plays.count()
    est = heavy_hitters(plays, "track_id", counters)
    # Estimates undercount by at most n / (counters + 1).
    cut = share * n - n / (counters + 1)
    return est.where(F.col("est") >= cut).select(F.col("item").alias("track_id"), F.col("est").alias("est_play_count"))


LISTENER_SESSIONS_SQL = """
WITH p AS (SELECT stream_id, user_id, track_id, listen_duration, stream_timestamp, extracted_at FROM plays
           QUALIFY row_number() OVER (PARTITION BY stream_id ORDER BY stream_timestamp DESC NULLS LAST,
             extracted_at DESC, user_id DESC NULLS LAST, track_id DESC NULLS LAST, date_key DESC NULLS LAST, listen_duration DESC NULLS LAST) = 1),
q AS (SELECT * FROM p WHERE user_id IS NOT NULL AND stream_timestamp IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(stream_timestamp) OVER w IS NULL OR stream_timestamp - lag(stream_timestamp) OVER w > INTERVAL 30 MINUTE
                THEN 1 ELSE 0 END AS n
      FROM q WINDOW w AS (PARTITION BY user_id ORDER BY stream_timestamp, stream_id)),
g AS (SELECT *, sum(n) OVER (PARTITION BY user_id ORDER BY stream_timestamp, stream_id ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT user_id, min(stream_timestamp) AS session_start, max(stream_timestamp) AS session_end, count(*) AS play_count,
       count(DISTINCT track_id) AS distinct_tracks, CAST(sum(listen_duration) AS BIGINT) AS listen_seconds
FROM g GROUP BY user_id, sid
"""


DAILY_PLAY_ANOMALIES_SQL = """
WITH p AS (SELECT stream_id, stream_timestamp FROM plays
           QUALIFY row_number() OVER (PARTITION BY stream_id ORDER BY stream_timestamp DESC NULLS LAST, extracted_at DESC) = 1),
d AS (SELECT CAST(stream_timestamp AS DATE) AS play_date, count(*) AS c FROM p WHERE stream_timestamp IS NOT NULL GROUP BY 1),
r AS (SELECT CAST(unnest(generate_series((SELECT min(play_date) FROM d), (SELECT max(play_date) FROM d), INTERVAL 1 DAY)) AS DATE) AS play_date),
f AS (SELECT r.play_date, CAST(coalesce(d.c, 0) AS BIGINT) AS play_count FROM r LEFT JOIN d USING (play_date)),
w AS (SELECT *, count(*) OVER win AS n, avg(play_count) OVER win AS m, stddev_samp(play_count) OVER win AS s
      FROM f WINDOW win AS (ORDER BY play_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT play_date, play_count, CASE WHEN n = 28 THEN m END AS baseline_mean, CASE WHEN n = 28 THEN s END AS baseline_std,
       coalesce(abs(play_count - CASE WHEN n = 28 THEN m END) > 3 * CASE WHEN n = 28 THEN s END, false) AS is_anomaly
FROM w
"""
