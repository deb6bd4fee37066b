"""BI queries over the current rows of the landed tables.

Current rows: per key, the landed row with the latest watermark (NULL
lowest), then the latest extract, with values as landed. Groupings compare
values exactly: case, blanks and NULL are their own groups. Each job has a
DuckDB statement of the same result next to it, used by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.operators.conform import choose_per_key, conform
from encore.operators.current import latest_per_key
from encore.plans.common import CUR_TRACKS, cur, current
from encore.sources.landing import read_table
from encore.tables import EXTRACTED_AT, TRACKS


def _sum_or_null(c: str) -> F.Column:
    return F.sum(F.col(c).cast("bigint"))


def most_active_listeners(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Top listener groups by plays, grouped by name, country and plan."""
    plays = current(spark, data_dir, "plays", ["user_id", "listen_duration"])
    users = current(spark, data_dir, "listeners", ["user_name", "country", "subscription_type"])
    # Aggregate per listener before the join: a listener with a large share of
    # the plays reaches the join as one row.
    per_user = plays.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"), _sum_or_null("listen_duration").alias("_s"))
    j = per_user.join(users.select("user_id", "user_name", "country", "subscription_type"), "user_id")
    g = j.groupBy("user_name", "country", "subscription_type").agg(
        F.sum("_n").alias("total_streams"), F.sum("_s").alias("total_listen_seconds")
    )
    return g.orderBy(F.col("total_streams").desc(), "user_name", "country", "subscription_type").limit(top)


MOST_ACTIVE_LISTENERS_SQL = f"""
SELECT u.user_name, u.country, u.subscription_type, count(*) AS total_streams,
       CAST(sum(p.listen_duration) AS BIGINT) AS total_listen_seconds
FROM {cur("plays", "user_id", "listen_duration")} p JOIN {cur("listeners", "user_name", "country", "subscription_type")} u ON p.user_id = u.user_id
GROUP BY ALL
ORDER BY total_streams DESC, user_name NULLS FIRST, country NULLS FIRST, subscription_type NULLS FIRST
LIMIT 10
"""


def most_popular_artists(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Top artist groups by plays of their tracks, with distinct track counts."""
    artists = current(spark, data_dir, "artists", ["artist_name", "genre", "country"]).select("artist_id", "artist_name", "genre", "country")
    tracks = current(spark, data_dir, "tracks", ["artist_id"]).select("track_id", "artist_id")
    plays = current(spark, data_dir, "plays", ["track_id"])
    # Plays per track first: the most played track reaches the join as one row.
    per_track = plays.groupBy(F.col("track_id").alias("p_track_id")).agg(F.count(F.lit(1)).alias("_n"))
    at = artists.join(tracks, "artist_id")
    j = at.join(per_track, at["track_id"] == per_track["p_track_id"], "left")
    g = j.groupBy("artist_name", "genre", "country").agg(
        F.count_distinct("track_id").alias("track_count"), F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("stream_count")
    )
    return g.orderBy(F.col("stream_count").desc(), "artist_name", "genre", "country").limit(top)


MOST_POPULAR_ARTISTS_SQL = f"""
SELECT a.artist_name, a.genre, a.country, count(DISTINCT t.track_id) AS track_count, count(p.stream_id) AS stream_count
FROM {cur("artists", "artist_name", "genre", "country")} a JOIN {cur("tracks", "artist_id")} t ON a.artist_id = t.artist_id
LEFT JOIN {cur("plays", "track_id")} p ON p.track_id = t.track_id
GROUP BY ALL
ORDER BY stream_count DESC, artist_name NULLS FIRST, genre NULLS FIRST, country NULLS FIRST
LIMIT 10
"""


def subscription_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active listeners per plan and their share of all current listeners."""
    users = current(spark, data_dir, "listeners", ["subscription_type", "end_date"])
    per_plan = users.groupBy("subscription_type").agg(
        F.count_if(F.col("end_date").isNull()).alias("user_count"), F.count(F.lit(1)).alias("_all")
    )
    # One row per plan value: the total is a window over that small table.
    total = F.sum("_all").over(Window.partitionBy())
    g = per_plan.withColumn("_total", total).where(F.col("user_count") > 0)
    # Half-up rounding to 2 decimals in exact integer arithmetic.
    pct = (F.expr("(user_count * 20000 + _total) div (2 * _total)").cast("decimal(7,0)") / 100).cast("decimal(5,2)")
    return g.select("subscription_type", "user_count", pct.alias("percentage")).orderBy(F.col("user_count").desc(), "subscription_type")


SUBSCRIPTION_DISTRIBUTION_SQL = f"""
WITH u AS {cur("listeners", "subscription_type", "end_date")}, t AS (SELECT count(*) AS total FROM u)
SELECT subscription_type, count(*) AS user_count,
       CAST(CAST((count(*) * 20000 + max(total)) // (2 * max(total)) AS DECIMAL(18,0)) / 100 AS DECIMAL(5,2)) AS percentage
FROM u, t WHERE end_date IS NULL
GROUP BY subscription_type ORDER BY user_count DESC
"""


def device_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays, truncated average listen time and total hours per device."""
    plays = current(spark, data_dir, "plays", ["device_type", "listen_duration"])
    g = plays.groupBy("device_type").agg(
        F.count(F.lit(1)).alias("stream_count"),
        _sum_or_null("listen_duration").alias("_sum"),
        F.count("listen_duration").alias("_n"),
    )
    return g.select(
        "device_type",
        "stream_count",
        F.when(F.col("_n") > 0, F.expr("_sum div _n")).cast("bigint").alias("avg_duration_seconds"),
        (F.col("_sum") / F.lit(3600.0)).alias("total_hours"),
    ).orderBy(F.col("stream_count").desc(), "device_type")


DEVICE_ACTIVITY_SQL = f"""
SELECT device_type, count(*) AS stream_count,
       CAST(trunc(sum(listen_duration)::DOUBLE / count(listen_duration)) AS BIGINT) AS avg_duration_seconds,
       sum(listen_duration) / 3600.0 AS total_hours
FROM {cur("plays", "device_type", "listen_duration")} GROUP BY device_type ORDER BY stream_count DESC
"""


def _calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    cal = read_table(spark, data_dir, "calendar_days")
    return latest_per_key(cal, ["date_key"], [F.col(EXTRACTED_AT)]).select("date_key", "date", "weekday")


def daily_listening_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays, distinct listeners and listening time per calendar day."""
    plays = current(spark, data_dir, "plays", ["date_key", "user_id", "listen_duration"]).select("date_key", "user_id", "listen_duration")
    g = plays.where(F.col("date_key").isNotNull()).groupBy("date_key").agg(
        F.count(F.lit(1)).alias("play_count"),
        F.count_distinct("user_id").alias("listener_count"),
        _sum_or_null("listen_duration").alias("listen_seconds"),
    )
    # Aggregate first, then join: the calendar meets one row per day, not every play.
    return g.join(_calendar(spark, data_dir), "date_key").select("date_key", "date", "weekday", "play_count", "listener_count", "listen_seconds")


DAILY_LISTENING_CALENDAR_SQL = f"""
WITH c AS (SELECT * FROM calendar_days QUALIFY row_number() OVER (PARTITION BY date_key ORDER BY extracted_at DESC,
  date DESC NULLS LAST, day DESC NULLS LAST, month DESC NULLS LAST, year DESC NULLS LAST, weekday DESC NULLS LAST) = 1)
SELECT p.date_key, c.date, c.weekday, count(*) AS play_count, count(DISTINCT p.user_id) AS listener_count,
       CAST(sum(p.listen_duration) AS BIGINT) AS listen_seconds
FROM {cur("plays", "date_key", "user_id", "listen_duration")} p JOIN c ON p.date_key = c.date_key
GROUP BY p.date_key, c.date, c.weekday
"""


def weekday_listening_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and distinct listeners by weekday and hour of the play time."""
    plays = current(spark, data_dir, "plays", ["user_id"]).where(F.col("stream_timestamp").isNotNull())
    return plays.groupBy(
        F.date_format("stream_timestamp", "EEEE").alias("weekday"), F.hour("stream_timestamp").alias("hour_of_day")
    ).agg(F.count(F.lit(1)).alias("play_count"), F.count_distinct("user_id").alias("listener_count"))


WEEKDAY_LISTENING_PROFILE_SQL = f"""
SELECT dayname(stream_timestamp) AS weekday, CAST(hour(stream_timestamp) AS INTEGER) AS hour_of_day,
       count(*) AS play_count, count(DISTINCT user_id) AS listener_count
FROM {cur("plays", "user_id")} WHERE stream_timestamp IS NOT NULL GROUP BY ALL
"""


def listener_churn_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listeners whose subscription ended, per month of ending and plan."""
    users = current(spark, data_dir, "listeners", ["end_date", "subscription_type"]).where(F.col("end_date").isNotNull())
    return users.groupBy(F.trunc("end_date", "month").alias("end_month"), "subscription_type").agg(
        F.count(F.lit(1)).alias("churned_users")
    )


LISTENER_CHURN_BY_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', end_date) AS DATE) AS end_month, subscription_type, count(*) AS churned_users
FROM {cur("listeners", "end_date", "subscription_type")} WHERE end_date IS NOT NULL GROUP BY ALL
"""


def silver_tracks_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver track rows of one run: cleaned, banded, one per track."""
    tracks = read_table(spark, data_dir, "tracks")
    return choose_per_key(conform(tracks, TRACKS), TRACKS, per_extract=False).drop(EXTRACTED_AT)


def duration_band_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and listening time per track duration band."""
    plays = current(spark, data_dir, "plays", ["track_id", "listen_duration"]).select("track_id", "listen_duration")
    per_track = plays.groupBy("track_id").agg(F.count(F.lit(1)).alias("_plays"), _sum_or_null("listen_duration").alias("_secs"))
    bands = silver_tracks_frame(spark, data_dir).select("track_id", "durationFlag")
    j = per_track.join(bands, "track_id")
    return j.groupBy("durationFlag").agg(
        F.count(F.lit(1)).alias("track_count"), F.sum("_plays").alias("play_count"), F.sum("_secs").alias("listen_seconds")
    )


DURATION_BAND_PLAYS_SQL = f"""
WITH t AS (
  SELECT track_id, CASE WHEN duration_sec <= 150 THEN 'low' WHEN duration_sec > 150 AND duration_sec < 300 THEN 'medium' ELSE 'high' END AS durationFlag
  FROM {CUR_TRACKS})
SELECT t.durationFlag, count(DISTINCT p.track_id) AS track_count, count(*) AS play_count,
       CAST(sum(p.listen_duration) AS BIGINT) AS listen_seconds
FROM {cur("plays", "track_id", "listen_duration")} p JOIN t ON p.track_id = t.track_id GROUP BY t.durationFlag
"""


def genre_share_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each genre's share of a month's plays, via the track's current artist."""
    plays = current(spark, data_dir, "plays", ["track_id"]).where(F.col("stream_timestamp").isNotNull())
    per = plays.groupBy(F.trunc("stream_timestamp", "month").alias("play_month"), "track_id").agg(F.count(F.lit(1)).alias("_n"))
    tracks = current(spark, data_dir, "tracks", ["artist_id"]).select("track_id", "artist_id")
    artists = current(spark, data_dir, "artists", ["genre"]).select("artist_id", "genre")
    j = per.join(tracks, "track_id").join(artists, "artist_id")
    g = j.groupBy("play_month", "genre").agg(F.sum("_n").alias("play_count"))
    month_total = F.sum("play_count").over(Window.partitionBy("play_month"))
    return g.withColumn("share", F.col("play_count") / month_total)


GENRE_SHARE_MONTHLY_SQL = f"""
WITH j AS (
  SELECT CAST(date_trunc('month', p.stream_timestamp) AS DATE) AS play_month, a.genre
  FROM {cur("plays", "track_id")} p JOIN {cur("tracks", "artist_id")} t ON p.track_id = t.track_id JOIN {cur("artists", "genre")} a ON t.artist_id = a.artist_id
  WHERE p.stream_timestamp IS NOT NULL)
SELECT play_month, genre, play_count, play_count / sum(play_count) OVER (PARTITION BY play_month) AS share
FROM (SELECT play_month, genre, count(*) AS play_count FROM j GROUP BY ALL)
"""


def top_tracks_per_country(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """The most played tracks among each country's listeners."""
    plays = current(spark, data_dir, "plays", ["user_id", "track_id"]).where(F.col("track_id").isNotNull()).select("user_id", "track_id")
    users = current(spark, data_dir, "listeners", ["country"]).select("user_id", "country")
    per_pair = plays.groupBy("user_id", "track_id").agg(F.count(F.lit(1)).alias("_n"))
    g = per_pair.join(users, "user_id").groupBy("country", "track_id").agg(F.sum("_n").alias("play_count"))
    w = Window.partitionBy("country").orderBy(F.col("play_count").desc(), F.col("track_id"))
    return g.withColumn("track_rank", F.row_number().over(w)).where(F.col("track_rank") <= top).select(
        "country", "track_rank", "track_id", "play_count"
    )


TOP_TRACKS_PER_COUNTRY_SQL = f"""
WITH g AS (
  SELECT u.country, p.track_id, count(*) AS play_count
  FROM {cur("plays", "user_id", "track_id")} p JOIN {cur("listeners", "country")} u ON p.user_id = u.user_id
  WHERE p.track_id IS NOT NULL GROUP BY ALL)
SELECT country, CAST(row_number() OVER (PARTITION BY country ORDER BY play_count DESC, track_id) AS INTEGER) AS track_rank,
       track_id, play_count
FROM g QUALIFY track_rank <= 5
"""
