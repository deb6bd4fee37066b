"""Track charts per week and the load that simultaneous plays put on the service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.operators.conform import choose_per_key, conform
from encore.plans.common import cur, current, silver_sql
from encore.sources.landing import read_table
from encore.tables import TRACKS


def weekly_track_chart(spark: SparkSession, data_dir: str, size: int = 100) -> DataFrame:
    """The most played tracks of every week, from Monday on, with their earlier positions.

    Plays of unknown tracks don't count. Equally played tracks are placed by id.
    """
    plays = current(spark, data_dir, "plays", ["track_id"]).where("track_id is not null and stream_timestamp is not null")
    week = F.to_date(F.date_trunc("week", "stream_timestamp")).alias("week_start")
    counts = plays.groupBy(week, "track_id").agg(F.count(F.lit(1)).alias("play_count"))
    tracks = choose_per_key(conform(read_table(spark, data_dir, "tracks"), TRACKS), TRACKS, per_extract=False).select("track_id", "track_name")
    place = F.row_number().over(Window.partitionBy("week_start").orderBy(F.desc("play_count"), "track_id"))
    chart = counts.join(tracks, "track_id").withColumn("position", place).where(F.col("position") <= size)

    # From here on a track has at most one row per week.
    weeks = Window.partitionBy("track_id").orderBy("week_start")
    so_far = weeks.rowsBetween(Window.unboundedPreceding, 0)
    week_before = F.lag("week_start").over(weeks) == F.date_sub("week_start", 7)
    return chart.select(
        "week_start", "position", "track_id", "track_name", "play_count",
        F.when(week_before, F.lag("position").over(weeks)).alias("last_week_position"),
        F.min("position").over(so_far).alias("peak_position"),
        F.row_number().over(weeks).alias("weeks_on_chart"),
    )


def peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest number of plays running at once on each day that a play starts, and the earliest such moment.

    A play runs from its start until just before its end. Starts and ends are summed
    per moment, then counted up inside each hour from the number running at its
    beginning, so no task gets more than one hour's moments.
    """
    plays = current(spark, data_dir, "plays", ["listen_duration"]).where("stream_timestamp is not null and listen_duration > 0")
    # Midnight takes part on every day with a start, as plays may run over it.
    steps = F.expr("""inline(array(
        struct(stream_timestamp as moment, 1 as step, false as opens_day),
        struct(stream_timestamp + make_dt_interval(0, 0, 0, listen_duration) as moment, -1 as step, false as opens_day),
        struct(cast(to_date(stream_timestamp) as timestamp_ntz) as moment, 0 as step, true as opens_day)))""")
    moments = plays.select(steps).groupBy("moment").agg(F.sum("step").alias("step"), F.bool_or("opens_day").alias("opens_day"))
    moments = moments.withColumn("day", F.to_date("moment")).withColumn("hour", F.hour("moment"))

    # One row per hour of the calendar: this window orders hours, not plays.
    earlier = Window.orderBy("day", "hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = moments.groupBy("day", "hour").agg(F.sum("step").alias("_step"))
    hours = hours.select("day", "hour", F.coalesce(F.sum("_step").over(earlier), F.lit(0)).alias("_before"))

    inside = Window.partitionBy("day", "hour").orderBy("moment").rowsBetween(Window.unboundedPreceding, 0)
    running = moments.join(hours, ["day", "hour"]).withColumn("running", F.col("_before") + F.sum("step").over(inside))
    peak = F.min(F.struct((-F.col("running")).alias("fewest"), "moment")).alias("peak")
    days = running.groupBy("day").agg(peak, F.bool_or("opens_day").alias("starts")).where("starts")
    return days.select("day", (-F.col("peak.fewest")).alias("peak_plays"), F.col("peak.moment").alias("peak_at"))


WEEKLY_TRACK_CHART_SQL = f"""
WITH c AS (SELECT CAST(date_trunc('week', p.stream_timestamp) AS DATE) AS week_start, t.track_id, any_value(t.track_name) AS track_name, count(*) AS play_count
           FROM {cur("plays", "track_id")} p JOIN ({silver_sql("tracks")}) t ON p.track_id = t.track_id
           WHERE p.stream_timestamp IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY week_start ORDER BY play_count DESC, track_id) AS INTEGER) AS position
      FROM c QUALIFY position <= 100)
SELECT r.week_start, r.position, r.track_id, r.track_name, r.play_count,
       (SELECT b.position FROM r b WHERE b.track_id = r.track_id AND b.week_start = r.week_start - 7) AS last_week_position,
       (SELECT min(b.position) FROM r b WHERE b.track_id = r.track_id AND b.week_start <= r.week_start) AS peak_position,
       (SELECT count(*) FROM r b WHERE b.track_id = r.track_id AND b.week_start <= r.week_start) AS weeks_on_chart
FROM r
"""

# Counts the running plays anew at every start and midnight instead of adding up steps.
PEAK_CONCURRENT_PLAYS_SQL = f"""
WITH p AS (SELECT stream_timestamp AS a, stream_timestamp + to_seconds(listen_duration) AS b FROM {cur("plays", "listen_duration")}
           WHERE stream_timestamp IS NOT NULL AND listen_duration > 0),
m AS (SELECT a AS t FROM p UNION SELECT CAST(CAST(a AS DATE) AS TIMESTAMP) FROM p),
s AS (SELECT t, (SELECT count(*) FROM p WHERE a <= t) - (SELECT count(*) FROM p WHERE b <= t) AS n FROM m)
SELECT CAST(t AS DATE) AS day, n AS peak_plays, t AS peak_at FROM s
QUALIFY row_number() OVER (PARTITION BY CAST(t AS DATE) ORDER BY n DESC, t) = 1
"""
