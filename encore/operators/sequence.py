"""Per-entity event sequences (previous event, sessions) without hot tasks.

A window partitioned by listener alone would put a listener with a third of
all plays into one task. Here events are partitioned by (entity, time
bucket): the previous event is found inside the bucket, and for the first
event of a bucket it comes from the last event of the entity's previous
non-empty bucket. Per-bucket summaries are small (one row per entity and
bucket), so the cross-bucket step never sees raw events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from encore.operators.keys import stored

BUCKET_SECONDS = 3600


def _bucket(ts: str, seconds: int) -> F.Column:
    return F.floor(F.unix_seconds(F.col(ts).cast("timestamp")) / seconds)


def with_previous(
    df: DataFrame,
    entity: str,
    ts: str,
    tiebreak: str,
    carry: Sequence[str] = (),
    bucket_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """Add ``_prev`` (struct of ts, tiebreak and ``carry``) of the entity's
    previous event in (ts, tiebreak) order; NULL for its first event."""
    fields = [ts, tiebreak, *carry]
    d = df.withColumn("_b", _bucket(ts, bucket_seconds))
    w = Window.partitionBy(entity, "_b").orderBy(ts, tiebreak)
    d = d.withColumn("_prev_in", F.lag(F.struct(*fields)).over(w))
    last = d.groupBy(entity, "_b").agg(F.max(F.struct(*fields)).alias("_last"))
    wb = Window.partitionBy(entity).orderBy("_b")
    last = last.withColumn("_prev_bucket", F.lag("_last").over(wb)).select(entity, "_b", "_prev_bucket")
    d = d.join(last, [entity, "_b"], "left")
    return d.withColumn("_prev", F.coalesce("_prev_in", "_prev_bucket")).drop("_prev_in", "_prev_bucket")


def session_starts(df: DataFrame, entity: str, ts: str, tiebreak: str, gap_seconds: int, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Add ``session_start``: the time of the first event of the event's
    session, where a gap above ``gap_seconds`` starts a new session.

    Events are stored once with the start that their own bucket gives them.
    Bucket summaries then tell which buckets go on with an earlier session."""

    def gap_before(time: str, last: str, w: WindowSpec) -> Column:
        return F.unix_micros(F.col(time).cast("timestamp")) - F.unix_micros(F.lag(last).over(w).cast("timestamp"))

    limit = gap_seconds * 1_000_000
    w = Window.partitionBy(entity, "_b").orderBy(ts, tiebreak)
    d = df.withColumn("_b", _bucket(ts, bucket_seconds)).withColumn("_gap", gap_before(ts, ts, w))
    opened = F.when(F.col("_gap").isNull() | (F.col("_gap") > limit), F.col(ts))
    d = stored(d.withColumn("_start", F.max(opened).over(w.rowsBetween(Window.unboundedPreceding, 0))).drop("_gap"), "events")

    buckets = d.groupBy(entity, "_b").agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"), F.max("_start").alias("_open"))
    wb = Window.partitionBy(entity).orderBy("_b")
    buckets = buckets.withColumn("_goes_on", F.coalesce(gap_before("_first", "_last", wb) <= limit, F.lit(False)))
    own = F.when(~F.col("_goes_on") | (F.col("_open") > F.col("_first")), F.col("_open"))
    buckets = buckets.withColumn("_carry", F.max(own).over(wb.rowsBetween(Window.unboundedPreceding, -1)))
    d = d.join(buckets.where("_goes_on").select(entity, "_b", "_first", "_carry"), [entity, "_b"], "left")
    start = F.when(F.col("_start") == F.col("_first"), F.col("_carry")).otherwise(F.col("_start"))
    return d.withColumn("session_start", start).drop("_b", "_start", "_first", "_carry")
