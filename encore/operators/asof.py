"""Point-in-time (as-of) joins of events to validity intervals.

Spark has no native as-of join. Intervals ``[start, end)`` are exploded into
the calendar months they touch and equi-joined on (key, month) before the
range filter, so a hot key's events spread over one task per month instead
of one task for the key, and no pair is ever formed outside its month.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_intervals(
    events: DataFrame,
    intervals: DataFrame,
    key: str,
    ts_col: str,
    start_col: str,
    end_col: str,
    take: Sequence[str],
    how: str = "left",
    horizon: datetime | None = None,
) -> DataFrame:
    """Attach to every event the ``take`` columns of the interval of the same
    ``key`` that contains its ``ts_col`` (start inclusive, end exclusive, a
    NULL end open). Intervals of one key must not overlap.

    ``horizon`` is a time that no event exceeds; without it, a pass over the
    events finds the latest one."""
    if horizon is None:
        horizon = events.agg(F.max(F.col(ts_col).cast("timestamp"))).first()[0]
    r = intervals.select(
        F.col(key).alias("_rk"),
        F.col(start_col).cast("timestamp").alias("_rs"),
        F.col(end_col).cast("timestamp").alias("_re"),
        *[F.col(c).alias(f"_r_{c}") for c in take],
    )
    start, end = F.col("_rs"), F.col("_re")
    last = F.coalesce(end, F.lit(horizon).cast("timestamp"), start)
    months = F.sequence(F.trunc(start, "month"), F.trunc(F.greatest(start, last), "month"), F.expr("INTERVAL 1 MONTH"))
    r = r.withColumn("_b", F.explode(months))
    ets = F.col(ts_col).cast("timestamp")
    l = events.withColumn("_b", F.trunc(ets, "month"))
    cond = (
        (l[key] == r["_rk"])
        & (l["_b"] == r["_b"])
        & (ets >= r["_rs"])
        & (r["_re"].isNull() | (ets < r["_re"]))
    )
    j = l.join(r, cond, how)
    return j.select(*[l[c] for c in events.columns], *[F.col(f"_r_{c}").alias(c) for c in take])
