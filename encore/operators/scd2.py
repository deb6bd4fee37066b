"""Type 2 slowly changing dimension history.

A history row is one version of a key: a surrogate key ``<table>_sk``, the
silver columns, ``is_current`` and the validity interval
``[active_start_date_time, active_end_date_time)``; an open version has no
end. Append and expiry are one plan and one write, so a failure cannot leave
two open versions; ``repair_open_versions`` still fixes histories that were
damaged elsewhere.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType, TimestampType

from encore.operators.keys import assign_dense_ids, number_stored
from encore.operators.merge import BROADCAST_KEY_LIMIT, any_differs, fingerprints, null_safe_match, small_side
from encore.sources.drift import widened_to

IS_CURRENT = "is_current"
START = "active_start_date_time"
END = "active_end_date_time"


def history_schema(silver_schema: StructType, sk_col: str) -> StructType:
    """Surrogate key first, the silver columns, then the three validity columns."""
    return StructType(
        [StructField(sk_col, LongType(), False)]
        + list(silver_schema.fields)
        + [
            StructField(IS_CURRENT, BooleanType(), True),
            StructField(START, TimestampType(), True),
            StructField(END, TimestampType(), True),
        ]
    )


def scd2_apply(
    history: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    sk_col: str,
    start_col: str = "ingested_at",
    broadcast_limit: int = BROADCAST_KEY_LIMIT,
) -> DataFrame:
    """Append new versions and expire the versions they replace, in one plan.

    ``changes`` are silver rows that were inserted or replaced, one per key
    and ``start_col`` value (several per key when several extracts are
    applied together). Each becomes a version starting at ``start_col``; it
    ends where the key's next version starts. The key's open version in
    ``history`` ends at the first new start. Closed versions pass through
    untouched, and only open versions are joined to the changed keys.
    Surrogate keys of existing versions never change; new versions get
    consecutive keys above the current maximum.

    Changes that already tell in the column ``END`` when their key's next one
    starts are the first ones of their keys and a whole stored table; their rows
    are numbered where they lie, without sorting them by key again.
    """
    keys = list(keys)
    if END in changes.columns:
        return _first_versions(history, changes, sk_col, start_col)
    # Columns that the silver table has gained are NULL in versions from before.
    history = widened_to(history, history_schema(changes.schema, sk_col))
    silver_cols = [c for c in history.columns if c not in (sk_col, IS_CURRENT, START, END)]
    changes = widened_to(changes, history.select(*silver_cols).schema)
    start = F.col(start_col).cast("timestamp")
    w = Window.partitionBy(*keys).orderBy(start)
    new = (
        changes.withColumn(START, start)
        .withColumn(END, F.lead(start).over(w))
        .withColumn(IS_CURRENT, F.col(END).isNull())
    )
    first = changes.groupBy(*keys).agg(F.min(start).alias("_first"))
    # Few changed keys: broadcast them so open versions are matched map-side.
    if not history.isEmpty():
        first = small_side(first, broadcast_limit) or first

    # A version without a flag counts as closed.
    closed = history.where(~F.coalesce(F.col(IS_CURRENT), F.lit(False)))
    open_ = history.where(F.col(IS_CURRENT)).alias("h")
    j = open_.join(first.alias("f"), null_safe_match("h", "f", keys), "left")
    replaced = F.col("f._first").isNotNull()
    updated = j.select(
        *[F.col(f"h.{c}").alias(c) for c in history.columns if c not in (IS_CURRENT, END)],
        F.when(replaced, F.lit(False)).otherwise(F.col(f"h.{IS_CURRENT}")).alias(IS_CURRENT),
        F.when(replaced, F.col("f._first")).otherwise(F.col(f"h.{END}")).alias(END),
    ).select(*history.columns)

    max_sk = history.agg(F.max(sk_col)).collect()[0][0] or 0
    new = assign_dense_ids(new, sk_col, int(max_sk) + 1)
    new = new.select(sk_col, *silver_cols, IS_CURRENT, START, END)
    return closed.unionByName(updated).unionByName(new)


def _first_versions(history: DataFrame, changes: DataFrame, sk_col: str, start_col: str) -> DataFrame:
    if not history.isEmpty():
        raise ValueError("changes with their ends given can only start a history")
    columns = history_schema(changes.drop(END).schema, sk_col).fieldNames()
    new = changes.withColumn(START, F.col(start_col).cast("timestamp")).withColumn(IS_CURRENT, F.col(END).isNull())
    return number_stored(new, sk_col).select(*columns)


def repair_open_versions(history: DataFrame, keys: Sequence[str], sk_col: str, run_ts: Column) -> DataFrame:
    """Close all but one open version of every key.

    The survivor is the open version with the latest start, then the latest
    ``ingested_at``, then the greatest surrogate key. Closed versions pass
    through without a shuffle; running the repair twice changes nothing.
    """
    keys = list(keys)
    open_ = history.where(F.col(IS_CURRENT))
    closed = history.where(~F.col(IS_CURRENT) | F.col(IS_CURRENT).isNull())
    w = Window.partitionBy(*keys).orderBy(F.col(START).desc(), F.col("ingested_at").desc(), F.col(sk_col).desc())
    ranked = open_.withColumn("_rn", F.row_number().over(w))
    loser = F.col("_rn") > 1
    fixed = ranked.withColumn(IS_CURRENT, F.when(loser, F.lit(False)).otherwise(F.col(IS_CURRENT))).withColumn(
        END, F.when(loser, run_ts.cast("timestamp")).otherwise(F.col(END))
    )
    return closed.unionByName(fixed.drop("_rn"))


def current_versions(history: DataFrame) -> DataFrame:
    return history.where(F.col(IS_CURRENT))


def key_history(history: DataFrame, key: str, value, descending: bool = False) -> DataFrame:
    order = F.col(START).desc() if descending else F.col(START).asc()
    return history.where(F.col(key) == F.lit(value)).orderBy(order)


def as_of_date(history: DataFrame, day: Column) -> DataFrame:
    """Versions valid on a day, both ends inclusive by date: on the day a key
    changes, its old and new versions are both returned."""
    end_day = F.coalesce(F.to_date(F.col(END)), F.lit("9999-12-31").cast("date"))
    return history.where(day.between(F.to_date(F.col(START)), end_day))


def as_of_time(history: DataFrame, t: Column) -> DataFrame:
    """The version in force at an exact moment: start <= t < end."""
    t = t.cast("timestamp")
    return history.where((F.col(START) <= t) & (F.col(END).isNull() | (t < F.col(END))))


def version_stats(history: DataFrame, keys: Sequence[str], now: Column) -> DataFrame:
    """Versions, keys, current and historical versions and mean version age."""
    end_day = F.coalesce(F.to_date(F.col(END)), F.to_date(now))
    key = F.struct(*keys) if len(keys) > 1 else F.col(keys[0])
    return history.agg(
        F.count(F.lit(1)).alias("total_versions"),
        F.count_distinct(key).alias("distinct_keys"),
        F.count_if(F.col(IS_CURRENT)).alias("current_versions"),
        F.count_if(~F.coalesce(F.col(IS_CURRENT), F.lit(False))).alias("historical_versions"),
        F.avg(F.datediff(end_day, F.to_date(F.col(START))).cast("double")).alias("avg_version_age_days"),
    )


def integrity_violations(history: DataFrame, silver: DataFrame, keys: Sequence[str], sk_col: str) -> DataFrame:
    """Counts of broken history laws, one row per check, as one lazy plan.

    'multiple_open': keys with more than one open version; 'no_open': silver
    keys without one; 'overlap': versions that start before an earlier
    version of the key ends (zero exactly when no two intervals overlap);
    'duplicate_sk': surrogate keys used twice; 'open_mismatch': keys whose
    open version differs from silver in any silver column.
    """
    keys = list(keys)
    open_ = history.where(F.col(IS_CURRENT))

    def one(name: str, count: DataFrame) -> DataFrame:
        return count.select(F.lit(name).alias("check_name"), F.col("n").cast("bigint").alias("violations"))

    multiple_open = open_.groupBy(*keys).count().agg(F.count_if(F.col("count") > 1).alias("n"))
    no_open = silver.alias("s").join(open_.alias("h"), null_safe_match("s", "h", keys), "left_anti").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(*keys).orderBy(F.col(START), F.col(sk_col))
    running_end = F.max(F.coalesce(F.col(END), F.lit("9999-12-31 00:00:00").cast("timestamp"))).over(
        w.rowsBetween(Window.unboundedPreceding, -1)
    )
    overlap = history.withColumn("_prev_end", running_end).agg(F.count_if(F.col("_prev_end") > F.col(START)).alias("n"))
    duplicate_sk = history.groupBy(sk_col).count().agg(F.count_if(F.col("count") > 1).alias("n"))
    data_cols = [c for c in silver.columns if c not in keys]
    # Fingerprints of the rows travel instead of all their columns.
    h, s = (df.select(*keys, *fingerprints(data_cols)) for df in (open_, silver))
    mism = (
        h.alias("h")
        .join(s.alias("s"), null_safe_match("h", "s", keys), "inner")
        .where(any_differs("h", "s", ["_f0", "_f1"]))
        .select(*[F.col(f"h.{k}") for k in keys])
        .distinct()
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        one("multiple_open", multiple_open)
        .unionByName(one("no_open", no_open))
        .unionByName(one("overlap", overlap))
        .unionByName(one("duplicate_sk", duplicate_sk))
        .unionByName(one("open_mismatch", mism))
    )
