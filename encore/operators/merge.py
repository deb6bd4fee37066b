"""Keyed upserts on immutable DataFrames.

Without a table format that supports MERGE, an upsert is a plan that
produces the next state of the table from the previous one. Keys match
NULL-safely. A row changes when any compared column differs NULL-safely;
the content hash alone is not trusted because NULL and '' hash alike.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Largest number of keys shipped to every task as a broadcast; the count is
# measured before the plan is chosen.
BROADCAST_KEY_LIMIT = 1_000_000


def small_side(df: DataFrame, limit: int) -> DataFrame | None:
    """``broadcast(df)`` when it has at most ``limit`` rows, else None.

    The row count is measured first, so a broadcast never grows with the
    table beyond the limit; callers fall back to a shuffle plan otherwise.
    """
    if limit <= 0:
        return None
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else None


class KeyClashError(ValueError):
    """A batch meant for insertion carries keys that already exist."""


def null_safe_match(left: str, right: str, keys: Sequence[str]) -> Column:
    """``left.k <=> right.k`` for every key, combined with AND."""
    return reduce(lambda a, b: a & b, [F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}")) for k in keys])


def any_differs(left: str, right: str, columns: Sequence[str]) -> Column:
    """True when any column differs, NULL equal to NULL."""
    if not columns:
        return F.lit(False)
    return ~reduce(lambda a, b: a & b, [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in columns])


def fingerprints(columns: Sequence[str]) -> list[Column]:
    """128 bits, ``_f0`` and ``_f1``, that tell rows of one schema apart; NULL differs from every value."""
    marked = [x for c in columns for x in (F.col(c), F.col(c).isNull())]
    return [F.xxhash64(F.lit(i), *marked).alias(f"_f{i}") for i in (0, 1)]


def classify_changes(target: DataFrame, batch: DataFrame, keys: Sequence[str], compare: Sequence[str]) -> DataFrame:
    """Label each batch key 'insert', 'update' or 'unchanged' against the target.

    ``batch`` holds one row per key.
    """
    t = target.select(*keys, *compare).withColumn("_present", F.lit(True)).alias("t")
    s = batch.select(*keys, *compare).alias("s")
    j = s.join(t, null_safe_match("s", "t", keys), "left")
    label = (
        F.when(F.col("t._present").isNull(), "insert")
        .when(any_differs("s", "t", compare), "update")
        .otherwise("unchanged")
    )
    return j.select(*[F.col(f"s.{k}").alias(k) for k in keys], label.alias("change_type"))


def merge_upsert(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    compare: Sequence[str],
    clock: Column,
    clock_col: str = "ingested_at",
    broadcast_limit: int = BROADCAST_KEY_LIMIT,
) -> DataFrame:
    """Insert new keys, replace changed rows, keep equal rows with their old clock.

    ``batch`` holds one row per key and the target's columns except
    ``clock_col``. Nothing is deleted.
    """
    keys = list(keys)
    cols = [c for c in target.columns if c != clock_col]
    if target.isEmpty():
        return batch.select(*cols).withColumn(clock_col, clock).select(*target.columns)
    untouched = None
    small = small_side(batch.select(*keys).distinct(), broadcast_limit)
    if small is not None:
        # Few keys in the batch: untouched rows pass through map-side.
        k, tt = small.alias("k"), target.alias("tt")
        untouched = tt.join(k, null_safe_match("tt", "k", keys), "left_anti").select(*target.columns)
        target = tt.join(k, null_safe_match("tt", "k", keys), "left_semi").select(*target.columns)
    t = target.withColumn("_t", F.lit(True)).alias("t")
    s = batch.select(*cols).withColumn("_s", F.lit(True)).alias("s")
    j = t.join(s, null_safe_match("t", "s", keys), "full_outer")
    take_batch = F.col("s._s").isNotNull() & (F.col("t._t").isNull() | any_differs("t", "s", compare))
    out = [F.when(take_batch, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in cols]
    out.append(F.when(take_batch, clock).otherwise(F.col(f"t.{clock_col}")).alias(clock_col))
    merged = j.select(*out).select(*target.columns)
    return merged if untouched is None else untouched.unionByName(merged)


def upsert_in_order(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    compare: Sequence[str],
    clock_col: str = "ingested_at",
    broadcast_limit: int = BROADCAST_KEY_LIMIT,
) -> tuple[DataFrame, DataFrame]:
    """Apply several pending extracts at once, each with its own clock.

    ``batch`` has the target's columns, ``clock_col`` set to the clock of the
    extract that delivered the row, and at most one row per key and clock.
    The result equals applying the extracts one run at a time, oldest first:
    a row replaces the state when it differs from the row before it.

    Returns ``(new_state, changes)``; ``changes`` are the batch rows that
    inserted or replaced a row, each stamped with its own clock.

    The window is partitioned by key and holds at most one state row plus one
    row per pending extract, so its size does not grow with the table.
    """
    keys = list(keys)
    untouched = None
    # Nothing to pass through when the target is empty, as in a backfill.
    small = None if target.isEmpty() else small_side(batch.select(*keys).distinct(), broadcast_limit)
    if small is not None:
        # Few keys changed: split the target map-side against the broadcast key
        # set, so untouched rows are passed through without a shuffle.
        k = small.alias("k")
        t = target.alias("t")
        untouched = t.join(k, null_safe_match("t", "k", keys), "left_anti").select(*target.columns)
        target = t.join(k, null_safe_match("t", "k", keys), "left_semi").select(*target.columns)
    u = target.select(*target.columns).withColumn("_src", F.lit(0)).unionByName(
        batch.select(*target.columns).withColumn("_src", F.lit(1))
    )
    w = Window.partitionBy(*keys).orderBy("_src", clock_col)
    first = F.lag(F.lit(1)).over(w).isNull()
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lag(F.col(c)).over(w)) for c in compare])
    flagged = u.withColumn("_chg", (F.col("_src") == 1) & (first | ~same))
    kept = flagged.where((F.col("_src") == 0) | F.col("_chg"))
    changes = kept.where(F.col("_chg")).drop("_src", "_chg")
    last = Window.partitionBy(*keys).orderBy(F.col("_src").desc(), F.col(clock_col).desc())
    state = kept.withColumn("_rn", F.row_number().over(last)).where(F.col("_rn") == 1).drop("_rn", "_src", "_chg")
    state = state.select(*target.columns)
    if untouched is not None:
        state = untouched.unionByName(state)
    return state, changes.select(*target.columns)


def replace_rows(target: DataFrame, rows: DataFrame, keys: Sequence[str], broadcast_limit: int = BROADCAST_KEY_LIMIT) -> DataFrame:
    """``target`` with ``rows``, one per key, in place of its own rows of these keys."""
    if target.isEmpty():
        return rows.select(*target.columns)
    changed = rows.select(*keys)
    changed = small_side(changed, broadcast_limit) or changed
    rest = target.alias("t").join(changed.alias("k"), null_safe_match("t", "k", keys), "left_anti")
    return rest.select(*target.columns).unionByName(rows)


def bulk_insert_checked(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Append ``batch`` to a keyed table, rejecting it whole on any key clash.

    The check runs before anything is written: a batch key already in the
    target, or present twice in the batch, raises ``KeyClashError``.
    """
    keys = list(keys)
    b = batch.select(*target.columns)
    clash = b.alias("b").join(target.select(*keys).alias("t"), null_safe_match("b", "t", keys), "left_semi")
    if not clash.isEmpty():
        raise KeyClashError("batch keys already exist in the target")
    dup = b.groupBy(*keys).count().where(F.col("count") > 1)
    if not dup.isEmpty():
        raise KeyClashError("batch holds a key more than once")
    return target.unionByName(b)


def apply_patches(
    target: DataFrame,
    patches: DataFrame,
    keys: Sequence[str],
    bump: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Set patched columns of existing keys; unknown keys are ignored.

    ``patches`` has the key columns and, for every patchable column ``c``,
    ``c`` (the new value) and ``c__set`` (whether to set it, so an explicit
    NULL can be stored). ``bump`` gives columns set on every patched row, such
    as the watermark. One patch row per key.
    """
    keys = list(keys)
    bump = dict(bump or {})
    settable = [c[: -len("__set")] for c in patches.columns if c.endswith("__set")]
    p = patches.withColumn("_p", F.lit(True)).alias("p")
    t = target.alias("t")
    j = t.join(p, null_safe_match("t", "p", keys), "left")
    hit = F.col("p._p").isNotNull()
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.col(f"t.{c}").alias(c))
        elif c in bump:
            out.append(F.when(hit, bump[c]).otherwise(F.col(f"t.{c}")).alias(c))
        elif c in settable:
            out.append(F.when(hit & F.coalesce(F.col(f"p.{c}__set"), F.lit(False)), F.col(f"p.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            out.append(F.col(f"t.{c}").alias(c))
    return j.select(*out)
