"""Keyed table maintenance: checked bulk inserts and column patches.

Both write the listener table's next snapshot only after the whole batch has
been validated, so a rejected batch leaves the table unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.merge import apply_patches, bulk_insert_checked
from encore.operators import scd2
from encore.plans.history import sk_column
from encore.session import new_work_dir
from encore.sources.store import SnapshotTable
from encore.tables import EXTRACTED_AT, LISTENERS


def insert_rows(spark: SparkSession, target: DataFrame, batch: DataFrame, keys: list[str], work_dir: str | None = None) -> DataFrame:
    """Add ``batch`` to the keyed ``target`` table, rejecting the whole batch
    (``KeyClashError``) if a key already exists or repeats in the batch."""
    table = SnapshotTable(spark, f"{work_dir or new_work_dir(spark, 'insert')}/table")
    table.commit(target)
    current = table.read()
    table.commit(bulk_insert_checked(current, batch, keys))
    return table.read()


def patch_rows(spark: SparkSession, target: DataFrame, patches: DataFrame, keys: list[str], watermark: str, bumped_to: str, work_dir: str | None = None) -> DataFrame:
    """Apply column patches to existing keys, bumping their watermark; patches
    for keys that are not in the table are ignored."""
    table = SnapshotTable(spark, f"{work_dir or new_work_dir(spark, 'patch')}/table")
    table.commit(target)
    out = apply_patches(table.read(), patches, keys, {watermark: F.lit(bumped_to).cast("timestamp_ntz")})
    table.commit(out)
    return table.read()


def current_listener_rows(landed: DataFrame) -> DataFrame:
    from encore.operators.current import current_rows

    return current_rows(landed, LISTENERS).drop(EXTRACTED_AT)


def repair_listener_history(damaged: DataFrame, run_ts: str = "2026-01-02 00:00:00") -> DataFrame:
    """Close every open version but the newest of each listener."""
    return scd2.repair_open_versions(damaged, [LISTENERS.key], sk_column(LISTENERS), F.lit(run_ts))
