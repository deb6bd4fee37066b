"""Dense surrogate keys without a single-task window, and rows brought together by key.

A global ``row_number()`` sorts every row in one task. Instead the rows are
numbered by their place in stored files: each file's row count (one small row
per file) gives the next file its offset. Files don't change when a task is
re-run, so the numbers are stable if an executor is lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.session import new_work_dir
from encore.sources.store import write_table

# Rows that one task sorts after a shuffle by key: some 200 MB of memory for the widest tables.
ROWS_PER_TASK = 500_000


def number_stored(stored: DataFrame, column: str, start: int = 1) -> DataFrame:
    """Add ``column`` holding distinct consecutive BIGINTs from ``start`` to a Parquet table written in one go.

    ``stored`` holds all rows of the table; the numbers follow the order in which they were written."""
    rows = stored.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    counts = rows.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    # One row per file: the offset table is bounded by the number of files.
    w = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_file", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    ids = F.lit(start).cast("bigint") + F.col("_off") + F.col("_row")
    return rows.join(F.broadcast(offsets), "_file").withColumn(column, ids).drop("_file", "_row", "_off")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared working folder and read it back, so that it is computed once for all its readers."""
    path = new_work_dir(df.sparkSession, name)
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def assign_dense_ids(df: DataFrame, column: str, start: int = 1) -> DataFrame:
    """Add ``column`` holding distinct consecutive BIGINTs from ``start``, in the order of ``df``."""
    return number_stored(stored(df, "numbered"), column, start)


def together(df: DataFrame, keys: Sequence[str], rows: int | None = None) -> DataFrame:
    """``df`` with all rows of a key in one partition; more rows make more partitions, not larger ones.

    For keys that hold few rows each. Aggregates and windows by these keys, also
    with further columns, need no shuffle after it. ``rows`` is their number, if known;
    else ``df`` is computed once more to count them."""
    rows = df.count() if rows is None else rows
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))
    return df.repartition(tasks, *keys)
