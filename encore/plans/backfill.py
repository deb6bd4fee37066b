"""Find and land source rows that extraction by cursor never picks up.

An extract takes the rows whose watermark lies above the cursor and then moves
the cursor to the highest watermark it can see. A row that becomes visible
later, with a watermark at or below that cursor or without one, is skipped by
every extract. The cursors at all extracts are one running maximum, so a single
plan finds what they skipped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions.time import as_watermark_ts
from encore.operators.current import latest_per_key
from encore.session import new_work_dir
from encore.sources.bronze import land_extract
from encore.sources.landing import read_table
from encore.tables import CURSOR_FLOOR, EXTRACTED_AT


def skipped_rows(landed: DataFrame, key: str, watermark: str) -> DataFrame:
    """The current version of every key that no extract took.

    Returns the landed columns with the time it became visible, and ``_known``:
    whether an extract took another version of the key. Rows that differ only in
    their extract time are one version.
    """
    columns = [c for c in landed.columns if c != EXTRACTED_AT]
    at = as_watermark_ts(watermark, dict(landed.dtypes)[watermark] == "date")
    floor = F.lit(CURSOR_FLOOR).cast("timestamp_ntz")
    # One row per extract: the cursor that it starts from.
    extracts = landed.groupBy(EXTRACTED_AT).agg(F.max(at).alias("_high"))
    before = F.max("_high").over(Window.orderBy(EXTRACTED_AT).rowsBetween(Window.unboundedPreceding, -1))
    cursors = extracts.select(F.col(EXTRACTED_AT).alias("_at"), F.greatest(floor, before).alias("_cursor"))
    rows = landed.join(cursors, F.col(EXTRACTED_AT) == F.col("_at")).withColumn("_taken", F.coalesce(at > F.col("_cursor"), F.lit(False)))
    versions = rows.groupBy(*columns).agg(F.max("_taken").alias("_taken"), F.min(EXTRACTED_AT).alias(EXTRACTED_AT), F.max(EXTRACTED_AT).alias("_last"))
    known = versions.groupBy(F.col(key).alias("_key")).agg(F.max("_taken").alias("_known"))
    current = latest_per_key(versions, [key], [at, F.col("_last")]).where(~F.col("_taken"))
    return current.join(known, F.col(key) == F.col("_key")).select(*columns, EXTRACTED_AT, "_known")


def land_skipped(skipped: DataFrame, bronze_root: str, table: str) -> bool:
    """Land skipped rows with all their columns; cursors stay. A repeat lands nothing."""
    stamp = skipped.agg(F.max(EXTRACTED_AT)).first()[0]
    return stamp is not None and land_extract(skipped.drop("_known"), bronze_root, f"{table}_skipped", stamp)[1]


def missed_rows_backfill(spark: SparkSession, data_dir: str, bronze_root: str | None = None) -> DataFrame:
    """Which current source rows did extraction by cursor miss? They are landed on the way."""
    bronze_root = bronze_root or new_work_dir(spark, "backfill")
    found = []
    for table, keys, watermark in read_table(spark, data_dir, "source_specs").select("table_name", "key_columns", "watermark_column").collect():
        landed = read_table(spark, data_dir, table)
        skipped = skipped_rows(landed, keys[0], watermark).checkpoint()
        land_skipped(skipped, bronze_root, table)
        at = as_watermark_ts(watermark, dict(landed.dtypes)[watermark] == "date")
        found.append(skipped.select(
            F.lit(table).alias("table_name"), F.col(keys[0]).cast("bigint").alias("key_value"), at.alias("watermark"),
            F.col(EXTRACTED_AT).alias("visible_at"), F.col("_known").alias("key_known"),
        ))
    return reduce(DataFrame.unionByName, found)
