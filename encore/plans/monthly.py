"""The current plays, stored by month of play."""

from __future__ import annotations

from collections import Counter
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.current import current_rows
from encore.operators.merge import any_differs
from encore.session import new_work_dir
from encore.sources.landing import read_table
from encore.sources.parts import Part, PartedTable
from encore.tables import EXTRACTED_AT, PLAYS

LOAD_SCHEMA = "load_month date, year int, month int, rows_added bigint, rows_removed bigint, rows_replaced bigint, rows_after bigint"


def plays_by_month(spark: SparkSession, path: str, landed: DataFrame) -> PartedTable:
    return PartedTable(spark, path, landed.select(*PLAYS.columns).schema, {"year": "year(stream_timestamp)", "month": "month(stream_timestamp)"})


def load_plays(table: PartedTable, landed: DataFrame) -> dict[Part, tuple[int, int, int, int]]:
    """Take in rows that landed after all earlier loads.

    Returns, for each part that changed, the plays added, removed and replaced, and
    its rows afterwards. Finding a play's part reads two columns of the table; whole
    rows are read only from parts that hold a play of this load.
    """
    key, mark, by = PLAYS.key, PLAYS.watermark, list(table.by)
    known = table.read().select(key, F.col(mark).alias("_mark"), F.struct(*by).alias("_old"))
    new = table.placed(current_rows(landed, PLAYS).drop(EXTRACTED_AT)).join(known, key, "left")
    new = new.where(F.col("_mark").isNull() | F.coalesce(F.col(mark) >= F.col("_mark"), F.lit(False))).drop("_mark").checkpoint()

    held = {tuple(r[0]) for r in new.where("_old is not null").select("_old").distinct().collect()}
    stored = table.read(held).select(*PLAYS.columns)
    both = new.alias("n").join(stored.alias("s"), key, "left")
    differs = F.col("n._old").isNull() | any_differs("n", "s", list(PLAYS.data_columns))
    changes = both.where(differs).select(key, *[f"n.{c}" for c in new.columns if c != key]).checkpoint()

    added, removed, replaced = Counter(), Counter(), Counter()
    for r in changes.groupBy(F.struct(*by).alias("_new"), "_old").count().collect():
        to, old = tuple(r["_new"]), r["_old"] and tuple(r["_old"])
        if to == old:
            replaced[to] += r["count"]
        else:
            added[to] += r["count"]
            if old is not None:
                removed[old] += r["count"]
    touched = {*added, *removed, *replaced}
    if touched:
        rest = table.read(touched).join(changes.select(key), key, "left_anti")
        table.replace(touched, rest.unionByName(changes.drop("_old")))
    after = table.parts()
    return {part: (added[part], removed[part], replaced[part], after.get(part, (0, 0))[1]) for part in touched}


def monthly_plays_table(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Load the plays month by month of landing: which parts of the table did each load change, and how?"""
    landed = read_table(spark, data_dir, "plays").select(*PLAYS.columns, EXTRACTED_AT)
    table = plays_by_month(spark, path or new_work_dir(spark, "plays-by-month"), landed)
    months = landed.select(F.to_date(F.date_trunc("month", EXTRACTED_AT)).alias("start")).distinct().orderBy("start").collect()
    report: list[tuple[date, int | None, int | None, int, int, int, int]] = []
    for (start,) in months:
        since = F.lit(start).cast("timestamp_ntz")
        until = F.add_months(F.lit(start), 1).cast("timestamp_ntz")
        changed = load_plays(table, landed.where((F.col(EXTRACTED_AT) >= since) & (F.col(EXTRACTED_AT) < until)))
        report += [(start, *part, *counts) for part, counts in changed.items()]
    return spark.createDataFrame(report, LOAD_SCHEMA)
