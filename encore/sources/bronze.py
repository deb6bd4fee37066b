"""The bronze layer: landed extracts as Parquet file sets.

An extract of table ``t`` lands as ``<root>/<t>/<t>_<yyyyMMddHHmmss>/``,
named for the high-water mark (or extract time) it covers. A file set that
already holds ``_SUCCESS`` is never written again; rows it lacks land beside it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.sources.store import is_complete, list_children


def extract_dir(root: str, table: str, stamp: datetime) -> str:
    return f"{root.rstrip('/')}/{table}/{table}_{stamp:%Y%m%d%H%M%S}"


def land_extract(df: DataFrame, root: str, table: str, stamp: datetime, compression: str = "snappy") -> tuple[str, bool]:
    """Write one extract; returns its folder and whether it was written now.

    If finished file sets of this name exist, only rows that they lack are
    written, under a further name: a retried extract lands nothing twice, and
    no row is lost when two extracts end in the same second.
    """
    spark, first = df.sparkSession, extract_dir(root, table, stamp)
    path, taken = first, []
    while is_complete(spark, path):
        taken.append(path)
        path = f"{first}-{len(taken) + 1}"
    if taken:
        landed = spark.read.schema(df.schema).parquet(*taken)
        df = df.exceptAll(landed)
        if df.isEmpty():
            return taken[-1], False
    df.write.mode("overwrite").option("compression", compression).parquet(path)
    return path, True


def read_bronze(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Batch read of every finished extract of a table (for inspection and counts)."""
    return spark.read.parquet(*[f"{root.rstrip('/')}/{table}/{name}" for name in landed_extracts(spark, root, table)])


def read_by_schema(spark: SparkSession, root: str, table: str) -> list[DataFrame]:
    """The landed extracts of a table, one frame for each set of columns that they have."""
    base, groups = f"{root.rstrip('/')}/{table}", {}
    for name in landed_extracts(spark, root, table):
        columns = spark.read.parquet(f"{base}/{name}").schema
        groups.setdefault(columns.json(), (columns, []))[1].append(f"{base}/{name}")
    return [spark.read.schema(columns).parquet(*paths) for columns, paths in groups.values()]


def landed_extracts(spark: SparkSession, root: str, table: str) -> list[str]:
    base = f"{root.rstrip('/')}/{table}"
    return [n for n in list_children(spark, base) if is_complete(spark, f"{base}/{n}")]


def extract_stamps(df: DataFrame) -> list[datetime]:
    """Distinct extract times of a landing frame, ascending (a small list)."""
    rows = df.select(F.col("extracted_at")).distinct().orderBy("extracted_at").collect()
    return [r[0] for r in rows]
