"""Reading landed files whose schema grows over time.

Later extracts may carry columns earlier ones lack. The reader merges the
Parquet footers' schemas (widening before every run) and returns the columns
in the requested order; rows from files without a column hold NULL in it.
The result does not depend on file listing order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_widened(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    df = spark.read.option("mergeSchema", "true").parquet(path)
    if columns is None:
        return df
    have = set(df.columns)
    return df.select(*[F.col(c) if c in have else F.lit(None).alias(c) for c in columns])


def widened_to(df: DataFrame, schema: StructType) -> DataFrame:
    """``df`` with the columns of ``schema`` in its order, those that it lacks as NULL.

    Columns outside ``schema`` follow, so a stored table never loses one.
    """
    have = set(df.columns)
    own = [F.col(f.name) if f.name in have else F.lit(None).cast(f.dataType).alias(f.name) for f in schema]
    return df.select(*own, *[c for c in df.columns if c not in schema.fieldNames()])


def union_widened(frames: Sequence[DataFrame]) -> DataFrame:
    """Union frames by name, adding NULL columns where a frame lacks one."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
