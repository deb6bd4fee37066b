"""Reading a relational source table in parallel key ranges.

The key's bounds are read first; Spark then issues one range query per
partition. Rows below the lower bound, above the upper bound or with a NULL
key fall into the edge partitions, so no row is lost or repeated and the
number of partitions does not change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_partitioned(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    num_partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    props = dict(properties or {})
    bounds = spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b", properties=props).collect()[0]
    lo, hi = bounds[0], bounds[1]
    if lo is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url, table, column=key, lowerBound=int(lo), upperBound=int(hi) + 1, numPartitions=num_partitions, properties=props
    )
