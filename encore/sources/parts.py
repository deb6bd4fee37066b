"""Keyed tables stored in parts, of which a load rewrites only those it changes.

A load writes the parts it changed below ``<path>/data/load=<n>``. The list of
parts, a small snapshot table that names the load holding each one, is written
last: readers see a whole load or none of it, and other parts keep their files.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from encore.sources.store import SnapshotTable

# A part's values of the partition columns.
Part = tuple[int | None, ...]


class PartedTable:
    def __init__(self, spark: SparkSession, path: str, schema: StructType, by: dict[str, str]):
        """``by`` has an integer SQL expression over the table's columns for each partition column."""
        self.spark, self.schema, self.by = spark, schema, by
        self.data = f"{path.rstrip('/')}/data"
        self.index = SnapshotTable(spark, f"{path.rstrip('/')}/parts")

    def parts(self) -> dict[Part, tuple[int, int]]:
        """The load that holds each part, and the part's rows."""
        index = self.index.read()
        return {} if index is None else {tuple(r[c] for c in self.by): (r["load"], r["rows"]) for r in index.collect()}

    def read(self, parts: Iterable[Part] | None = None) -> DataFrame:
        """The table's rows with their partition columns, of all parts or of those given."""
        known = self.parts()
        schema = StructType([*self.schema, *(StructField(c, IntegerType()) for c in ("load", *self.by))])
        paths = []
        for part in known if parts is None else set(parts) & set(known):
            names = [f"{c}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for c, v in zip(self.by, part)]
            paths.append("/".join([self.data, f"load={known[part][0]}", *names]))
        if not paths:
            return self.spark.createDataFrame([], schema).drop("load")
        return self.spark.read.schema(schema).option("basePath", self.data).parquet(*paths).drop("load")

    def placed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumns({c: F.expr(e).cast("int") for c, e in self.by.items()})

    def replace(self, parts: set[Part], rows: DataFrame) -> None:
        """Put ``rows`` in the place of all rows of ``parts``; a part without rows goes."""
        load = (self.index.latest_version() or 0) + 1
        path = f"{self.data}/load={load}"
        # Large parts are split over several tasks, small ones get one file.
        rows.hint("rebalance", *self.by).write.mode("overwrite").partitionBy(*self.by).parquet(path)
        new = self.spark.read.schema(rows.schema).parquet(path).groupBy(*self.by).count().collect()
        index = {part: held for part, held in self.parts().items() if part not in parts}
        index |= {tuple(r[c] for c in self.by): (load, r["count"]) for r in new}
        schema = ", ".join([*(f"{c} int" for c in self.by), "load int", "rows long"])
        self.index.commit(self.spark.createDataFrame([(*part, *held) for part, held in index.items()], schema).coalesce(1))
