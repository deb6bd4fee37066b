"""Versioned snapshot tables on plain Parquet, and file-system helpers.

Stock Parquet has no MERGE or transaction log, so a keyed table that changes
is kept as numbered snapshot folders ``<path>/v=<n>``. A run writes version
n+1 from version n and readers take the highest version that holds a
``_SUCCESS`` marker. A retried write overwrites only its own unfinished
version, so replays are idempotent and readers never see a half-written
table. Older versions stay readable (time travel) until pruned by the owner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty if it is absent)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def write_table(df: DataFrame, path: str) -> None:
    """Write a table of the warehouse; content hashes are hex text, which zstd stores in half its length."""
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)


def is_complete(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/_SUCCESS")


class SnapshotTable:
    """A table stored as numbered, immutable Parquet snapshots."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def versions(self) -> list[int]:
        out = []
        for name in list_children(self.spark, self.path):
            if name.startswith("v=") and is_complete(self.spark, f"{self.path}/{name}"):
                out.append(int(name[2:]))
        return sorted(out)

    def latest_version(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def exists(self) -> bool:
        return self.latest_version() is not None

    def version_path(self, version: int) -> str:
        return f"{self.path}/v={version:08d}"

    def read(self, version: int | None = None) -> DataFrame | None:
        v = self.latest_version() if version is None else version
        if v is None:
            return None
        return self.spark.read.parquet(self.version_path(v))

    def read_or_empty(self, schema: StructType) -> DataFrame:
        df = self.read()
        return df if df is not None else self.spark.createDataFrame([], schema)

    def create_if_absent(self, schema: StructType) -> int:
        """Write an empty version 0 when the table has no version yet."""
        v = self.latest_version()
        if v is None:
            self.spark.createDataFrame([], schema).write.mode("overwrite").parquet(self.version_path(0))
            return 0
        return v

    def commit(self, df: DataFrame) -> int:
        """Write ``df`` as the next version and return its number."""
        v = (self.latest_version() or 0) + 1
        write_table(df, self.version_path(v))
        return v
