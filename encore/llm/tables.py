"""Intermediate tables of the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from encore.session import new_work_dir

# Rows that a Python worker gets at a time. Texts are long, and both sides hold several copies of a batch.
BATCH_ROWS = 2000

_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


@contextmanager
def short_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs that run inside pass at most ``BATCH_ROWS`` rows at a time to Python."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    if not 0 < int(before) <= BATCH_ROWS:
        spark.conf.set(name, BATCH_ROWS)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared working folder and read it back.

    This cuts the lineage with files that outlive any executor, computes the
    rows once for all their readers, and lets Spark choose joins by their size.
    """
    path = new_work_dir(df.sparkSession, name)
    with short_batches(df.sparkSession):
        df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _FOLDERS[table] = path
    return table


def discard(table: DataFrame) -> None:
    """Delete the files of a table that ``written`` returned, once all that read it is written itself."""
    spark = table.sparkSession
    folder = spark._jvm.org.apache.hadoop.fs.Path(_FOLDERS.pop(table))
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``df`` has a column of that name in any letter case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
