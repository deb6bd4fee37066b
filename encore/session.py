"""Spark session construction and the shared working folder.

Jobs that land files (bronze extracts, silver and history snapshots, stream
checkpoints) write below the folder named by ``spark.checkpoint.dir``, which on
a cluster must be shared storage. The library never invents a machine-local
folder: it refuses to run a writing job when the setting is missing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    app_name: str = "encore",
) -> SparkSession:
    """Create a session with the settings the warehouse jobs expect.

    UTC session time keeps TIMESTAMP_NTZ and TIMESTAMP values aligned; AQE
    coalesces small shuffles, splits skewed join partitions and turns joins
    with a small measured side into broadcasts at run time.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: writing jobs need storage every
    executor can reach, and a default on local disk would break on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "before running jobs that write tables or checkpoints"
        )
    return root.rstrip("/")


# Working folders named by this process, the only ones that it may remove.
_OWN_DIRS: set[str] = set()


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one job run below the shared root."""
    path = f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    _OWN_DIRS.add(path)
    return path


def remove_work_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``new_work_dir`` named in this process; any other path is refused."""
    if path not in _OWN_DIRS:
        raise ValueError(f"{path} was not made by this run")
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    _OWN_DIRS.remove(path)
