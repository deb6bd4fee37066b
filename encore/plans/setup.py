"""Warehouse set-up and guarded loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import scd2
from encore.plans.history import sk_column
from encore.plans.silver import silver_schema
from encore.session import new_work_dir
from encore.sources.landing import read_table
from encore.sources.rescue import rescue
from encore.sources.store import SnapshotTable
from encore.tables import EXTRACTED_AT, SPECS


def create_warehouse_tables(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Create the bronze, silver and history namespaces and an empty typed
    table per configured source table (history only where it is kept)."""
    root = root or new_work_dir(spark, "warehouse")
    specs = read_table(spark, data_dir, "source_specs").select("table_name", "keeps_history").collect()
    made = []
    for name, keeps_history in specs:
        landed = read_table(spark, data_dir, name).schema
        source = type(landed)([f for f in landed.fields if f.name != EXTRACTED_AT])
        layers = [("bronze", source), ("silver", silver_schema(spark, landed, SPECS[name]))]
        if keeps_history:
            layers.append(("gold", scd2.history_schema(layers[1][1], sk_column(SPECS[name]))))
        for layer, schema in layers:
            table = SnapshotTable(spark, f"{root}/{layer}/{name}")
            table.create_if_absent(schema)
            made.append((layer, name, table.path, len(schema.fields), schema.simpleString()))
    return spark.createDataFrame(made, "layer string, table_name string, location string, column_count int, schema string")


def rescued_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load tracks with malformed values set aside: a duration that is not a
    positive number of seconds under a day, or a release date after the
    extract that delivered it, moves to ``_rescued_data``; the silver layer
    then drops that column."""
    tracks = read_table(spark, data_dir, "tracks")
    schema = type(tracks.schema)([f for f in tracks.schema.fields if f.name != EXTRACTED_AT])
    rules = {
        "duration_sec": (F.col("duration_sec") > 0) & (F.col("duration_sec") < 86400),
        "release_date": F.col("release_date") <= F.to_date(F.col(EXTRACTED_AT)),
    }
    return rescue(tracks, schema, rules)

