"""encore: an incremental music-listening warehouse on Apache Spark.

Landing extracts flow into a bronze Parquet layer, are cleaned, hashed and
upserted into a current-state silver layer, and every version is kept as a
type 2 history in gold. BI, point-in-time and data-quality queries read the
layers. Everything is expressed as DataFrame transformations so that Catalyst
plans it and the work scales with the cluster.
"""

__all__ = ["session", "tables"]
