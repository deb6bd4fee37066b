"""The artist listening-transition network.

Consecutive plays of a listener at most 30 minutes apart whose artists
differ add one to the weight of the edge earlier artist -> later artist.
Plays take the artist of their track's current version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.graph import connected_components, pagerank
from encore.operators.sequence import with_previous
from encore.plans.common import current

MAX_GAP_SECONDS = 30 * 60


def transition_edges(spark: SparkSession, data_dir: str, max_gap_seconds: int = MAX_GAP_SECONDS) -> DataFrame:
    plays = current(spark, data_dir, "plays", ["user_id", "track_id"]).where(F.col("user_id").isNotNull() & F.col("stream_timestamp").isNotNull())
    tracks = current(spark, data_dir, "tracks", ["artist_id"]).where(F.col("artist_id").isNotNull()).select("track_id", "artist_id")
    p = plays.select("user_id", "stream_id", "stream_timestamp", "track_id").join(tracks, "track_id")
    d = with_previous(p, "user_id", "stream_timestamp", "stream_id", ["artist_id"])
    gap = F.unix_micros(F.col("stream_timestamp").cast("timestamp")) - F.unix_micros(F.col("_prev.stream_timestamp").cast("timestamp"))
    pairs = d.where(F.col("_prev").isNotNull() & (gap <= max_gap_seconds * 1_000_000) & (F.col("_prev.artist_id") != F.col("artist_id")))
    edges = pairs.groupBy(F.col("_prev.artist_id").alias("src"), F.col("artist_id").alias("dst")).agg(F.count(F.lit(1)).alias("weight"))
    # Graph algorithms read their edges several times; the plays are gone through once.
    return edges.checkpoint()


def artist_transition_rank(spark: SparkSession, data_dir: str, damping: float = 0.85) -> DataFrame:
    """Stationary PageRank of the artist-to-artist transition graph."""
    ranks = pagerank(transition_edges(spark, data_dir), damping)
    return ranks.select(F.col("node").alias("artist_id"), F.col("rank").alias("rank_score"))


def artist_network_components(spark: SparkSession, data_dir: str, min_weight: int = 2) -> DataFrame:
    """Connected communities of artists joined by transitions in either
    direction with a combined weight of at least ``min_weight``."""
    e = transition_edges(spark, data_dir)
    undirected = e.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"), "weight")
    kept = undirected.groupBy("a", "b").agg(F.sum("weight").alias("w")).where(F.col("w") >= min_weight)
    comp = connected_components(kept)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(F.col("node").alias("artist_id"), F.col("component").alias("component_id"), "component_size")
