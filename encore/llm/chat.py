"""Render logged conversations for chat training, each history once.

Services often log a conversation again after every turn, so the log holds many
snapshots that are prefixes of longer ones. Each turn is hashed with its place
in the conversation, and a running sum of those hashes identifies every prefix.
A conversation whose whole hash is a proper prefix of another one is dropped;
of equal conversations the one with the smallest id stays.

Turns are ordered by number, then role and text; a turn logged twice with the
same number, role and text counts once. A null role or text counts as empty, a
null turn comes first, and turns without a conversation id form one
conversation. Long conversations are hashed and rendered in segments of
``SEGMENT`` turn numbers, so none has to fit into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm.tables import written
from encore.sources.landing import read_table

SEGMENT = 1000
HASHES = ("h1", "h2", "h3")


def rendered(role: Column, text: Column) -> Column:
    """One turn between its markers."""
    return F.concat(F.lit("<|im_start|>"), role, F.lit("\n"), text, F.lit("<|im_end|>\n"))


def running(totals: DataFrame, turns: DataFrame, columns: list[str]) -> DataFrame:
    """Add to every turn the sums over its conversation up to it, in two levels.

    ``totals`` has the sums of each segment; windows over a conversation's
    segments and within one segment stay small however long it is.
    """
    earlier = Window.partitionBy("conv").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("conv", "segment", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in columns])
    own = Window.partitionBy("conv", "segment").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    turns = turns.select("*", *[F.sum(c).over(own).alias(f"{c}_own") for c in columns])
    joined = turns.alias("t").join(before.alias("b"), F.expr("t.conv <=> b.conv and t.segment = b.segment"))
    kept = [F.col(f"t.{c}") for c in turns.columns if not c.endswith("_own")]
    return joined.select(*kept, *[(F.col(f"{c}_own") + F.col(f"{c}_before")).alias(f"{c}_sum") for c in columns])


def segment_totals(turns: DataFrame, columns: list[str]) -> DataFrame:
    return turns.groupBy("conv", "segment").agg(*[F.sum(c).alias(c) for c in columns])


def maximal_conversations(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Numbered turns of all conversations, and the ids of those that no longer one continues."""
    turns = log.select(
        F.col("conv_id").alias("conv"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.floor(F.col("turn") / SEGMENT), F.lit(-(2**62))).alias("segment"), F.lit(1).alias("place"),
    ).distinct()
    turns = running(segment_totals(turns, ["place"]), turns, ["place"]).withColumnRenamed("place_sum", "number")
    # Three sums of 40-bit hashes: 120 bits together, and no overflow below eight million turns.
    parts = [F.shiftrightunsigned(F.xxhash64(F.lit(i), "number", "role", "text"), 24).alias(h) for i, h in enumerate(HASHES)]
    turns = written(turns.select("conv", "segment", "turn", "number", "role", "text", *parts), "turns")
    prefixes = running(segment_totals(turns, list(HASHES)), turns, list(HASHES))
    prefixes = written(prefixes.select("conv", "number", *[f"{h}_sum" for h in HASHES]), "prefixes")
    sums = [f"{h}_sum" for h in HASHES]
    whole = prefixes.groupBy("conv").agg(F.max(F.struct("number", *sums)).alias("last")).select("conv", "last.*")
    longer = prefixes.alias("p").join(whole.alias("w"), F.expr("p.conv <=> w.conv and p.number < w.number"), "left_semi").select("number", *sums)
    ends = whole.join(longer, ["number", *sums], "left_anti")
    return turns, ends.groupBy("number", *sums).agg(F.min("conv").alias("conv"), F.count(F.lit(1)).alias("copies")).select("conv", F.col("number").alias("turns"), "copies")


def render_conversations(log: DataFrame) -> DataFrame:
    """Maximal conversations as text: (conv_id, segment, turns, copies, text).

    ``turns`` and ``copies`` describe the whole conversation: how many turns it
    has and how often it was logged whole.
    """
    turns, maximal = maximal_conversations(log)
    kept = turns.alias("t").join(maximal.alias("m"), F.expr("t.conv <=> m.conv")).select("t.*", "m.turns", "m.copies")
    lines = F.array_sort(F.collect_list(F.struct("number", rendered(F.col("role"), F.col("text")).alias("line"))))
    return kept.groupBy(F.col("conv").alias("conv_id"), "segment", "turns", "copies").agg(F.concat_ws("", F.transform(lines, lambda x: x["line"])).alias("text"))


def training_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged conversation in its longest form, rendered for training."""
    return render_conversations(read_table(spark, data_dir, "conversations"))
