"""Exact deduplication with a separate path for very frequent texts.

A Misra-Gries pass finds digests that may take a large share of the rows. The
kept row and size of those few groups are computed exactly and broadcast, so
their copies are settled where they are read; only the remaining digests, none
of which is frequent, are shuffled.

A null text counts as empty. Of equal texts the row with the largest id stays.
Rows that repeat an id and its text are reported alike. Rows without an id can
only stay when the whole group has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.filters import split_by_keys
from encore.llm.tables import free_name, written
from encore.sources.landing import read_table

# Bits of the filter for rows that may be copies.
BITMAP_BITS = 1 << 26


def misra_gries(values: Iterator[pd.Series], counters: int) -> pd.Series:
    """Counts of at most ``counters`` values, each too low by at most rows / (counters + 1)."""
    counts = pd.Series(dtype="int64")
    for batch in values:
        counts = counts.add(batch.value_counts(), fill_value=0).astype("int64")
        if len(counts) > counters:
            counts -= np.partition(counts.to_numpy(), -(counters + 1))[-(counters + 1)]
            counts = counts[counts > 0]
    return counts


def frequent_values(df: DataFrame, column: str, counters: int) -> DataFrame:
    """At most ``counters`` values, among them all that take over 2 / (counters + 1) of the rows."""

    def summarise(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = misra_gries((f[column] for f in frames), counters)
        yield pd.DataFrame({column: counts.index.astype(object), "n": counts.to_numpy("int64")})

    kind = df.schema[column].dataType.simpleString()
    parts = df.select(column).mapInPandas(summarise, f"`{column}` {kind}, n long")
    return parts.groupBy(column).agg(F.sum("n").alias("n")).where("n > 1").orderBy(F.desc("n"), column).limit(counters).select(column)


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", counters: int = 1000) -> DataFrame:
    """One row per document: the row kept of its copies, the number of copies and the text's SHA-256.

    Returns (id_col, keep_id, group_size, kept, text_sha256).
    """
    digests = written(docs.select(F.col(id_col).alias("id"), F.sha2(F.coalesce(F.col(text_col), F.lit("")).cast("binary"), 256).alias("digest")), "digests")
    group = (F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    candidates = F.broadcast(frequent_values(digests, "digest", counters))
    winners = written(digests.join(candidates, "digest", "left_semi").groupBy("digest").agg(*group), "frequent-digests")
    frequent = digests.join(F.broadcast(winners), "digest")
    rest = digests.join(F.broadcast(winners), "digest", "left_anti")
    rest = rest.join(rest.groupBy("digest").agg(*group), "digest")
    return frequent.unionByName(rest).select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256")
    )


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another's whole text, and which of them stays?"""
    return copy_groups(read_table(spark, data_dir, "documents"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each text; rows without an id stay."""
    groups = copy_groups(docs.where(F.col(id_col).isNotNull()), id_col, text_col).where("group_size > 1")
    groups = written(groups.select(F.col(id_col).alias("copy_id"), F.col("text_sha256").alias("copy_digest"), "kept"), "copies")
    digest = F.sha2(F.coalesce(F.col(text_col), F.lit("")).cast("binary"), 256)
    key = F.when(F.col(id_col).isNotNull(), F.xxhash64(id_col, digest))
    copies, others = split_by_keys(docs, key, groups.select(F.xxhash64("copy_id", "copy_digest")), BITMAP_BITS)
    mark, dropped = free_name(docs, "digest"), groups.where("not kept")
    copies = copies.withColumn(mark, digest)
    copies = copies.join(dropped, (copies[id_col] == dropped["copy_id"]) & (copies[mark] == dropped["copy_digest"]), "left_anti")
    return others.unionByName(copies.dropDuplicates([id_col, mark]).drop(mark))
