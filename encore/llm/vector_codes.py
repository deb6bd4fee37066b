"""Compress vectors to short codes by product quantisation.

Every vector is scaled to integers and cut into equal consecutive parts. Each
part position has its own codebook, which Lloyd's rounds fit to all vectors:
parts go to their nearest entry, then every entry becomes the mean of its
parts. A vector's code names the nearest entry of each part.

Between rounds every part keeps its entry and its exact distance. If that entry
stayed where it was, only the entries that moved can have come closer, so only
these are compared; other parts look at the whole codebook. Integer arithmetic
makes both ways give the same codes, with ties to the lower index.

Vectors that are null or hold null or non-finite components are left out. The
others must have one length, which the number of parts divides, and scaled
components of up to 2**27. Rows with one id are coded separately; among the
first entries they count each, ordered by their components. An empty table
gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.tables import discard, written
from encore.sources.landing import read_table

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
# Squared distances of scaled components up to this one fit 64 bits.
LARGEST = 1 << 27
FAR = np.iinfo(np.int64).max


def nearest(part: np.ndarray, codebook: np.ndarray, moved: np.ndarray, entry: np.ndarray, error: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest entry and its squared distance, given those before some entries ``moved``.

    ``entry`` is negative where a row has none yet.
    """
    entry, error = entry.copy(), error.copy()
    settled = (entry >= 0) & ~moved[entry]
    entry[~settled], error[~settled] = len(codebook), FAR
    for rows, candidates in ((np.flatnonzero(settled), np.flatnonzero(moved)), (np.flatnonzero(~settled), np.arange(len(codebook)))):
        own, at, best = part[rows], entry[rows], error[rows]
        for e in candidates if len(rows) else ():
            far = ((own - codebook[e]) ** 2).sum(1)
            closer = (far < best) | (far == best) & (e < at)
            at[closer], best[closer] = e, far[closer]
        entry[rows], error[rows] = at, best
    return entry, error


def cut(batch: pa.RecordBatch, parts: int) -> np.ndarray:
    """The batch's vectors as an array of (row, part, component)."""
    column = batch.column("vector")
    width, left = divmod(len(column.flatten()), max(1, len(column)) * parts)
    if left or len(column) and (np.diff(column.offsets) != width * parts).any():
        raise ValueError(f"vectors must have one length, which {parts} divides")
    flat = column.flatten().to_numpy()
    if len(flat) and np.abs(flat).max() > LARGEST:
        raise ValueError(f"a scaled component exceeds {LARGEST}")
    return flat.reshape(len(column), parts, width)


def assigned(state: DataFrame, codebooks: np.ndarray, moved: np.ndarray) -> DataFrame:
    """``state`` after every part went to its nearest entry."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = cut(batch, len(codebooks))
            entries, errors = (np.array(batch.column(c).flatten()).reshape(vectors.shape[:2]).astype(np.int64) for c in ("entries", "errors"))
            for p, codebook in enumerate(codebooks):
                entries[:, p], errors[:, p] = nearest(vectors[:, p], codebook, moved[p], entries[:, p], errors[:, p])
            offsets = pa.array(np.arange(len(batch) + 1) * len(codebooks), pa.int32())
            found = [pa.ListArray.from_arrays(offsets, pa.array(x.ravel(), kind)) for x, kind in ((entries, pa.int16()), (errors, pa.int64()))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("id", "label", "vector")), *found], ["id", "label", "vector", "entries", "errors"])

    return written(state.mapInArrow(assign, state.schema), "vector-codes")


def means(state: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks with every used entry at the mean of its parts, rounded down."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, rows = np.zeros(codebooks.shape, np.int64), np.zeros(codebooks.shape[:2], np.int64)
        for batch in batches:
            vectors, entries = cut(batch, len(codebooks)), np.array(batch.column("entries").flatten()).reshape(-1, len(codebooks))
            for p in range(len(codebooks)):
                np.add.at(sums[p], entries[:, p], vectors[:, p])
                rows[p] += np.bincount(entries[:, p], minlength=len(codebooks[p]))
        part, entry = np.nonzero(rows)
        yield pa.RecordBatch.from_pydict({"part": part, "entry": entry, "rows": rows[part, entry], "sums": list(sums[part, entry])})

    partial = state.select("vector", "entries").mapInArrow(add, "part long, entry long, rows long, sums array<long>")
    total = partial.select("part", "entry", "rows", F.posexplode("sums")).groupBy("part", "entry", "pos").agg(F.sum("col"), F.sum("rows"))
    codebooks = codebooks.copy()
    # One row for each number in the codebooks, however many vectors there are.
    for part, entry, position, components, rows in total.collect():
        codebooks[part, entry, position] = components // rows
    return codebooks


def vector_codes(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE,
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors and the codebooks that explain them.

    Returns rows of (id, label, vector, entries, errors) with one entry index
    and one squared distance per part, and an array of (part, entry, component).
    """
    vector = F.col(vector_col).cast("array<double>")
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    kept = vectors.where(vector.isNotNull() & ~broken).select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.transform(vector, lambda x: F.floor(x * scale)).alias("vector"),
        F.array_repeat(F.lit(-1).cast("smallint"), parts).alias("entries"), F.array_repeat(F.lit(0).cast("long"), parts).alias("errors"),
    )
    first = kept.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).select("vector").toArrow()
    if not first.num_rows:
        return kept, np.zeros((parts, 0, 0), np.int64)
    codebooks = cut(first.combine_chunks().to_batches()[0], parts).transpose(1, 0, 2)
    state = assigned(kept, codebooks, np.ones(codebooks.shape[:2], bool))
    for _ in range(rounds):
        after = means(state, codebooks)
        moved = (after != codebooks).any(2)
        if not moved.any():
            break
        before, codebooks = state, after
        state = assigned(before, codebooks, moved)
        discard(before)
    return state, codebooks


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The short code of every embedding, its error and the error of all embeddings with its label."""
    codes, codebooks = vector_codes(read_table(spark, data_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    code = F.lower(F.array_join(F.transform("entries", lambda e: F.lpad(F.hex(e), 2, "0")), ""))
    codes = codes.select("id", "label", code.alias("code"), F.aggregate("errors", F.lit(0).cast("long"), lambda a, b: a + b).alias("error"))
    labels = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    rows = codes.join(labels, F.col("label").eqNullSafe(F.col("of")))
    return rows.select(F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
