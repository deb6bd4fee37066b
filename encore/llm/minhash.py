"""Near-duplicate documents by b-bit MinHash.

A document's set holds its distinct shingles of three lower-cased words; with
fewer words the whole sequence is its only shingle, without words the set is
empty. Two documents link when their sets' similarity reaches ``PERCENT``.

Every set is hashed by ``MINIMA`` functions. Bands of ``BAND`` minima are the keys
under which similar documents meet. Of each minimum only the lowest ``BITS`` bits
are kept; packed side by side they form the signature. The minima of two sets
agree as often as the sets are similar, and their low bits besides in one of
2**BITS other cases. Bit counts of two signatures, corrected for these
collisions, estimate the similarity; what comes near ``PERCENT`` is confirmed on
the full shingle sets (see ``links``).

Two documents at the threshold miss each other in all bands in 6 of 10**11 cases.
The estimate gives way by six standard deviations, so it loses less than one of
a million such pairs. Null and empty texts link with nothing. Rows without an id
get no component; rows with one id and several texts are joined under it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.flat import chunks, mix, signed
from encore.llm.links import TEXT_BYTES, Rule, groups, lists, shingle_sets
from encore.llm.tables import written
from encore.sources.landing import read_table

SHINGLE, PERCENT = 3, 85
MINIMA, BAND, BITS = 128, 4, 4
FACTORS = np.random.default_rng(85).integers(1 << 62, 1 << 63, MINIMA, dtype=np.uint64) | np.uint64(1)


def minima(sets: list[np.ndarray]) -> np.ndarray:
    """One row per set with its smallest value under every hash function; those of an empty set are 0."""
    size = np.array([len(s) for s in sets])
    some = np.flatnonzero(size)
    found = np.zeros((len(sets), MINIMA), np.uint64)
    if len(some):
        every, starts = np.concatenate(sets), (np.cumsum(size) - size)[some]
        for i, factor in enumerate(FACTORS):
            found[some, i] = np.minimum.reduceat(every * factor, starts)
    return found


def band_keys(found: np.ndarray) -> np.ndarray:
    """A key for each band of minima."""
    keys = np.zeros((len(found), MINIMA // BAND), np.uint64) + np.arange(MINIMA // BAND, dtype=np.uint64)
    for i in range(BAND):
        keys = mix(keys * np.uint64(31) + found[:, i::BAND])
    return keys


def low_bits(found: np.ndarray) -> np.ndarray:
    """The lowest bits of all minima of a set, packed into 64-bit words."""
    low = (mix(found) & np.uint64((1 << BITS) - 1)).reshape(len(found), -1, 64 // BITS)
    return np.bitwise_or.reduce(low << np.arange(0, 64, BITS, dtype=np.uint64), axis=2)


def similarity(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The estimated similarity of sets, from rows of packed bits."""
    apart = x ^ y
    for shift in (1 << i for i in range(BITS.bit_length() - 1)):
        apart = apart | apart >> np.uint64(shift)
    ones = np.uint64(sum(1 << i for i in range(0, 64, BITS)))
    agree = 1 - np.bitwise_count(apart & ones).sum(1, dtype=np.int64) / MINIMA
    by_chance = 0.5**BITS
    return (agree - by_chance) / (1 - by_chance)


def least_estimate() -> float:
    """Six standard deviations below the threshold."""
    by_chance = 0.5**BITS
    agree = PERCENT / 100 * (1 - by_chance) + by_chance
    return PERCENT / 100 - 6 * (agree * (1 - agree) / MINIMA) ** 0.5 / (1 - by_chance)


def may_link(n: np.ndarray, m: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Whether sizes and estimate allow the similarity."""
    return (100 * np.minimum(n, m) >= PERCENT * np.maximum(n, m)) & (similarity(x, y) >= least_estimate())


def described(docs: DataFrame) -> DataFrame:
    """Per row of (id, text): set size, set hash, band keys and signature."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1), TEXT_BYTES):
                sets = shingle_sets(chunk, SHINGLE)
                found = minima(sets)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(chunk.first, len(chunk)), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(signed(np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64))),
                    pa.array(signed(np.array([np.bitwise_xor.reduce(mix(s + np.uint64(1)), initial=0) for s in sets], np.uint64))),
                    lists([k if len(s) else k[:0] for s, k in zip(sets, band_keys(found))]),
                    pa.array([row.tobytes() for row in low_bits(found)], pa.binary()), pa.nulls(len(chunk), pa.binary()),
                ], ["id", "n", "h1", "h2", "keys", "bits", "wide"])

    kind = docs.schema["id"].dataType.simpleString()
    return written(docs.mapInArrow(describe, f"id {kind}, n long, h1 long, h2 long, keys array<long>, bits binary, wide binary"), "minhashes")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: (id_col, n_shingles, component_id, kept); the smallest id that links reach is kept."""
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = groups(described(docs), docs, Rule(SHINGLE, PERCENT, may_link))
    return found.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"), F.col("id").eqNullSafe(F.col("component")).alias("kept"))


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are nearly the same, and which of them stays?"""
    return near_duplicates(read_table(spark, data_dir, "documents"))
