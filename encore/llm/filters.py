"""Bitmaps that tell a scan which keys can find a partner.

A key whose bit is unset has no partner; a set bit only means that it may have
one, so an exact join follows. Where the number of keys grows with the texts, so
does the bitmap (see ``bits_for``): a full one would let every key pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.flat import CHUNK_BYTES, Chunk, chunks
from encore.llm.tables import short_batches

# Keys are dealt to so many parts of the bitmap; within a part, so many bits of a key tell it from others.
PARTS, CELL_BITS = 1024, 25
# A task sends its keys on once it holds so many.
HELD_KEYS = 1 << 20
# Bytes of text for each bit of a bitmap, and its least and most bits (8 and 128 MB).
BYTES_PER_BIT, LEAST_BITS, MOST_BITS = 16, 1 << 26, 1 << 30


def bits_for(texts: DataFrame) -> int:
    """Bits that keep a bitmap of keys from the single string column as sparse on more text."""
    size = texts.agg(F.sum(F.octet_length(texts.columns[0]))).first()[0] or 0
    return min(max(1 << (size // BYTES_PER_BIT).bit_length(), LEAST_BITS), MOST_BITS)


def key_bitmap(keys: DataFrame, bits: int) -> np.ndarray:
    """Set one bit for every key in the single bigint column; ``bits`` is a power of two from 32768."""
    bit = keys.select((F.col(keys.columns[0]).bitwiseAND(F.lit(bits - 1)) + 1).alias("bit"))
    parts = bit.groupBy(F.bitmap_bucket_number("bit").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    bitmap = np.zeros(bits // 8, np.uint8)
    for part, found in parts.collect():
        bitmap[(part - 1) * len(found) : part * len(found)] = np.frombuffer(found, np.uint8)
    return bitmap


def maybe_in(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which unsigned keys have their bit set."""
    bit = keys & np.uint64(8 * len(bitmap) - 1)
    return (bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1


def split_by_keys(docs: DataFrame, key: Column, keys: DataFrame, bits: int) -> tuple[DataFrame, DataFrame]:
    """The rows of ``docs`` whose key may be in the single column of ``keys``, and all others.

    Only the first part has to be shuffled to meet ``keys``, so most texts stay where
    they are read. Rows without a key belong to the second part.
    """
    bitmap = docs.sparkSession.sparkContext.broadcast(key_bitmap(keys, bits))

    def part(wanted: bool) -> DataFrame:
        def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                own = batch.column(batch.num_columns - 1)
                hit = maybe_in(bitmap.value, own.fill_null(0).to_numpy().view(np.uint64)) & own.is_valid().to_numpy(zero_copy_only=False)
                yield batch.select(range(batch.num_columns - 1)).filter(pa.array(hit == wanted))

        return docs.select("*", key.alias("key")).mapInArrow(choose, docs.schema)

    return part(True), part(False)


def repeated_keys(texts: DataFrame, keys_of: Callable[[Chunk], np.ndarray], bits: int, text_bytes: int = CHUNK_BYTES) -> np.ndarray:
    """Set one bit for every key that ``keys_of`` gives more than once over the single string column.

    Keys travel as packed arrays of four bytes each. Every part of the bitmap
    marks the cells that it has seen, in memory of fixed size. Two keys with
    one cell count as a repeat, which sets a bit too many at worst.
    """
    own = (bits // PARTS).bit_length() - 1

    def packed(keys: list[np.ndarray]) -> pa.RecordBatch:
        every = np.concatenate(keys)
        part = (every & np.uint64(bits - 1)) >> np.uint64(own)
        above = every >> np.uint64(bits.bit_length() - 1) & np.uint64((1 << CELL_BITS - own) - 1)
        cell = above << np.uint64(own) | every & np.uint64((1 << own) - 1)
        every = np.sort(part << np.uint64(CELL_BITS) | cell)
        ends = np.searchsorted(every, np.arange(PARTS + 1, dtype=np.uint64) << np.uint64(CELL_BITS))
        cells = (every & np.uint64((1 << CELL_BITS) - 1)).astype(np.uint32)
        some = np.flatnonzero(np.diff(ends))
        return pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), pa.array([cells[ends[i] : ends[i + 1]].tobytes() for i in some], pa.binary())], ["part", "cells"])

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for chunk in chunks(batch.column(0), text_bytes):
                held.append(keys_of(chunk))
                n += len(held[-1])
                if n > HELD_KEYS:
                    yield packed(held)
                    held, n = [], 0
        if n:
            yield packed(held)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows arrive sorted by part; a cell holds the number of the last part that marked it."""
        marked, now, twice = np.zeros(1 << CELL_BITS, np.uint16), -1, np.zeros(1 << own, bool)

        def result() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([now], pa.int32()), pa.array([np.packbits(twice, bitorder="little").tobytes()], pa.binary())], ["part", "bits"])

        for batch in batches:
            for part, cells in zip(batch.column(0).to_pylist(), batch.column(1)):
                if part != now:
                    if now >= 0:
                        yield result()
                    now, twice = part, np.zeros(1 << own, bool)
                cells = np.frombuffer(cells.as_buffer(), np.uint32)
                again = marked[cells] == part + 1
                again[1:] |= cells[1:] == cells[:-1]
                twice[cells[again] & ((1 << own) - 1)] = True
                marked[cells] = part + 1
        if now >= 0:
            yield result()

    rows = texts.mapInArrow(emit, "part int, cells binary").repartition("part").sortWithinPartitions("part")
    bitmap = np.zeros(bits // 8, np.uint8)
    with short_batches(texts.sparkSession):
        parts = rows.mapInArrow(find, "part int, bits binary").collect()
    for part, found in parts:
        bitmap[part * len(found) : (part + 1) * len(found)] = np.frombuffer(found, np.uint8)
    return bitmap
