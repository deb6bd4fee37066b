"""Repeated windows of long texts, found through content-chosen anchors.

A window is ``width`` consecutive units (words or bytes) of one document. Its
anchor is the gram of ``gram`` units with the smallest hash inside it, so equal
windows have equal anchors at equal places. Neighbouring windows mostly share
their anchor and form one span; far fewer spans than windows are shuffled.

A bitmap of repeated anchors, of ``bits`` bits, tells the second scan which spans may repeat.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.filters import key_bitmap, maybe_in, repeated_keys
from encore.llm.flat import Chunk, SequenceHash, chunks, covered, ragged, signed, sliding_argmin
from encore.llm.tables import written

PLACE_FACTOR = 0x9E3779B1


@dataclass
class Spans:
    """Runs of windows with one anchor: document, first window's unit, number of windows, anchor hash and unit."""

    doc: np.ndarray
    start: np.ndarray
    count: np.ndarray
    key: np.ndarray
    anchor: np.ndarray

    def take(self, which: np.ndarray) -> Spans:
        return Spans(self.doc[which], self.start[which], self.count[which], self.key[which], self.anchor[which])


def spans(hashes: SequenceHash, first: np.ndarray, width: int, gram: int) -> Spans:
    """Cut a chunk's windows into spans; ``first`` holds each document's first unit."""
    n = int(first[-1])
    if n < width:
        return Spans(*(np.zeros(0, np.int64),) * 3, np.zeros(0, np.uint64), np.zeros(0, np.int64))
    at = np.arange(n - gram + 1)
    grams = hashes.of(at, at + gram)
    anchor = sliding_argmin(grams, width - gram + 1)
    doc = np.repeat(np.arange(len(first) - 1), np.diff(first))
    whole = doc[: len(anchor)] == doc[width - 1 :]
    new = whole.copy()
    new[1:] &= ~whole[:-1] | (anchor[1:] != anchor[:-1]) | (doc[1 : len(anchor)] != doc[: len(anchor) - 1])
    start = np.flatnonzero(new)
    count = np.add.reduceat(whole.astype(np.int64), start) if len(start) else start
    return Spans(doc[start], start, count, grams[anchor[start]], anchor[start])


def scan(docs: DataFrame, columns: str, emit: Callable[[Chunk], tuple[np.ndarray, list[np.ndarray]]]) -> DataFrame:
    """Rows that ``emit`` makes of each chunk: document numbers in the chunk, and further columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                chunk.who = batch.column(2).to_numpy().view(np.uint64)[chunk.first : chunk.first + len(chunk)]
                doc, rest = emit(chunk)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(doc + chunk.first)), *[x if isinstance(x, pa.Array) else pa.array(x) for x in rest]], ["id", *[c.split()[0] for c in columns.split(", ")]])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text", F.xxhash64("id")).mapInArrow(run, f"id {kind}, {columns}")


def span_table(docs: DataFrame, cut: Callable[[Chunk], Spans], hashes: Callable[[Chunk], tuple[SequenceHash, SequenceHash, np.ndarray]], width: int, bits: int) -> DataFrame:
    """Spans whose anchors may repeat: (id, place, key, h1, h2); ``place`` packs start and count."""
    bitmap = docs.sparkSession.sparkContext.broadcast(repeated_keys(docs.select("text"), lambda chunk: cut(chunk).key, bits))

    def emit(chunk: Chunk) -> tuple[np.ndarray, list[np.ndarray]]:
        found = cut(chunk)
        found = found.take(maybe_in(bitmap.value, found.key))
        a, b, first = hashes(chunk)
        end = found.start + found.count + width - 1
        hashed = [found.key, a.of(found.start, end), b.of(found.start, end)]
        return found.doc, [pack(found.start - first[found.doc], found.count), *map(signed, hashed)]

    return written(scan(docs, "place long, key long, h1 long, h2 long", emit), "spans")


def pack(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    return start << 16 | count


def window_table(docs: DataFrame, cut: Callable[[Chunk], Spans], hashes: Callable[[Chunk], tuple[SequenceHash, SequenceHash, np.ndarray]], width: int, chosen: DataFrame, bits: int) -> DataFrame:
    """Every single window of the spans marked in ``chosen``: (id, place, h1, h2); others may be among them."""
    bitmap = docs.sparkSession.sparkContext.broadcast(key_bitmap(chosen, bits))

    def emit(chunk: Chunk) -> tuple[np.ndarray, list[np.ndarray]]:
        found = cut(chunk)
        a, b, first = hashes(chunk)
        found = found.take(maybe_in(bitmap.value, marks(found, chunk, first)))
        at, doc = ragged(found.start, found.count), np.repeat(found.doc, found.count)
        return doc, [pack(at - first[doc], np.ones(len(at), np.int64)), signed(a.of(at, at + width)), signed(b.of(at, at + width))]

    return written(scan(docs, "place long, h1 long, h2 long", emit), "windows")


def marks(found: Spans, chunk: Chunk, first: np.ndarray) -> np.ndarray:
    """A number for every span, made of its document's id and its place there."""
    return chunk.who[found.doc] ^ ((found.start - first[found.doc]) * PLACE_FACTOR).astype(np.uint64)


def mark() -> Column:
    """The same number from a row of the span table."""
    return F.xxhash64("id").bitwiseXOR(F.shiftright("place", 16) * PLACE_FACTOR).alias("mark")


def removal(places: pa.Array, first: np.ndarray, width: int) -> np.ndarray:
    """Which units of a chunk the packed places of its documents cover."""
    if places.null_count:
        places = pa.array([x or [] for x in places.to_pylist()], places.type)
    flat = places.flatten().to_numpy()
    start = np.repeat(first[:-1], np.asarray(places.value_lengths())) + (flat >> 16)
    return covered(start, start + (flat & 0xFFFF) + width - 1, int(first[-1]))
