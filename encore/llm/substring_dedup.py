"""Remove passages that an earlier document already holds: seed and extend.

Every window of ``WIDTH`` words has an anchor, the gram of ``GRAM`` words with the
smallest hash in it; neighbouring windows with one anchor form a span. Where a
whole span is equal, all its occurrences but the first go at once. Where spans
with one anchor differ, the anchor is a seed: each is laid over the first of
them and the match is extended word by word to both sides. If it reaches
``WIDTH`` words it is a repeat and goes. Windows that no such match covers may
still be equal to those of another span; they are grouped by hash, and all but
the first of each go. So a seed costs as many comparisons as it has spans, not
as many as it has pairs.
Overlapping matches add up to maximal repeats. Windows are judged on the input.

First means the smallest id, then the earliest place. Null and empty texts have
no words. Rows without an id are left as they are and no source for others; a
repeated row counts as the same document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.anchors import Spans, mark, marks, pack, removal, scan, span_table, spans
from encore.llm.filters import bits_for, key_bitmap, maybe_in
from encore.llm.flat import Chunk, SequenceHash, chunks, ragged, signed, words
from encore.llm.tables import written
from encore.sources.landing import read_table

WIDTH = 20
GRAM = 8
# Words on each side of an anchor that a window with it can reach, and all words that such windows cover.
SIDE = WIDTH - GRAM
REACH = 2 * SIDE + GRAM


def word_spans(chunk: Chunk) -> Spans:
    w = words(chunk)
    return spans(SequenceHash(w.codes), w.first, WIDTH, GRAM)


def word_hashes(chunk: Chunk) -> tuple[SequenceHash, SequenceHash, np.ndarray]:
    w = words(chunk)
    return SequenceHash(w.codes), SequenceHash(w.codes, 1), w.first


def seeds(docs: DataFrame, chosen: DataFrame, bits: int) -> DataFrame:
    """The spans marked in ``chosen``: (id, place, key, anchor, around); others may be among them.

    ``around`` packs the codes of the words within reach of the anchor, 0 beyond the document.
    """
    bitmap = docs.sparkSession.sparkContext.broadcast(key_bitmap(chosen, bits))

    def emit(chunk: Chunk) -> tuple[np.ndarray, list[np.ndarray]]:
        w = words(chunk)
        found = spans(SequenceHash(w.codes), w.first, WIDTH, GRAM)
        found = found.take(maybe_in(bitmap.value, marks(found, chunk, w.first)))
        begin, end = w.first[found.doc], w.first[found.doc + 1]
        at = found.anchor[:, None] + np.arange(-SIDE, REACH - SIDE)
        inside = (at >= begin[:, None]) & (at < end[:, None])
        codes = np.zeros(at.shape, np.uint64)
        codes[inside] = w.codes[at[inside]]
        around = pa.array([row.tobytes() for row in codes], pa.binary())
        return found.doc, [pack(found.start - begin, found.count), signed(found.key), found.anchor - begin, around]

    return written(scan(docs, "place long, key long, anchor long, around binary", emit), "seeds")


def with_first(rows: DataFrame) -> DataFrame:
    """Every seed but the first of its anchor, with the words around that one.

    Anchors that take more than a thousandth of the rows, a thousand at most, are
    broadcast, so that their rows stay where they are.
    """
    first = written(rows.groupBy("key").agg(F.min(F.struct("id", "place", "around")).alias("first"), F.count(F.lit(1)).alias("seeds")), "first-seeds")
    often = F.col("seeds") > rows.count() / 1000
    frequent = F.broadcast(first.where(often))
    rest = rows.join(F.broadcast(first.where(often).select("key")), "key", "left_anti").join(first.where(~often), "key")
    both = rows.join(frequent, "key").unionByName(rest).where("id <> first.id or place <> first.place")
    return both.select("id", "place", "anchor", "around", F.col("first.around").alias("other"))


def extended(rows: DataFrame) -> DataFrame:
    """Repeats found by extending each seed's match, and the span's windows outside of it: (id, place, h1, h2).

    Repeats have no hashes.
    """

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place, anchor = batch.column(1).to_numpy(), batch.column(2).to_numpy()
            own, other = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint64).reshape(-1, REACH) for i in (3, 4))
            same = (own == other) & (own != 0)
            left = anchor - np.logical_and.accumulate(same[:, SIDE - 1 :: -1], 1).sum(1)
            right = anchor + np.logical_and.accumulate(same[:, SIDE:], 1).sum(1)
            repeat = np.flatnonzero(right - left >= WIDTH)

            count = place & 0xFFFF
            row, at = np.repeat(np.arange(len(place)), count), ragged(place >> 16, count)
            open_ = (at < left[row]) | (at + WIDTH > right[row])
            row, at = row[open_], at[open_]
            begin = row * REACH + SIDE + at - anchor[row]
            hashes = [SequenceHash(own.ravel(), i).of(begin, begin + WIDTH) for i in (0, 1)]
            places = np.append(pack(left[repeat], (right - left)[repeat] - WIDTH + 1), pack(at, np.ones(len(at), np.int64)))
            no_hash = np.arange(len(places)) < len(repeat)
            columns = [pa.array(np.append(np.zeros(len(repeat), np.int64), signed(h)), mask=no_hash) for h in hashes]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(np.append(repeat, row))), pa.array(places), *columns], ["id", "place", "h1", "h2"])

    kind = rows.schema["id"].dataType.simpleString()
    return written(rows.mapInArrow(extend, f"id {kind}, place long, h1 long, h2 long"), "extended-seeds")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Per document of (id, text) with repeats: (id, places), packed starts and numbers of windows."""
    bits = bits_for(docs.select("text"))
    table = span_table(docs, word_spans, word_hashes, WIDTH, bits)
    order = F.struct("id", "place")
    firsts = written(table.groupBy("key", "h1", "h2").agg(F.min(order).alias("first"), F.max(order).alias("last")), "first-spans")
    copied = firsts.where("first.id <> last.id or first.place <> last.place")
    copies = table.join(copied, ["key", "h1", "h2"]).where("id <> first.id or place <> first.place").select("id", "place")
    varied = firsts.groupBy("key").count().where("count > 1").select("key")
    found = extended(with_first(seeds(docs, firsts.join(varied, "key").select("first.*").select(mark()), bits)))
    repeats, windows = found.where("h1 is null").select("id", "place"), found.where("h1 is not null")
    first = windows.groupBy("h1", "h2").agg(F.min(order).alias("first"), F.max(order).alias("last")).where("first <> last").drop("last")
    later = windows.join(first, ["h1", "h2"]).where(order != F.col("first")).select("id", "place")
    gone = copies.union(repeats).union(later)
    return written(gone.groupBy("id").agg(F.collect_set("place").alias("places")), "repeats")


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What is left of every document: (id_col, n_words, n_removed, kept); kept words are joined by blanks."""
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                w = words(chunk)
                kept = ~removal(batch.column(2).slice(chunk.first, len(chunk)), w.first, WIDTH)
                size = w.end[kept] - w.start[kept] + 1
                text = np.append(chunk.data, np.uint8(0x20))[ragged(w.start[kept], size)]
                ends = np.append(0, np.cumsum(size))
                text[ends[1:] - 1] = 0x20
                n = np.append(0, np.cumsum(kept))[w.first]
                parts = [text[a : max(a, b - 1)].tobytes().decode() for a, b in zip(ends[n[:-1]], ends[n[1:]])]
                total = np.diff(w.first)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(chunk.first, len(chunk)), pa.array(total), pa.array(total - np.diff(n)), pa.array(parts, pa.string())], ["id", "n_words", "n_removed", "kept"])

    kind = docs.schema["id"].dataType.simpleString()
    found = repeated_passages(docs.where("id is not null"))
    return docs.join(found, "id", "left").mapInArrow(cut, f"id {kind}, n_words long, n_removed long, kept string").withColumnRenamed("id", id_col)


def document_remainders(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is new, and what is it?"""
    left = without_repeats(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
