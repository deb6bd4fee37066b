"""Remove every byte string of ``WIDTH`` bytes that occurs more than once.

Texts are cut into spans around content-chosen anchors, so that equal strings
meet under one anchor. A span that occurs several times as a whole repeats
everywhere. Where spans with one anchor differ, they form shards: each shard is
suffix-sorted by prefix doubling up to ``WIDTH`` bytes, which tells exactly
which strings are equal. An anchor with more than ``SHARD_SPANS`` different
spans is too large for one task; its strings are counted by 128-bit hashes
across the cluster instead.

All occurrences go, within one document too. Strings are judged on the input
and never cross documents. Null and empty texts have no bytes. Rows without an
id are left as they are and repeat nothing; repeated rows repeat each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.anchors import Spans, mark, removal, scan, span_table, spans, window_table
from encore.llm.filters import bits_for, key_bitmap, maybe_in
from encore.llm.flat import Chunk, SequenceHash, byte_hash, chunks, ragged, signed
from encore.llm.tables import written
from encore.sources.landing import read_table

WIDTH = 400
GRAM = 32
SHARD_SPANS = 10_000
SHARD_BYTES = 1 << 20


def byte_spans(chunk: Chunk) -> Spans:
    return spans(byte_hash(chunk.data), chunk.offsets, WIDTH, GRAM)


def byte_hashes(chunk: Chunk) -> tuple[SequenceHash, SequenceHash, np.ndarray]:
    return byte_hash(chunk.data), byte_hash(chunk.data, 1), chunk.offsets


def suffix_ranks(text: np.ndarray, depth: int) -> np.ndarray:
    """Rank of every suffix by its first ``depth`` bytes; equal ranks mean equal bytes.

    The last ``depth`` - 1 suffixes are too short and have no meaningful rank.
    """
    wide = np.concatenate([text, np.zeros(7, np.uint8)]).astype(np.uint64)
    rank, known = np.zeros(len(text), np.uint64), 8
    for i in range(8):
        rank = rank << np.uint64(8) | wide[i : i + len(text)]
    rank = np.unique(rank, return_inverse=True)[1].astype(np.uint64)
    while known < depth:
        step = min(known, depth - known)
        pair = rank[:-step] << np.uint64(32) | rank[step:]
        rank[: len(pair)] = np.unique(pair, return_inverse=True)[1]
        rank[len(pair) :] = 0
        known += step
    return rank


def repeated_in_shard(texts: list[bytes]) -> Iterator[tuple[int, int, int]]:
    """Runs of repeated strings in the texts: (text, offset, number of strings)."""
    size = np.array([len(t) for t in texts])
    first = np.cumsum(size) - size
    at = ragged(first, size - WIDTH + 1)
    of = np.repeat(np.arange(len(texts)), size - WIDTH + 1)
    rank = suffix_ranks(np.frombuffer(b"".join(texts), np.uint8), WIDTH)[at]
    _, cls, n = np.unique(rank, return_inverse=True, return_counts=True)
    hit = np.flatnonzero(n[cls] > 1)
    if len(hit):
        new = np.append(True, (np.diff(hit) > 1) | (np.diff(of[hit]) > 0))
        start = np.flatnonzero(new)
        for i, count in zip(hit[start], np.diff(np.append(start, len(hit)))):
            yield int(of[i]), int(at[i] - first[of[i]]), int(count)


def compare_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeats in rows (key, h1, h2, span), sorted by key; shards hold whole keys."""

    def result(rows: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
        found = [(*rows[i][:3], offset, count) for i, offset, count in repeated_in_shard([r[3] for r in rows])]
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (zip(*found) if found else [[]] * 5)], ["key", "h1", "h2", "offset", "windows"])

    rows, size = [], 0
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if size > SHARD_BYTES and row[0] != rows[-1][0]:
                yield result(rows)
                rows, size = [], 0
            rows.append(row)
            size += len(row[3])
    if rows:
        yield result(rows)


def repeated_strings(docs: DataFrame) -> DataFrame:
    """Per document of (id, text) with repeats: (id, places), packed starts and numbers of strings."""
    bits = bits_for(docs.select("text"))
    table = span_table(docs, byte_spans, byte_hashes, WIDTH, bits)
    groups = written(table.groupBy("key", "h1", "h2").agg(F.count(F.lit(1)).alias("rows")), "span-groups")
    varied = groups.groupBy("key").count().where("count > 1")
    bitmap = docs.sparkSession.sparkContext.broadcast(key_bitmap(varied.where(F.col("count") <= SHARD_SPANS).select("key"), bits))

    def emit(chunk: Chunk) -> tuple[np.ndarray, list[np.ndarray | pa.Array]]:
        found = byte_spans(chunk)
        found = found.take(maybe_in(bitmap.value, found.key))
        a, b, _ = byte_hashes(chunk)
        end = found.start + found.count + WIDTH - 1
        texts = pa.array([chunk.data[i:j].tobytes() for i, j in zip(found.start, end)], pa.binary())
        return found.doc, [signed(found.key), signed(a.of(found.start, end)), signed(b.of(found.start, end)), texts]

    texts = scan(docs, "key long, h1 long, h2 long, span binary", emit).groupBy("key", "h1", "h2").agg(F.first("span").alias("span"))
    texts = texts.join(varied.where(F.col("count") <= SHARD_SPANS).select("key"), "key", "left_semi")
    inner = texts.repartition("key").sortWithinPartitions("key").mapInArrow(compare_shards, "key long, h1 long, h2 long, offset long, windows long")
    crowded = window_table(docs, byte_spans, byte_hashes, WIDTH, table.join(varied.where(F.col("count") > SHARD_SPANS), "key", "left_semi").select(mark()), bits)
    same = crowded.groupBy("h1", "h2").count().where("count > 1")

    whole = table.join(groups.where("rows > 1"), ["key", "h1", "h2"], "left_semi").select("id", "place")
    start = F.shiftright("place", 16) + F.col("offset")
    part = table.join(inner, ["key", "h1", "h2"]).select("id", F.shiftleft(start, 16).bitwiseOR(F.col("windows")).alias("place"))
    single = crowded.join(same, ["h1", "h2"], "left_semi").select("id", "place")
    return written(whole.union(part).union(single).groupBy("id").agg(F.collect_set("place").alias("places")), "repeats")


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What is left of every document: (id_col, n_bytes, n_removed, n_spans, kept, kept_sha256).

    ``kept`` is binary, as a repeat may end inside a character.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                gone = removal(batch.column(2).slice(chunk.first, len(chunk)), chunk.offsets, WIDTH)
                opens = gone.copy()
                opens[1:] &= ~gone[:-1]
                border = chunk.offsets[:-1][np.diff(chunk.offsets) > 0]
                opens[border] = gone[border]
                kept = [chunk.data[a:b][~gone[a:b]].tobytes() for a, b in zip(chunk.offsets[:-1], chunk.offsets[1:])]
                removed, runs = (np.diff(np.append(0, np.cumsum(x))[chunk.offsets]) for x in (gone, opens))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(chunk.first, len(chunk)), pa.array(np.diff(chunk.offsets)), pa.array(removed), pa.array(runs),
                    pa.array(kept, pa.binary()), pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string()),
                ], ["id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    kind = docs.schema["id"].dataType.simpleString()
    found = repeated_strings(docs.where("id is not null"))
    return docs.join(found, "id", "left").mapInArrow(cut, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string").withColumnRenamed("id", id_col)


def document_remainders(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document occurs nowhere else?"""
    return without_repeats(read_table(spark, data_dir, "documents")).drop("kept")
