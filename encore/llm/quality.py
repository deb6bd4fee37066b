"""Quality classifier on learned subword embeddings.

Words, pairs of neighbouring words and byte n-grams are hashed into one table
of vectors. A document is the mean of its vectors, a softmax layer on top
gives its label, and stochastic gradient descent in numpy learns both. As the
layer is linear, each bucket's share of the score is one number after training,
so scoring sums table entries and needs no vectors.

A bounded sample of labelled documents teaches the model; every document is
scored on its whole text. A text without words gets the score of the bias
alone. If no row is labelled, every document scores 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.llm.flat import Chunk, SequenceHash, byte_hash, chunks, mix, words
from encore.llm.labels import held_out, training_labels
from encore.llm.tables import free_name
from encore.sources.landing import read_table

BUCKETS = 1 << 17
GRAM = 4
TRAINING_ROWS = 4000
ACCEPTED = 0.7


def features(chunk: Chunk) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per kind of feature, the hash buckets of a chunk and where each document's begin."""
    w = words(chunk)
    pair = SequenceHash(w.codes).of(np.arange(max(0, len(w.codes) - 1)), np.arange(1, len(w.codes)) + 1)
    pair[w.codes[1:] == w.codes[:-1]] = 0  # one bucket for every word that follows itself
    starts = np.arange(max(0, len(chunk.data) - GRAM + 1))
    gram = byte_hash(chunk.data, 1).of(starts, starts + GRAM)
    return [
        ((mix(w.codes) % np.uint64(BUCKETS)).astype(np.int32), w.first),
        ((pair % np.uint64(BUCKETS)).astype(np.int32), w.first),
        ((gram % np.uint64(BUCKETS)).astype(np.int32), chunk.offsets),
    ]


def sections(values: np.ndarray, first: np.ndarray, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each document's part of ``values``, without those that reach into the next document."""
    for i in range(len(first) - 1):
        yield i, values[first[i] : max(first[i], first[i + 1] - width + 1)]


@dataclass
class SubwordModel:
    weights: np.ndarray
    bias: float

    def scores(self, chunk: Chunk) -> np.ndarray:
        total = np.full(len(chunk), self.bias)
        for (buckets, first), width in zip(features(chunk), (1, 2, GRAM)):
            sums = np.append(0, np.cumsum(self.weights[buckets], dtype=np.float64))
            end = np.minimum(np.maximum(first[:-1], first[1:] - width + 1), len(buckets))
            start = np.minimum(first[:-1], len(buckets))
            total += (sums[end] - sums[start]) / np.maximum(1, end - start) / 3
        return 1 / (1 + np.exp(-total))


def fit(buckets: list[np.ndarray], shares: list[np.ndarray], labels: np.ndarray, dim: int = 8, epochs: int = 4, rate: float = 1.0) -> SubwordModel:
    """Learn bucket vectors and a two-way softmax layer from bucket shares per document."""
    rng = np.random.default_rng(7)
    vectors = rng.normal(0, 0.1, (BUCKETS, dim)).astype(np.float32)
    layer, bias = rng.normal(0, 0.1, (dim, 2)).astype(np.float32), np.zeros(2, np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(len(labels)):
            b, s = buckets[i], shares[i]
            doc = s @ vectors[b]
            out = doc @ layer + bias
            error = np.exp(out - out.max())
            error /= error.sum()
            error[int(labels[i])] -= 1
            vectors[b] -= np.outer(s, step * 10 * (layer @ error))
            layer -= step * np.outer(doc, error)
            bias -= 0.1 * step * error
    return SubwordModel(vectors @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0]))


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = TRAINING_ROWS, id_col: str = "doc_id", text_col: str = "text") -> SubwordModel:
    """Fit the classifier to at most ``rows`` labelled documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                parts: list[list[np.ndarray]] = [[] for _ in range(len(chunk))]
                for (buckets, first), width in zip(features(chunk), (1, 2, GRAM)):
                    for i, own in sections(buckets, first, width):
                        parts[i].append(own)
                found = []
                for own in parts:
                    ids, at = np.unique(np.concatenate(own), return_inverse=True)
                    found.append((ids, np.bincount(at, np.concatenate([np.full(len(x), 1 / max(1, len(x)) / 3) for x in own]), len(ids))))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(chunk.first, len(chunk)),
                    pa.array([ids for ids, _ in found], pa.list_(pa.int32())),
                    pa.array([shares.astype(np.float32) for _, shares in found], pa.list_(pa.float32())),
                ], ["label", "buckets", "shares"])

    known = F.broadcast(training_labels(labels, label, rows, id_col))
    sample = docs.join(known, docs[id_col] == known["id"]).select(known["label"], docs[text_col])
    got = sample.mapInArrow(count, "label double, buckets array<int>, shares array<float>").toArrow()
    if not got.num_rows:
        return SubwordModel(np.zeros(BUCKETS, np.float32), 0.0)
    return fit([x.values.to_numpy() for x in got["buckets"]], [x.values.to_numpy() for x in got["shares"]], got["label"].to_numpy())


def with_scores(docs: DataFrame, model: SubwordModel, column: str = "score", text_col: str = "text") -> DataFrame:
    """``docs`` with the probability of label 1 as a last column; it replaces one of that name."""
    docs = docs.drop(column)
    at = docs.columns.index(text_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.scores(chunk) for chunk in chunks(batch.column(at))]
            found = pa.array(np.concatenate(found) if found else [], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, column])

    return docs.mapInArrow(score, T.StructType([*docs.schema, T.StructField(column, T.DoubleType())]))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely is each document worth keeping?"""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = with_scores(docs, train(docs, read_table(spark, data_dir, "labels")))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))


def drop_poor(docs: DataFrame, labels: DataFrame, accepted: float = ACCEPTED, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` that the classifier accepts; without labels all of them."""
    model = train(docs, labels, rows=TRAINING_ROWS, id_col=id_col, text_col=text_col)
    if not model.weights.any():
        return docs
    score = free_name(docs, "quality_score")
    return with_scores(docs, model, score, text_col).where(F.col(score) >= accepted).drop(score)
