"""Toxicity scores from boosted trees over a few dense features.

A lexicon of words that mark toxic texts is learned from labelled documents.
Every text is then described by the density and count of lexicon words, how
many stand near a second-person pronoun, and the rates of capitals, punctuation
and disguised words. Gradient-boosted trees score the features, and an isotonic
fit on labelled rows that the trees have not seen turns scores into probabilities.

Bounded samples of labelled documents teach lexicon, trees and calibration;
every document is described by its whole text. Texts without words have zero
features. If the labelled rows are all of one kind, that kind is the answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.flat import LOWER, Chunk, byte_hash, chunks, signed, words
from encore.llm.labels import held_out, training_labels
from encore.llm.tables import written
from encore.sources.landing import read_table

TRAINING_ROWS = 6000
LEXICON_WORDS = 200
FLAGGED = 0.3
NEAR = 5
# Pronouns that address the reader, in English, French, German and Spanish.
SECOND_PERSON = "you your yours yourself u ur tu toi te ton ta tes vous votre vos du dich dir dein deine deinen ihr euch euer usted ustedes ti tus tuyo"
# Characters that stand for letters in disguised words.
DISGUISES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}

PLAIN = LOWER.copy()
PLAIN[[ord(c) for c in DISGUISES]] = [ord(c) for c in DISGUISES.values()]
IS_LETTER = np.array([chr(i).isascii() and chr(i).isalpha() or i >= 0x80 for i in range(256)])
IS_CAPITAL = np.array([65 <= i <= 90 for i in range(256)])
IS_MARK = np.array([chr(i) in "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~" for i in range(256)])
FEATURES = ["density", "count", "addressed", "capitals", "marks", "shouts", "disguised", "length"]


class PlainWords:
    """Words of a chunk in lower case, with letters for their disguises and without other marks."""

    def __init__(self, chunk: Chunk):
        w = words(chunk)
        plain = PLAIN[chunk.data]
        kept = IS_LETTER[plain]
        at = np.append(0, np.cumsum(kept))
        self.codes = byte_hash(plain[kept]).of(at[w.start], at[w.end])
        self.first = w.first
        letters = np.append(0, np.cumsum(IS_LETTER[chunk.data]))
        inner = letters[w.end] - letters[w.start]
        # Letters and stand-ins in one word, the stand-ins not merely at its end.
        last = np.maximum(w.end - 1, 0)
        self.disguised = (inner > 0) & (at[w.end] - at[w.start] > inner) & IS_LETTER[chunk.data[last]] if len(last) else np.zeros(0, bool)


def rates(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    sums = np.append(0, np.cumsum(flags))
    return sums[first[1:]] - sums[first[:-1]]


def describe(chunk: Chunk, lexicon: np.ndarray) -> np.ndarray:
    """One row of ``FEATURES`` per document of the chunk."""
    w = PlainWords(chunk)
    hits = np.isin(w.codes, lexicon)
    you = np.isin(w.codes, codes_of(SECOND_PERSON.split()))
    doc = np.searchsorted(w.first, np.arange(len(hits)), "right")
    at, persons = np.flatnonzero(hits), np.flatnonzero(you)
    near = np.zeros(len(hits), bool)
    if len(persons):
        for side in (-1, 0):
            other = persons[np.clip(np.searchsorted(persons, at) + side, 0, len(persons) - 1)]
            near[at] |= (np.abs(other - at) <= NEAR) & (doc[other] == doc[at])
    n, size = np.maximum(1, np.diff(w.first)), np.maximum(1, np.diff(chunk.offsets))
    total = rates(hits, w.first)
    return np.stack([
        total / n, np.log1p(total), rates(near, w.first) / n, rates(IS_CAPITAL[chunk.data], chunk.offsets) / size,
        rates(IS_MARK[chunk.data], chunk.offsets) / size, rates(chunk.data == ord("!"), chunk.offsets) / size, rates(w.disguised, w.first) / n, np.log1p(np.diff(w.first)),
    ], 1)


def codes_of(terms: list[str]) -> np.ndarray:
    (chunk,) = chunks(pa.array([" ".join(terms)]))
    return PlainWords(chunk).codes


def learn_lexicon(docs: DataFrame, labels: DataFrame, label: str, rows: int, id_col: str, text_col: str) -> np.ndarray:
    """Codes of at most ``LEXICON_WORDS`` words that mark documents with label 1."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                w = PlainWords(chunk)
                own = [np.unique(w.codes[a:b]) for a, b in zip(w.first[:-1], w.first[1:])]
                of = np.repeat(np.arange(len(own)) + chunk.first, [len(x) for x in own])
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(of)), pa.array(signed(np.concatenate(own)))], ["label", "code"])

    known = F.broadcast(training_labels(labels, label, rows, id_col))
    seen = docs.join(known, docs[id_col] == known["id"]).select(known["label"], docs[text_col]).mapInArrow(spread, "label double, code long")
    counts = seen.groupBy("code").agg(F.sum("label").alias("bad"), F.sum(1 - F.col("label")).alias("good"))
    # Words found mostly in toxic texts, those that cover most of them first.
    marked = counts.where("bad >= 3 and bad > 3 * good")
    return np.array([r.code for r in marked.orderBy(F.desc("bad"), "code").limit(LEXICON_WORDS).collect()], np.int64).view(np.uint64)


def score(docs: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = TRAINING_ROWS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Probability of label 1 for every document: (id_col, score)."""
    lexicon = learn_lexicon(docs, labels, label, rows, id_col, text_col)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(chunk.first, len(chunk)), pa.array(list(describe(chunk, lexicon)), pa.list_(pa.float64()))], ["id", "features"])

    kind = docs.schema[id_col].dataType.simpleString()
    described = written(docs.select(F.col(id_col).alias("id"), text_col).mapInArrow(features, f"id {kind}, features array<double>"), "toxicity-features")
    described = described.withColumn("features", array_to_vector("features"))
    sample = described.join(F.broadcast(training_labels(labels, label, rows, id_col)), "id").withColumn("calibrates", F.xxhash64("id", F.lit("part")) % 4 == 0)
    sample = sample.coalesce(2).persist()
    kinds = [r.label for r in sample.groupBy("label").agg(F.max("calibrates").alias("a"), F.min("calibrates").alias("b")).where("a and not b").collect()]
    if len(kinds) < 2:
        answer = sample.agg(F.avg("label")).first()[0] or 0.0
        sample.unpersist()
        return described.select(F.col("id").alias(id_col), F.lit(answer).alias("score"))
    trees = GBTClassifier(maxIter=15, maxDepth=3, seed=1).fit(sample.where("not calibrates"))
    chance = vector_to_array("probability")[1].alias("chance")
    isotonic = IsotonicRegression(featuresCol="chance").fit(trees.transform(sample.where("calibrates")).select("label", chance))
    sample.unpersist()
    return isotonic.transform(trees.transform(described).select("id", chance)).select(F.col("id").alias(id_col), F.col("prediction").alias("score"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely is each document toxic?"""
    scored = score(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= FLAGGED).cast("int").alias("predicted"))
