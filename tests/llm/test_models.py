import random
import zlib

import pyarrow as pa
import pytest

from encore.llm import quality, toxicity
from encore.llm.flat import chunks
from encore.llm.labels import held_out, training_labels

random.seed(3)
VOCABULARY = ["stone", "river", "light", "winter", "garden", "open", "table", "seven", "morning", "paper"]


def invented(n, spoil):
    """Random word sequences; every third one is changed by ``spoil`` and carries label 1."""
    rows = []
    for i in range(n):
        words = random.choices(VOCABULARY, k=40)
        rows.append((i, " ".join(spoil(words) if i % 3 == 0 else words), int(i % 3 == 0)))
    return rows


@pytest.fixture(scope="module")
def tables(spark):
    def build(rows):
        odd = [(9001, None), (9002, ""), (9003, " \n "), (9004, "word " * 60000), (None, "stone river"), (9005, "ü")]
        docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(*r, None) for r in odd], "doc_id long, text string, label string")
        labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(None, 1), (9001, None)], "doc_id long, label int")
        return docs, labels

    return build


def accuracy(rows, scores, cut):
    out = [(i, y) for i, _, y in rows if zlib.crc32(str(i).encode()) % 4 == 2]
    return sum((scores[i] >= cut) == bool(y) for i, y in out) / len(out)


def test_quality_separates_held_out_texts(tables):
    rows = invented(300, lambda w: [x.upper() + "!!" for x in w])
    docs, labels = tables(rows)
    scored = quality.with_scores(docs, quality.train(docs, labels, "label"))
    assert scored.columns == [*docs.columns, "score"]
    scores = {r.doc_id: r.score for r in scored.collect()}
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores.values())
    assert accuracy(rows, scores, 0.5) > 0.95


def test_rejecting_texts_keeps_columns_named_like_the_score(tables):
    rows = invented(300, lambda w: [x.upper() + "!!" for x in w])
    docs, labels = tables(rows)
    docs = docs.selectExpr("doc_id", "text", "7.0D as Quality_Score", "text as copy")
    kept = quality.drop_poor(docs, labels.withColumnRenamed("label", "quality"))
    assert kept.columns == docs.columns
    assert 0 < kept.count() < docs.count() and {r[0] for r in kept.select("Quality_Score").distinct().collect()} == {7.0}


def test_quality_features_do_not_depend_on_neighbouring_texts():
    model = quality.SubwordModel(quality.np.random.default_rng(1).normal(size=quality.BUCKETS), 0.1)
    texts = ["a", "", "one two two", " x ", "é", "abc", "last words"]
    together = [s for c in chunks(pa.array(texts)) for s in model.scores(c)]
    alone = [model.scores(next(chunks(pa.array([t]))))[0] for t in texts]
    assert together == pytest.approx(alone)


def test_toxicity_separates_held_out_texts(tables):
    # Invented stand-ins for abusive words.
    rows = invented(400, lambda w: [*w[:20], random.choice(["grobnik", "GR0BNIK!", "vlarst"]), *w[20:]])
    docs, labels = tables(rows)
    scores = {r.doc_id: r.score for r in toxicity.score(docs, labels, "label").collect()}
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores.values())
    assert accuracy(rows, scores, 0.3) > 0.95


def test_without_labels_every_text_gets_a_score(tables):
    docs, labels = tables([(1, "a b", 1)])
    none = labels.where("false")
    assert {r.score for r in quality.with_scores(docs, quality.train(docs, none, "label")).collect()} == {0.5}
    assert {r.score for r in toxicity.score(docs, none, "label").collect()} == {0.0}
    assert quality.with_scores(docs.where("false"), quality.train(docs, labels, "label")).count() == 0


def test_held_out_rows_teach_nothing(spark):
    labels = spark.range(1000).selectExpr("id as doc_id", "1 as label")
    used = {r.id for r in training_labels(labels, "label", 10_000).collect()}
    assert used == {i for i in range(1000) if zlib.crc32(str(i).encode()) % 4 != 2}
    assert labels.where(held_out("doc_id")).count() == 1000 - len(used)
    assert training_labels(labels, "label", 7).count() == 7
