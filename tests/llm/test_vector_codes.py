import random

import numpy as np
import pytest

from encore.llm import vector_codes as vc


def plain(vectors, parts, entries, rounds):
    """Lloyd's rounds that compare every part with every entry, on Python integers."""
    width = len(vectors[0]) // parts
    codes, books = [], []
    for p in range(parts):
        own = [tuple(v[p * width : (p + 1) * width]) for v in vectors]
        book = own[:entries]

        def assign():
            far = [[sum((a - b) ** 2 for a, b in zip(x, e)) for e in book] for x in own]
            return [(d.index(min(d)), min(d)) for d in far]

        for _ in range(rounds):
            at = [e for e, _ in assign()]
            for e in range(len(book)):
                mine = [x for x, k in zip(own, at) if k == e]
                if mine:
                    book[e] = tuple(sum(c) // len(mine) for c in zip(*mine))
        codes.append(assign())
        books.append(book)
    return [([c[i][0] for c in codes], [c[i][1] for c in codes]) for i in range(len(vectors))], books


@pytest.mark.parametrize("rows", [1, 5, 400])
def test_codes_match_comparing_every_entry(spark, rows):
    rng = random.Random(rows)
    centres = [[rng.uniform(-1, 1) for _ in range(8)] for _ in range(7)]
    vectors = [[round(c + rng.gauss(0, 0.1), 2) for c in rng.choice(centres)] for _ in range(rows)]
    vectors += vectors[: rows // 3]
    table = [(i, v, i % 3 or None, 1) for i, v in enumerate(vectors)]
    broken = [None, [None] + [0.0] * 7, [float("nan")] * 8, [float("inf")] + [0.0] * 7, [float("-inf")] * 8]
    table += [(-1 - i, v, 1, 1) for i, v in enumerate(broken)]
    rng.shuffle(table)
    frame = spark.createDataFrame(table, "vec_id long, embedding array<double>, label int, entries int").repartition(3)
    got, books = vc.vector_codes(frame, parts=4, entries=6, rounds=3, scale=100)
    expected, expected_books = plain([[int(np.floor(100 * x)) for x in v] for v in vectors], 4, 6, 3)
    assert books.tolist() == [[list(e) for e in b] for b in expected_books]
    assert {r.id: (r.entries, r.errors) for r in got.collect()} == dict(enumerate(expected))


def test_equal_distances_go_to_the_lower_entry_also_when_only_some_moved():
    codebook = np.array([[0], [4], [2]])
    part = np.array([[2], [3], [1]])
    for moved, before in (([True, True, True], [2, 2, 2]), ([True, False, False], [2, 1, 2]), ([False, True, True], [2, 2, 2])):
        entry, error = vc.nearest(part, codebook, np.array(moved), np.array(before), np.array([0, 1, 1]))
        assert (entry.tolist(), error.tolist()) == ([2, 1, 0], [0, 1, 1])


def test_no_vectors_and_uneven_vectors(spark):
    schema = "vec_id long, embedding array<float>, label int"
    codes, books = vc.vector_codes(spark.createDataFrame([(1, None, 1)], schema))
    assert codes.count() == 0 and books.size == 0
    with pytest.raises(Exception, match="one length"):
        vc.vector_codes(spark.createDataFrame([(1, [0.5] * 8, 1), (2, [0.5] * 16, 1)], schema).coalesce(1))


def test_errors_add_up_over_labels(spark, data_root):
    rows = vc.embedding_codes(spark, f"{data_root}/sf0.001").toPandas()
    assert rows.vec_id.is_unique and rows.code.str.fullmatch("(0[0-9a-f]){8}").all() and rows.codebooks_sha256.nunique() == 1
    assert rows.drop_duplicates("label_error").label_error.sum() == rows.error.sum()
