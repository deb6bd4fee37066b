import hashlib

import pandas as pd

from encore.llm.exact_dedup import copy_groups, drop_copies, misra_gries

ROWS = [(1, "a"), (2, "a"), (3, None), (4, ""), (5, "b"), (6, "a "), (7, "ü" * 5000), (8, "ü" * 5000)] + [(i, "hot") for i in range(10, 60)]


def expected(rows):
    groups = {}
    for i, t in rows:
        groups.setdefault(t or "", []).append(i)
    return {i: (max(groups[t or ""]), len(groups[t or ""]), i == max(groups[t or ""]), hashlib.sha256((t or "").encode()).hexdigest()) for i, t in rows}


def test_groups_match_a_dictionary_for_any_number_of_counters(frame):
    for counters in (1, 3, 1000):
        got = {r[0]: tuple(r)[1:] for r in copy_groups(frame(ROWS), counters=counters).collect()}
        assert got == expected(ROWS)


def test_one_row_of_each_text_stays(frame):
    rows = [*ROWS, (5, "b"), (None, "a"), (None, "new")]
    kept = drop_copies(frame(rows))
    assert kept.columns == ["doc_id", "text", "id"]
    want = sorted(i for i, x in expected(ROWS).items() if x[2])
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == want
    assert kept.where("doc_id is null").count() == 2


def test_one_id_with_several_repeated_texts_keeps_each_text(frame):
    rows = [(1, "A"), (1, "A"), (1, "B"), (1, "B"), (2, None), (2, "")]
    kept = drop_copies(frame(rows).withColumnRenamed("id", "digest"))
    assert kept.columns == ["doc_id", "text", "digest"]
    assert sorted((r.doc_id, r.text or "") for r in kept.collect()) == [(1, "A"), (1, "B"), (2, "")]


def test_no_rows(frame):
    assert copy_groups(frame([])).count() == 0
    assert drop_copies(frame([])).count() == 0


def test_counters_find_every_frequent_value():
    values = pd.Series(["x"] * 400 + list(range(500)) + ["y"] * 300).sample(frac=1, random_state=1)
    found = misra_gries((values[i : i + 100] for i in range(0, 1200, 100)), 4)
    assert {"x", "y"} <= set(found.index) and len(found) <= 4
    assert 400 - 1200 / 5 <= found["x"] <= 400
