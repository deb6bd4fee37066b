import random
import re

import numpy as np

from encore.llm import links, minhash


def expected(rows):
    """Compare every pair of documents."""
    sets = {}
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w)} if 0 < len(w) < 3 else {tuple(w[k : k + 3]) for k in range(len(w) - 2)}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def changed(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"n{rng.randrange(10**6)}"
    return words


def test_groups_match_comparing_every_pair(frame):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = []
    for size in (7, 20, 60, 60, 150, 150, 400):
        group = [rng.choices(vocabulary, k=size)]
        for _ in range(12):
            group.append(changed(rng, rng.choice(group), rng.choice([0, 1, 2, size // 40, size // 25])))
        texts += [" ".join(w) for w in group]
    texts += [None, "", " \n", "One", "one", "a b", "A  b", "a b c", "é É", "x " * 30000, "x " * 20000]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    got = {r[0]: tuple(r[1:]) for r in minhash.near_duplicates(frame(rows)).collect()}
    assert got == expected(rows)


def test_repeated_rows_and_missing_ids(frame):
    rows = [(4, "a b c d"), (4, "a b c d"), (None, "a b c d"), (6, "A b c d"), (7, None)]
    got = sorted(((r.doc_id or 0, r.component_id, r.kept) for r in minhash.near_duplicates(frame(rows)).collect()), key=str)
    assert got == [(0, None, True), (4, 4, True), (4, 4, True), (6, 4, False), (7, 7, True)]
    assert minhash.near_duplicates(frame([])).count() == 0


def test_estimates_lie_close_to_the_similarity():
    rng = np.random.default_rng(1)
    for share in (0.3, 0.85, 1):
        common, own = rng.integers(0, 2**63, int(2000 * share), np.uint64), rng.integers(0, 2**63, 2 * round(1000 * (1 - share)), np.uint64)
        x, y = (np.append(common, part) for part in np.array_split(own, 2))
        bits = minhash.low_bits(minhash.minima([x, y]))
        assert abs(minhash.similarity(bits[:1], bits[1:])[0] - len(common) / (len(common) + len(own))) < 0.15


def test_a_group_of_near_copies_returns_fewer_links_than_documents(spark):
    """Two hundred texts, of which every two are too far apart to link but for neighbours in a chain."""
    rng = random.Random(2)
    words = [f"w{i}" for i in range(100)]
    texts = []
    for i in range(200):
        words[(7 * i) % 100] = f"n{i}"
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    rows = minhash.described(docs).selectExpr("id", "n", "id as component", "1L as tile", "bits")
    rule = links.Rule(minhash.SHINGLE, minhash.PERCENT, minhash.may_link)
    near = links.possible(rows.coalesce(1).sortWithinPartitions("tile", "n"), rule)
    assert near.count() == 200
    found = links.joining_links(near.join(docs, "id").coalesce(1).sortWithinPartitions("tile", "n", "id"), rule)
    assert found.count() == 199
    assert links.connected_components(found).select("component").distinct().count() == 1
