"""Graph algorithms and heavy hitters against brute-force versions on built rows."""

import random

import numpy as np

from encore.operators.graph import connected_components, pagerank
from encore.operators.sketches import heavy_hitters


def brute_pagerank(edges, d=0.85, iters=500):
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    m = np.zeros((n, n))
    for a, b, w in edges:
        m[idx[b], idx[a]] += w
        out[idx[a]] += w
    r = np.full(n, 1.0 / n)
    for _ in range(iters):
        dangling = r[out == 0].sum()
        flow = m @ np.where(out > 0, r / np.where(out > 0, out, 1), 0)
        r = (1 - d) / n + d * (flow + dangling / n)
    return dict(zip(nodes, r))


def test_pagerank_matches_power_iteration(spark):
    rng = random.Random(3)
    edges = [(rng.randint(1, 12), rng.randint(1, 12), rng.randint(1, 5)) for _ in range(40)]
    edges = [(a, b, w) for a, b, w in edges if a != b] + [(5, 99, 2)]  # node 99 has no out-edges
    df = spark.createDataFrame(edges, "src bigint, dst bigint, weight bigint")
    got = {r["node"]: r["rank"] for r in pagerank(df, tol=1e-13).collect()}
    want = brute_pagerank(edges)
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for k in want:
        assert abs(got[k] - want[k]) < 1e-9


def test_components_match_union_find(spark):
    pairs = [(1, 2), (2, 3), (10, 11), (4, 4), (20, 21), (21, 22), (22, 20), (7, 8)]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    want = {}
    for x in {v for p in pairs for v in p}:
        root = find(x)
        members = [y for y in parent if find(y) == root]
        want[x] = min(members)
    got = dict(connected_components(spark.createDataFrame(pairs, "a bigint, b bigint")).collect())
    assert got == want


def test_heavy_hitters_bounds(spark):
    rng = random.Random(5)
    values = [1] * 3000 + [2] * 800 + [3] * 150 + [rng.randint(100, 5000) for _ in range(20000)] + [None] * 50
    df = spark.createDataFrame([(v,) for v in values], "item bigint").repartition(7)
    k = 200
    est = dict(heavy_hitters(df, "item", k).collect())
    n = sum(1 for v in values if v is not None)
    exact = {}
    for v in values:
        if v is not None:
            exact[v] = exact.get(v, 0) + 1
    for item, e in est.items():
        assert 0 <= exact[item] - e <= n / (k + 1)
    for item, c in exact.items():
        if c > n / (k + 1):
            assert item in est


def test_components_of_a_long_path_with_shuffled_ids(spark):
    ids = random.Random(5).sample(range(10**6), 600)
    df = spark.createDataFrame(list(zip(ids, ids[1:])), "a bigint, b bigint")
    assert {r["component"] for r in connected_components(df).collect()} == {min(ids)}
