"""Network, model and set-up jobs against brute-force results over the same tables."""

import json
import os

import pytest

from encore.operators.merge import KeyClashError
from encore.plans import listening, network, setup
from encore.plans.common import CUR_PLAYS, CUR_TRACKS
from encore.plans.keyed import insert_rows
from tests.oracle import duck
from tests.test_graph_and_sketches import brute_pagerank

TRANSITIONS_SQL = f"""
WITH p AS (SELECT p.user_id, p.stream_id, p.stream_timestamp AS ts, t.artist_id FROM {CUR_PLAYS} p JOIN {CUR_TRACKS} t USING (track_id)
           WHERE p.user_id IS NOT NULL AND ts IS NOT NULL AND t.artist_id IS NOT NULL),
q AS (SELECT *, lag(artist_id) OVER w AS src, ts - lag(ts) OVER w AS gap FROM p WINDOW w AS (PARTITION BY user_id ORDER BY ts, stream_id))
SELECT src, artist_id AS dst, count(*) AS weight FROM q WHERE gap <= INTERVAL 30 MINUTE AND src <> artist_id GROUP BY ALL
"""


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def transitions(small):
    return [tuple(map(int, r)) for r in duck(small, TRANSITIONS_SQL).itertuples(index=False)]


def test_artist_rank_matches_power_iteration(spark, small, transitions):
    want = brute_pagerank(transitions)
    got = dict(network.artist_transition_rank(spark, small).collect())
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-8 for k in want)


def test_transition_edges_read_the_landed_tables_once(spark, small):
    assert network.transition_edges(spark, small).inputFiles() == []


def test_artist_components_match_merged_groups(spark, small, transitions):
    weight = {}
    for a, b, n in transitions:
        pair = (min(a, b), max(a, b))
        weight[pair] = weight.get(pair, 0) + n
    group = {}
    for (a, b), n in weight.items():
        if n >= 2:
            merged = group.get(a, {a}) | group.get(b, {b})
            group.update(dict.fromkeys(merged, merged))
    got = {r["artist_id"]: (r["component_id"], r["component_size"]) for r in network.artist_network_components(spark, small).collect()}
    assert got == {k: (min(g), len(g)) for k, g in group.items()}


def test_heavy_hitters_hold_every_track_with_one_percent(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    exact = dict(duck(d, f"SELECT track_id, count(*) FROM {CUR_PLAYS} WHERE track_id IS NOT NULL GROUP BY 1").itertuples(index=False))
    n = sum(exact.values())
    got = dict(listening.heavy_hitter_tracks(spark, d).collect())
    assert {t for t, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(0 <= exact[t] - e <= n / 2001 for t, e in got.items())


def test_tables_are_created_in_every_layer(spark, small):
    made = setup.create_warehouse_tables(spark, small).collect()
    tables = {"listeners", "artists", "tracks", "plays"}
    assert {(r["layer"], r["table_name"]) for r in made} == {(x, t) for x in ("bronze", "silver", "gold") for t in tables} | {("bronze", "calendar_days"), ("silver", "calendar_days")}
    assert all(r["column_count"] > 0 and os.path.isdir(r["location"].removeprefix("file:")) for r in made)


def test_malformed_values_are_set_aside(spark, data_root):
    d = os.path.join(data_root, "odd")
    raw = duck(d, f"""SELECT duration_sec, CAST(release_date AS VARCHAR) AS released, coalesce(NOT (duration_sec > 0 AND duration_sec < 86400), false) AS bad_duration,
                      coalesce(release_date > CAST(extracted_at AS DATE), false) AS bad_date FROM tracks""")
    want = []
    for duration, released, bad_duration, bad_date in raw.itertuples(index=False):
        aside = {}
        if bad_duration:
            aside["duration_sec"] = str(int(duration))
        if bad_date:
            aside["release_date"] = released
        want.append(json.dumps(aside, sort_keys=True))
    rows = setup.rescued_values(spark, d).collect()
    got = [json.dumps(json.loads(r["_rescued_data"] or "{}"), sort_keys=True) for r in rows]
    assert sorted(got) == sorted(want) and len(set(want)) > 1
    assert all(r[c] is None for r in rows for c in json.loads(r["_rescued_data"] or "{}"))


@pytest.mark.parametrize("batch", [[(2, "new"), (3, "new")], [(3, "new"), (3, "twice")]], ids=["known key", "repeated key"])
def test_insert_with_a_key_clash_is_rejected_whole(spark, tmp_path, batch):
    target = spark.createDataFrame([(1, "old"), (2, "old")], "id bigint, name string")
    with pytest.raises(KeyClashError):
        insert_rows(spark, target, spark.createDataFrame(batch, target.schema), ["id"], str(tmp_path))
    files = spark.read.option("recursiveFileLookup", True).parquet(str(tmp_path / "table"))
    assert sorted(files.select("id").toPandas()["id"]) == [1, 2]
