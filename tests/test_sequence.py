"""Bucketed previous-event and session operators against a brute-force
sessionizer, on made-up plays where sessions cross hour boundaries and one
listener holds most of the events."""

import datetime as dt
import random

from encore.operators.sequence import session_starts, with_previous


def build(seed=11):
    rng = random.Random(seed)
    t0 = dt.datetime(2025, 3, 1, 22, 50)
    rows, sid = [], 0
    for user, n in [(1, 400), (2, 30), (3, 5)]:
        t = t0
        for _ in range(n):
            t += dt.timedelta(seconds=rng.choice([60, 600, 1800, 1800.5, 1801, 3600, 7200, 0]))
            sid += 1
            rows.append((user, sid, t))
    return rows


def brute(rows, gap=1800):
    out = {}
    for user in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == user), key=lambda r: (r[2], r[1]))
        start, prev = None, None
        for _, sid, t in seq:
            if prev is None or (t - prev).total_seconds() > gap:
                start = t
            out[sid] = (start, prev)
            prev = t
    return out


def test_previous_and_session_start_match_brute_force(spark):
    rows = build()
    df = spark.createDataFrame(rows, "user_id bigint, stream_id bigint, ts timestamp_ntz").repartition(5)
    want = brute(rows)
    prev = {r["stream_id"]: (r["_prev"]["ts"] if r["_prev"] else None) for r in with_previous(df, "user_id", "ts", "stream_id").collect()}
    starts = dict(session_starts(df, "user_id", "ts", "stream_id", 1800).select("stream_id", "session_start").collect())
    assert prev == {k: v[1] for k, v in want.items()}
    assert starts == {k: v[0] for k, v in want.items()}


def test_sessions_compute_their_events_once(spark):
    df = spark.createDataFrame(build(), "user_id bigint, stream_id bigint, ts timestamp_ntz").where("stream_id > 0")
    plan = session_starts(df, "user_id", "ts", "stream_id", 1800)._jdf.queryExecution().executedPlan().toString()
    assert "ExistingRDD" not in plan, plan
