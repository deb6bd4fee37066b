"""Approximate jobs within their error bounds, and the anomaly job exactly."""

import math
import os

from encore.plans import listening
from tests.oracle import assert_same, duck

LATEST = """(SELECT * FROM plays QUALIFY row_number() OVER (PARTITION BY stream_id
             ORDER BY stream_timestamp DESC NULLS LAST, extracted_at DESC) = 1)"""


def test_daily_play_anomalies(spark, data_root):
    d = os.path.join(data_root, "odd")
    assert_same(listening.daily_play_anomalies(spark, d), duck(d, listening.DAILY_PLAY_ANOMALIES_SQL))


def test_distinct_listener_estimates(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    exact = dict(
        duck(d, f"SELECT track_id, count(DISTINCT user_id) AS n FROM {LATEST} WHERE track_id IS NOT NULL AND user_id IS NOT NULL GROUP BY 1")
        .itertuples(index=False)
    )
    got = dict(listening.approx_distinct_listeners_per_track(spark, d).collect())
    assert set(got) == set(exact)
    errs = [abs(got[t] - n) for t, n in exact.items()]
    within5 = sum(1 for t, n in exact.items() if abs(got[t] - n) <= max(2, 0.05 * n))
    assert within5 >= 0.95 * len(exact)
    assert all(abs(got[t] - n) <= max(2, 0.10 * n) for t, n in exact.items()), max(errs)


def test_quantile_ranks(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    vals = duck(d, f"SELECT device_type, listen_duration FROM {LATEST} WHERE listen_duration IS NOT NULL")
    groups = {}
    for dev, v in vals.itertuples(index=False):
        groups.setdefault(None if dev is None or (isinstance(dev, float) and math.isnan(dev)) else dev, []).append(int(v))
    got = {r["device_type"]: r for r in listening.listen_duration_quantiles(spark, d).collect()}
    assert set(got) == set(groups)
    for dev, xs in groups.items():
        xs.sort()
        n = len(xs)
        assert got[dev]["n"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = got[dev][col]
            assert v in xs
            target = math.ceil(q * n)
            lo = xs.index(v) + 1
            hi = n - xs[::-1].index(v)
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_sketches_of_rare_tracks_are_short(spark, tmp_path):
    """Sketches with all their registers from the start take as much memory for one listener as for a million."""
    spark.sql("""select 1L as stream_id, 2L as user_id, 3L as track_id, 20250101 as date_key, 60 as listen_duration, 'phone' as device_type,
        timestamp_ntz'2025-01-01 13:00:00' as stream_timestamp, timestamp_ntz'2025-01-02 06:00:00' as extracted_at""").write.parquet(f"{tmp_path}/plays.parquet")
    plan = listening.approx_distinct_listeners_per_track(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    assert "hll_sketch_agg" in plan and "approx_count_distinct" not in plan
