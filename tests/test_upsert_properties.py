"""Properties of the ordered upsert on random small batches (made up for the test)."""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from pyspark.sql import functions as F
from hypothesis import strategies as st

from encore.operators.merge import fingerprints, merge_upsert, replace_rows, upsert_in_order

E0 = dt.datetime(2025, 1, 1)
COLS = ["k", "a", "b", "ingested_at"]
SCHEMA = "k bigint, a string, b bigint, ingested_at timestamp"

rows = st.lists(
    st.tuples(st.integers(0, 5), st.sampled_from([None, "", "x", "y"]), st.one_of(st.none(), st.integers(0, 2)), st.integers(1, 4)),
    max_size=25,
)


def one_per_key_and_clock(raw):
    seen = {}
    for k, a, b, day in raw:
        seen[(k, day)] = (k, a, b, E0 + dt.timedelta(days=day))
    return list(seen.values())


def sequential(spark, target, batch_rows, limit):
    """Apply the extracts one clock at a time with the single-clock merge."""
    state = target
    for clock in sorted({r[3] for r in batch_rows}):
        part = [r[:3] for r in batch_rows if r[3] == clock]
        b = spark.createDataFrame(part, "k bigint, a string, b bigint")
        state = merge_upsert(state, b, ["k"], ["a", "b"], F.lit(clock).cast("timestamp"), broadcast_limit=limit)
        state = state.checkpoint()
    return sorted(map(tuple, state.collect()), key=str)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(start=rows, batch=rows, limit=st.sampled_from([0, 100]))
def test_ordered_upsert_equals_sequential_runs_and_is_idempotent(spark, start, batch, limit):
    start_rows = list({k: (k, a, b, E0) for k, a, b, _ in start}.values())
    target = spark.createDataFrame(start_rows, SCHEMA)
    batch_rows = one_per_key_and_clock(batch)
    b = spark.createDataFrame(batch_rows, SCHEMA)
    state, changes = upsert_in_order(target, b, ["k"], ["a", "b"], broadcast_limit=limit)
    got = sorted(map(tuple, state.collect()), key=str)
    assert got == sequential(spark, target, batch_rows, limit)
    assert len({r[0] for r in got}) == len(got)
    # An empty batch changes nothing.
    assert sorted(map(tuple, upsert_in_order(state, b.limit(0), ["k"], ["a", "b"])[0].collect()), key=str) == got


@pytest.mark.parametrize("limit", [0, 1000])
def test_replaced_rows_and_null_keys(spark, limit):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "k int, v string")
    rows = spark.createDataFrame([(2, "x"), (None, "y"), (4, "z")], "k int, v string")
    got = {tuple(r) for r in replace_rows(target, rows, ["k"], limit).collect()}
    assert got == {(1, "a"), (2, "x"), (None, "y"), (4, "z")}


def test_fingerprints_tell_nulls_and_columns_apart(spark):
    rows = spark.createDataFrame([("a", None), (None, "a"), ("a", ""), ("", "a"), (None, None), ("", ""), ("a", None)], "x string, y string")
    assert rows.select(*fingerprints(["x", "y"])).distinct().count() == 6
