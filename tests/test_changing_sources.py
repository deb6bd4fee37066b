"""Sources that change under the warehouse: new columns and tables, late, missed and deleted rows."""

import hashlib
import os
from dataclasses import replace
from datetime import datetime, timedelta

import pytest
from encore.plans import backfill, listening
from encore.plans.silver import SilverStream
from encore.sources.bronze import land_extract
from encore.sources.landing import read_table
from encore.tables import LISTENERS

LISTENER = "user_id long, user_name string, country string, subscription_type string, start_date date, end_date date, updated_at timestamp_ntz, extracted_at timestamp_ntz"


def lowest(value):
    return (value is not None, value or 0)


def digest(values):
    return hashlib.sha256("~".join("" if v is None else str(v) for v in values).encode()).hexdigest()


def versions(rows, columns_at, ignored=(), refuse_older=False):
    """Replay extracts one by one on dictionaries: (key, start, end, values, hash) of every listener version."""
    state, out, highest = {}, [], {}
    for at in sorted({r["extracted_at"] for r in rows}):
        columns = [c for c in columns_at(at) if c != "user_id"]
        chosen = {}
        for r in (r for r in rows if r["extracted_at"] == at):
            r = dict(r, user_name=r["user_name"] and r["user_name"].upper())
            own = (lowest(r["updated_at"]), digest(r[c] for c in columns if c not in ignored), r)
            chosen[r["user_id"]] = max(chosen.get(r["user_id"], own), own, key=lambda x: x[:2])
        for key, (mark, code, r) in chosen.items():
            if refuse_older and mark < highest.get(key, mark):
                continue
            highest[key] = max(mark, highest.get(key, mark))
            values = {c: r[c] if c in columns else None for c in LISTENERS.columns[1:]}
            if key not in state or any(values[c] != state[key][3][c] for c in values if c not in ignored):
                if key in state:
                    state[key][2] = at
                state[key] = [key, at, None, values, code]
                out.append(state[key])
    return sorted((k, a, b, *v.values(), c) for k, a, b, v, c in out)


def found(df):
    return sorted(((r.user_id, r.active_start_date_time, r.active_end_date_time, *(r[c] for c in LISTENERS.columns[1:]), r.hash_diff) for r in df.collect()), key=lambda r: r[:2])


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def landed(spark, small):
    return [r.asDict() for r in read_table(spark, small, "listeners").collect()]


def test_a_silver_stream_widens_its_table(spark, tmp_path):
    first = spark.createDataFrame([(1, "a", None, "Free", None, None, datetime(2025, 1, 1), datetime(2025, 1, 2)), (2, "b", None, "Free", None, None, None, datetime(2025, 1, 2))], LISTENER)
    stream = SilverStream(spark, LISTENERS, str(tmp_path / "bronze"), str(tmp_path / "silver"))
    land_extract(first, str(tmp_path / "bronze"), "listeners", datetime(2025, 1, 2))
    assert stream.run(None) == 2
    later = first.limit(2).selectExpr("*", "if(user_id = 1, 'x@example.org', null) as mail").withColumn("extracted_at", first.extracted_at + timedelta(days=1))
    land_extract(later, str(tmp_path / "bronze"), "listeners", datetime(2025, 1, 3))
    assert stream.run(None) == 1
    assert {r.user_id: (r.mail, r.ingested_at.day) for r in stream.read().collect()} == {1: ("x@example.org", 3), 2: (None, 2)}
    assert "mail" in stream.changes().columns


def test_missed_rows_match_running_every_extract(spark, small, landed, tmp_path):
    got = backfill.missed_rows_backfill(spark, small, str(tmp_path)).where("table_name = 'listeners'").collect()
    rows = [(r["extracted_at"], tuple(r[c] for c in LISTENERS.columns)) for r in landed]
    cursor, taken = datetime(1900, 1, 1), set()
    for at in sorted({at for at, _ in rows}):
        visible = [v for seen, v in rows if seen <= at and v[-1]]
        taken |= {v for v in visible if v[-1] > cursor}
        cursor = max([cursor, *(v[-1] for v in visible)])
    current = {}
    for at, v in sorted(rows, key=lambda r: (lowest(r[1][-1]), r[0], *map(lowest, r[1]))):
        current[v[0]] = v
    known = {v[0] for v in taken}
    want = {(key, v[-1], min(at for at, own in rows if own == v), key in known) for key, v in current.items() if v not in taken}
    assert {(r.key_value, r.watermark, r.visible_at, r.key_known) for r in got} == want and want
    files = spark.read.option("recursiveFileLookup", True).parquet(str(tmp_path / "listeners_skipped"))
    assert files.count() == len(want)
    backfill.missed_rows_backfill(spark, small, str(tmp_path)).count()
    assert spark.read.option("recursiveFileLookup", True).parquet(str(tmp_path / "listeners_skipped")).count() == len(want)


def test_cohorts_start_whole(spark, small):
    rows = listening.listener_retention_cohorts(spark, small).collect()
    plays = read_table(spark, small, "plays").where("user_id is not null and stream_timestamp is not null")
    assert all(r.retention == 1 if r.months_since == 0 else 0 < r.retention <= 1 for r in rows)
    assert 0 < sum(r.active_listeners for r in rows if r.months_since == 0) <= plays.select("user_id").distinct().count()
