"""Weekly charts, peak load and the history in source time against DuckDB statements."""

import os
from datetime import date, datetime

import pytest

from encore.plans import charts
from tests.oracle import assert_same, duck

PLAY = "stream_id long, user_id long, track_id long, date_key int, listen_duration int, device_type string, stream_timestamp timestamp_ntz, extracted_at timestamp_ntz"


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_weekly_chart(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    assert_same(charts.weekly_track_chart(spark, d), duck(d, charts.WEEKLY_TRACK_CHART_SQL))


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_peak_load(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    assert_same(charts.peak_concurrent_plays(spark, d), duck(d, charts.PEAK_CONCURRENT_PLAYS_SQL))


def test_plays_that_touch_do_not_overlap_and_midnight_counts(spark, tmp_path):
    def play(key, start, seconds):
        return (key, None, None, None, seconds, None, start, datetime(2025, 2, 1))

    rows = [
        play(1, datetime(2025, 1, 1, 23, 59), 120), play(2, datetime(2025, 1, 1, 23, 59, 30), 60),
        play(3, datetime(2025, 1, 2, 0, 1), 10), play(4, datetime(2025, 1, 2, 0, 1, 10), 3 * 86400), play(5, datetime(2025, 1, 2, 5), 0),
        play(6, datetime(2025, 1, 4, 12), 5), play(7, None, 5),
    ]
    spark.createDataFrame(rows, PLAY).write.parquet(str(tmp_path / "plays.parquet"))
    got = {r.day: (r.peak_plays, r.peak_at) for r in charts.peak_concurrent_plays(spark, str(tmp_path)).collect()}
    assert got == {
        date(2025, 1, 1): (2, datetime(2025, 1, 1, 23, 59, 30)),
        date(2025, 1, 2): (2, datetime(2025, 1, 2)),
        date(2025, 1, 4): (2, datetime(2025, 1, 4, 12)),
    }
