"""Warehouse runs against the one-plan replay of the same extracts."""

import os
from datetime import datetime

from encore.operators import keys
from encore.plans.silver import SilverStream
from encore.sources.bronze import land_extract
from encore.tables import PLAYS


def test_a_silver_load_of_more_rows_takes_more_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keys, "ROWS_PER_TASK", 50)
    landed = spark.range(600).selectExpr(
        "id AS stream_id", "id % 7 AS user_id", "id % 5 AS track_id", "20250101 AS date_key", "30 AS listen_duration", "'Mobile' AS device_type",
        "timestamp_ntz'2025-01-01 00:00:00' AS stream_timestamp", "timestamp_ntz'2025-01-02 06:00:00' AS extracted_at",
    )
    land_extract(landed, f"{tmp_path}/bronze", "plays", datetime(2025, 1, 2, 6))
    stream = SilverStream(spark, PLAYS, f"{tmp_path}/bronze", f"{tmp_path}/silver")
    stream.run("2026-01-02 00:00:00", spark.range(4).selectExpr("id AS track_id", "id + 10 AS artist_id"))
    rows = stream.read()
    assert {(r.track_id, r.artist_id, r["count"]) for r in rows.groupBy("track_id", "artist_id").count().collect()} == {
        (0, 10, 120), (1, 11, 120), (2, 12, 120), (3, 13, 120), (4, None, 120)
    }
    assert len(rows.inputFiles()) == 12
