"""Reads of a few columns return the values of the row that a read of all columns returns."""

import os

import pytest

from encore.plans.common import current
from encore.tables import SPECS


@pytest.mark.parametrize("name", ["listeners", "artists", "tracks", "plays"])
def test_pruned_reads_choose_the_same_row(spark, data_root, name):
    d = os.path.join(data_root, "odd")
    spec = SPECS[name]
    whole = current(spark, d, name).toPandas().set_index(spec.key).sort_index()
    for column in spec.data_columns:
        pruned = current(spark, d, name, [column]).toPandas().set_index(spec.key).sort_index()
        assert pruned[column].equals(whole[column]), column


def test_rows_meet_by_key_before_one_is_chosen(spark, tmp_path):
    """No task sorts a large file's rows whole before they are shuffled."""
    spark.sql("""select 1L as stream_id, 2L as user_id, 3L as track_id, 20250101 as date_key, 60 as listen_duration, 'phone' as device_type,
        timestamp_ntz'2025-01-01 13:00:00' as stream_timestamp, timestamp_ntz'2025-01-02 06:00:00' as extracted_at""").write.parquet(f"{tmp_path}/plays.parquet")
    plan = current(spark, str(tmp_path), "plays", ["user_id"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "Aggregate" not in plan[plan.index("Exchange"):]
