"""Each job with a DuckDB statement of its result returns the same rows,
on the small table copy with odd rows and at sf0.01."""

import os

import pytest

from encore.plans import analytics, checks
from tests.oracle import assert_same, duck

CASES = [
    ("most_active_listeners", analytics.most_active_listeners, analytics.MOST_ACTIVE_LISTENERS_SQL, True),
    ("most_popular_artists", analytics.most_popular_artists, analytics.MOST_POPULAR_ARTISTS_SQL, True),
    ("subscription_distribution", analytics.subscription_distribution, analytics.SUBSCRIPTION_DISTRIBUTION_SQL, False),
    ("device_activity", analytics.device_activity, analytics.DEVICE_ACTIVITY_SQL, False),
    ("daily_listening_calendar", analytics.daily_listening_calendar, analytics.DAILY_LISTENING_CALENDAR_SQL, False),
    ("weekday_listening_profile", analytics.weekday_listening_profile, analytics.WEEKDAY_LISTENING_PROFILE_SQL, False),
    ("listener_churn_by_month", analytics.listener_churn_by_month, analytics.LISTENER_CHURN_BY_MONTH_SQL, False),
    ("duration_band_plays", analytics.duration_band_plays, analytics.DURATION_BAND_PLAYS_SQL, False),
    ("genre_share_monthly", analytics.genre_share_monthly, analytics.GENRE_SHARE_MONTHLY_SQL, False),
    ("top_tracks_per_country", analytics.top_tracks_per_country, analytics.TOP_TRACKS_PER_COUNTRY_SQL, False),
    ("table_row_counts", checks.table_row_counts, checks.TABLE_ROW_COUNTS_SQL, False),
    ("recent_update_counts", checks.recent_update_counts, checks.RECENT_UPDATE_COUNTS_SQL, False),
    ("watermark_report", checks.watermark_report, checks.WATERMARK_REPORT_SQL, False),
    ("change_counts", checks.change_counts, checks.CHANGE_COUNTS_SQL, False),
    ("subscription_domain_check", checks.subscription_domain_check, checks.SUBSCRIPTION_DOMAIN_CHECK_SQL, False),
    ("orphan_tracks", checks.orphan_tracks, checks.ORPHAN_TRACKS_SQL, False),
    ("referential_integrity_report", checks.referential_integrity_report, checks.REFERENTIAL_INTEGRITY_REPORT_SQL, False),
    ("batch_duplicate_keys", checks.batch_duplicate_keys, checks.BATCH_DUPLICATE_KEYS_SQL, False),
    ("rows_changed_since", checks.rows_changed_since, checks.ROWS_CHANGED_SINCE_SQL, True),
    ("new_keys_above", checks.new_keys_above, checks.NEW_KEYS_ABOVE_SQL, False),
    ("out_of_order_versions", checks.out_of_order_versions, checks.OUT_OF_ORDER_VERSIONS_SQL, False),
    ("bronze_file_inventory", checks.bronze_file_inventory, checks.BRONZE_FILE_INVENTORY_SQL, False),
    ("latest_version_per_key", checks.latest_version_per_key, checks.LATEST_VERSION_PER_KEY_SQL, False),
    ("row_hash_diff", checks.row_hash_diff, checks.ROW_HASH_DIFF_SQL, False),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_statement(spark, data_root, folder, name, job, sql, ordered):
    data_dir = os.path.join(data_root, folder)
    assert_same(job(spark, data_dir), duck(data_dir, sql), ordered=ordered)
