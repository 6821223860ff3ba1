import pytest

from eventlens.plans import alerts, sensor_windows as win
from tests.oracle import assert_matches

CASES = [
    (win.sensor_window_contents, win.SENSOR_WINDOW_CONTENTS_SQL),
    (win.sensor_window_reduce, win.SENSOR_WINDOW_REDUCE_SQL),
    (win.sensor_window_aggregate, win.SENSOR_WINDOW_AGGREGATE_SQL),
    (win.sliding_window_sums, win.SLIDING_WINDOW_SUMS_SQL),
    (win.session_windows_job, win.SESSION_WINDOWS_SQL),
    (win.count_windows_job, win.COUNT_WINDOWS_SQL),
    (win.sliding_count_windows_job, win.SLIDING_COUNT_WINDOWS_SQL),
    (win.window_all_counts, win.WINDOW_ALL_COUNTS_SQL),
    (win.bounded_lateness_windows, win.BOUNDED_LATENESS_WINDOWS_SQL),
    (win.sensor_stream_monotonic_windows, win.SENSOR_STREAM_MONOTONIC_WINDOWS_SQL),
    (alerts.threshold_ranges, alerts.THRESHOLD_RANGES_SQL),
    (alerts.sensor_threshold_alerts, alerts.SENSOR_THRESHOLD_ALERTS_SQL),
    (alerts.late_row_audit, alerts.LATE_ROW_AUDIT_SQL),
    (alerts.sensor_inactivity_alerts, alerts.SENSOR_INACTIVITY_ALERTS_SQL),
    (alerts.sensor_alert_summary, alerts.SENSOR_ALERT_SUMMARY_SQL),
    (alerts.sensor_breach_episodes, alerts.SENSOR_BREACH_EPISODES_SQL),
    (alerts.watermark_delay_curve, alerts.WATERMARK_DELAY_CURVE_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_window_and_alert_jobs_match_reference_sql(spark, sf_dir, job, sql):
    assert assert_matches(job(spark, sf_dir), sf_dir, sql) > 0
