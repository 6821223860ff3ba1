import pytest

from eventlens.plans import sensors as jobs
from tests.oracle import assert_matches

CASES = [
    (jobs.sensor_line_ingest, jobs.SENSOR_LINE_INGEST_SQL),
    (jobs.sensor_id_projection, jobs.SENSOR_ID_PROJECTION_SQL),
    (jobs.sensor_filter_by_id, jobs.SENSOR_FILTER_BY_ID_SQL),
    (jobs.even_odd_split, jobs.EVEN_ODD_SPLIT_SQL),
    (jobs.sensor_side_outputs, jobs.SENSOR_SIDE_OUTPUTS_SQL),
    (jobs.sensor_flat_map, jobs.SENSOR_FLAT_MAP_SQL),
    (jobs.running_sum, jobs.RUNNING_SUM_SQL),
    (jobs.running_min, jobs.RUNNING_MIN_SQL),
    (jobs.running_max, jobs.RUNNING_MAX_SQL),
    (jobs.running_max_by, jobs.RUNNING_MAX_BY_SQL),
    (jobs.running_reduce, jobs.RUNNING_REDUCE_SQL),
    (jobs.sensor_running_average, jobs.SENSOR_RUNNING_AVERAGE_SQL),
    (jobs.sensor_value_counts, jobs.SENSOR_VALUE_COUNTS_SQL),
    (jobs.sensor_final_histogram, jobs.SENSOR_FINAL_HISTOGRAM_SQL),
    (jobs.sensor_jump_alerts, jobs.SENSOR_JUMP_ALERTS_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_sensor_jobs_match_reference_sql(spark, sf_dir, job, sql):
    assert assert_matches(job(spark, sf_dir), sf_dir, sql) > 0
