import collections

import pytest
from pyspark.sql import functions as F

from eventlens.plans import feed, sensors
from eventlens.operators.partitioning import partition_map
from tests.oracle import assert_matches

CASES = [
    (feed.connect_map, feed.CONNECT_MAP_SQL),
    (feed.line_index, feed.LINE_INDEX_SQL),
    (feed.restartable_line_counter, feed.RESTARTABLE_LINE_COUNTER_SQL),
    (feed.sensor_feed_quality, feed.SENSOR_FEED_QUALITY_SQL),
    (feed.sensor_silent_gateways, feed.SENSOR_SILENT_GATEWAYS_SQL),
    (sensors.sensor_running_top3, sensors.SENSOR_RUNNING_TOP3_SQL),
    (sensors.sensor_histogram_snapshots, sensors.SENSOR_HISTOGRAM_SNAPSHOTS_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_feed_jobs_match_reference_sql(spark, sf_dir, job, sql):
    assert assert_matches(job(spark, sf_dir), sf_dir, sql) > 0


def test_key_by_sensor_keeps_rows_and_colocates_ids(spark, sf_dir):
    out = feed.key_by_sensor(spark, sf_dir)
    readings = sensors.load_readings(spark, sf_dir)
    assert out.count() == readings.count()
    per_id = out.groupBy("id").agg(F.count_distinct("partition").alias("p"))
    assert per_id.where("p > 1").count() == 0


def test_rebalance_is_even_and_stable(spark, sf_dir):
    out = feed.rebalance_lines(spark, sf_dir, 8)
    counts = {r.partition: r["count"] for r in out.groupBy("partition").count().collect()}
    assert sorted(counts) == list(range(8))
    assert max(counts.values()) - min(counts.values()) <= 1
    again = feed.rebalance_lines(spark, sf_dir, 8)
    a = {r.line_id: r.partition for r in out.select("line_id", "partition").collect()}
    b = {r.line_id: r.partition for r in again.select("line_id", "partition").collect()}
    assert a == b


def test_rich_map_increment(spark, sf_dir):
    out = feed.rich_map_increment(spark, sf_dir)
    readings = sensors.load_readings(spark, sf_dir)
    joined = out.join(readings, "seq")
    assert joined.where(F.col("value") != F.col("vc").cast("bigint") + 1).count() == 0
    assert out.count() == readings.count()


def test_partition_map_runs_teardown_on_failure(spark, tmp_path):
    marker = tmp_path / "teardown"

    def boom(batch, task):
        raise ValueError("made-up failure for the test")

    def teardown(task, resource):
        (marker.parent / f"teardown-{task}").write_text("done")

    df = spark.range(10).repartition(2)
    with pytest.raises(Exception):
        partition_map(df, boom, "id long", teardown=teardown).collect()
    assert len(list(tmp_path.glob("teardown-*"))) >= 1
