"""What jobs write besides their result, tables stored as folders, and extreme but valid values."""

import os

import pytest
from pyspark.sql import functions as F

from eventlens.operators.partitioning import add_one, partition_map
from eventlens.plans import alerts, feed, sensor_windows, sensors, topics, trades
from eventlens.streaming import over_tables

TABLES = ["sensor_lines", "trade_lines", "text_lines", "threshold_lines", "left_marks", "right_marks"]


@pytest.fixture(scope="module")
def folder_dir(spark, small_dir, tmp_path_factory):
    """The small tables, each stored as a folder of three part files."""
    base = str(tmp_path_factory.mktemp("folders"))
    for name in TABLES:
        spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(3).write.parquet(f"{base}/{name}.parquet")
    return base


def rows(df):
    return sorted(map(str, df.select(*[F.col(c).cast("string") for c in df.columns]).collect()))


STREAMS = [
    over_tables.sensor_jump_alerts_stream,
    over_tables.sensor_running_average_stream,
    over_tables.sensor_running_top3_stream,
    over_tables.running_word_count_stream,
    over_tables.restartable_line_counter_stream,
    over_tables.bounded_lateness_windows_stream,
    over_tables.sensor_stream_monotonic_windows_stream,
    over_tables.trade_stream_vwap_stream,
    over_tables.sensor_threshold_alerts_stream,
    over_tables.resumable_feed_archive_stream,
    over_tables.marks_history_join_stream,
    topics.sensor_feed_to_topic,
]


@pytest.mark.parametrize("job", STREAMS, ids=lambda f: f.__name__)
def test_streams_read_table_folders(spark, small_dir, folder_dir, job):
    expected = rows(job(spark, small_dir))
    assert expected and rows(job(spark, folder_dir)) == expected


def test_stream_resumes_in_its_work_folder(spark, small_dir, scratch_dir):
    first = over_tables.restartable_line_counter_stream(spark, small_dir, scratch_dir)
    assert rows(over_tables.restartable_line_counter_stream(spark, small_dir, scratch_dir)) == rows(first)


def write_tables(spark, base, **tables):
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(f"{base}/{name}.parquet")


def test_vwap_of_very_large_and_small_prices(spark, scratch_dir):
    lines = [
        (1, "f", "A,20260302,093000,1e25,2"),
        (2, "f", "A,20260302,093001,3e25,2"),
        (3, "f", "B,20260302,093000,0.0000001,5"),
        (4, "f", "broken"),
    ]
    write_tables(spark, scratch_dir, trade_lines=([(*r[:2], None, r[2]) for r in lines], "line_id long, file string, arrived timestamp, line string"))
    for job in (trades.trade_daily_vwap, trades.trade_sliding_vwap, over_tables.trade_stream_vwap_stream, trades.trade_minute_bars):
        got = {r.stock_code: r.vwap for r in job(spark, scratch_dir).collect()}
        assert got == {"A": pytest.approx(2e25), "B": pytest.approx(1e-7)}
    out = os.path.join(scratch_dir, "out")
    assert trades.trade_file_vwap(spark, scratch_dir, out).count() == 2
    assert {r.value.split(",")[0] for r in spark.read.text(f"{out}/vwap").collect()} == {"A", "B"}
    assert [r.line for r in spark.read.parquet(f"{out}/rejects").collect()] == ["broken"]


def test_summary_accepts_any_valid_time(spark, small_dir, scratch_dir):
    lines = [(1, "s1,9223372036854775807,90"), (2, "s1,1772409600,90")]
    schema = "line_id long, arrived timestamp, line string"
    write_tables(spark, scratch_dir, sensor_lines=([(i, None, line) for i, line in lines], schema))
    spark.read.parquet(f"{small_dir}/threshold_lines.parquet").write.parquet(f"{scratch_dir}/threshold_lines.parquet")
    assert {str(r.day) for r in alerts.sensor_alert_summary(spark, scratch_dir).collect()} == {"None", "2026-03-02"}


def test_ingests_write_rejects(spark, small_dir, scratch_dir):
    total = spark.read.parquet(f"{small_dir}/sensor_lines.parquet").count()
    readings = sensors.sensor_line_ingest(spark, small_dir, f"{scratch_dir}/s")
    assert readings.count() + spark.read.parquet(f"{scratch_dir}/s/rejects").count() == total
    out = topics.topic_sensor_ingest(spark, small_dir, f"{scratch_dir}/t")
    assert out.count() + spark.read.parquet(f"{scratch_dir}/t/rejects").count() == total
    assert topics.topic_sensor_ingest(spark, small_dir, f"{scratch_dir}/t").count() == out.count()


def test_branches_and_routes_have_their_own_folders(spark, small_dir, scratch_dir):
    tagged = sensors.even_odd_split(spark, small_dir, f"{scratch_dir}/b")
    assert spark.read.parquet(f"{scratch_dir}/b/branch=odd").count() == tagged.where("branch = 'odd'").count() > 0
    routed = sensors.sensor_side_outputs(spark, small_dir, f"{scratch_dir}/r")
    assert spark.read.parquet(f"{scratch_dir}/r/route=s1").count() == routed.where("id = 's1'").count() > 0


def test_tasks_open_and_close(spark, scratch_dir):
    def opened(task):
        open(f"{scratch_dir}/opened-{task}", "x").close()

    def closed(task, resource):
        open(f"{scratch_dir}/closed-{task}", "x").close()

    df = spark.range(30).select(F.col("id").alias("seq"), F.lit(1).alias("vc")).repartition(3)
    assert partition_map(df, add_one, "seq long, value long, task int", opened, closed).count() == 30
    assert len(os.listdir(scratch_dir)) == 6


def test_shuffled_lines_are_even_and_repeatable(spark, small_dir):
    first = feed.shuffle_lines(spark, small_dir, 6)
    sizes = [r["count"] for r in first.groupBy("partition").count().collect()]
    mean = sum(sizes) / 6
    assert len(sizes) == 6 and all(abs(n - mean) <= 6 * mean**0.5 + 6 for n in sizes)
    assert rows(first) == rows(feed.shuffle_lines(spark, small_dir, 6))
    assert rows(first) != rows(feed.shuffle_lines(spark, small_dir, 6, seed=1))


def test_session_lengths(spark, small_dir):
    assert sensor_windows.sensor_session_summary(spark, small_dir).where("mean_length_s < 5").count() == 0
