"""Stream jobs equal their table jobs, across micro-batches and a restart."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F
import pytest

from eventlens.plans import alerts, feed, sensor_windows, sensors, trades
from eventlens.streaming import jobs, over_tables
from eventlens.streaming.count_windows import count_windows_stream, sliding_count_windows_stream
from eventlens.streaming.inactivity import timed_inactivity_stream
from eventlens.streaming.thresholds import corrected_alerts_stream
from tests.oracle import assert_matches


def _land_chunks(src: str, dest: str, name: str, order: str, pieces: int, start: int, stop: int):
    table = pq.read_table(src).sort_by(order)
    size = -(-table.num_rows // pieces)
    for i in range(start, stop):
        path = os.path.join(dest, f"{name}-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


STREAM_JOBS = [
    ("jump", lambda s, f, w: jobs.jump_alerts_stream(s, f, w, "*.parquet", 1)["alerts"], sensors.SENSOR_JUMP_ALERTS_SQL),
    ("top3", lambda s, f, w: jobs.running_top3_stream(s, f, w, "*.parquet", 1)["top3"], sensors.SENSOR_RUNNING_TOP3_SQL),
    (
        "bounded",
        lambda s, f, w: jobs.bounded_lateness_stream(s, f, w, "*.parquet", 1)["windows"],
        sensor_windows.BOUNDED_LATENESS_WINDOWS_SQL,
    ),
    (
        "count windows",
        lambda s, f, w: count_windows_stream(s, f, w, "*.parquet", 1)["windows"],
        sensor_windows.COUNT_WINDOWS_SQL,
    ),
    (
        "sliding count windows",
        lambda s, f, w: sliding_count_windows_stream(s, f, w, "*.parquet", 1)["windows"],
        sensor_windows.SLIDING_COUNT_WINDOWS_SQL,
    ),
    (
        "counter",
        lambda s, f, w: jobs.line_counter_stream(s, f, w, "*.parquet", 1)["numbers"],
        feed.RESTARTABLE_LINE_COUNTER_SQL,
    ),
    (
        "average",
        lambda s, f, w: jobs.running_average_stream(s, f, w, "*.parquet", 1)["averages"],
        sensors.SENSOR_RUNNING_AVERAGE_SQL,
    ),
    (
        "histogram",
        lambda s, f, w: jobs.histogram_snapshots_stream(s, f, w, "*.parquet", 1)["snapshots"],
        sensors.SENSOR_HISTOGRAM_SNAPSHOTS_SQL,
    ),
    (
        "monotonic",
        lambda s, f, w: jobs.monotonic_windows_stream(s, f, w, "*.parquet", 1)["windows"],
        sensor_windows.SENSOR_STREAM_MONOTONIC_WINDOWS_SQL,
    ),
]


@pytest.mark.parametrize("name, run, sql", STREAM_JOBS, ids=[j[0] for j in STREAM_JOBS])
def test_stream_restart_equals_table(spark, small_dir, scratch_dir, name, run, sql):
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    work = os.path.join(scratch_dir, "work")
    src = os.path.join(small_dir, "sensor_lines.parquet")
    _land_chunks(src, landing, "sensor_lines", "line_id", 6, 0, 3)
    run(spark, landing, work)
    _land_chunks(src, landing, "sensor_lines", "line_id", 6, 3, 6)
    result = run(spark, landing, work)
    assert assert_matches(result, small_dir, sql) > 0


def test_late_changes_correct_alerts_across_restarts(spark, small_dir, scratch_dir):
    """The control feed lands in pieces behind the readings, so earlier alerts are judged again."""
    lines, control = (os.path.join(scratch_dir, n) for n in ("lines", "control"))
    work = os.path.join(scratch_dir, "work")
    pieces = [
        (os.path.join(small_dir, "sensor_lines.parquet"), lines, "sensor_lines", "line_id"),
        (os.path.join(small_dir, "threshold_lines.parquet"), control, "threshold_lines", "change_id"),
    ]
    for _, folder, _, _ in pieces:
        os.makedirs(folder)
    for (first, last), (control_first, control_last) in (((0, 3), (0, 1)), ((3, 4), (1, 4))):
        _land_chunks(*pieces[0], 4, first, last)
        _land_chunks(*pieces[1], 4, control_first, control_last)
        results = corrected_alerts_stream(spark, lines, control, work, control_glob="*.parquet", max_files=1)
    assert assert_matches(results["alerts"], small_dir, alerts.SENSOR_THRESHOLD_ALERTS_SQL) > 0
    assert assert_matches(results["corrections"], small_dir, alerts.SENSOR_THRESHOLD_CORRECTIONS_SQL) > 0
    assert results["threshold_rejects"].count() > 0


def test_inactivity_timers_survive_restarts(spark, small_dir, scratch_dir):
    landing, work = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "work")
    os.makedirs(landing)
    src = os.path.join(small_dir, "sensor_lines.parquet")
    for first, last in ((0, 2), (2, 5)):
        _land_chunks(src, landing, "sensor_lines", "line_id", 5, first, last)
        results = timed_inactivity_stream(spark, landing, work, max_files=1)
    assert results["fired"].count() > 0 and results["pending"].count() > 0
    assert assert_matches(results["fired"].union(results["pending"]), small_dir, alerts.SENSOR_TIMED_INACTIVITY_SQL) > 0


def test_streams_find_tables_stored_as_folders(spark, small_dir, scratch_dir):
    spark.read.parquet(os.path.join(small_dir, "sensor_lines.parquet")).repartition(2).write.parquet(os.path.join(scratch_dir, "sensor_lines"))
    numbered = over_tables.restartable_line_counter_stream(spark, scratch_dir)
    assert assert_matches(numbered, small_dir, feed.RESTARTABLE_LINE_COUNTER_SQL) > 0
    with pytest.raises(FileNotFoundError):
        over_tables.running_word_count_stream(spark, scratch_dir)


def test_stream_sessions_lie_inside_table_sessions(spark, small_dir):
    from pyspark.sql import functions as F

    def micros(df):
        return df.select("id", F.unix_micros("session_start").alias("session_start"),
                         F.unix_micros("session_end").alias("session_end")).collect()

    streamed = micros(over_tables.sensor_stream_session_windows_stream(spark, small_dir))
    table = {}
    for r in micros(sensor_windows.session_windows_job(spark, small_dir)):
        table.setdefault(r.id, []).append((r.session_start, r.session_end))
    assert len(streamed) > 0
    for s in streamed:
        assert any(a <= s.session_start and s.session_end <= b for a, b in table[s.id])


def test_archive_resumes_without_losing_or_repeating_lines(spark, small_dir, scratch_dir):
    from collections import Counter

    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    archive = os.path.join(scratch_dir, "archive")
    checkpoint = os.path.join(scratch_dir, "archive-checkpoint")
    src = os.path.join(small_dir, "sensor_lines.parquet")
    _land_chunks(src, landing, "sensor_lines", "line_id", 4, 0, 2)
    jobs.archive_feed_stream(spark, landing, archive, checkpoint, max_files=1, max_records_per_file=500)
    _land_chunks(src, landing, "sensor_lines", "line_id", 4, 2, 4)
    jobs.archive_feed_stream(spark, landing, archive, checkpoint, max_files=1, max_records_per_file=500)
    got = Counter((r.bucket, r.line) for r in jobs.read_archive(spark, archive).collect())
    table = spark.read.parquet(src).select(jobs.utc_hour_bucket(F.col("arrived")).alias("bucket"), "line")
    assert got == Counter((r.bucket, r.line) for r in table.collect())


def test_topic_publishing_resumes_at_least_once(spark, small_dir, scratch_dir):
    from collections import Counter

    from eventlens.plans.topics import publish_feed, read_folder_topic

    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    topic = os.path.join(scratch_dir, "topic")
    checkpoint = os.path.join(scratch_dir, "topic-checkpoint")
    src = os.path.join(small_dir, "sensor_lines.parquet")
    _land_chunks(src, landing, "sensor_lines", "line_id", 4, 0, 2)
    publish_feed(spark, landing, "*.parquet", checkpoint, topic_dir=topic)
    _land_chunks(src, landing, "sensor_lines", "line_id", 4, 2, 4)
    publish_feed(spark, landing, "*.parquet", checkpoint, topic_dir=topic)
    got = Counter(r.value for r in read_folder_topic(spark, topic).collect())
    want = Counter(r.line for r in spark.read.parquet(src).collect())
    assert all(got[v] >= n for v, n in want.items())
    assert set(got) == set(want)


def test_ingest_writers_account_for_every_line(spark, small_dir, scratch_dir):
    sensors.sensor_line_ingest(spark, small_dir, os.path.join(scratch_dir, "s"))
    trades.trade_line_ingest(spark, small_dir, os.path.join(scratch_dir, "t"))
    for sub, good, table in (("s", "readings", "sensor_lines"), ("t", "trades", "trade_lines")):
        n_good = spark.read.parquet(os.path.join(scratch_dir, sub, good)).count()
        n_bad = spark.read.parquet(os.path.join(scratch_dir, sub, "rejects")).count()
        assert n_good + n_bad == spark.read.parquet(os.path.join(small_dir, f"{table}.parquet")).count()
        assert n_bad > 0
    with pytest.raises(Exception):
        sensors.sensor_line_ingest(spark, small_dir, os.path.join(scratch_dir, "strict"), strict=True)


def test_topic_ingest_stream_resumes(spark, small_dir, scratch_dir):
    from eventlens.plans.topics import topic_ingest_stream, topic_sensor_ingest
    from eventlens.sources.topic import feed_as_records
    from eventlens.streaming.runner import stream_table

    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    work = os.path.join(scratch_dir, "work")
    src = os.path.join(small_dir, "sensor_lines.parquet")
    schema = spark.read.parquet(src).schema

    def run():
        records = feed_as_records(stream_table(spark, landing, schema, "*.parquet", 1))
        return topic_ingest_stream(spark, records, work)

    _land_chunks(src, landing, "sensor_lines", "line_id", 4, 0, 2)
    run()
    _land_chunks(src, landing, "sensor_lines", "line_id", 4, 2, 4)
    out = run()
    got = sorted(map(tuple, out["readings"].collect()))
    assert got == sorted(map(tuple, topic_sensor_ingest(spark, small_dir).collect()))
    assert out["rejects"].count() > 0


def test_trade_vwap_and_threshold_streams_restart(spark, small_dir, scratch_dir):
    trade_landing = os.path.join(scratch_dir, "trades")
    sensor_landing = os.path.join(scratch_dir, "sensors")
    os.makedirs(trade_landing)
    os.makedirs(sensor_landing)
    trade_src = os.path.join(small_dir, "trade_lines.parquet")
    sensor_src = os.path.join(small_dir, "sensor_lines.parquet")
    tw, sw = os.path.join(scratch_dir, "tw"), os.path.join(scratch_dir, "sw")
    _land_chunks(trade_src, trade_landing, "trade_lines", "line_id", 4, 0, 2)
    _land_chunks(sensor_src, sensor_landing, "sensor_lines", "line_id", 4, 0, 2)
    jobs.trade_vwap_stream(spark, trade_landing, tw, "*.parquet", 1)
    corrected_alerts_stream(spark, sensor_landing, small_dir, sw, max_files=1)
    _land_chunks(trade_src, trade_landing, "trade_lines", "line_id", 4, 2, 4)
    _land_chunks(sensor_src, sensor_landing, "sensor_lines", "line_id", 4, 2, 4)
    vwap = jobs.trade_vwap_stream(spark, trade_landing, tw, "*.parquet", 1)["windows"]
    assert assert_matches(vwap, small_dir, trades.TRADE_STREAM_VWAP_SQL) > 0
    alerted = corrected_alerts_stream(spark, sensor_landing, small_dir, sw, max_files=1)["alerts"]
    assert assert_matches(alerted, small_dir, alerts.SENSOR_THRESHOLD_ALERTS_SQL) > 0


def _marks(spark, folder, left, right):
    spark.createDataFrame(left, "mark_id long, key string, ts long").write.parquet(f"{folder}/left_marks.parquet")
    spark.createDataFrame(right, "mark_id long, key string, ts long, v int").write.parquet(f"{folder}/right_marks.parquet")
    return folder


def test_stream_interval_join_finds_each_pair_once_at_any_time(spark, tmp_path):
    left = [(i, "a", 1000 + i) for i in range(40)]
    right = [(i, "a", 1000 + i, 1) for i in range(40)] + [(90, None, 1000, 1)]
    folder = _marks(spark, str(tmp_path), left, right)
    pairs = [(r.left_id, r.right_id) for r in over_tables.marks_stream_interval_join_stream(spark, folder).collect()]
    assert sorted(pairs) == [(a, b) for a in range(40) for b in range(max(0, a - 2), min(40, a + 3))]


def test_pairs_of_one_hot_key_are_made_by_many_tasks(spark, tmp_path):
    folder = _marks(spark, str(tmp_path), [(i, "a", i) for i in range(200)], [(i, "a", i, 1) for i in range(100)])
    pairs = over_tables.marks_history_join_stream(spark, folder)
    assert pairs.distinct().count() == pairs.count() == 20_000
    assert len(pairs.inputFiles()) > 4
