"""Small hand-checked cases run through the real jobs.

Each test writes tiny landing tables (raw feed lines, some malformed) into a
fresh folder and runs the same job functions the library exposes."""

import datetime as dt
import os

import pytest

from eventlens.plans import alerts, feed, sensor_windows, sensors

UTC = dt.timezone.utc


def _ts(seconds):
    return dt.datetime.fromtimestamp(seconds, UTC)


def _sensor_table(spark, folder, readings, extra_lines=()):
    """sensor_lines from (line_id, id, ts, vc) readings plus raw extra lines."""
    rows = [(lid, 0, lid, _ts(ts), "gw", f"{i},{ts},{vc}") for lid, i, ts, vc in readings]
    rows += [(lid, 0, lid, _ts(1), "gw", line) for lid, line in extra_lines]
    spark.createDataFrame(
        rows, "line_id bigint, feed_partition int, feed_offset bigint, arrived timestamp, gateway string, line string"
    ).write.parquet(os.path.join(folder, "sensor_lines.parquet"))


# F8: one sensor with ties, a negative level and a late row (seq 6, ts 3).
F8 = [(0, "s1", 1, 11), (1, "s1", 2, 21), (2, "s1", 4, 5), (3, "s1", 5, 21), (4, "s1", 10, -70), (5, "s1", 16, 2), (6, "s1", 3, 2)]
# Malformed lines that must take no part (made up for the test).
BAD = [(100, "s1,1"), (101, "s1,1,2.0"), (102, "s1, 1,2"), (103, ""), (104, "s1,n/a,3"), (105, "s1,5,10\r")]


@pytest.fixture(scope="module")
def f8_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("f8"))
    _sensor_table(spark, folder, F8, BAD)
    thresholds = [(1, _ts(2), "21"), (2, _ts(5), "1"), (3, _ts(4), "x")]
    spark.createDataFrame(thresholds, "change_id bigint, changed timestamp, line string").write.parquet(
        os.path.join(folder, "threshold_lines.parquet")
    )
    return folder


def _by_seq(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("seq").collect()]


def test_f8_running_aggregates(spark, f8_dir):
    assert [r[0] for r in _by_seq(sensors.running_sum(spark, f8_dir), "vc_sum")] == [11, 32, 37, 58, -12, -10, -8]
    assert [r[0] for r in _by_seq(sensors.running_max_by(spark, f8_dir), "ts")] == [1, 2, 2, 2, 2, 2, 2]
    avg = _by_seq(sensors.sensor_running_average(spark, f8_dir), "avg_trunc")
    assert [r[0] for r in avg] == [11, 16, 12, 14, -2, -1, -1]
    top = _by_seq(sensors.sensor_running_top3(spark, f8_dir), "top3")
    assert [r[0] for r in top] == [[11], [21, 11], [21, 11, 5], [21, 21, 11], [21, 21, 11], [21, 21, 11], [21, 21, 11]]
    jumps = [r.seq for r in sensors.sensor_jump_alerts(spark, f8_dir).collect()]
    assert sorted(jumps) == [0, 2, 3, 4, 5]
    hist = sensors.sensor_final_histogram(spark, f8_dir).collect()
    assert [dict(r.counts) for r in hist] == [{-70: 1, 2: 2, 5: 1, 11: 1, 21: 2}]


def test_f8_windows(spark, f8_dir):
    reduce_ = sensor_windows.sensor_window_reduce(spark, f8_dir)
    got = sorted((r.window_start.timestamp(), r.ts, r.vc_sum) for r in reduce_.collect())
    assert got == [(0, 3, 39), (5, 5, 21), (10, 10, -70), (15, 16, 2)]
    sliding = sensor_windows.sliding_window_sums(spark, f8_dir)
    assert sorted((r.window_start.timestamp(), r.vc_sum) for r in sliding.collect()) == [
        (-5, 39), (0, 60), (5, -49), (10, -68), (15, 2)
    ]
    sessions = sensor_windows.session_windows_job(spark, f8_dir)
    assert sorted((r.session_start.timestamp(), r.session_end.timestamp(), r.n) for r in sessions.collect()) == [
        (1, 15, 6), (16, 21, 1)
    ]
    counts = sensor_windows.count_windows_job(spark, f8_dir).collect()
    assert [(r.window_no, r.vc_sum) for r in counts] == [(1, -12)]
    sliding_counts = sensor_windows.sliding_count_windows_job(spark, f8_dir)
    assert [r.vc_sum for r in sliding_counts.orderBy("seq").collect()] == [32, 58, -21]


def test_f8_alerts_and_lateness(spark, f8_dir):
    inactive = alerts.sensor_inactivity_alerts(spark, f8_dir)
    assert sorted(r.alert_at.timestamp() for r in inactive.collect()) == [15, 21]
    thr = alerts.sensor_threshold_alerts(spark, f8_dir)
    assert sorted(r.seq for r in thr.collect()) == [0, 3, 5]
    audit = {r.seq: r.late for r in alerts.late_row_audit(spark, f8_dir).collect()}
    assert audit == {0: False, 1: False, 2: False, 3: False, 4: False, 5: False, 6: True}
    ranges = alerts.threshold_ranges(spark, f8_dir).orderBy("valid_from").collect()
    assert [(r.change_id, r.threshold) for r in ranges] == [(1, 21), (2, 1)]
    assert ranges[0].valid_to == ranges[1].valid_from and ranges[1].valid_to is None


def test_f8_malformed_lines_are_rejected(spark, f8_dir):
    ingested = sensors.sensor_line_ingest(spark, f8_dir)
    assert sorted(r.line_id for r in ingested.collect()) == list(range(7))
    lines = spark.read.parquet(os.path.join(f8_dir, "sensor_lines.parquet")).select("line_id", "line")
    good, rejects = sensors.ingest_sensor_lines(lines)
    assert sorted(r.line_id for r in rejects.collect()) == [100, 101, 102, 103, 104, 105]
    strict, _ = sensors.ingest_sensor_lines(lines, strict=True)
    with pytest.raises(Exception):
        strict.collect()


def test_f2_projections_and_routing(spark, tmp_path):
    folder = str(tmp_path)
    _sensor_table(spark, folder, [(0, "s1", 1, 1), (1, "s1", 11, 11), (2, "s2", 2, 2), (3, "s3", 3, 3)])
    flat = sensors.sensor_flat_map(spark, folder).orderBy("seq", "pos")
    assert [r.value for r in flat.collect()] == ["1", "11", "2", "2"]
    routes = {r.seq: r.route for r in sensors.sensor_side_outputs(spark, folder).collect()}
    assert routes == {0: "s1", 1: "s1", 2: "s2", 3: "main"}
    mins = _by_seq(sensors.running_min(spark, folder), "id", "ts", "vc_min")
    assert mins == [("s1", 1, 1), ("s1", 1, 1), ("s2", 2, 2), ("s3", 3, 3)]
    maxs = _by_seq(sensors.running_max(spark, folder), "ts", "vc_max")
    assert maxs == [(1, 1), (1, 11), (2, 2), (3, 3)]
    red = _by_seq(sensors.running_reduce(spark, folder), "ts", "vc_sum")
    assert red == [(1, 1), (1, 12), (2, 2), (3, 3)]
    assert sorted(r.seq for r in sensors.sensor_filter_by_id(spark, folder).collect()) == [0, 1]
    doubled = _by_seq(sensors.sensor_id_projection(spark, folder), "vc2")
    assert [r[0] for r in doubled] == [2, 22, 4, 6]
    inc = sorted(r.value for r in feed.rich_map_increment(spark, folder).collect())
    assert inc == [2, 3, 4, 12]


def test_even_odd_negative_values(spark, tmp_path):
    folder = str(tmp_path)
    _sensor_table(spark, folder, [(0, "s1", 1, -3), (1, "s1", 2, -4), (2, "s1", 3, 7), (3, "s1", 4, 0)])
    branches = {r.vc: r.branch for r in sensors.even_odd_split(spark, folder).collect()}
    assert branches == {-3: "odd", -4: "even", 7: "odd", 0: "even"}


def _marks(spark, folder, left, right):
    spark.createDataFrame(left, "mark_id bigint, key string, ts bigint").write.parquet(
        os.path.join(folder, "left_marks.parquet")
    )
    spark.createDataFrame(right, "mark_id bigint, key string, ts bigint, v int").write.parquet(
        os.path.join(folder, "right_marks.parquet")
    )


def _text_table(spark, folder, lines):
    rows = [(i, "f.txt", _ts(i), line) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, "line_id bigint, file string, arrived timestamp, line string").write.parquet(
        os.path.join(folder, "text_lines.parquet")
    )


def test_connect_map_and_line_numbers(spark, f8_dir):
    values = [r.value for r in feed.connect_map(spark, f8_dir).collect()]
    assert sorted(values) == sorted(["11", "21", "5", "21", "-70", "2", "2", "21", "1", "x"])
    idx = {r.line_id: r.idx for r in feed.line_index(spark, f8_dir).collect()}
    assert [idx[k] for k in sorted(idx)] == list(range(13))
    counted = feed.restartable_line_counter(spark, f8_dir).orderBy("line_id").collect()
    assert [r.idx for r in counted] == list(range(13))
    placed = feed.rebalance_lines(spark, f8_dir, 4).groupBy("partition").count().collect()
    assert sorted(r["count"] for r in placed) == [3, 3, 3, 4]
