"""Running folds checked against plain Python folds, with tiny blocks so the
block prefix, not a single window, carries most of the state."""

import random

import pytest
from pyspark.sql import functions as F

from eventlens.operators.running import Summary, arrival_rank, fold_state, running_fold
from eventlens.plans import alerts, sensor_windows, sensors
from eventlens.streaming import over_tables

# F8-style readings of one sensor: ties, a negative level and a late row.
F8 = [(0, "s1", 1, 11), (1, "s1", 2, 21), (2, "s1", 4, 5), (3, "s1", 5, 21), (4, "s1", 10, -70), (5, "s1", 16, 2), (6, "s1", 3, 2)]
SCHEMA = "seq bigint, id string, ts bigint, vc int"


def _random_rows(n=400, seed=7):
    rnd = random.Random(seed)
    ids = ["s1"] * 6 + ["s2", "S1", " s1", ""]
    return [(i * 3 + rnd.randint(0, 2), rnd.choice(ids), rnd.randint(0, 50), rnd.randint(-40, 40)) for i in range(n)]


def _brute(rows):
    state = {}
    out = {}
    for seq, id_, ts, vc in sorted(rows):
        s = state.setdefault(id_, {"sum": 0, "n": 0, "min": vc, "max": vc, "first": ts, "best": (vc, -seq, ts)})
        s["sum"] += vc
        s["n"] += 1
        s["min"] = min(s["min"], vc)
        s["max"] = max(s["max"], vc)
        s["best"] = max(s["best"], (vc, -seq, ts))
        out[seq] = (s["sum"], s["n"], s["min"], s["max"], s["first"], -s["best"][1])
    return out


def _summaries():
    return {
    "s": Summary("sum", F.col("vc").cast("bigint")),
    "n": Summary("count", F.lit(1)),
    "lo": Summary("min", F.col("vc")),
    "hi": Summary("max", F.col("vc")),
    "first_ts": Summary("first", F.col("ts")),
    "best": Summary("max", F.struct(F.col("vc"), (-F.col("seq")).alias("neg"), F.col("ts"))),
    }


@pytest.mark.parametrize("width", [1, 2, 5, 64, 10_000])
@pytest.mark.parametrize("rows", [F8, _random_rows()], ids=["f8", "random"])
def test_running_fold_equals_python_fold(spark, rows, width):
    df = spark.createDataFrame(rows, SCHEMA)
    out = running_fold(df, ["id"], ["seq"], _summaries(), width=width)
    got = {r.seq: (r.s, r.n, r.lo, r.hi, r.first_ts, -r.best.neg) for r in out.collect()}
    assert got == _brute(rows)


def test_f8_running_sum(spark):
    df = spark.createDataFrame(F8, SCHEMA)
    out = running_fold(df, ["id"], ["seq"], {"s": Summary("sum", F.col("vc"))}, width=2)
    assert [r.s for r in out.orderBy("seq").collect()] == [11, 32, 37, 58, -12, -10, -8]


def test_exclusive_fold_and_carried_state(spark):
    rows = _random_rows(200, seed=3)
    df = spark.createDataFrame(rows, SCHEMA)
    first, second = df.where("seq < 300"), df.where("seq >= 300")
    summ = {"s": Summary("sum", F.col("vc").cast("bigint")), "last": Summary("last", F.col("vc"))}
    state = fold_state(first, ["id"], ["seq"], summ, width=7)
    resumed = running_fold(second, ["id"], ["seq"], summ, width=5, initial=state)
    whole = running_fold(df, ["id"], ["seq"], summ, width=11).where("seq >= 300")
    assert sorted(map(tuple, resumed.collect())) == sorted(map(tuple, whole.collect()))
    excl = running_fold(df, ["id"], ["seq"], summ, width=3, inclusive=False)
    prev = {}
    expect = {}
    for seq, id_, _ts, vc in sorted(rows):
        expect[seq] = prev.get(id_)
        prev[id_] = vc
    assert {r.seq: r["last"] for r in excl.collect()} == expect


def test_arrival_rank_global_and_keyed(spark):
    rows = _random_rows(300, seed=11)
    df = spark.createDataFrame(rows, SCHEMA)
    ranked = arrival_rank(df, [], ["seq"], "r", width=4)
    assert [r.r for r in ranked.orderBy("seq").collect()] == list(range(1, len(rows) + 1))
    keyed = arrival_rank(df, ["id"], ["seq"], "r", width=4).orderBy("seq").collect()
    seen = {}
    for r in keyed:
        seen[r.id] = seen.get(r.id, 0) + 1
        assert r.r == seen[r.id]


def _timed_rows(n=250, seed=21):
    rnd = random.Random(seed)
    ids = ["s1"] * 5 + ["s2", "S1"]
    return [(i, rnd.choice(ids), rnd.choice([0, 1, 2, 3, 5, 6, 7, 12, 13, 20]) + rnd.randint(0, 60), rnd.randint(-9, 9)) for i in range(n)]


@pytest.mark.parametrize("width_us", [1_000_000, 3_000_000, 10**12])
def test_sessions_and_inactivity_equal_python(spark, width_us):
    from eventlens.plans.alerts import inactivity_alerts
    from eventlens.plans.sensor_windows import sensor_sessions

    rows = _timed_rows()
    df = spark.createDataFrame(rows, SCHEMA).withColumn("et", F.timestamp_seconds("ts"))
    by_id = {}
    for _seq, id_, ts, vc in rows:
        by_id.setdefault(id_, []).append((ts, vc))
    expect_sessions, expect_alerts = set(), set()
    for id_, items in by_id.items():
        times = sorted({t for t, _ in items})
        start = prev = None
        for t in times:
            if prev is None or t - prev > 5:
                if start is not None:
                    expect_sessions.add((id_, start, prev + 5))
                start = t
            prev = t
        expect_sessions.add((id_, start, prev + 5))
        for i, t in enumerate(times):
            if i + 1 == len(times) or times[i + 1] > t + 5:
                expect_alerts.add((id_, t + 5))
    got = sensor_sessions(df, 5).select(
        "id", F.unix_seconds("session_start").alias("a"), F.unix_seconds("session_end").alias("b"), "n"
    ).collect()
    assert {(r.id, r.a, r.b) for r in got} == expect_sessions
    assert sum(r.n for r in got) == len(rows)
    alerts = inactivity_alerts(df, 5, width_us).select("id", F.unix_seconds("alert_at").alias("t")).collect()
    assert {(r.id, r.t) for r in alerts} == expect_alerts


@pytest.mark.parametrize("buckets", [1, 4, 10**9])
def test_as_of_threshold_equals_python(spark, buckets):
    import datetime as dt

    from eventlens.plans.alerts import threshold_alerts

    rnd = random.Random(buckets)
    readings = [(i, rnd.choice(["s1", "s2"]), rnd.randint(0, 80), rnd.randint(-5, 30)) for i in range(200)]
    changes = [(c, rnd.randint(0, 80) + rnd.choice([0.0, 0.5]), rnd.randint(-3, 25)) for c in range(1, 25)]
    df = spark.createDataFrame(readings, SCHEMA).select("id", "seq", "ts", "vc")
    ch = spark.createDataFrame(
        [(c, dt.datetime.fromtimestamp(t, dt.timezone.utc), v) for c, t, v in changes],
        "change_id bigint, changed timestamp, threshold int",
    )
    got = {r.seq: r.threshold for r in threshold_alerts(df, ch, buckets).collect()}
    expect = {}
    for seq, _id, ts, vc in readings:
        in_force = [(t, c, v) for c, t, v in changes if t <= ts]
        thr = max(in_force)[2] if in_force else 0
        if vc > thr:
            expect[seq] = thr
    assert got == expect


@pytest.mark.parametrize("width, chunk", [(1, 3), (7, 4), (10**9, 4096)])
def test_count_windows_equal_python(spark, width, chunk):
    from eventlens.operators.windows import count_windows, sliding_count_windows

    rows = _random_rows(300, seed=width + chunk)
    df = spark.createDataFrame(rows, SCHEMA)
    per_id = {}
    for seq, id_, _ts, vc in sorted(rows):
        per_id.setdefault(id_, []).append((seq, vc))
    expect_sliding, expect_full = {}, set()
    for id_, items in per_id.items():
        for r in range(1, len(items) + 1):
            if r % 2 == 0:
                frame = items[max(0, r - 5):r]
                expect_sliding[items[r - 1][0]] = (len(frame), sum(v for _, v in frame))
        for w in range(len(items) // 5):
            block = items[5 * w:5 * w + 5]
            expect_full.add((id_, w + 1, block[0][0], block[-1][0], sum(v for _, v in block)))
    sliding = sliding_count_windows(df, ["id"], ["seq"], 5, 2, "vc", chunk=chunk, width=width).collect()
    assert {r.seq: (r.n, r.vc_sum) for r in sliding} == expect_sliding
    full = count_windows(
        df, ["id"], ["seq"], 5,
        [F.min("seq").alias("a"), F.max("seq").alias("b"), F.sum(F.col("vc").cast("bigint")).alias("s")], width,
    ).collect()
    assert {(r.id, r.window_no, r.a, r.b, r.s) for r in full} == expect_full


@pytest.mark.parametrize("width", [1, 5, 10**9])
def test_per_row_watermark_equals_python(spark, width):
    from eventlens.operators.lateness import drop_late_for_windows

    rnd = random.Random(width)
    rows = [(i * 2 + rnd.randint(0, 1), "s1", rnd.randint(0, 60), 1) for i in range(200)]
    df = spark.createDataFrame(rows, SCHEMA).withColumn("et", F.timestamp_seconds("ts"))
    got = {r.seq: r._late for r in drop_late_for_windows(df, ["seq"], "et", 5, 3, width=width).collect()}
    expect, best = {}, None
    for seq, _id, ts, _vc in sorted(rows):
        end = (ts // 5) * 5 + 5
        expect[seq] = best is not None and end <= best - 3
        best = ts if best is None else max(best, ts)
    assert got == expect


@pytest.fixture()
def small_tasks(monkeypatch):
    """Tables of a few hundred rows count as large."""
    monkeypatch.setattr("eventlens.operators.running.ROWS_PER_TASK", 20)


def _tasks(df):
    """Tasks that hold the rows of ``df``, or files of a table that a stream wrote."""
    return len(df.inputFiles()) or df.rdd.getNumPartitions()


@pytest.mark.parametrize(
    "job",
    [
        sensors.running_max_by,
        sensors.running_max,
        sensors.running_min,
        sensors.running_reduce,
        sensors.running_sum,
        over_tables.sensor_jump_alerts_stream,
        over_tables.sensor_running_average_stream,
        over_tables.sensor_count_windows_stream,
        over_tables.sensor_sliding_count_windows_stream,
        sensor_windows.sliding_count_windows_job,
        sensor_windows.count_windows_job,
        over_tables.sensor_running_top3_stream,
    ],
)
def test_large_feeds_are_sorted_in_many_tasks(spark, small_dir, small_tasks, job):
    assert _tasks(job(spark, small_dir)) > 40


@pytest.mark.parametrize("job", [alerts.sensor_breach_episodes, alerts.sensor_alert_summary])
def test_large_feeds_are_spread_before_reports(spark, small_dir, small_tasks, capsys, job):
    job(spark, small_dir).explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out


def test_histogram_continues_from_carried_maps(spark):
    df = spark.createDataFrame(_random_rows(200, seed=13), SCHEMA)
    first, second = df.where("seq < 300"), df.where("seq >= 300")
    state = sensors.final_histogram(first)
    whole = {r.id: r.counts for r in sensors.final_histogram(df).collect()}
    assert {r.id: r.counts for r in sensors.final_histogram(second, initial=state).collect()} == whole
    resumed = {r.seq: r.counts for r in sensors.histogram_snapshots(second, initial=state, width=7).collect()}
    expect = {r.seq: r.counts for r in sensors.histogram_snapshots(df, width=11).where("seq >= 300").collect()}
    assert resumed == expect


def test_no_task_sorts_a_whole_file_for_summaries(spark, small_dir, small_tasks, capsys):
    sensors.running_max_by(spark, small_dir).explain()
    assert capsys.readouterr().out.count("REPARTITION_BY_NUM") == 2  # for the rows and for the summaries
