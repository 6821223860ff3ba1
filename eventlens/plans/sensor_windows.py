"""Windowed sensor jobs: time, sliding, session, count and all-sensor windows.

Windows are on event time ``et`` (the reading's ``ts`` seconds) unless
stated otherwise; count windows follow arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import utc_day
from eventlens.operators.lateness import drop_late_for_windows, future_dated
from eventlens.operators.windows import count_windows, session_windows, sliding_count_windows, time_windows
from eventlens.plans.sensors import READINGS_CTE, load_readings, readings_table, seq_width


def _with(body: str) -> str:
    return "WITH" + READINGS_CTE + body


def _win_sql(size: int, extra: str, source: str = "readings", keys: str = "id, ") -> str:
    return f"""
SELECT {keys}make_timestamp(CAST(floor(ts / {size}) AS BIGINT) * {size} * 1000000) AS window_start,
  make_timestamp((CAST(floor(ts / {size}) AS BIGINT) * {size} + {size}) * 1000000) AS window_end,
  {extra}
FROM {source}
GROUP BY {keys}CAST(floor(ts / {size}) AS BIGINT)
"""


def window_contents(readings: DataFrame, size_s: int = 5) -> DataFrame:
    """Per sensor and window: bounds, reading count and the readings in arrival order."""
    return time_windows(
        readings,
        ["id"],
        "et",
        size_s,
        [
            F.count(F.lit(1)).alias("n"),
            F.sort_array(F.collect_list(F.struct("seq", "ts", "vc"))).alias("readings"),
        ],
    )


def sensor_window_contents(spark: SparkSession, base_dir: str, size_s: int = 5) -> DataFrame:
    """Every reading of each sensor and 5-second window, in arrival order."""
    return window_contents(load_readings(spark, base_dir), size_s)


SENSOR_WINDOW_CONTENTS_SQL = _with(
    _win_sql(5, "count(*) AS n, list({'seq': seq, 'ts': ts, 'vc': vc} ORDER BY seq) AS readings")
)


def sensor_window_reduce(spark: SparkSession, base_dir: str, size_s: int = 5) -> DataFrame:
    """Per sensor and window: the last-arrived reading's time and the level sum."""
    return time_windows(
        load_readings(spark, base_dir),
        ["id"],
        "et",
        size_s,
        [F.max_by("ts", "seq").alias("ts"), F.sum(F.col("vc").cast("bigint")).alias("vc_sum")],
    )


SENSOR_WINDOW_REDUCE_SQL = _with(_win_sql(5, "arg_max(ts, seq) AS ts, sum(vc::BIGINT) AS vc_sum"))


def sensor_window_aggregate(spark: SparkSession, base_dir: str, size_s: int = 5) -> DataFrame:
    """Per sensor and window: count, sum, minimum and maximum level in one pass."""
    return time_windows(
        load_readings(spark, base_dir),
        ["id"],
        "et",
        size_s,
        [
            F.count(F.lit(1)).alias("n"),
            F.sum(F.col("vc").cast("bigint")).alias("vc_sum"),
            F.min("vc").alias("vc_min"),
            F.max("vc").alias("vc_max"),
        ],
    )


SENSOR_WINDOW_AGGREGATE_SQL = _with(
    _win_sql(5, "count(*) AS n, sum(vc::BIGINT) AS vc_sum, min(vc) AS vc_min, max(vc) AS vc_max")
)


def sliding_window_sums(spark: SparkSession, base_dir: str, size_s: int = 10, slide_s: int = 5) -> DataFrame:
    """Per sensor, count and level sum over 10-second windows starting every 5 seconds."""
    return time_windows(
        load_readings(spark, base_dir),
        ["id"],
        "et",
        size_s,
        [F.count(F.lit(1)).alias("n"), F.sum(F.col("vc").cast("bigint")).alias("vc_sum")],
        slide_s=slide_s,
    )


SLIDING_WINDOW_SUMS_SQL = _with(
    """
, spread AS (SELECT r.*, (CAST(floor(ts / 5) AS BIGINT) - k) * 5 AS ws FROM readings r, range(0, 2) t(k))
SELECT id, make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 10) * 1000000) AS window_end,
  count(*) AS n, sum(vc::BIGINT) AS vc_sum
FROM spread GROUP BY id, ws
"""
)


def sensor_sessions(readings: DataFrame, gap_s: int = 5) -> DataFrame:
    """Sessions of each sensor with their number of readings and level sum."""
    aggs = [F.count("*").alias("n"), F.sum(F.col("vc").cast("bigint")).alias("vc_sum")]
    return session_windows(readings, ["id"], "et", gap_s, aggs)


def session_windows_job(spark: SparkSession, base_dir: str, gap_s: int = 5) -> DataFrame:
    """Sessions per sensor that close after a 5-second gap in event time."""
    return sensor_sessions(load_readings(spark, base_dir), gap_s)


SESSION_WINDOWS_SQL = _with(
    """
, t AS (SELECT id, ts, count(*) AS n, sum(vc::BIGINT) AS s FROM readings GROUP BY id, ts),
g AS (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY id ORDER BY ts) <= 5 THEN 0 ELSE 1 END AS new FROM t),
k AS (SELECT *, sum(new) OVER (PARTITION BY id ORDER BY ts) AS sid FROM g)
SELECT id, make_timestamp(min(ts) * 1000000) AS session_start, make_timestamp((max(ts) + 5) * 1000000) AS session_end,
  sum(n)::BIGINT AS n, sum(s)::BIGINT AS vc_sum
FROM k GROUP BY id, sid
"""
)


def sensor_session_summary(spark: SparkSession, base_dir: str, gap_s: int = 5) -> DataFrame:
    """Sessions per sensor and day and their mean length in seconds, to size inactivity thresholds.

    A session counts for the day on which it starts.
    """
    length = F.unix_micros("session_end") - F.unix_micros("session_start")
    return (
        sensor_sessions(load_readings(spark, base_dir), gap_s)
        .groupBy("id", utc_day(F.unix_seconds("session_start")).alias("day"))
        .agg(F.count("*").alias("sessions"), (F.avg(length) / 1_000_000).alias("mean_length_s"))
    )


SENSOR_SESSION_SUMMARY_SQL = (
    "WITH s AS ("
    + SESSION_WINDOWS_SQL
    + """)
SELECT id, CAST(DATE '1970-01-01' + CAST(floor(epoch_us(session_start) / 86400000000) AS INTEGER) AS DATE) AS day,
  count(*) AS sessions, avg(epoch_us(session_end) - epoch_us(session_start)) / 1000000 AS mean_length_s
FROM s GROUP BY ALL
"""
)


def count_windows_job(spark: SparkSession, base_dir: str, size: int = 5) -> DataFrame:
    """Per sensor, one result per five readings in arrival order; no partial tail."""
    return count_windows(
        readings_table(spark, base_dir),
        ["id"],
        ["seq"],
        size,
        [F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"), F.sum(F.col("vc").cast("bigint")).alias("vc_sum")],
        seq_width(spark, base_dir),
    ).select("id", "window_no", "first_seq", "last_seq", "vc_sum")


COUNT_WINDOWS_SQL = _with(
    """
, r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS rn FROM readings)
SELECT id, (rn - 1) // 5 + 1 AS window_no, min(seq) AS first_seq, max(seq) AS last_seq, sum(vc::BIGINT) AS vc_sum
FROM r GROUP BY id, (rn - 1) // 5 + 1 HAVING count(*) = 5
"""
)


def sliding_count_windows_job(spark: SparkSession, base_dir: str, size: int = 5, slide: int = 2) -> DataFrame:
    """Per sensor, at every second reading, count and sum the last five readings."""
    readings = readings_table(spark, base_dir)
    return sliding_count_windows(readings, ["id"], ["seq"], size, slide, "vc", width=seq_width(spark, base_dir)).select(
        "id", "seq", "n", "vc_sum"
    )


SLIDING_COUNT_WINDOWS_SQL = _with(
    """
, r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS rn,
  count(*) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS n,
  sum(vc::BIGINT) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS vc_sum
  FROM readings)
SELECT id, seq, n, vc_sum FROM r WHERE rn % 2 = 0
"""
)


def window_all_counts(spark: SparkSession, base_dir: str, size_s: int = 60) -> DataFrame:
    """One-minute windows over all sensors: readings, distinct sensors, level sum and maximum."""
    return time_windows(
        load_readings(spark, base_dir),
        [],
        "et",
        size_s,
        [
            F.count(F.lit(1)).alias("n"),
            F.count_distinct("id").alias("sensors"),
            F.sum(F.col("vc").cast("bigint")).alias("vc_sum"),
            F.max("vc").alias("vc_max"),
        ],
    )


WINDOW_ALL_COUNTS_SQL = _with(
    _win_sql(60, "count(*) AS n, count(DISTINCT id) AS sensors, sum(vc::BIGINT) AS vc_sum, max(vc) AS vc_max", keys="")
)


# -- windows under a per-row watermark ---------------------------------------


def watermarked_windows(
    readings: DataFrame, size_s: int, delay_s: int, horizon_s: int = 3600, width: int | None = None
):
    """Readings a windowed stream keeps under a watermark of ``delay_s``.

    Future-dated readings (event time more than ``horizon_s`` after arrival)
    are dropped and never move the watermark; a reading is late when its
    window end is at or below the greatest earlier kept event time minus
    ``delay_s``.  Returns the readings with ``_late`` and ``_kept`` flags.
    """
    return drop_late_for_windows(
        readings,
        ["seq"],
        "et",
        size_s,
        delay_s,
        excluded=future_dated(F.col("et"), F.col("arrived"), horizon_s),
        width=width,
    )


def bounded_lateness(readings: DataFrame, size_s: int = 5, delay_s: int = 3, width: int | None = None):
    """5-second windows per sensor under a 3-second watermark.

    Returns ``(windows, dropped)``: ``windows`` has ``id, window_start,
    window_end, n, vc_sum`` over kept readings, ``dropped`` the late readings.
    """
    flagged = watermarked_windows(readings, size_s, delay_s, width=width)
    kept = flagged.where("_kept")
    windows = time_windows(
        kept, ["id"], "et", size_s, [F.count(F.lit(1)).alias("n"), F.sum(F.col("vc").cast("bigint")).alias("vc_sum")]
    )
    return windows, flagged.where("_late")


def bounded_lateness_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-sensor 5-second windows of the readings a 3-second watermark keeps."""
    readings = readings_table(spark, base_dir, keep=("arrived",))
    return bounded_lateness(readings, width=seq_width(spark, base_dir))[0]


def _lateness_sql(size: int, delay: int, extra: str) -> str:
    return _with(
        f"""
, f AS (SELECT *, coalesce(et > arrived + INTERVAL 1 HOUR, false) AS future FROM readings),
m AS (SELECT *, max(CASE WHEN NOT future THEN et END) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx FROM f),
kept AS (SELECT * FROM m WHERE NOT future
  AND NOT coalesce(make_timestamp((CAST(floor(ts / {size}) AS BIGINT) * {size} + {size}) * 1000000) <= mx - INTERVAL {delay} SECOND, false))
"""
        + _win_sql(size, extra, source="kept")
    )


BOUNDED_LATENESS_WINDOWS_SQL = _lateness_sql(5, 3, "count(*) AS n, sum(vc::BIGINT) AS vc_sum")


def monotonic_windows(readings: DataFrame, size_s: int = 10, width: int | None = None):
    """10-second windows per sensor under an in-order watermark; returns
    ``(windows, dropped)`` with ``n`` and the kept readings' ``seqs``."""
    flagged = watermarked_windows(readings, size_s, 0, width=width)
    windows = time_windows(
        flagged.where("_kept"),
        ["id"],
        "et",
        size_s,
        [F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list("seq")).alias("seqs")],
    )
    return windows, flagged.where("_late")


def sensor_stream_monotonic_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-sensor 10-second windows of the readings an in-order watermark keeps."""
    readings = readings_table(spark, base_dir, keep=("arrived",))
    return monotonic_windows(readings, width=seq_width(spark, base_dir))[0]


SENSOR_STREAM_MONOTONIC_WINDOWS_SQL = _lateness_sql(10, 0, "count(*) AS n, list(seq ORDER BY seq) AS seqs")
