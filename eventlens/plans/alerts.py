"""Sensor alerting jobs: thresholds from a control feed, jump and inactivity
alerts, lateness audit and a daily alert summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.operators.asof import BUCKETS, as_of_value
from eventlens.operators.lateness import earlier_max, future_dated
from eventlens.operators.running import Summary, running_fold
from eventlens.plans.blocks import time_width_seconds
from eventlens.plans.sensors import READINGS_CTE, load_readings, readings_table, seq_width
from eventlens.sources.feeds import threshold_changes
from eventlens.sources.storage import checkpointed
from eventlens.sources.tables import read_table
from eventlens.functions.time import utc_day

THRESHOLDS_CTE = r""",
changes AS (
  SELECT change_id, changed, CAST(line AS INTEGER) AS threshold FROM threshold_lines
  WHERE regexp_full_match(line, '[+-]?[0-9]+') AND TRY_CAST(line AS INTEGER) IS NOT NULL
)
"""


def _with(body: str) -> str:
    return "WITH" + READINGS_CTE + THRESHOLDS_CTE + body


def load_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid threshold changes ``change_id, changed, threshold``."""
    return threshold_changes(read_table(spark, base_dir, "threshold_lines"))


def validity_ranges(changes: DataFrame) -> DataFrame:
    """Versioned thresholds: each valid change applies from its ``changed``
    time until the next change in (changed, change_id) order.

    The control feed is small (one row per threshold change), so its
    ordering window runs in a single task.
    """
    order = Window.orderBy("changed", "change_id")
    return changes.select(
        "change_id",
        "threshold",
        F.col("changed").alias("valid_from"),
        F.lead("changed").over(order).alias("valid_to"),
    )


def threshold_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """The threshold control feed as a table of validity ranges."""
    return validity_ranges(load_changes(spark, base_dir))


THRESHOLD_RANGES_SQL = _with(
    """
SELECT change_id, threshold, changed AS valid_from,
  lead(changed) OVER (ORDER BY changed, change_id) AS valid_to
FROM changes
"""
)


def threshold_alerts(readings: DataFrame, changes: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Readings whose level is strictly above the threshold in force at their
    event time (0 before any change): ``id, seq, vc, threshold``."""
    with_thr = as_of_value(readings, "ts", changes, "changed", "change_id", "threshold", "threshold", buckets)
    with_thr = with_thr.withColumn("threshold", F.coalesce(F.col("threshold"), F.lit(0)))
    return with_thr.where(F.col("vc") > F.col("threshold")).select("id", "seq", "vc", "threshold")


def sensor_threshold_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Threshold alerts over the whole sensor feed and control feed."""
    readings = load_readings(spark, base_dir).select("id", "seq", "ts", "vc")
    return threshold_alerts(readings, load_changes(spark, base_dir))


_IN_FORCE = """
, inforce AS (
  SELECT r.*, coalesce((
    SELECT arg_max(c.threshold, (epoch_us(c.changed), c.change_id)) FROM changes c
    WHERE ceil(epoch_us(c.changed) / 1000000.0) <= r.ts), 0) AS threshold
  FROM readings r
)
"""

SENSOR_THRESHOLD_ALERTS_SQL = _with(_IN_FORCE + "SELECT id, seq, vc, threshold FROM inforce WHERE vc > threshold")


def breach_episodes(readings: DataFrame, changes: DataFrame, width_s: int | None = None) -> DataFrame:
    """Unbroken stretches of readings above the threshold in force, per sensor in ``(et, seq)`` order.

    A stretch is known by the last reading before it that was not above, which
    a fold over time blocks finds, so the readings of a busy sensor spread over
    many tasks.  The next such reading clears the stretch and closes the group.
    """
    timed = readings.where(F.col("et").isNotNull()).select("id", "seq", "ts", "et", "vc")
    judged = as_of_value(timed, "ts", changes, "changed", "change_id", "threshold", "threshold")
    judged = checkpointed(judged.select("id", "seq", "ts", "et", "vc", (F.col("vc") > F.coalesce("threshold", F.lit(0))).alias("above")))
    place = F.struct("ts", "seq")
    calm = Summary("max", F.when(~F.col("above"), place))
    folded = running_fold(judged, ["id"], ["ts", "seq"], {"_after": calm}, width=width_s, inclusive=False)
    above = lambda value: F.when(F.col("above"), value)
    episodes = folded.groupBy("id", "_after").agg(
        F.min(above(place)).getField("seq").alias("first_seq"),
        F.min(above(F.col("et"))).alias("started"),
        F.max(above(F.col("et"))).alias("ended"),
        F.max(F.when(~F.col("above"), F.col("et"))).alias("cleared"),
        F.count_if("above").alias("readings"),
        F.max(above(F.col("vc"))).alias("peak"),
    )
    return episodes.where("readings > 0").drop("_after")


def sensor_breach_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Threshold breaches as incidents, with start, end, peak and clearing time."""
    width_s = time_width_seconds(spark, base_dir, "sensor_lines")
    return breach_episodes(load_readings(spark, base_dir), load_changes(spark, base_dir), width_s)


SENSOR_BREACH_EPISODES_SQL = _with(
    _IN_FORCE
    + """
, a AS (SELECT id, seq, ts, et, vc, vc > threshold AS above FROM inforce WHERE et IS NOT NULL),
g AS (SELECT *, count(*) FILTER (WHERE NOT above) OVER (PARTITION BY id ORDER BY ts, seq) AS calm,
  lead(et) OVER (PARTITION BY id ORDER BY ts, seq) AS nxt FROM a)
SELECT id, arg_min(seq, (ts, seq)) AS first_seq, min(et) AS started, max(et) AS ended,
  arg_max(struct_pack(nxt := nxt), (ts, seq)).nxt AS cleared, count(*) AS readings, max(vc) AS peak
FROM g WHERE above GROUP BY id, calm
"""
)


def late_audit(
    readings: DataFrame, delay_s: int = 3, horizon_s: int = 3600, width: int | None = None
) -> DataFrame:
    """Per reading: the watermark from earlier arrivals and whether it is late.

    watermark = greatest event time of earlier non-future-dated readings -
    ``delay_s`` - 1 ms; a reading is late when its event time is at or below
    it.  Future-dated readings (more than ``horizon_s`` after arrival) are
    audited but never raise the watermark.
    """
    future = future_dated(F.col("et"), F.col("arrived"), horizon_s)
    flagged = readings.withColumn("future", future)
    out = earlier_max(flagged, ["seq"], "et", ~F.col("future"), "_max_before", width=width)
    watermark = F.col("_max_before") - F.expr(f"INTERVAL {int(delay_s)} SECONDS") - F.expr("INTERVAL 1 MILLISECOND")
    return out.select(
        "seq",
        "id",
        "et",
        watermark.alias("watermark"),
        F.coalesce(F.col("et") <= watermark, F.lit(False)).alias("late"),
        "future",
    )


def late_row_audit(spark: SparkSession, base_dir: str, delay_s: int = 3) -> DataFrame:
    """Watermark and lateness of every reading under a 3-second tolerance."""
    readings = readings_table(spark, base_dir, keep=("arrived",))
    return late_audit(readings, delay_s, width=seq_width(spark, base_dir))


LATE_ROW_AUDIT_SQL = _with(
    """
, f AS (SELECT *, coalesce(et > arrived + INTERVAL 1 HOUR, false) AS future FROM readings),
m AS (SELECT *, max(CASE WHEN NOT future THEN et END) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
  - INTERVAL 3 SECOND - INTERVAL 1 MILLISECOND AS watermark FROM f)
SELECT seq, id, et, watermark, coalesce(et <= watermark, false) AS late, future FROM m
"""
)


def delay_curve(readings: DataFrame, horizon_s: int = 3600, width: int | None = None) -> DataFrame:
    """How many readings each tolerated delay would call late: ``delay_s, readings, late_readings``.

    A reading's lag is how far its time lies behind the greatest time that
    arrived before it; readings dated more than ``horizon_s`` ahead are left out.
    """
    timed = readings.where(F.col("et").isNotNull() & ~future_dated(F.col("et"), F.col("arrived"), horizon_s))
    lagged = earlier_max(timed.select("seq", "ts"), ["seq"], "ts", name="_max_before", width=width)
    lag = F.greatest(F.coalesce(F.col("_max_before") - F.col("ts"), F.lit(0)), F.lit(0)).cast("bigint")
    per_lag = checkpointed(lagged.groupBy(lag.alias("delay_s")).agg(F.count("*").alias("readings")))
    greater = running_fold(
        per_lag.withColumn("_down", -F.col("delay_s")), [], ["_down"], {"late_readings": Summary("sum", F.col("readings"))}, inclusive=False
    )
    return greater.select("delay_s", "readings", "late_readings")


def watermark_delay_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """The number of late readings for each possible watermark delay of the sensor feed."""
    return delay_curve(readings_table(spark, base_dir, keep=("arrived",)), width=seq_width(spark, base_dir))


WATERMARK_DELAY_CURVE_SQL = _with(
    """
, t AS (SELECT seq, ts FROM readings WHERE et IS NOT NULL AND NOT coalesce(et > arrived + INTERVAL 1 HOUR, false)),
m AS (SELECT ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx FROM t),
l AS (SELECT CAST(greatest(coalesce(mx - ts, 0), 0) AS BIGINT) AS delay_s, count(*) AS readings FROM m GROUP BY 1)
SELECT delay_s, readings, CAST(coalesce(sum(readings) OVER (
  ORDER BY delay_s DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS late_readings FROM l
"""
)


def inactivity_alerts(readings: DataFrame, timeout_s: int = 5, width_us: int | None = None) -> DataFrame:
    """For each sensor and distinct event time ``t`` with no reading in
    ``(t, t + timeout]``: ``id, last_et = t, alert_at = t + timeout``.

    Distinct times are pre-aggregated per (id, et); the next later time of
    the same sensor comes from an exclusive fold in descending time order.
    """
    times = readings.where(F.col("et").isNotNull()).select("id", "et").distinct()
    times = times.withColumn("_neg_us", -F.unix_micros("et")).withColumn("_us", F.unix_micros("et"))
    nxt = running_fold(
        times, ["id"], ["_neg_us"], {"_next_us": Summary("last", F.col("_us"))}, width=width_us, inclusive=False
    )
    timeout_us = int(timeout_s) * 1_000_000
    return nxt.where(F.col("_next_us").isNull() | (F.col("_next_us") - F.col("_us") > timeout_us)).select(
        "id",
        F.col("et").alias("last_et"),
        (F.col("et") + F.expr(f"INTERVAL {int(timeout_s)} SECONDS")).alias("alert_at"),
    )


def sensor_inactivity_alerts(spark: SparkSession, base_dir: str, timeout_s: int = 5) -> DataFrame:
    """Alerts for sensors silent for 5 seconds after a reading."""
    width_us = time_width_seconds(spark, base_dir, "sensor_lines") * 1_000_000
    return inactivity_alerts(readings_table(spark, base_dir), timeout_s, width_us)


SENSOR_INACTIVITY_ALERTS_SQL = _with(
    """
, t AS (SELECT DISTINCT id, et FROM readings),
n AS (SELECT id, et, lead(et) OVER (PARTITION BY id ORDER BY et) AS nx FROM t)
SELECT id, et AS last_et, et + INTERVAL 5 SECOND AS alert_at FROM n
WHERE nx IS NULL OR nx > et + INTERVAL 5 SECOND
"""
)


SENSOR_TIMED_INACTIVITY_SQL = _with(
    """
, f AS (SELECT * FROM readings WHERE et IS NOT NULL AND NOT coalesce(et > arrived + INTERVAL 1 HOUR, false)),
m AS (SELECT id, et, max(et) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx FROM f),
t AS (SELECT DISTINCT id, et FROM m WHERE mx IS NULL OR et > mx - INTERVAL 3 SECOND - INTERVAL 1 MILLISECOND),
n AS (SELECT id, et, lead(et) OVER (PARTITION BY id ORDER BY et) AS nx FROM t)
SELECT id, et AS last_et, et + INTERVAL 5 SECOND AS alert_at FROM n
WHERE nx IS NULL OR nx > et + INTERVAL 5 SECOND
"""
)

SENSOR_THRESHOLD_CORRECTIONS_SQL = _with(
    """
, k AS (SELECT *, max(changed) OVER (ORDER BY change_id) AS known FROM changes),
r AS (SELECT * FROM readings WHERE et IS NOT NULL AND et <= arrived + INTERVAL 1 HOUR),
j AS (SELECT seq, id, vc,
  coalesce((SELECT arg_max(threshold, (epoch_us(changed), change_id)) FROM k
    WHERE epoch_us(changed) <= r.ts * 1000000 AND epoch_us(known) <= epoch_us(r.arrived)), 0) AS first_threshold,
  coalesce((SELECT arg_max(threshold, (epoch_us(changed), change_id)) FROM k
    WHERE epoch_us(changed) <= r.ts * 1000000), 0) AS final_threshold FROM r)
SELECT *, CASE WHEN vc > final_threshold THEN 'added' ELSE 'withdrawn' END AS correction
FROM j WHERE (vc > first_threshold) <> (vc > final_threshold)
"""
)


def alert_summary(
    readings: DataFrame,
    changes: DataFrame,
    jump_limit: int = 10,
    width: int | None = None,
) -> DataFrame:
    """Per sensor and UTC day of event time: readings, jump alerts and threshold alerts."""
    prev = running_fold(
        readings, ["id"], ["seq"], {"_prev": Summary("last", F.col("vc"))}, width=width, inclusive=False
    )
    jumped = prev.withColumn(
        "_jump", F.abs(F.col("vc").cast("bigint") - F.coalesce(F.col("_prev"), F.lit(0)).cast("bigint")) > jump_limit
    ).drop("_prev")
    with_thr = as_of_value(jumped, "ts", changes, "changed", "change_id", "threshold", "_thr")
    flagged = with_thr.withColumn("_over", F.col("vc") > F.coalesce(F.col("_thr"), F.lit(0)))
    return flagged.groupBy("id", utc_day(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if("_jump").alias("jump_alerts"),
        F.count_if("_over").alias("threshold_alerts"),
    )


def sensor_alert_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily alert report per sensor."""
    readings = readings_table(spark, base_dir).select("id", "seq", "ts", "vc")
    return alert_summary(readings, load_changes(spark, base_dir), width=seq_width(spark, base_dir))


SENSOR_ALERT_SUMMARY_SQL = _with(
    _IN_FORCE
    + """
, j AS (SELECT *, abs(vc::BIGINT - coalesce(lag(vc) OVER (PARTITION BY id ORDER BY seq), 0)::BIGINT) > 10 AS jump FROM inforce)
SELECT id, DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS day,
  count(*) AS readings, count(*) FILTER (WHERE jump) AS jump_alerts, count(*) FILTER (WHERE vc > threshold) AS threshold_alerts
FROM j GROUP BY id, day
"""
)
