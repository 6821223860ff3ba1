"""Inactivity alerts from timers that are carried between micro-batches.

Spark moves its own watermark once per micro-batch, so which readings are late,
and thus which alerts fire, depends on how the stream is cut.  Here the
watermark moves with every reading: it is the greatest time that arrived
before, less the tolerated disorder.  Each reading on time sets a timer.  When
the watermark passes a timer, the alert is final, because every reading that
could still prevent it would be late.

The state holds the timers that have not run out and the greatest time so far.
A sensor has at most one timer for each second of the timeout and the tolerated
disorder, however long the stream runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.lateness import earlier_max, future_dated
from eventlens.plans.alerts import inactivity_alerts
from eventlens.sources.feeds import parse_sensor_feed, split_parsed_sensors
from eventlens.sources.storage import checkpointed
from eventlens.streaming.jobs import REJECTS_SCHEMA, SENSOR_LINES_SCHEMA, _stream
from eventlens.streaming.runner import latest_state, read_output, run_incremental

ALERT_SCHEMA = "id string, last_et timestamp, alert_at timestamp"


def timed_inactivity_stream(
    spark: SparkSession,
    folder: str,
    work_dir: str,
    glob: str = "*.parquet",
    max_files: int | None = None,
    timeout_s: int = 5,
    delay_s: int = 3,
    horizon_s: int = 3600,
) -> dict[str, DataFrame]:
    """Alert when a sensor is silent for ``timeout_s`` after a reading.

    Readings more than ``delay_s`` behind the greatest time that arrived before
    them are late and dropped, and so are readings dated more than
    ``horizon_s`` after they landed.  Returns ``fired`` (alerts whose timer has
    run out), ``pending`` (those that will fire if nothing more arrives) and
    ``rejects``.  No cut of the stream, stop or restart changes them.
    """
    slack = F.expr(f"INTERVAL {int(delay_s)} SECONDS") + F.expr("INTERVAL 1 MILLISECOND")
    alert_at = F.col("et") + F.expr(f"INTERVAL {int(timeout_s)} SECONDS")

    def step(batch, prev, _batch_id):
        good, rejects = split_parsed_sensors(batch, keep=("arrived",))
        timed = good.where(F.col("et").isNotNull() & ~future_dated(F.col("et"), F.col("arrived"), horizon_s))
        carried = spark.createDataFrame([], "id string, et timestamp") if prev is None else prev
        greatest = lambda df: df.agg(F.max(F.unix_micros("et"))).first()[0]
        before = greatest(carried.where("id is null"))
        now = max((us for us in (before, greatest(timed)) if us is not None), default=None)
        time = lambda us: F.timestamp_micros(F.lit(us).cast("bigint"))
        flagged = earlier_max(timed.select("seq", "id", "et"), ["seq"], "et", name="latest", initial_max=time(before))
        on_time = flagged.where(F.col("latest").isNull() | (F.col("et") > F.col("latest") - slack)).select("id", "et")
        timers = checkpointed(on_time.union(carried.where("id is not null")).distinct())
        watermark = time(now) - slack
        fired = inactivity_alerts(timers, timeout_s).where(F.col("alert_at") <= watermark)
        clock = spark.range(1).select(F.lit(None).cast("string").alias("id"), time(now).alias("et"))
        return {"alerts": fired, "rejects": rejects.select("line_id", "line")}, timers.where(alert_at > watermark).union(clock)

    run_incremental(
        _stream(spark, folder, glob, SENSOR_LINES_SCHEMA, max_files),
        step,
        work_dir,
        ("alerts", "rejects"),
        parse=lambda batch: parse_sensor_feed(batch, keep=("arrived",)),
    )
    state = latest_state(spark, os.path.join(work_dir, "state"))
    fired = read_output(spark, work_dir, "alerts", ALERT_SCHEMA)
    return {
        "fired": fired,
        "pending": fired.limit(0) if state is None else inactivity_alerts(state.where("id is not null"), timeout_s),
        "rejects": read_output(spark, work_dir, "rejects", REJECTS_SCHEMA),
    }
