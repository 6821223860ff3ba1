"""Keyed event-time timers on streams: sensor inactivity alerts.

For each reading time ``t`` of a sensor, an event-time timer is registered
at ``t + timeout``.  When the watermark passes the timer, the sensor's
known reading times decide: with no reading in ``(t, t + timeout]`` an
alert ``(id, last_et = t, alert_at = t + timeout)`` is emitted.  A reading
that arrives once the watermark has passed its time is late and dropped by
the engine, so the decision made when a timer fires is final.

State per sensor is a list of reading times that a pending timer may still
need; times at or before a fired timer's start are pruned.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from eventlens.operators.lateness import future_dated
from eventlens.sources.feeds import split_sensor_feed
from eventlens.streaming.jobs import SENSOR_LINES_SCHEMA, _stream
from eventlens.streaming.watermarks import with_event_time

ALERT_SCHEMA = "id string, last_et timestamp, alert_at timestamp"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class InactivityTimers(StatefulProcessor):
    """Per sensor: remember reading times and alert when a timer finds none
    within the timeout after a reading."""

    def __init__(self, timeout_ms: int):
        self.timeout_ms = timeout_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.times = handle.getListState("times", "t long")

    def _known(self) -> list[int]:
        return [row[0] for row in self.times.get()] if self.times.exists() else []

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        known = set(self._known())
        new = set()
        for pdf in rows:
            new.update(int(t) for t in pdf["et_ms"].tolist())
        new -= known
        if new:
            self.times.appendList([(t,) for t in sorted(new)])
            for t in new:
                self.handle.registerTimer(t + self.timeout_ms)
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        alert_ms = expiredTimerInfo.getExpiryTimeInMs()
        start = alert_ms - self.timeout_ms
        known = self._known()
        quiet = not any(start < t <= alert_ms for t in known)
        remaining = [(t,) for t in known if t > start]
        if remaining:
            self.times.put(remaining)
        else:
            self.times.clear()
        if quiet:
            yield pd.DataFrame(
                {
                    "id": [key[0]],
                    "last_et": [pd.Timestamp(start, unit="ms", tz="UTC")],
                    "alert_at": [pd.Timestamp(alert_ms, unit="ms", tz="UTC")],
                }
            )

    def close(self) -> None:
        pass


def inactivity_alerts_stream(
    spark: SparkSession,
    folder: str,
    work_dir: str,
    glob: str = "*.parquet",
    max_files: int | None = None,
    timeout_s: int = 5,
    delay_s: int = 3,
    horizon_s: int = 3600,
) -> DataFrame:
    """Inactivity alerts from the sensor feed read as a stream, fired by
    event-time timers once the watermark (``delay_s`` of disorder) passes
    ``alert_at``.  Readings dated more than ``horizon_s`` after they landed
    are left out.  Alerts are appended to a Parquet table in ``work_dir``.

    Keyed state needs the RocksDB state store, which this sets for the
    session when another provider is configured.
    """
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", "") != ROCKSDB_PROVIDER:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    lines = _stream(spark, folder, glob, SENSOR_LINES_SCHEMA, max_files)
    good, _ = split_sensor_feed(lines.select("line_id", "line", "arrived"), keep=("arrived",))
    readings = (
        with_event_time(good.where(~future_dated(F.col("et"), F.col("arrived"), horizon_s)), "et", delay_s)
        .select("id", "et", (F.unix_micros("et") / 1000).cast("bigint").alias("et_ms"))
    )
    alerts = readings.groupBy("id").transformWithStateInPandas(
        statefulProcessor=InactivityTimers(int(timeout_s) * 1000),
        outputStructType=ALERT_SCHEMA,
        outputMode="Append",
        timeMode="EventTime",
    )
    out = os.path.join(work_dir, "alerts")
    query = (
        alerts.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", os.path.join(work_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start(out)
    )
    query.awaitTermination()
    return spark.read.schema(ALERT_SCHEMA).parquet(out)
