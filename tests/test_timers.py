"""Event-time timer alerts on a stream agree with the table job where no
reading is late."""

import datetime as dt
import os

from pyspark.sql import functions as F

from eventlens.plans import alerts
from eventlens.streaming.timers import inactivity_alerts_stream

UTC = dt.timezone.utc


def _land(spark, folder, readings, name):
    rows = [(lid, 0, lid, dt.datetime.fromtimestamp(ts, UTC), "gw", f"{i},{ts},{vc}") for lid, i, ts, vc in readings]
    path = os.path.join(folder, name)
    spark.createDataFrame(
        rows, "line_id bigint, feed_partition int, feed_offset bigint, arrived timestamp, gateway string, line string"
    ).coalesce(1).write.parquet(path)
    return path


def test_timer_alerts_match_table_alerts_for_in_order_readings(spark, tmp_path):
    readings = [(0, "s1", 1, 11), (1, "s1", 2, 21), (2, "s1", 4, 5), (3, "s1", 5, 21), (4, "s1", 10, -70),
                (5, "s1", 16, 2), (6, "s2", 30, 1), (7, "s2", 100, 1)]
    table_dir = str(tmp_path / "table")
    os.makedirs(table_dir)
    _land(spark, table_dir, readings, "sensor_lines.parquet")
    stream_dir = _land(spark, str(tmp_path), readings, "landing")
    got = inactivity_alerts_stream(spark, stream_dir, str(tmp_path / "work"))
    streamed = {(r.id, r.alert_at.timestamp()) for r in got.collect()}
    assert streamed == {("s1", 15.0), ("s1", 21.0), ("s2", 35.0)}
    table = {(r.id, r.alert_at.timestamp()) for r in alerts.sensor_inactivity_alerts(spark, table_dir).collect()}
    # The last alert of s2 (at 105) is still pending: the watermark has not passed it.
    assert table - streamed == {("s2", 105.0)}
