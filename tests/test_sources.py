"""Sources and sinks: generated rows, text export, folder topics and archive."""

import os
import time

from pyspark.sql import functions as F
from eventlens.sources.generator import generated_line_stream, generated_lines
from eventlens.sources.topic import decode_sensor_records, encode_values, values_as_text


def test_generated_lines(spark):
    rows = generated_lines(spark, 10).orderBy("index").collect()
    assert [r.value for r in rows] == [f"Number: {i}" for i in range(10)]


def test_generated_line_stream_stops_at_n(spark, scratch_dir):
    stream = generated_line_stream(spark, 3, rows_per_second=50)
    query = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", os.path.join(scratch_dir, "ck"))
        .start(os.path.join(scratch_dir, "out"))
    )
    try:
        deadline = time.time() + 60
        while time.time() < deadline:
            query.processAllAvailable()
            got = spark.read.schema("index long, value string").parquet(os.path.join(scratch_dir, "out"))
            if got.count() >= 3:
                break
            time.sleep(0.5)
    finally:
        query.stop()
    values = sorted(r.value for r in got.collect())
    assert values == ["Number: 0", "Number: 1", "Number: 2"]


def test_topic_record_encoding_round_trip(spark):
    # Kafka-shaped records made up for the test, one of them malformed.
    lines = spark.createDataFrame([("s1,1,2",), ("s1,x,2",)], "line string")
    records = encode_values(lines).select(
        F.lit(None).cast("binary").alias("key"),
        F.encode("value", "UTF-8").alias("value"),
        F.lit("ws").alias("topic"),
        F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"),
    )
    assert sorted(r.value for r in values_as_text(records).collect()) == ["s1,1,2", "s1,x,2"]
    readings, rejects = decode_sensor_records(records)
    assert [(r.id, r.ts, r.vc) for r in readings.collect()] == [("s1", 1, 2)]
    assert [r.value for r in rejects.collect()] == ["s1,x,2"]
