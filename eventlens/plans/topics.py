"""Jobs between the sensor feed and a message topic.

With a Kafka connector and brokers, :func:`publish_feed` and
:func:`eventlens.sources.topic.read_topic` stream to and from a real topic.  Without them,
the same jobs run against a *folder topic*: a Parquet folder of records
written by Spark's exactly-once file sink, which a stream can read back
record by record.  The folder topic is how these jobs run on a single
machine and in tests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.plans.sensors import READINGS_CTE
from eventlens.sources.storage import new_work_dir
from eventlens.sources.tables import read_table
from eventlens.sources.topic import decode_sensor_records, encode_values, feed_as_records, publish
from eventlens.streaming.jobs import SENSOR_LINES_SCHEMA, _stream

TOPIC_RECORD_DDL = "value string"


def publish_feed(
    spark: SparkSession,
    folder: str,
    glob: str,
    checkpoint_dir: str,
    topic: str = "ws",
    servers: str | None = None,
    topic_dir: str | None = None,
    every: str = "2 seconds",
):
    """Stream raw feed lines, unchanged and without keys, to ``topic``.

    Checkpoints every ``every``; delivery is at least once, so after a
    restart some lines may be published twice.  With ``servers`` the lines
    go to Kafka; otherwise they are appended to the folder topic
    ``topic_dir``.  Runs until the available input is published.
    """
    lines = _stream(spark, folder, glob, SENSOR_LINES_SCHEMA, None)
    values = encode_values(lines, "line")
    if servers:
        query = publish(values, servers, topic, checkpoint_dir, every)
    else:
        query = (
            values.writeStream.format("parquet")
            .option("checkpointLocation", checkpoint_dir)
            .trigger(processingTime=every)
            .start(topic_dir)
        )
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def read_folder_topic(spark: SparkSession, topic_dir: str) -> DataFrame:
    """Every committed record of a folder topic (column ``value``)."""
    return spark.read.schema(TOPIC_RECORD_DDL).parquet(topic_dir)


def sensor_feed_to_topic(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Publish the sensor feed to topic ``ws`` and return the topic's records.

    A run with the ``work_dir`` of an earlier one publishes only what has landed since.
    """
    work = work_dir or new_work_dir(spark, "feed-to-topic")
    topic_dir = os.path.join(work, "topic")
    publish_feed(spark, base_dir, "sensor_lines.parquet", os.path.join(work, "checkpoint"), topic_dir=topic_dir)
    return read_folder_topic(spark, topic_dir)


SENSOR_FEED_TO_TOPIC_SQL = "SELECT line AS value FROM sensor_lines"


def topic_latest_reader(spark: SparkSession, base_dir: str, print_records: bool = False) -> DataFrame:
    """Read a topic from its newest offsets, values as text.

    The reader starts before anything is published, so it sees exactly the
    records published after it started: here the sensor feed, published to
    a folder topic.  With ``print_records`` each batch of values is also
    printed to standard output.  Returns the values the reader received.
    """
    work = new_work_dir(spark, "latest-reader")
    topic_dir = os.path.join(work, "topic")
    spark.createDataFrame([], TOPIC_RECORD_DDL).write.parquet(topic_dir)
    out_dir = os.path.join(work, "received")
    reader = spark.readStream.schema(TOPIC_RECORD_DDL).parquet(topic_dir)
    query = (
        reader.select(F.col("value").cast("string").alias("value"))
        .writeStream.format("parquet")
        .option("checkpointLocation", os.path.join(work, "reader-checkpoint"))
        .start(out_dir)
    )
    printer = None
    if print_records:
        printer = (
            reader.writeStream.format("console")
            .option("truncate", "false")
            .option("checkpointLocation", os.path.join(work, "printer-checkpoint"))
            .start()
        )
    try:
        query.processAllAvailable()
        publish_feed(spark, base_dir, "sensor_lines.parquet", os.path.join(work, "checkpoint"), topic_dir=topic_dir)
        query.processAllAvailable()
        if printer is not None:
            printer.processAllAvailable()
    finally:
        query.stop()
        if printer is not None:
            printer.stop()
    return spark.read.schema(TOPIC_RECORD_DDL).parquet(out_dir)


def ingest_topic(records: DataFrame):
    """Typed readings and rejects from sensor topic records (see
    :func:`eventlens.sources.topic.decode_sensor_records`)."""
    return decode_sensor_records(records)


def topic_sensor_ingest(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Typed readings from the sensor feed's topic records, read from the earliest offsets.

    The records are streamed into ``work_dir/readings`` and, if malformed,
    ``work_dir/rejects``.  Another run with the same ``work_dir`` resumes.
    """
    work_dir = work_dir or new_work_dir(spark, "topic-ingest")
    lines = read_table(spark, base_dir, "sensor_lines").select("feed_partition", "feed_offset", "arrived", "line")
    records = feed_as_records(lines)
    records.write.mode("ignore").parquet(f"{work_dir}/topic")
    stream = spark.readStream.schema(records.schema).parquet(f"{work_dir}/topic")
    return topic_ingest_stream(spark, stream, work_dir)["readings"]


def topic_ingest_stream(
    spark: SparkSession, records: DataFrame, work_dir: str, trigger: dict | None = None
) -> dict[str, DataFrame]:
    """Stream topic records into a readings table and a rejects table.

    ``records`` is a streaming DataFrame of topic records (for example from
    :func:`eventlens.sources.topic.read_topic` with ``starting="earliest"``).
    Both outputs use Spark's exactly-once file sink with their own
    checkpoints, so a restart neither loses nor repeats rows.
    """
    readings, rejects = ingest_topic(records)
    queries = []
    for name, df in (("readings", readings), ("rejects", rejects)):
        q = (
            df.writeStream.format("parquet")
            .option("checkpointLocation", os.path.join(work_dir, f"{name}-checkpoint"))
            .trigger(**(trigger or {"availableNow": True}))
            .start(os.path.join(work_dir, name))
        )
        queries.append(q)
    for q in queries:
        q.awaitTermination()
    return {
        "readings": spark.read.schema(readings.schema).parquet(os.path.join(work_dir, "readings")),
        "rejects": spark.read.schema(rejects.schema).parquet(os.path.join(work_dir, "rejects")),
    }


TOPIC_SENSOR_INGEST_SQL = (
    "WITH"
    + READINGS_CTE
    + """
SELECT s.feed_partition, s.feed_offset, r.id, r.ts, r.vc
FROM readings r JOIN sensor_lines s ON r.line_id = s.line_id
"""
)
