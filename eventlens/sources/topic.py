"""Message topics (Kafka) as sources and sinks.

Records are decoded as they come from Spark's Kafka source (``key``,
``value`` as bytes, ``topic``, ``partition``, ``offset``, ``timestamp``).
Publishing writes values without keys; Spark's Kafka sink delivers at
least once, so a restarted job may publish some records again.

The Kafka connector is a separate package; ``read_topic`` and
``publish`` need it on the classpath.  The decode and encode steps are
plain DataFrame functions and work on any Kafka-shaped DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.sources.feeds import split_sensor_feed

# Columns of a record as Spark's Kafka source delivers it.
RECORD_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"


def read_topic(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting: str = "latest",
    group_id: str | None = None,
) -> DataFrame:
    """Stream the records of ``topic`` from the ``latest`` or ``earliest`` offsets."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
    )
    if group_id:
        reader = reader.option("kafka.group.id", group_id)
    return reader.load()


def values_as_text(records: DataFrame) -> DataFrame:
    """Only the record values, decoded as UTF-8 text (column ``value``)."""
    return records.select(F.col("value").cast("string").alias("value"))


def encode_values(lines: DataFrame, value_col: str = "line") -> DataFrame:
    """Rows to publish: the text as the record value, no key."""
    return lines.select(F.col(value_col).cast("string").alias("value"))


def publish(
    lines: DataFrame,
    servers: str,
    topic: str,
    checkpoint_dir: str,
    every: str = "2 seconds",
):
    """Start a stream publishing ``value`` rows to ``topic``, checkpointing
    at the given interval; returns the running query."""
    return (
        lines.writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(processingTime=every)
        .start()
    )


def decode_sensor_records(records: DataFrame):
    """Sensor readings from topic records: ``(readings, rejects)``.

    ``readings`` has ``feed_partition, feed_offset, id, ts, vc``; rejects keep
    the partition, offset and the undecodable or malformed value.
    """
    lines = records.select(
        F.col("partition").alias("feed_partition"),
        F.col("offset").alias("feed_offset"),
        F.col("value").cast("string").alias("line"),
        F.col("offset").alias("line_id"),
    )
    good, bad = split_sensor_feed(lines, keep=("feed_partition", "feed_offset"))
    readings = good.select("feed_partition", "feed_offset", "id", "ts", "vc")
    return readings, bad.select("feed_partition", "feed_offset", F.col("line").alias("value"))


def feed_as_records(lines: DataFrame, topic: str = "ws") -> DataFrame:
    """A landed feed table viewed as the records of a topic: the source
    partition and offset of each line and its text as the value."""
    return lines.select(
        F.lit(None).cast("binary").alias("key"),
        F.encode(F.col("line"), "UTF-8").alias("value"),
        F.lit(topic).alias("topic"),
        F.col("feed_partition").alias("partition"),
        F.col("feed_offset").alias("offset"),
        F.col("arrived").alias("timestamp"),
    )
