"""Jobs over the raw sensor feed as lines: merging with the control feed,
partitioning, per-task mapping and line numbering."""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.operators.partitioning import add_one, key_by, partition_map, random_rebalance, rebalance
from eventlens.operators.running import Summary, running_fold
from eventlens.plans.blocks import id_width
from eventlens.plans.sensors import READINGS_CTE, load_readings
from eventlens.sources.tables import read_table


def _with(body: str) -> str:
    return "WITH" + READINGS_CTE + body


def connect_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Water levels and raw threshold lines merged into one text feed."""
    levels = load_readings(spark, base_dir).select(F.col("vc").cast("string").alias("value"))
    thresholds = read_table(spark, base_dir, "threshold_lines").select(F.col("line").alias("value"))
    return levels.unionByName(thresholds)


CONNECT_MAP_SQL = _with(
    "SELECT CAST(vc AS VARCHAR) AS value FROM readings UNION ALL SELECT line AS value FROM threshold_lines"
)


def _session_partitions(spark: SparkSession) -> int:
    """The number of shuffle partitions that the session is set to."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def key_by_sensor(spark: SparkSession, base_dir: str, partitions: int | None = None) -> DataFrame:
    """Every reading, hash-partitioned so each sensor's readings share a partition."""
    readings = load_readings(spark, base_dir).select("seq", "id", "ts", "vc")
    return key_by(readings, "id", partitions or _session_partitions(spark))


def rebalance_lines(spark: SparkSession, base_dir: str, partitions: int | None = None) -> DataFrame:
    """Every feed line, spread round-robin over ``partitions`` partitions."""
    lines = read_table(spark, base_dir, "sensor_lines").select("line_id", "line")
    return rebalance(lines, "line_id", partitions or _session_partitions(spark), id_width(spark, base_dir, "sensor_lines"))


def shuffle_lines(spark: SparkSession, base_dir: str, partitions: int | None = None, seed: int = 42) -> DataFrame:
    """Every feed line with the partition that holds it, drawn at random but the same on every run."""
    lines = read_table(spark, base_dir, "sensor_lines").select("line_id", "line")
    return random_rebalance(lines, "line_id", partitions or _session_partitions(spark), seed)


def task_opened(task: int) -> float:
    """Log the start of a task and return its time."""
    logging.getLogger(__name__).info("task %d opened", task)
    return time.monotonic()


def task_closed(task: int, opened: float) -> None:
    """Log the end of a task and how long it took."""
    logging.getLogger(__name__).info("task %d closed after %.1f s", task, time.monotonic() - opened)


def rich_map_increment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reading's level plus one, computed by a per-task map that logs when a task opens and closes."""
    readings = load_readings(spark, base_dir).select("seq", "vc")
    return partition_map(readings, add_one, "seq bigint, value bigint, task int", task_opened, task_closed)


def number_lines(
    lines: DataFrame, keys: list[str] | None = None, initial: DataFrame | None = None, width: int | None = None
) -> DataFrame:
    """Add ``idx``: the number of lines (of the same ``keys``) with a smaller line_id."""
    return running_fold(
        lines, keys or [], ["line_id"], {"idx": Summary("count", F.lit(1))}, width, initial, inclusive=False
    )


def line_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Global 0-based number of every feed line in arrival order."""
    lines = read_table(spark, base_dir, "sensor_lines").select("line_id")
    return number_lines(lines, width=id_width(spark, base_dir, "sensor_lines")).select("line_id", "idx")


LINE_INDEX_SQL = "SELECT line_id, row_number() OVER (ORDER BY line_id) - 1 AS idx FROM sensor_lines"


def restartable_line_counter(spark: SparkSession, base_dir: str) -> DataFrame:
    """0-based number of every feed line within its source partition."""
    lines = read_table(spark, base_dir, "sensor_lines").select("line_id", "feed_partition")
    width = id_width(spark, base_dir, "sensor_lines")
    return number_lines(lines, ["feed_partition"], width=width).select("line_id", "feed_partition", "idx")


RESTARTABLE_LINE_COUNTER_SQL = (
    "SELECT line_id, feed_partition, row_number() OVER (PARTITION BY feed_partition ORDER BY line_id) - 1 AS idx "
    "FROM sensor_lines"
)


def feed_quality(lines: DataFrame, size_s: int = 3600) -> DataFrame:
    """Per gateway and window of landing time: lines received and how many
    were malformed (not a valid reading)."""
    from eventlens.functions.parsing import sensor_reading_fields
    from eventlens.operators.windows import time_windows

    valid = sensor_reading_fields(F.col("line"))["valid"]
    return time_windows(
        lines.withColumn("_bad", ~valid),
        ["gateway"],
        "arrived",
        size_s,
        [F.count(F.lit(1)).alias("lines"), F.count_if("_bad").alias("malformed")],
    )


def sensor_feed_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly line and malformed-line counts per receiving gateway."""
    lines = read_table(spark, base_dir, "sensor_lines").select("gateway", "arrived", "line")
    return feed_quality(lines)


SENSOR_FEED_QUALITY_SQL = _with(
    """
, q AS (SELECT s.gateway, s.arrived, r.seq IS NULL AS bad
  FROM sensor_lines s LEFT JOIN readings r ON r.line_id = s.line_id)
SELECT gateway,
  make_timestamp(CAST(floor(epoch_us(arrived) / 3600000000) AS BIGINT) * 3600000000) AS window_start,
  make_timestamp(CAST(floor(epoch_us(arrived) / 3600000000) AS BIGINT) * 3600000000 + 3600000000) AS window_end,
  count(*) AS lines, count(*) FILTER (WHERE bad) AS malformed
FROM q GROUP BY gateway, CAST(floor(epoch_us(arrived) / 3600000000) AS BIGINT)
"""
)


def silences(lines: DataFrame, block_s: int = 60) -> DataFrame:
    """Per gateway and hour with a line, the longest time until the gateway's next line.

    A silence belongs to the hour in which it begins; after its last line a
    gateway is silent until the newest line of the whole feed.  ``lines`` has
    ``gateway`` and ``arrived``.  Times are compared within blocks of
    ``block_s`` seconds, and a block knows only when the next one starts, so
    a busy gateway is spread over many tasks.
    """
    times = lines.where("arrived is not null").select("gateway", F.unix_micros("arrived").alias("_at")).distinct()
    end = lines.agg(F.max(F.unix_micros("arrived"))).first()[0]
    hour_us = F.lit(3_600_000_000)
    block = ["gateway", "_hour", "_block"]
    placed = times.withColumn("_hour", F.floor(F.col("_at") / hour_us).cast("bigint")).withColumn(
        "_block", F.floor(F.pmod("_at", hour_us) / F.lit(block_s * 1_000_000)).cast("bigint")
    )
    longest = lambda until: F.struct((until - F.col("_at")).alias("us"), (-F.col("_at")).alias("before"))
    following = F.lead("_at").over(Window.partitionBy(*block).orderBy("_at"))
    blocks = (
        placed.withColumn("_next", following)
        .groupBy(*block)
        .agg(
            F.max(F.when(F.col("_next").isNotNull(), longest(F.col("_next")))).alias("_inside"),
            F.min("_at").alias("_first"),
            F.max("_at").alias("_at"),
        )
    )
    next_block = F.lead("_first", 1, end).over(Window.partitionBy("gateway").orderBy("_hour", "_block"))
    best = blocks.withColumn("_after", longest(next_block)).groupBy("gateway", "_hour").agg(
        F.max(F.greatest("_inside", "_after")).alias("_best")
    )
    return best.select(
        "gateway",
        F.timestamp_micros(F.col("_hour") * hour_us).alias("hour"),
        (F.col("_best.us") / 1_000_000).alias("longest_silence_s"),
        F.timestamp_micros(-F.col("_best.before")).alias("silent_from"),
    )


def sensor_silent_gateways(spark: SparkSession, base_dir: str) -> DataFrame:
    """Longest silence per gateway and hour, to spot gateways that stop sending."""
    return silences(read_table(spark, base_dir, "sensor_lines").select("gateway", "arrived"))


SENSOR_SILENT_GATEWAYS_SQL = """
WITH t AS (SELECT DISTINCT gateway, epoch_us(arrived) AS a FROM sensor_lines WHERE arrived IS NOT NULL),
s AS (
  SELECT gateway, a,
    coalesce(lead(a) OVER (PARTITION BY gateway ORDER BY a), (SELECT max(a) FROM t)) - a AS silence
  FROM t
)
SELECT gateway, make_timestamp(CAST(floor(a / 3600000000) AS BIGINT) * 3600000000) AS hour,
  max(silence) / 1000000 AS longest_silence_s, make_timestamp(arg_min(a, (-silence, a))) AS silent_from
FROM s GROUP BY gateway, CAST(floor(a / 3600000000) AS BIGINT)
"""
