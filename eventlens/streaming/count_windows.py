"""Count windows on a stream, each sensor's rows numbered across micro-batches.

Spark's own windows are bounded by time, not by a number of rows.  These jobs
carry for each sensor how many readings it has sent and its last few readings,
at most one window of them, and put those before the readings of the next
micro-batch.  The result is that of the table jobs for any cut of the stream.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.running import arrival_rank
from eventlens.operators.windows import count_windows, sliding_count_windows
from eventlens.sources.feeds import parse_sensor_feed, split_parsed_sensors
from eventlens.sources.storage import checkpointed
from eventlens.streaming.jobs import REJECTS_SCHEMA, SENSOR_LINES_SCHEMA, _stream
from eventlens.streaming.runner import read_output, run_incremental

STATE_SCHEMA = "id string, n bigint, tail array<struct<seq:bigint,vc:int>>"


def _numbered_stream(
    spark: SparkSession,
    folder: str,
    work_dir: str,
    glob: str,
    max_files: int | None,
    needed: Callable[[Column], Column],
    windows: Callable[[DataFrame], DataFrame],
    schema: str,
) -> dict[str, DataFrame]:
    """Run ``windows`` over readings with their ``place`` among the sensor's readings and the number ``seen`` before.

    ``needed`` tells how many of a sensor's first ``n`` readings later windows still use.
    """

    def step(batch, prev, _batch_id):
        good, rejects = split_parsed_sensors(batch)
        carried = spark.createDataFrame([], STATE_SCHEMA) if prev is None else prev
        rows = good.select("id", "seq", "vc").union(carried.select("id", F.inline("tail")))
        before = carried.select("id", F.col("n").alias("seen"), (F.col("n") - F.size("tail")).alias("gone"))
        ranked = arrival_rank(checkpointed(rows), ["id"], ["seq"], "rank").join(before, "id", "left")
        count = lambda c: F.coalesce(F.col(c), F.lit(0))
        placed = checkpointed(ranked.select("id", "seq", "vc", (F.col("rank") + count("gone")).alias("place"), count("seen").alias("seen")))

        totals = placed.groupBy("id").agg(F.max("place").alias("n"))
        recent = F.when(F.col("place") > F.col("n") - needed(F.col("n")), F.struct("seq", "vc"))
        tails = placed.join(totals, "id").groupBy("id", "n").agg(F.sort_array(F.collect_list(recent)).alias("tail"))  # a window at most
        silent = carried.join(totals, "id", "left_anti")
        return {"windows": windows(placed), "rejects": rejects}, tails.union(silent)

    run_incremental(
        _stream(spark, folder, glob, SENSOR_LINES_SCHEMA, max_files), step, work_dir, ("windows", "rejects"), parse=parse_sensor_feed
    )
    return {"windows": read_output(spark, work_dir, "windows", schema), "rejects": read_output(spark, work_dir, "rejects", REJECTS_SCHEMA)}


def count_windows_stream(
    spark: SparkSession, folder: str, work_dir: str, glob: str = "*.parquet", max_files: int | None = None, size: int = 5
) -> dict[str, DataFrame]:
    """One row for every ``size`` readings of a sensor, as soon as the last of them has arrived."""
    aggs = [F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"), F.sum(F.col("vc").cast("bigint")).alias("vc_sum")]
    return _numbered_stream(
        spark,
        folder,
        work_dir,
        glob,
        max_files,
        lambda n: n % size,
        lambda placed: count_windows(placed, ["id"], ["seq"], size, aggs, rank="place"),
        "id string, window_no bigint, first_seq bigint, last_seq bigint, vc_sum bigint",
    )


def sliding_count_windows_stream(
    spark: SparkSession, folder: str, work_dir: str, glob: str = "*.parquet", max_files: int | None = None, size: int = 5, slide: int = 2
) -> dict[str, DataFrame]:
    """At every ``slide``-th reading of a sensor, count and sum its last ``size`` readings."""

    def windows(placed: DataFrame) -> DataFrame:
        found = sliding_count_windows(placed, ["id"], ["seq", "place", "seen"], size, slide, "vc", rank="place")
        return found.where("place > seen").select("id", "seq", "n", "vc_sum")

    return _numbered_stream(
        spark,
        folder,
        work_dir,
        glob,
        max_files,
        lambda n: F.least(n, F.lit(size - 1)),
        windows,
        "id string, seq bigint, n bigint, vc_sum bigint",
    )
