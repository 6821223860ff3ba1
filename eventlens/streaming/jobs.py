"""Stream forms of the jobs.

Jobs whose results are defined row by row in arrival order (running
aggregates, per-row watermarks) run through :func:`run_incremental`: each
micro-batch applies the table operator with the state carried from the
previous batch, so the final result equals the table job whatever the
batch sizes, stops and restarts.  Jobs whose results are defined by the
stream engine itself (session windows, the watermarked interval join, the
archive and the topic sink) use Spark's own stateful operators and sinks.

Every job takes the folder of its input files, a file glob and a work
folder that holds the checkpoint, the carried state and the outputs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.joins import salted_equi_join
from eventlens.operators.lateness import drop_late_for_windows, future_dated
from eventlens.operators.running import Summary, fold_state
from eventlens.operators.windows import time_windows
from eventlens.sources.feeds import (
    parse_sensor_feed,
    parse_trade_feed,
    split_parsed_sensors,
    split_parsed_trades,
    split_sensor_feed,
)
from eventlens.streaming.runner import completed_batches, read_output, run_incremental, stream_table, write_attempt
from eventlens.streaming.watermarks import with_event_time

SENSOR_LINES_SCHEMA = (
    "line_id bigint, feed_partition int, feed_offset bigint, arrived timestamp, gateway string, line string"
)
FILE_LINES_SCHEMA = "line_id bigint, file string, arrived timestamp, line string"
LEFT_MARKS_SCHEMA = "mark_id bigint, key string, ts bigint"
RIGHT_MARKS_SCHEMA = "mark_id bigint, key string, ts bigint, v int"
REJECTS_SCHEMA = "line_id bigint, line string"


def _schema(spark: SparkSession, ddl: str):
    return spark.createDataFrame([], ddl).schema


def _stream(spark, folder, glob, ddl, max_files):
    return stream_table(spark, folder, _schema(spark, ddl), glob, max_files)


def _run_over_sensors(spark, folder, glob, max_files, step, work_dir, outputs, keep=()):
    """Run ``step`` over the sensor feed, each micro-batch parsed once."""
    run_incremental(
        _stream(spark, folder, glob, SENSOR_LINES_SCHEMA, max_files),
        step,
        work_dir,
        outputs,
        parse=lambda batch: parse_sensor_feed(batch, keep),
    )


def _top_state(out: DataFrame, prev: DataFrame | None, k: int) -> DataFrame:
    """Each sensor's last running top ``k``.

    No place of a running top-k ever falls, so its last value is its greatest,
    which Spark finds without sorting the rows.
    """
    tops = out.select("id", "top3") if prev is None else out.select("id", "top3").unionByName(prev)
    places = [F.max(F.get("top3", F.lit(i))) for i in range(k)]
    return tops.groupBy("id").agg(F.array_compact(F.array(*places)).alias("top3"))


# -- running aggregates -------------------------------------------------------


def jump_alerts_stream(
    spark: SparkSession, folder: str, work_dir: str, glob: str = "*.parquet", max_files: int | None = None, limit: int = 10
) -> dict[str, DataFrame]:
    """Jump alerts over the sensor feed read as a stream; malformed lines go
    to ``rejects``.  Returns the ``alerts`` and ``rejects`` tables."""
    from eventlens.plans.sensors import jump_alerts

    def step(batch, prev, _bid):
        good, rejects = split_parsed_sensors(batch)
        alerts = jump_alerts(good, limit, initial=prev)
        state = fold_state(good, ["id"], ["seq"], {"last_vc": Summary("last", F.col("vc"))}, initial=prev)
        return {"alerts": alerts, "rejects": rejects}, state

    _run_over_sensors(spark, folder, glob, max_files, step, work_dir, ("alerts", "rejects"))
    return {
        "alerts": read_output(spark, work_dir, "alerts", "id string, seq bigint, prev_vc int, vc int"),
        "rejects": read_output(spark, work_dir, "rejects", REJECTS_SCHEMA),
    }


def running_average_stream(
    spark: SparkSession, folder: str, work_dir: str, glob: str = "*.parquet", max_files: int | None = None
) -> dict[str, DataFrame]:
    """Running mean level per sensor over the feed read as a stream."""
    from eventlens.plans.sensors import running_average

    summaries = {"s": Summary("sum", F.col("vc").cast("bigint")), "n": Summary("count", F.lit(1))}

    def step(batch, prev, _bid):
        good, rejects = split_parsed_sensors(batch)
        out = running_average(good, initial=prev)
        return {"averages": out, "rejects": rejects}, fold_state(good, ["id"], ["seq"], summaries, initial=prev)

    _run_over_sensors(spark, folder, glob, max_files, step, work_dir, ("averages", "rejects"))
    return {
        "averages": read_output(spark, work_dir, "averages", "id string, seq bigint, avg_trunc double, avg_exact double"),
        "rejects": read_output(spark, work_dir, "rejects", REJECTS_SCHEMA),
    }


def running_top3_stream(
    spark: SparkSession, folder: str, work_dir: str, glob: str = "*.parquet", max_files: int | None = None, k: int = 3
) -> dict[str, DataFrame]:
    """Running top-3 levels per sensor over the feed read as a stream."""
    from eventlens.plans.sensors import running_top3

    def step(batch, prev, _bid):
        good, rejects = split_parsed_sensors(batch)
        out = running_top3(good, k, initial=prev)
        return {"top3": out, "rejects": rejects}, lambda w: _top_state(w["top3"], prev, k)

    _run_over_sensors(spark, folder, glob, max_files, step, work_dir, ("top3", "rejects"))
    return {
        "top3": read_output(spark, work_dir, "top3", "id string, seq bigint, vc int, top3 array<int>"),
        "rejects": read_output(spark, work_dir, "rejects", REJECTS_SCHEMA),
    }


def histogram_snapshots_stream(
    spark: SparkSession, folder: str, work_dir: str, glob: str = "*.parquet", max_files: int | None = None
) -> dict[str, DataFrame]:
    """Per-reading histogram snapshots per sensor over the feed read as a stream."""
    from eventlens.plans.sensors import final_histogram, histogram_snapshots

    def step(batch, prev, _bid):
        good, rejects = split_parsed_sensors(batch)
        out = histogram_snapshots(good, initial=prev)
        return {"snapshots": out, "rejects": rejects}, final_histogram(good, initial=prev)

    _run_over_sensors(spark, folder, glob, max_files, step, work_dir, ("snapshots", "rejects"))
    return {
        "snapshots": read_output(spark, work_dir, "snapshots", "id string, seq bigint, counts map<int,bigint>"),
        "rejects": read_output(spark, work_dir, "rejects", REJECTS_SCHEMA),
    }


def running_word_count_stream(
    spark: SparkSession, folder: str, work_dir: str, glob: str = "*.parquet", max_files: int | None = None
) -> dict[str, DataFrame]:
    """Count so far at every word occurrence over text lines read as a stream."""
    from eventlens.plans.text import running_counts, tokens

    def step(batch, prev, _bid):
        toks = tokens(batch.select("line_id", "line"))
        out = running_counts(toks, initial=prev)
        state = fold_state(
            toks.withColumnRenamed("token", "word"), ["word"], ["line_id", "pos"], {"count": Summary("count", F.lit(1))}, initial=prev
        )
        return {"counts": out}, state

    run_incremental(_stream(spark, folder, glob, FILE_LINES_SCHEMA, max_files), step, work_dir, ("counts",))
    return {"counts": read_output(spark, work_dir, "counts", "word string, line_id bigint, pos int, count bigint")}


def line_counter_stream(
    spark: SparkSession, folder: str, work_dir: str, glob: str = "*.parquet", max_files: int | None = None
) -> dict[str, DataFrame]:
    """Number feed lines from 0 within each source partition; the counters
    are carried state, so they continue after a restart."""
    from eventlens.plans.feed import number_lines

    def step(batch, prev, _bid):
        lines = batch.select("line_id", "feed_partition")
        out = number_lines(lines, ["feed_partition"], initial=prev).select("line_id", "feed_partition", "idx")
        state = fold_state(lines, ["feed_partition"], ["line_id"], {"idx": Summary("count", F.lit(1))}, initial=prev)
        return {"numbers": out}, state

    run_incremental(_stream(spark, folder, glob, SENSOR_LINES_SCHEMA, max_files), step, work_dir, ("numbers",))
    return {"numbers": read_output(spark, work_dir, "numbers", "line_id bigint, feed_partition int, idx bigint")}


# -- windows under a per-row watermark -----------------------------------------


def _carried_max(prev: DataFrame | None):
    value = None if prev is None else prev.first()["max_us"]
    return F.timestamp_micros(F.lit(value).cast("bigint"))


def _watermark_step(split, size_s, delay_s, partial_aggs, excluded=None):
    """A micro-batch step that drops late rows under a per-row watermark and
    writes partial window aggregates of the kept rows."""

    def step(batch, prev, _bid):
        rows, rejects = split(batch)
        excl = excluded(rows) if excluded is not None else None
        flagged = drop_late_for_windows(rows, ["seq"], "et", size_s, delay_s, excl, _carried_max(prev))
        partial = time_windows(flagged.where("_kept"), partial_aggs[0], "et", size_s, partial_aggs[1])
        counts = rows.where(F.col("et").isNotNull()) if excl is None else rows.where(~excl)
        state = counts.agg(F.max("et").alias("max_et")).select(
            F.unix_micros(F.greatest("max_et", _carried_max(prev))).alias("max_us")
        )
        dropped = flagged.where("_late").select("seq")
        return {"partial": partial, "dropped": dropped, "rejects": rejects}, state

    return step


def _split_with_arrival(parsed):
    return split_parsed_sensors(parsed, keep=("arrived",))


def bounded_lateness_stream(
    spark: SparkSession,
    folder: str,
    work_dir: str,
    glob: str = "*.parquet",
    max_files: int | None = None,
    size_s: int = 5,
    delay_s: int = 3,
) -> dict[str, DataFrame]:
    """5-second windows per sensor under a 3-second watermark; returns
    ``windows``, ``dropped`` (late readings) and ``rejects``."""
    aggs = (["id"], [F.count(F.lit(1)).alias("n"), F.sum(F.col("vc").cast("bigint")).alias("vc_sum")])
    step = _watermark_step(
        _split_with_arrival, size_s, delay_s, aggs, lambda r: future_dated(F.col("et"), F.col("arrived"))
    )
    _run_over_sensors(spark, folder, glob, max_files, step, work_dir, ("partial", "dropped", "rejects"), ("arrived",))
    partial = read_output(
        spark, work_dir, "partial", "id string, window_start timestamp, window_end timestamp, n bigint, vc_sum bigint"
    )
    windows = partial.groupBy("id", "window_start", "window_end").agg(
        F.sum("n").cast("bigint").alias("n"), F.sum("vc_sum").cast("bigint").alias("vc_sum")
    )
    return {
        "windows": windows,
        "dropped": read_output(spark, work_dir, "dropped", "seq bigint"),
        "rejects": read_output(spark, work_dir, "rejects", REJECTS_SCHEMA),
    }


def monotonic_windows_stream(
    spark: SparkSession, folder: str, work_dir: str, glob: str = "*.parquet", max_files: int | None = None, size_s: int = 10
) -> dict[str, DataFrame]:
    """10-second windows per sensor under an in-order watermark."""
    aggs = (["id"], [F.count(F.lit(1)).alias("n"), F.collect_list("seq").alias("seqs")])
    step = _watermark_step(_split_with_arrival, size_s, 0, aggs, lambda r: future_dated(F.col("et"), F.col("arrived")))
    _run_over_sensors(spark, folder, glob, max_files, step, work_dir, ("partial", "dropped", "rejects"), ("arrived",))
    partial = read_output(
        spark, work_dir, "partial", "id string, window_start timestamp, window_end timestamp, n bigint, seqs array<bigint>"
    )
    windows = partial.groupBy("id", "window_start", "window_end").agg(
        F.sum("n").cast("bigint").alias("n"), F.sort_array(F.flatten(F.collect_list("seqs"))).alias("seqs")
    )
    return {
        "windows": windows,
        "dropped": read_output(spark, work_dir, "dropped", "seq bigint"),
        "rejects": read_output(spark, work_dir, "rejects", REJECTS_SCHEMA),
    }


def _split_trades(parsed):
    good, rejects = split_parsed_trades(parsed)
    return good.withColumn("seq", F.col("line_id")), rejects


def trade_vwap_stream(
    spark: SparkSession, folder: str, work_dir: str, glob: str = "*.parquet", max_files: int | None = None, size_s: int = 60
) -> dict[str, DataFrame]:
    """VWAP per stock and minute over the tick feed read as a stream, with an
    in-order watermark that silently drops trades whose window has closed."""
    aggs = (
        ["stock_code"],
        [
            F.sum(F.col("price") * F.col("volume")).alias("notional"),
            F.sum(F.col("volume").cast("bigint")).alias("volume"),
            F.count(F.lit(1)).alias("trades"),
        ],
    )
    step = _watermark_step(_split_trades, size_s, 0, aggs)
    run_incremental(
        _stream(spark, folder, glob, FILE_LINES_SCHEMA, max_files),
        step,
        work_dir,
        ("partial", "dropped", "rejects"),
        parse=lambda batch: parse_trade_feed(batch, require_date=True),
    )
    partial = read_output(
        spark,
        work_dir,
        "partial",
        "stock_code string, window_start timestamp, window_end timestamp, notional double, "
        "volume bigint, trades bigint",
    )
    notional, volume = F.sum("notional"), F.sum("volume")
    windows = partial.groupBy("stock_code", "window_start", "window_end").agg(
        F.when(volume != 0, notional / volume).alias("vwap"),
        F.sum("trades").cast("bigint").alias("trades"),
    )
    return {"windows": windows, "rejects": read_output(spark, work_dir, "rejects", REJECTS_SCHEMA)}


# -- engine-defined stream jobs --------------------------------------------------


def session_windows_stream(
    spark: SparkSession,
    folder: str,
    work_dir: str,
    glob: str = "*.parquet",
    max_files: int | None = None,
    gap_s: int = 5,
    delay_s: int = 3,
    horizon_s: int = 3600,
) -> DataFrame:
    """Per-sensor sessions (Spark's ``session_window``, 5-second gap) under a
    3-second watermark, appended to a Parquet table as each session closes.
    Late readings are dropped by the engine, and readings dated more than
    ``horizon_s`` after they landed are left out; sessions still open when
    the input ends are not emitted."""
    lines = _stream(spark, folder, glob, SENSOR_LINES_SCHEMA, max_files)
    good, _ = split_sensor_feed(lines.select("line_id", "line", "arrived"), keep=("arrived",))
    # A reading dated far ahead of its landing time would move the watermark
    # past every real reading; such readings are left out.
    good = good.where(~future_dated(F.col("et"), F.col("arrived"), horizon_s))
    sessions = (
        with_event_time(good, "et", delay_s)
        .groupBy("id", F.session_window("et", f"{int(gap_s)} seconds").alias("s"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("vc").cast("bigint")).alias("vc_sum"))
        .select("id", F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"), "n", "vc_sum")
    )
    out = os.path.join(work_dir, "sessions")
    query = (
        sessions.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", os.path.join(work_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start(out)
    )
    query.awaitTermination()
    return spark.read.schema(sessions.schema).parquet(out)


def interval_join_stream(
    spark: SparkSession,
    folder: str,
    work_dir: str,
    left_glob: str = "left_marks*.parquet",
    right_glob: str = "right_marks*.parquet",
    lower_s: int = -2,
    upper_s: int = 2,
    delay_s: int = 60,
) -> DataFrame:
    """Watermarked stream-stream interval join of the two mark streams.

    Each side tolerates ``delay_s`` of disorder; rows arriving after their
    partners' state has been dropped do not join.  Results are appended to a
    Parquet table.

    Spark compares a row with all kept rows of its join key.  The key therefore
    includes a span of time: a left mark lies in one span, and a right mark goes
    to every span that its partners may lie in, so each pair is still found once.
    """
    width = 2 * max(1, upper_s - lower_s)
    span = lambda seconds: F.expr(f"({seconds} - pmod({seconds}, {width}L)) div {width}L")
    left = _stream(spark, folder, left_glob, LEFT_MARKS_SCHEMA, None)
    right = _stream(spark, folder, right_glob, RIGHT_MARKS_SCHEMA, None)
    l = left.select(
        F.col("mark_id").alias("left_id"), F.col("key").alias("lkey"), F.col("ts").alias("left_ts"),
        F.timestamp_seconds("ts").alias("let"), span("ts").alias("lspan"),
    )
    l = with_event_time(l, "let", delay_s)
    r = right.select(
        F.col("mark_id").alias("right_id"), F.col("key").alias("rkey"), F.col("ts").alias("right_ts"), "v",
        F.timestamp_seconds("ts").alias("ret"),
        F.explode(F.sequence(span(f"(ts - {int(upper_s)}L)"), span(f"(ts - {int(lower_s)}L)"))).alias("rspan"),
    )
    r = with_event_time(r, "ret", delay_s)
    cond = (
        (F.col("lkey") == F.col("rkey"))
        & (F.col("lspan") == F.col("rspan"))
        & (F.col("ret") >= F.col("let") + F.expr(f"INTERVAL {int(lower_s)} SECONDS"))
        & (F.col("ret") <= F.col("let") + F.expr(f"INTERVAL {int(upper_s)} SECONDS"))
    )
    joined = l.join(r, cond, "inner").select(
        "left_id", "right_id", F.col("lkey").alias("key"), "left_ts", "right_ts", "v"
    )
    out = os.path.join(work_dir, "pairs")
    query = (
        joined.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", os.path.join(work_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start(out)
    )
    query.awaitTermination()
    return spark.read.schema(joined.schema).parquet(out)


def archive_feed_stream(
    spark: SparkSession,
    folder: str,
    archive_dir: str,
    checkpoint_dir: str,
    glob: str = "*.parquet",
    max_files: int | None = None,
    max_records_per_file: int = 1_000_000,
    trigger: dict | None = None,
) -> None:
    """Archive raw feed lines, unchanged, into hourly folders by landing time.

    Spark's file sink commits each micro-batch in its metadata log, so after
    a stop the job resumes from the checkpoint and every line is stored
    exactly once.  Folders are ``bucket=yyyy-MM-dd-HH`` (UTC hour of the
    ``arrived`` time); files roll over at ``max_records_per_file`` lines.
    """
    lines = _stream(spark, folder, glob, SENSOR_LINES_SCHEMA, max_files)
    bucket = utc_hour_bucket(F.col("arrived"))
    query = (
        lines.select(F.col("line").alias("value"), bucket.alias("bucket"))
        .writeStream.format("text")
        .partitionBy("bucket")
        .option("lineSep", "\n")
        .option("maxRecordsPerFile", max_records_per_file)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**(trigger or {"availableNow": True}))
        .start(archive_dir)
    )
    query.awaitTermination()


def utc_hour_bucket(ts):
    """``yyyy-MM-dd-HH`` of the UTC hour of a timestamp, whatever the session time zone."""
    hours = F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)).cast("bigint")
    day = F.date_from_unix_date(F.floor(hours / 24).cast("int"))
    return F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit("-"), F.lpad(F.pmod(hours, 24).cast("string"), 2, "0"))


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """The archived lines as ``bucket, line`` (committed files only)."""
    return (
        spark.read.schema("value string, bucket string")
        .option("lineSep", "\n")
        .text(archive_dir)
        .select("bucket", F.col("value").alias("line"))
    )


ARCHIVE_SQL = r"""
SELECT strftime(arrived AT TIME ZONE 'UTC', '%Y-%m-%d-%H') AS bucket, line FROM sensor_lines
"""


def processing_time_word_count_stream(
    spark: SparkSession,
    folder: str,
    work_dir: str,
    glob: str = "*.parquet",
    max_files: int | None = None,
    size_s: int = 10,
    trigger: dict | None = None,
) -> DataFrame:
    """Word counts per 10-second window of processing time over text lines
    read as a stream.

    Each line is stamped with the wall clock when its micro-batch runs, as
    a socket job counts words by their arrival.  A watermark on that stamp
    lets Spark drop the state of windows that can no longer change, so
    state stays bounded on an endless stream; each trigger writes the
    updated counts, and the result keeps the latest count per window and
    word.
    """
    from eventlens.plans.text import tokens

    lines = _stream(spark, folder, glob, FILE_LINES_SCHEMA, max_files)
    words = tokens(lines.select("line_id", "line")).select(
        F.col("token").alias("word"), F.current_timestamp().alias("seen")
    )
    counts = (
        with_event_time(words, "seen", size_s)
        .groupBy(F.window("seen", f"{int(size_s)} seconds").alias("w"), "word")
        .agg(F.count(F.lit(1)).alias("count"))
        .select("word", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "count")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_attempt(batch, os.path.join(work_dir, "counts"), batch_id)

    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", os.path.join(work_dir, "checkpoint"))
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    query.awaitTermination()
    updates = read_output(spark, work_dir, "counts", counts.schema)
    return updates.groupBy("word", "window_start", "window_end").agg(F.max("count").alias("count"))


def _all_history_join(left: DataFrame, right: DataFrame, work_dir: str) -> DataFrame:
    """Pairs of all marks with equal keys: each micro-batch joins its marks with each other and with all earlier ones."""
    spark = left.sparkSession
    marks = left.select(F.lit("left").alias("side"), F.col("left_id").alias("mark_id"), F.col("lkey").alias("key"))
    marks = marks.union(right.select(F.lit("right"), "right_id", "rkey"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def side(rows: DataFrame, name: str) -> DataFrame:
        # A mark has many pairs, so a small table is also dealt to all tasks.
        found = rows.where(F.col("side") == name).select(F.col("mark_id").alias(f"{name}_id"), "key")
        return found.repartition(tasks, f"{name}_id")

    def join(left: DataFrame, right: DataFrame) -> DataFrame:
        return salted_equi_join(side(left, "left"), side(right, "right"), "key", "left_id", "right_id").select("left_id", "right_id", "key")

    def step(new, _prev, batch_id):
        pairs = join(new, new)
        done = completed_batches(spark, os.path.join(work_dir, "parsed"))
        earlier = [path for batch, path in done.items() if batch < batch_id]
        if earlier:
            old = spark.read.schema(new.schema).parquet(*earlier)
            pairs = pairs.union(join(new, old)).union(join(old, new))
        return {"pairs": pairs}, None

    run_incremental(marks, step, work_dir, ("pairs",), parse=lambda batch: batch)
    return read_output(spark, work_dir, "pairs", "left_id bigint, right_id bigint, key string")


def history_join_stream(
    spark: SparkSession,
    folder: str,
    work_dir: str,
    left_glob: str = "left_marks*.parquet",
    right_glob: str = "right_marks*.parquet",
    max_files: int | None = None,
    time_limit_s: int | None = None,
) -> DataFrame:
    """Stream-stream equi-join of the two mark streams over all history.

    Every left and right row with equal keys pair up exactly once, whatever
    the arrival order; all marks are kept under ``work_dir`` to meet later ones.
    ``time_limit_s`` optionally bounds what is kept by joining only rows whose
    times are at most that far apart; Spark's join then keeps both sides in its
    state store, with watermarks so that older state is dropped.
    """
    left = _stream(spark, folder, left_glob, LEFT_MARKS_SCHEMA, max_files).select(
        F.col("mark_id").alias("left_id"), F.col("key").alias("lkey"), F.timestamp_seconds("ts").alias("let")
    )
    right = _stream(spark, folder, right_glob, RIGHT_MARKS_SCHEMA, max_files).select(
        F.col("mark_id").alias("right_id"), F.col("key").alias("rkey"), F.timestamp_seconds("ts").alias("ret")
    )
    if time_limit_s is None:
        return _all_history_join(left, right, work_dir)
    left = with_event_time(left, "let", time_limit_s)
    right = with_event_time(right, "ret", time_limit_s)
    limit = F.expr(f"INTERVAL {int(time_limit_s)} SECONDS")
    cond = (F.col("lkey") == F.col("rkey")) & (F.col("ret") >= F.col("let") - limit) & (F.col("ret") <= F.col("let") + limit)
    pairs = left.join(right, cond, "inner").select("left_id", "right_id", F.col("lkey").alias("key"))
    out = os.path.join(work_dir, "pairs")
    query = (
        pairs.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", os.path.join(work_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start(out)
    )
    query.awaitTermination()
    return spark.read.schema(pairs.schema).parquet(out)
