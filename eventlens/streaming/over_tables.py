"""Stream jobs run over the landing tables in a base folder.

Each function streams one landing table (a Parquet file or folder in
``base_dir``) through its stream job until the available input is consumed,
and returns the job's main result as a DataFrame.  ``work_dir`` holds the
checkpoint, the state and all outputs; a run with the folder of an earlier one
resumes it.  Without it a new folder on the shared checkpoint storage is used.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from eventlens.sources.storage import new_work_dir
from eventlens.streaming import jobs
from eventlens.streaming.count_windows import count_windows_stream, sliding_count_windows_stream
from eventlens.streaming.inactivity import timed_inactivity_stream
from eventlens.streaming.rolled_files import rolled_feed_stream
from eventlens.streaming.thresholds import corrected_alerts_stream


def _glob(name: str) -> str:
    return f"{name}.parquet"


def sensor_jump_alerts_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Jump alerts from the sensor feed read as a stream."""
    work = work_dir or new_work_dir(spark, "jump-alerts")
    return jobs.jump_alerts_stream(spark, base_dir, work, _glob("sensor_lines"))["alerts"]


def sensor_running_average_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Running mean levels from the sensor feed read as a stream."""
    work = work_dir or new_work_dir(spark, "running-average")
    return jobs.running_average_stream(spark, base_dir, work, _glob("sensor_lines"))["averages"]


def sensor_running_top3_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Running top-3 levels from the sensor feed read as a stream."""
    work = work_dir or new_work_dir(spark, "running-top3")
    return jobs.running_top3_stream(spark, base_dir, work, _glob("sensor_lines"))["top3"]


def sensor_histogram_snapshots_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Per-reading histogram snapshots from the sensor feed read as a stream."""
    work = work_dir or new_work_dir(spark, "histogram-snapshots")
    return jobs.histogram_snapshots_stream(spark, base_dir, work, _glob("sensor_lines"))["snapshots"]


def running_word_count_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Running word counts from text lines read as a stream."""
    work = work_dir or new_work_dir(spark, "running-word-count")
    return jobs.running_word_count_stream(spark, base_dir, work, _glob("text_lines"))["counts"]


def restartable_line_counter_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Per-partition line numbers from the sensor feed read as a stream."""
    work = work_dir or new_work_dir(spark, "line-counter")
    return jobs.line_counter_stream(spark, base_dir, work, _glob("sensor_lines"))["numbers"]


def bounded_lateness_windows_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """5-second sensor windows under a 3-second watermark, from a stream."""
    work = work_dir or new_work_dir(spark, "bounded-lateness")
    results = jobs.bounded_lateness_stream(spark, base_dir, work, _glob("sensor_lines"))
    logging.getLogger(__name__).info("%d late readings dropped", results["dropped"].count())
    return results["windows"]


def sensor_stream_monotonic_windows_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """10-second sensor windows under an in-order watermark, from a stream."""
    work = work_dir or new_work_dir(spark, "monotonic-windows")
    return jobs.monotonic_windows_stream(spark, base_dir, work, _glob("sensor_lines"))["windows"]


def trade_stream_vwap_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Per-minute VWAP with dated event time, from the tick feed as a stream."""
    work = work_dir or new_work_dir(spark, "trade-vwap")
    return jobs.trade_vwap_stream(spark, base_dir, work, _glob("trade_lines"))["windows"]


def sensor_threshold_alerts_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Threshold alerts from the sensor feed and the control feed, both read as streams."""
    work = work_dir or new_work_dir(spark, "threshold-alerts")
    return corrected_alerts_stream(spark, base_dir, base_dir, work, _glob("sensor_lines"))["alerts"]


def sensor_threshold_corrections_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Alerts withdrawn or added because a threshold change arrived after the reading."""
    work = work_dir or new_work_dir(spark, "threshold-corrections")
    return corrected_alerts_stream(spark, base_dir, base_dir, work, _glob("sensor_lines"))["corrections"]


def sensor_timed_inactivity_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Inactivity alerts, fired and pending, under a watermark that moves with every reading."""
    work = work_dir or new_work_dir(spark, "timed-inactivity")
    results = timed_inactivity_stream(spark, base_dir, work, _glob("sensor_lines"))
    return results["fired"].union(results["pending"])


def sensor_count_windows_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """One result per five readings of a sensor, from the feed read as a stream."""
    work = work_dir or new_work_dir(spark, "count-windows")
    return count_windows_stream(spark, base_dir, work, _glob("sensor_lines"))["windows"]


def sensor_sliding_count_windows_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """The last five readings at every second reading of a sensor, from the feed read as a stream."""
    work = work_dir or new_work_dir(spark, "sliding-count-windows")
    return sliding_count_windows_stream(spark, base_dir, work, _glob("sensor_lines"))["windows"]


def sensor_stream_session_windows_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Closed 5-second-gap sessions per sensor under a 3-second watermark."""
    work = work_dir or new_work_dir(spark, "session-windows")
    return jobs.session_windows_stream(spark, base_dir, work, _glob("sensor_lines"))


def marks_stream_interval_join_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Watermarked interval join of the two mark streams."""
    work = work_dir or new_work_dir(spark, "interval-join")
    return jobs.interval_join_stream(spark, base_dir, work, _glob("left_marks"), _glob("right_marks"))


def resumable_feed_archive_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Archive the sensor feed into hourly folders and read the archive back."""
    work = work_dir or new_work_dir(spark, "feed-archive")
    archive = f"{work}/archive"
    jobs.archive_feed_stream(spark, base_dir, archive, f"{work}/checkpoint", _glob("sensor_lines"))
    return jobs.read_archive(spark, archive)


def sensor_inactivity_alerts_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Inactivity alerts fired by event-time timers over the sensor feed stream."""
    from eventlens.streaming.timers import inactivity_alerts_stream

    work = work_dir or new_work_dir(spark, "inactivity-timers")
    return inactivity_alerts_stream(spark, base_dir, work, _glob("sensor_lines"))


def processing_time_word_count_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Word counts per 10-second window of processing time, from text lines as a stream."""
    work = work_dir or new_work_dir(spark, "processing-time-words")
    return jobs.processing_time_word_count_stream(spark, base_dir, work, _glob("text_lines"))


def marks_history_join_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """All-history pairs of the two mark streams from a stream-stream join."""
    work = work_dir or new_work_dir(spark, "history-join")
    return jobs.history_join_stream(spark, base_dir, work, _glob("left_marks"), _glob("right_marks"))


def rolled_feed_archive_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Archive the sensor feed into hourly text files that close by size and age, and read them back."""
    return rolled_feed_stream(spark, base_dir, work_dir or new_work_dir(spark, "rolled-feed"), _glob("sensor_lines"))
