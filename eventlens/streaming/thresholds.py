"""Threshold alerts from two streams, corrected when a change arrives late.

Readings and threshold changes are read as streams side by side.  A change
applies from its own time, but it may be sent later, and either stream may be
ahead of the other.  So each micro-batch judges its own readings under all
changes known so far, and judges earlier readings again from the time of the
first new change on.  The newest judgement of a reading counts.

Changes are kept as state, one row for each change of a setting; readings stay
in the parsed micro-batches, of which a late change reads only the part from
its own time on.
"""

from __future__ import annotations

import os
from bisect import bisect
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.parsing import threshold_value
from eventlens.operators.asof import join_ranges, whole_seconds
from eventlens.operators.lateness import future_dated
from eventlens.sources.feeds import parse_sensor_feed, split_parsed_sensors
from eventlens.sources.storage import checkpointed
from eventlens.streaming.jobs import REJECTS_SCHEMA, SENSOR_LINES_SCHEMA, _stream
from eventlens.streaming.runner import completed_batches, read_output, run_incremental

CONTROL_SCHEMA = "change_id bigint, changed timestamp, line string"
CHANGES_SCHEMA = "change_id bigint, changed timestamp, threshold int, known timestamp"
JUDGED_SCHEMA = "batch int, seq bigint, id string, ts bigint, vc int, first_threshold int, final_threshold int"
RANGES_SCHEMA = "from_s bigint, to_s bigint, known_us bigint, replaced_us bigint, threshold int"


def _ranges_by_knowledge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Ranges of validity as they stood at any time, from all changes in the order of their ids.

    A change that becomes known cuts the range before it short: the longer
    range is replaced at that moment, and both parts stand from then on.
    """
    columns = ["from_s", "to_s", "known_us", "replaced_us", "threshold"]
    standing, replaced = [], []  # (changed, change_id, from_s, threshold, known since)
    for batch in batches:
        for changed, change_id, from_s, threshold, known in zip(*(batch[c].tolist() for c in ("us", "change_id", "from_s", "threshold", "known_us"))):
            place = bisect(standing, (changed, change_id))
            if place:
                *same, since = standing[place - 1]
                end = standing[place][2] if place < len(standing) else None
                replaced.append((same[2], end, since, known, same[3]))
                standing[place - 1] = (*same, known)
            standing.insert(place, (changed, change_id, from_s, threshold, known))
    ends = [s[2] for s in standing[1:]] + [None]
    current = [(from_s, end, known, None, threshold) for (_, _, from_s, threshold, known), end in zip(standing, ends)]
    yield pd.DataFrame(replaced + current, columns=columns).astype({"to_s": "Int64", "replaced_us": "Int64"})


def threshold_ranges_by_knowledge(changes: DataFrame) -> DataFrame:
    """``from_s``, ``to_s``, ``known_us``, ``replaced_us`` and ``threshold`` from all ``changes``.

    A threshold holds for readings from ``from_s`` to before ``to_s`` that land
    from ``known_us`` to before ``replaced_us``.  Ranges without
    ``replaced_us`` stand in the end.  The changes to a setting are few, so one
    task orders them.
    """
    ordered = changes.select(
        F.unix_micros("changed").alias("us"),
        "change_id",
        whole_seconds(F.col("changed")).alias("from_s"),
        "threshold",
        F.unix_micros("known").alias("known_us"),
    )
    ranges = ordered.coalesce(1).sortWithinPartitions("change_id").mapInPandas(_ranges_by_knowledge, RANGES_SCHEMA)
    return ranges.where("(to_s is null or to_s > from_s) and (replaced_us is null or replaced_us > known_us)")


def judge_readings(readings: DataFrame, changes: DataFrame, horizon_s: int = 3600) -> DataFrame:
    """Add ``first_threshold``, known when the reading landed, and ``final_threshold``, after all changes.

    For readings without a timestamp or dated more than ``horizon_s`` after
    they landed, the final threshold stands for both.
    """
    ranges = checkpointed(threshold_ranges_by_knowledge(changes))
    final = ranges.where("replaced_us is null").select("from_s", "to_s", F.col("threshold").alias("final_threshold"))
    landed = F.unix_micros("arrived")
    known = (landed >= F.col("known_us")) & (F.col("replaced_us").isNull() | (landed < F.col("replaced_us")))
    judged = join_ranges(join_ranges(readings, "ts", final), "ts", ranges.withColumnRenamed("threshold", "first_threshold"), known)
    audited = F.col("et").isNotNull() & F.col("arrived").isNotNull() & ~future_dated(F.col("et"), F.col("arrived"), horizon_s)
    judged = judged.withColumn("final_threshold", F.coalesce("final_threshold", F.lit(0)))
    first = F.when(audited, F.coalesce("first_threshold", F.lit(0))).otherwise(F.col("final_threshold"))
    return judged.select(*readings.columns, first.alias("first_threshold"), "final_threshold")


def corrected_alerts_stream(
    spark: SparkSession,
    folder: str,
    control_folder: str,
    work_dir: str,
    glob: str = "*.parquet",
    control_glob: str = "threshold_lines.parquet",
    max_files: int | None = None,
) -> dict[str, DataFrame]:
    """Readings above the threshold in force, from both feeds read as streams.

    Returns ``alerts`` under all changes; ``corrections``, the readings for
    which a late change ``withdrawn`` or ``added`` an alert; and the malformed lines
    ``rejects`` and ``threshold_rejects``.  Cuts, stops and restarts of the
    streams change none of them.
    """
    lines = _stream(spark, folder, glob, SENSOR_LINES_SCHEMA, max_files).select("line_id", "arrived", "line", F.lit(False).alias("control"))
    control = _stream(spark, control_folder, control_glob, CONTROL_SCHEMA, max_files)
    control = control.select(F.col("change_id").alias("line_id"), F.col("changed").alias("arrived"), "line", F.lit(True).alias("control"))

    def parse(batch):
        parsed = parse_sensor_feed(batch, keep=("arrived", "control"))
        return parsed.withColumn("threshold", F.when(F.col("control"), threshold_value(F.col("line"))))

    def readings_of(parsed):
        return split_parsed_sensors(parsed.where("not control"), keep=("arrived",))

    def step(batch, prev, batch_id):
        good, rejects = readings_of(batch)
        carried = spark.createDataFrame([], CHANGES_SCHEMA) if prev is None else prev
        new = batch.where("control and threshold is not null and arrived is not null")
        new = new.select(F.col("line_id").alias("change_id"), F.col("arrived").alias("changed"), "threshold", F.lit(None).cast("timestamp").alias("known"))
        known = F.max("changed").over(Window.orderBy("change_id").rowsBetween(Window.unboundedPreceding, 0))
        changes = checkpointed(carried.union(new).withColumn("now_known", known))
        since = changes.where("not now_known <=> known").agg(F.min(whole_seconds(F.col("changed")))).first()[0]
        changes = changes.select("change_id", "changed", "threshold", F.col("now_known").alias("known"))
        earlier = [path for b, path in completed_batches(spark, os.path.join(work_dir, "parsed")).items() if b < batch_id]
        if since is not None and earlier:
            good = good.union(readings_of(spark.read.parquet(*earlier))[0].where(F.col("ts") >= since))
        judged = judge_readings(good, changes).where(F.col("vc") > F.least("first_threshold", "final_threshold"))
        judged = judged.select(F.lit(batch_id).alias("batch"), "seq", "id", "ts", "vc", "first_threshold", "final_threshold")
        return {
            "judged": judged,
            "since": spark.range(1).select(F.lit(batch_id).alias("batch"), F.lit(since).cast("bigint").alias("since_s")),
            "rejects": rejects.select("line_id", "line"),
            "threshold_rejects": batch.where("control and threshold is null").select(F.col("line_id").alias("change_id"), "line"),
        }, changes

    run_incremental(lines.union(control), step, work_dir, ("judged", "since", "rejects", "threshold_rejects"), parse=parse)
    later = Window.orderBy("batch").rowsBetween(1, Window.unboundedFollowing)  # one row for each micro-batch
    since = read_output(spark, work_dir, "since", "batch int, since_s bigint")
    since = since.select("batch", F.min("since_s").over(later).alias("again_from"))
    newest = read_output(spark, work_dir, "judged", JUDGED_SCHEMA).join(since, "batch").where("again_from is null or ts < again_from")
    above_first, above_final = (F.col("vc") > F.col(c) for c in ("first_threshold", "final_threshold"))
    return {
        "alerts": newest.where(above_final).select("id", "seq", "vc", F.col("final_threshold").alias("threshold")),
        "corrections": newest.where(above_first != above_final).select(
            "seq", "id", "vc", "first_threshold", "final_threshold", F.when(above_final, "added").otherwise("withdrawn").alias("correction")
        ),
        "rejects": read_output(spark, work_dir, "rejects", REJECTS_SCHEMA),
        "threshold_rejects": read_output(spark, work_dir, "threshold_rejects", "change_id bigint, line string"),
    }
