"""Water-sensor jobs: ingest, projections, routing and running aggregates.

Every job reads the ``sensor_lines`` landing table from ``base_dir``.  A
reading is a valid ``id,ts,vc`` line; its arrival order ``seq`` is the
line_id.  Running aggregates follow arrival order, not event time, and use
the hot-key-safe block prefix from :mod:`eventlens.operators.running`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.running import Summary, running_fold
from eventlens.plans.blocks import id_width
from eventlens.sources.feeds import sensor_readings, split_sensor_feed
from eventlens.sources.storage import checkpointed, new_work_dir
from eventlens.sources.tables import read_table

# Valid readings in DuckDB terms, for the reference SQL below.
READINGS_CTE = r"""
sensor_parts AS (
  SELECT line_id, arrived, feed_partition, line, string_split(line, ',') AS f FROM sensor_lines
),
sensor_checked AS (
  SELECT *, len(f) >= 3
    AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL AS ok
  FROM sensor_parts
),
readings AS (
  SELECT line_id AS seq, line_id, f[1] AS id, TRY_CAST(f[2] AS BIGINT) AS ts,
    TRY_CAST(f[3] AS INTEGER) AS vc, make_timestamp(TRY_CAST(f[2] AS BIGINT) * 1000000) AS et,
    arrived AT TIME ZONE 'UTC' AS arrived
  FROM sensor_checked WHERE ok
)
"""


def _with(body: str) -> str:
    return "WITH" + READINGS_CTE + body


def seq_width(spark: SparkSession, base_dir: str, rows_per_block: int | None = None) -> int:
    """Block width, in line_id units, for folds over the sensor feed."""
    if rows_per_block is None:
        return id_width(spark, base_dir, "sensor_lines")
    return id_width(spark, base_dir, "sensor_lines", rows_per_block=rows_per_block)


def load_readings(spark: SparkSession, base_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid readings (``seq, line_id, id, ts, vc, et`` plus ``keep`` columns)."""
    cols = ("line_id", "line", *keep)
    return sensor_readings(read_table(spark, base_dir, "sensor_lines").select(*cols), keep=keep)


def readings_table(spark: SparkSession, base_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid readings parsed once and written as a Parquet table on the
    shared checkpoint storage.

    Jobs that read the readings in more than one branch (the folds read
    them for block summaries and for the rows) use this typed table, so the
    raw lines are scanned and parsed once instead of once per branch.
    """
    return checkpointed(load_readings(spark, base_dir, keep))


# -- ingest -----------------------------------------------------------------


def ingest_sensor_lines(lines: DataFrame, strict: bool = False):
    """Typed readings ``line_id, id, ts, vc, et`` and rejects ``line_id, line``."""
    good, rejects = split_sensor_feed(lines, strict=strict)
    return good.select("line_id", "id", "ts", "vc", "et"), rejects


def sensor_line_ingest(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Write one typed reading per valid sensor line to ``out_dir/readings`` and return that table.

    Malformed lines go to ``out_dir/rejects``; with ``strict`` the first one
    fails the job.  Without ``out_dir`` a new work folder is used.
    """
    out_dir = out_dir or new_work_dir(spark, "sensor-ingest")
    lines = read_table(spark, base_dir, "sensor_lines").select("line_id", "line")
    readings, rejects = ingest_sensor_lines(lines, strict=strict)
    readings.write.parquet(f"{out_dir}/readings")
    if not strict:
        rejects.write.parquet(f"{out_dir}/rejects")
    return spark.read.schema(readings.schema).parquet(f"{out_dir}/readings")


SENSOR_LINE_INGEST_SQL = _with("SELECT line_id, id, ts, vc, et FROM readings")


# -- projections, filters and routing ------------------------------------


def sensor_id_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per reading: its id and twice its water level."""
    r = load_readings(spark, base_dir)
    return r.select("seq", "id", (F.col("vc").cast("bigint") * 2).alias("vc2"))


SENSOR_ID_PROJECTION_SQL = _with("SELECT seq, id, CAST(vc AS BIGINT) * 2 AS vc2 FROM readings")


def filter_by_id(readings: DataFrame, sensor_id: str) -> DataFrame:
    """Readings whose id equals ``sensor_id`` exactly (case and spaces count)."""
    return readings.where(F.col("id") == F.lit(sensor_id))


def sensor_filter_by_id(spark: SparkSession, base_dir: str, sensor_id: str = "s1") -> DataFrame:
    """Only the readings of one sensor."""
    return filter_by_id(load_readings(spark, base_dir), sensor_id).select("seq", "id", "ts", "vc")


SENSOR_FILTER_BY_ID_SQL = _with("SELECT seq, id, ts, vc FROM readings WHERE id = 's1'")


def even_odd(readings: DataFrame) -> DataFrame:
    """Tag each reading with its branch: ``even`` or ``odd`` (``-3`` is odd)."""
    return readings.withColumn("branch", F.when(F.col("vc") % 2 == 0, "even").otherwise("odd"))


def write_split(tagged: DataFrame, column: str, out_dir: str) -> DataFrame:
    """Write the rows of each value of ``column`` to a folder of their own and return what was written."""
    tagged.write.partitionBy(column).parquet(out_dir)
    return tagged.sparkSession.read.schema(tagged.schema).parquet(out_dir).select(*tagged.columns)


def even_odd_split(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write even and odd readings to ``branch=even`` and ``branch=odd`` and return both with their branch."""
    tagged = even_odd(load_readings(spark, base_dir)).select("seq", "vc", "branch")
    return write_split(tagged, "branch", out_dir or new_work_dir(spark, "even-odd"))


EVEN_ODD_SPLIT_SQL = _with(
    "SELECT seq, vc, CASE WHEN vc % 2 = 0 THEN 'even' ELSE 'odd' END AS branch FROM readings"
)


def route(readings: DataFrame, targets: tuple[str, ...] = ("s1", "s2"), default: str = "main") -> DataFrame:
    """Tag each reading with exactly one route: the first target id it equals, else ``default``."""
    expr = F.lit(default)
    for target in reversed(targets):
        expr = F.when(F.col("id") == F.lit(target), F.lit(target)).otherwise(expr)
    return readings.withColumn("route", expr)


def sensor_side_outputs(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write readings to ``route=s1``, ``route=s2`` or ``route=main`` and return all with their route."""
    routed = route(load_readings(spark, base_dir)).select("seq", "route", "id", "ts", "vc")
    return write_split(routed, "route", out_dir or new_work_dir(spark, "side-outputs"))


SENSOR_SIDE_OUTPUTS_SQL = _with(
    "SELECT seq, CASE WHEN id = 's1' THEN 's1' WHEN id = 's2' THEN 's2' ELSE 'main' END AS route, "
    "id, ts, vc FROM readings"
)


def sensor_flat_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zero, one or two text values per reading: the level for ``s1``, time
    then level for ``s2``, nothing for other sensors."""
    r = load_readings(spark, base_dir)
    values = (
        F.when(F.col("id") == "s1", F.array(F.col("vc").cast("string")))
        .when(F.col("id") == "s2", F.array(F.col("ts").cast("string"), F.col("vc").cast("string")))
        .otherwise(F.array().cast("array<string>"))
    )
    return r.select("seq", F.posexplode(values).alias("pos", "value"))


SENSOR_FLAT_MAP_SQL = _with(
    """
SELECT seq, 0 AS pos, CAST(vc AS VARCHAR) AS value FROM readings WHERE id = 's1'
UNION ALL SELECT seq, 0, CAST(ts AS VARCHAR) FROM readings WHERE id = 's2'
UNION ALL SELECT seq, 1, CAST(vc AS VARCHAR) FROM readings WHERE id = 's2'
"""
)


# -- running aggregates in arrival order ---------------------------------

KEY = ["id"]
ORDER = ["seq"]


def running_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """After each reading, the sum of the sensor's levels so far."""
    r = readings_table(spark, base_dir)
    out = running_fold(
        r, KEY, ORDER, {"vc_sum": Summary("sum", F.col("vc").cast("bigint"))}, width=seq_width(spark, base_dir)
    )
    return out.select("id", "seq", "vc_sum")


RUNNING_SUM_SQL = _with(
    "SELECT id, seq, sum(vc::BIGINT) OVER (PARTITION BY id ORDER BY seq) AS vc_sum FROM readings"
)


def running_min(spark: SparkSession, base_dir: str) -> DataFrame:
    """After each reading, the sensor's lowest level so far and its first reading's time."""
    r = readings_table(spark, base_dir)
    out = running_fold(
        r,
        KEY,
        ORDER,
        {"first_ts": Summary("first", F.col("ts")), "vc_min": Summary("min", F.col("vc"))},
        width=seq_width(spark, base_dir),
    )
    return out.select("id", "seq", F.col("first_ts").alias("ts"), "vc_min")


RUNNING_MIN_SQL = _with(
    "SELECT id, seq, first_value(ts) OVER (PARTITION BY id ORDER BY seq) AS ts, "
    "min(vc) OVER (PARTITION BY id ORDER BY seq) AS vc_min FROM readings"
)


def running_max(spark: SparkSession, base_dir: str) -> DataFrame:
    """After each reading, the sensor's highest level so far and its first reading's time."""
    r = readings_table(spark, base_dir)
    out = running_fold(
        r,
        KEY,
        ORDER,
        {"first_ts": Summary("first", F.col("ts")), "vc_max": Summary("max", F.col("vc"))},
        width=seq_width(spark, base_dir),
    )
    return out.select("id", "seq", F.col("first_ts").alias("ts"), "vc_max")


RUNNING_MAX_SQL = _with(
    "SELECT id, seq, first_value(ts) OVER (PARTITION BY id ORDER BY seq) AS ts, "
    "max(vc) OVER (PARTITION BY id ORDER BY seq) AS vc_max FROM readings"
)


def running_max_by(spark: SparkSession, base_dir: str) -> DataFrame:
    """After each reading, the whole reading with the highest level so far;
    the earliest arrival wins ties."""
    r = readings_table(spark, base_dir)
    # ~seq reverses the order of seq without the overflow of -seq, so the
    # greatest struct holds the highest level and, among ties, the earliest arrival.
    best = F.struct(F.col("vc"), F.bitwise_not(F.col("seq")).alias("neg_seq"), F.col("ts"))
    out = running_fold(r, KEY, ORDER, {"best": Summary("max", best)}, width=seq_width(spark, base_dir))
    return out.select(
        "id",
        "seq",
        F.bitwise_not(F.col("best.neg_seq")).alias("best_seq"),
        F.col("best.ts").alias("ts"),
        F.col("best.vc").alias("vc"),
    )


RUNNING_MAX_BY_SQL = _with(
    """
, best AS (
  SELECT id, seq, max({'vc': vc, 'neg_seq': -seq, 'ts': ts}) OVER (PARTITION BY id ORDER BY seq) AS b
  FROM readings
)
SELECT id, seq, -b.neg_seq AS best_seq, b.ts AS ts, b.vc AS vc FROM best
"""
)


def running_reduce(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fold each sensor's readings: keep the first reading's time, sum the levels."""
    r = readings_table(spark, base_dir)
    out = running_fold(
        r,
        KEY,
        ORDER,
        {"first_ts": Summary("first", F.col("ts")), "vc_sum": Summary("sum", F.col("vc").cast("bigint"))},
        width=seq_width(spark, base_dir),
    )
    return out.select("id", "seq", F.col("first_ts").alias("ts"), "vc_sum")


RUNNING_REDUCE_SQL = _with(
    "SELECT id, seq, first_value(ts) OVER (PARTITION BY id ORDER BY seq) AS ts, "
    "sum(vc::BIGINT) OVER (PARTITION BY id ORDER BY seq) AS vc_sum FROM readings"
)


def running_average(readings: DataFrame, initial: DataFrame | None = None, width: int | None = None) -> DataFrame:
    """Per reading, the sensor's mean level so far, truncated toward zero and exact."""
    out = running_fold(
        readings,
        KEY,
        ORDER,
        {"s": Summary("sum", F.col("vc").cast("bigint")), "n": Summary("count", F.lit(1))},
        width=width,
        initial=initial,
    )
    return out.select(
        "id",
        "seq",
        F.expr("s div n").cast("double").alias("avg_trunc"),
        (F.col("s").cast("double") / F.col("n").cast("double")).alias("avg_exact"),
    )


def sensor_running_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """After each reading, the sensor's mean level so far (truncated and exact)."""
    return running_average(readings_table(spark, base_dir), width=seq_width(spark, base_dir))


SENSOR_RUNNING_AVERAGE_SQL = _with(
    """
, sums AS (
  SELECT id, seq, sum(vc::BIGINT) OVER (PARTITION BY id ORDER BY seq) AS s,
    count(*) OVER (PARTITION BY id ORDER BY seq) AS n FROM readings
)
SELECT id, seq,
  CAST(CASE WHEN s >= 0 THEN s // n ELSE -((-s) // n) END AS DOUBLE) AS avg_trunc,
  CAST(s AS DOUBLE) / CAST(n AS DOUBLE) AS avg_exact
FROM sums
"""
)


def value_counts(readings: DataFrame, initial: DataFrame | None = None, width: int | None = None) -> DataFrame:
    """Per reading, how many readings of its sensor so far had the same level."""
    out = running_fold(
        readings, ["id", "vc"], ORDER, {"count": Summary("count", F.lit(1))}, width=width, initial=initial
    )
    return out.select("id", "seq", "vc", "count")


def sensor_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """After each reading, the changed histogram entry of its sensor."""
    return value_counts(readings_table(spark, base_dir), width=seq_width(spark, base_dir))


SENSOR_VALUE_COUNTS_SQL = _with(
    "SELECT id, seq, vc, count(*) OVER (PARTITION BY id, vc ORDER BY seq) AS count FROM readings"
)


def final_histogram(readings: DataFrame, initial: DataFrame | None = None) -> DataFrame:
    """Per sensor, the map from level to number of readings with that level.

    Counting per (id, level) first is a partial aggregate, so only one row
    per distinct (id, level) reaches the map-building step.  ``initial`` may
    carry each sensor's map over earlier readings (column ``counts``).
    """
    counts = readings.groupBy("id", "vc").agg(F.count(F.lit(1)).alias("n"))
    if initial is not None:
        earlier = initial.select("id", F.explode("counts").alias("vc", "n"))
        counts = counts.unionByName(earlier).groupBy("id", "vc").agg(F.sum("n").alias("n"))
    return counts.groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct("vc", "n"))).alias("counts"))


def sensor_final_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final map per sensor from water level to reading count."""
    return final_histogram(load_readings(spark, base_dir))


SENSOR_FINAL_HISTOGRAM_SQL = _with(
    """
, c AS (SELECT id, vc, count(*) AS n FROM readings GROUP BY id, vc)
SELECT id, map_from_entries(list({'k': vc, 'v': n})) AS counts FROM c GROUP BY id
"""
)


def jump_alerts(
    readings: DataFrame, limit: int = 10, initial: DataFrame | None = None, width: int | None = None
) -> DataFrame:
    """Readings whose level differs by more than ``limit`` from the sensor's
    previous reading in arrival order; the first reading is compared with 0.

    ``initial`` may carry each sensor's last level (column ``last_vc``).
    """
    out = running_fold(
        readings, KEY, ORDER, {"last_vc": Summary("last", F.col("vc"))}, width, initial, inclusive=False
    )
    prev = F.coalesce(F.col("last_vc"), F.lit(0))
    return out.where(F.abs(F.col("vc").cast("bigint") - prev.cast("bigint")) > limit).select(
        "id", "seq", prev.cast("int").alias("prev_vc"), "vc"
    )


def sensor_jump_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Jump alerts over the whole sensor feed."""
    return jump_alerts(readings_table(spark, base_dir), width=seq_width(spark, base_dir))


SENSOR_JUMP_ALERTS_SQL = _with(
    """
, p AS (SELECT id, seq, vc, coalesce(lag(vc) OVER (PARTITION BY id ORDER BY seq), 0) AS prev_vc FROM readings)
SELECT id, seq, prev_vc, vc FROM p WHERE abs(vc::BIGINT - prev_vc::BIGINT) > 10
"""
)


# -- running top-k and histogram snapshots (Pandas folds on bounded blocks) --


def running_top3(
    readings: DataFrame, k: int = 3, initial: DataFrame | None = None, width: int | None = None
) -> DataFrame:
    """Per reading, the sensor's ``k`` highest levels so far, descending."""
    from eventlens.operators.topk import running_top_k

    out = running_top_k(readings.select("id", "seq", "vc"), KEY, ORDER, "vc", k, "top3", width, initial)
    return out.select("id", "seq", "vc", "top3")


def sensor_running_top3(spark: SparkSession, base_dir: str) -> DataFrame:
    """After each reading, the sensor's three highest levels so far."""
    from eventlens.operators.topk import FOLD_ROWS_PER_BLOCK

    return running_top3(readings_table(spark, base_dir), width=seq_width(spark, base_dir, FOLD_ROWS_PER_BLOCK))


SENSOR_RUNNING_TOP3_SQL = _with(
    "SELECT id, seq, vc, list_slice(list_reverse_sort(list(vc) OVER (PARTITION BY id ORDER BY seq)), 1, 3) AS top3 "
    "FROM readings"
)


def histogram_snapshots(
    readings: DataFrame, initial: DataFrame | None = None, width: int | None = None
) -> DataFrame:
    """Per reading, the sensor's whole map from level to count so far."""
    from eventlens.operators.topk import running_histogram

    out = running_histogram(readings.select("id", "seq", "vc"), KEY, ORDER, "vc", "counts", width, initial)
    return out.select("id", "seq", "counts")


def sensor_histogram_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """After each reading, the sensor's level histogram so far."""
    from eventlens.operators.topk import FOLD_ROWS_PER_BLOCK

    return histogram_snapshots(readings_table(spark, base_dir), width=seq_width(spark, base_dir, FOLD_ROWS_PER_BLOCK))


SENSOR_HISTOGRAM_SNAPSHOTS_SQL = _with(
    "SELECT id, seq, histogram(vc) OVER (PARTITION BY id ORDER BY seq) AS counts FROM readings"
)


def sensor_redelivery_cleanup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct reading once, at its first delivery, with its number of deliveries."""
    return (
        load_readings(spark, base_dir)
        .groupBy("id", "ts", "vc")
        .agg(F.min("seq").alias("line_id"), F.count("*").alias("deliveries"))
        .select("line_id", "id", "ts", "vc", "deliveries")
    )


SENSOR_REDELIVERY_CLEANUP_SQL = _with(
    "SELECT min(seq) AS line_id, id, ts, vc, count(*) AS deliveries FROM readings GROUP BY id, ts, vc"
)
