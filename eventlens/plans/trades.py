"""Trade tick jobs: ingest and volume-weighted average prices (VWAP).

Every job reads the ``trade_lines`` landing table (one row per file line)
from ``base_dir``.  Validation happens once, JVM-side, and the VWAP is a
grouped aggregate with a map-side partial sum, so a hot stock code costs one
partial row per task and window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.operators.lateness import drop_late_for_windows
from eventlens.operators.vwap import vwap
from eventlens.sources.feeds import split_trade_feed
from eventlens.sources.storage import checkpointed, new_work_dir
from eventlens.sources.tables import read_table

# Valid trades in DuckDB terms, for the reference SQL below: at least five
# fields, six-digit time, finite decimal price, integer volume within INT.
TRADES_CTE = r"""
parts AS (
  SELECT line_id, line, string_split(line, ',') AS f FROM trade_lines
),
checked AS (
  SELECT line_id, line, f,
    len(f) >= 5
    AND regexp_full_match(f[3], '[0-9]{6}')
    AND regexp_full_match(f[4], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
    AND isfinite(TRY_CAST(f[4] AS DOUBLE))
    AND regexp_full_match(f[5], '[+-]?[0-9]+')
    AND TRY_CAST(f[5] AS INTEGER) IS NOT NULL AS ok
  FROM parts
),
trades AS (
  SELECT line_id, f[1] AS stock_code, f[2] AS trade_date, f[3] AS trade_time,
    CAST(f[4] AS DOUBLE) AS price,
    CAST(f[5] AS INTEGER) AS volume,
    CAST(substr(f[3], 1, 2) AS BIGINT) * 3600 + CAST(substr(f[3], 3, 2) AS BIGINT) * 60
      + CAST(substr(f[3], 5, 2) AS BIGINT) AS day_s,
    CASE WHEN regexp_full_match(f[2], '[0-9]{8}') AND substr(f[2], 1, 4) <> '0000'
      THEN TRY_STRPTIME(f[2], '%Y%m%d') END AS trade_day
  FROM checked WHERE ok
)
"""


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "trade_lines").select("line_id", "line")


def ingest_trades(lines: DataFrame, strict: bool = False):
    """Typed trades with the time of day in milliseconds, and rejects.

    Returns ``(trades, rejects)``; ``trades`` has ``line_id, stock_code,
    trade_date, trade_time, price, volume, day_ms``.
    """
    good, rejects = split_trade_feed(lines, strict=strict)
    typed = good.select(
        "line_id",
        "stock_code",
        "trade_date",
        "trade_time",
        "price",
        "volume",
        (F.col("day_s").cast("bigint") * 1000).alias("day_ms"),
    )
    return typed, rejects


def trade_line_ingest(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Write one typed trade per valid tick line to ``out_dir/trades`` and return that table.

    Malformed lines go to ``out_dir/rejects``; with ``strict`` the first one
    fails the job.  Without ``out_dir`` a new work folder is used.
    """
    out_dir = out_dir or new_work_dir(spark, "trade-ingest")
    typed, rejects = ingest_trades(_lines(spark, base_dir), strict=strict)
    typed.write.parquet(f"{out_dir}/trades")
    if not strict:
        rejects.write.parquet(f"{out_dir}/rejects")
    return spark.read.schema(typed.schema).parquet(f"{out_dir}/trades")


TRADE_LINE_INGEST_SQL = (
    "WITH"
    + TRADES_CTE
    + """
SELECT line_id, stock_code, trade_date, trade_time, price, volume, day_s * 1000 AS day_ms
FROM trades
"""
)


def file_vwap(lines: DataFrame, size_s: int = 60):
    """VWAP per stock and window of the time of day, ignoring the trade date.

    Equal times on different days share a window.  Window bounds are
    timestamps on 1970-01-01 UTC.  Returns ``(result, rejects)``.
    """
    good, rejects = split_trade_feed(lines)
    timed = good.withColumn("tod", F.timestamp_seconds(F.col("day_s")))
    result = vwap(timed, "tod", size_s).select("stock_code", "window_start", "window_end", "vwap")
    return result, rejects


def trade_file_vwap(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """VWAP per stock and 60-second window of time of day over all valid trades.

    The result is also written as text lines to ``out_dir/vwap`` and malformed
    lines to ``out_dir/rejects``.  Without ``out_dir`` a new work folder is used.
    """
    result, rejects = file_vwap(_lines(spark, base_dir))
    result = checkpointed(result)
    write_file_vwap(result, rejects, out_dir or new_work_dir(spark, "file-vwap"))
    return result


def write_file_vwap(result: DataFrame, rejects: DataFrame, out_dir: str, mode: str = "errorifexists") -> None:
    """Write results as ``stock_code,vwap`` text lines and rejects as Parquet."""
    from eventlens.sources.textfiles import write_lines

    write_lines(result, ["stock_code", "vwap"], f"{out_dir}/vwap", mode=mode)
    rejects.write.mode(mode).parquet(f"{out_dir}/rejects")


VWAP_SELECT = """
  CASE WHEN sum(CAST(volume AS BIGINT)) <> 0
    THEN sum(price * volume) / CAST(sum(CAST(volume AS BIGINT)) AS DOUBLE) END AS vwap
"""

TRADE_FILE_VWAP_SQL = (
    "WITH"
    + TRADES_CTE
    + """
SELECT stock_code,
  make_timestamp(CAST(floor(day_s / 60) AS BIGINT) * 60 * 1000000) AS window_start,
  make_timestamp((CAST(floor(day_s / 60) AS BIGINT) * 60 + 60) * 1000000) AS window_end,
"""
    + VWAP_SELECT
    + """
FROM trades
GROUP BY stock_code, CAST(floor(day_s / 60) AS BIGINT)
"""
)


def dated_trades(lines: DataFrame) -> DataFrame:
    """Valid trades with a real calendar date and dated event time ``et``."""
    return split_trade_feed(lines, require_date=True)[0]


def trade_daily_vwap(spark: SparkSession, base_dir: str) -> DataFrame:
    """VWAP per stock, trading day and minute, with total volume and trade count."""
    return vwap(dated_trades(_lines(spark, base_dir)), "et", 60).select(
        "stock_code", "window_start", "window_end", "vwap", "volume", "trades"
    )


DATED_CTE = """,
dated AS (
  SELECT *, epoch(trade_day)::BIGINT + day_s AS et_s FROM trades WHERE trade_day IS NOT NULL
)
"""

TRADE_DAILY_VWAP_SQL = (
    "WITH"
    + TRADES_CTE
    + DATED_CTE
    + """
SELECT stock_code,
  make_timestamp(CAST(floor(et_s / 60) AS BIGINT) * 60 * 1000000) AS window_start,
  make_timestamp((CAST(floor(et_s / 60) AS BIGINT) * 60 + 60) * 1000000) AS window_end,
"""
    + VWAP_SELECT
    + """,
  sum(CAST(volume AS BIGINT)) AS volume, count(*) AS trades
FROM dated
GROUP BY stock_code, CAST(floor(et_s / 60) AS BIGINT)
"""
)


def trade_sliding_vwap(spark: SparkSession, base_dir: str) -> DataFrame:
    """VWAP per stock over 5-minute windows sliding every minute (dated time)."""
    return vwap(dated_trades(_lines(spark, base_dir)), "et", 300, 60).select(
        "stock_code", "window_start", "window_end", "vwap", "trades"
    )


TRADE_SLIDING_VWAP_SQL = (
    "WITH"
    + TRADES_CTE
    + DATED_CTE
    + """,
spread AS (
  SELECT d.*, (CAST(floor(et_s / 60) AS BIGINT) - k) * 60 AS ws
  FROM dated d, range(0, 5) r(k)
)
SELECT stock_code,
  make_timestamp(ws * 1000000) AS window_start,
  make_timestamp((ws + 300) * 1000000) AS window_end,
"""
    + VWAP_SELECT
    + """,
  count(*) AS trades
FROM spread
GROUP BY stock_code, ws
"""
)


def in_order_vwap(lines: DataFrame, size_s: int = 60, width: int | None = None) -> DataFrame:
    """Per-minute VWAP of dated trades that an in-order watermark keeps.

    The watermark advances after every trade (in line_id order): a trade is
    dropped when its window end is at or below the greatest event time of
    all earlier valid trades.  This is the table form of the stream job and
    gives the same result.
    """
    return in_order_vwap_of(dated_trades(lines), size_s, width)


def in_order_vwap_of(trades_df: DataFrame, size_s: int = 60, width: int | None = None) -> DataFrame:
    """:func:`in_order_vwap` over already validated, dated trades."""
    rows = trades_df.withColumn("seq", F.col("line_id"))
    kept = drop_late_for_windows(rows, ["seq"], "et", size_s, 0, width=width).where("_kept")
    return vwap(kept, "et", size_s).select("stock_code", "window_start", "window_end", "vwap", "trades")


def trade_stream_vwap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-minute VWAP with dated time, dropping trades whose window closed."""
    from eventlens.plans.blocks import id_width

    # The lateness fold reads the trades twice; parse them once into a table.
    trades_df = checkpointed(dated_trades(_lines(spark, base_dir)))
    return in_order_vwap_of(trades_df, width=id_width(spark, base_dir, "trade_lines"))


TRADE_STREAM_VWAP_SQL = (
    "WITH"
    + TRADES_CTE
    + DATED_CTE
    + """,
m AS (SELECT *, max(et_s) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx FROM dated),
kept AS (SELECT * FROM m WHERE NOT coalesce(CAST(floor(et_s / 60) AS BIGINT) * 60 + 60 <= mx, false))
SELECT stock_code,
  make_timestamp(CAST(floor(et_s / 60) AS BIGINT) * 60 * 1000000) AS window_start,
  make_timestamp((CAST(floor(et_s / 60) AS BIGINT) * 60 + 60) * 1000000) AS window_end,
"""
    + VWAP_SELECT
    + """,
  count(*) AS trades
FROM kept
GROUP BY stock_code, CAST(floor(et_s / 60) AS BIGINT)
"""
)


def vwap_corrections(trades_df: DataFrame, size_s: int = 60, width: int | None = None) -> DataFrame:
    """Windows with trades that came after their minute had closed: VWAP as published and over all trades.

    A trade is late when its window ended at or before the greatest time that arrived before it.
    """
    rows = trades_df.withColumn("seq", F.col("line_id"))
    flagged = drop_late_for_windows(rows, ["seq"], "et", size_s, 0, width=width)
    volume, notional = F.col("volume").cast("bigint"), F.col("price") * F.col("volume")

    def average(condition: Column) -> Column:
        total = F.sum(F.when(condition, volume))
        return F.when(total != 0, F.sum(F.when(condition, notional)) / total)

    windows = flagged.groupBy("stock_code", F.window("et", f"{int(size_s)} seconds").alias("w")).agg(
        average(~F.col("_late")).alias("published_vwap"),
        average(F.lit(True)).alias("corrected_vwap"),
        F.count_if("_late").alias("late_trades"),
        F.sum(F.when(F.col("_late"), volume)).alias("late_volume"),
    )
    return windows.where("late_trades > 0").select(
        "stock_code", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *windows.columns[2:]
    )


def trade_vwap_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where late trades change a stock's one-minute VWAP."""
    from eventlens.plans.blocks import id_width

    trades_df = checkpointed(dated_trades(_lines(spark, base_dir)))
    return vwap_corrections(trades_df, width=id_width(spark, base_dir, "trade_lines"))


TRADE_VWAP_CORRECTIONS_SQL = (
    "WITH"
    + TRADES_CTE
    + DATED_CTE
    + """,
m AS (SELECT *, max(et_s) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx FROM dated),
f AS (SELECT *, CAST(floor(et_s / 60) AS BIGINT) AS w, coalesce(w * 60 + 60 <= mx, false) AS late FROM m)
SELECT stock_code, make_timestamp(w * 60 * 1000000) AS window_start, make_timestamp((w * 60 + 60) * 1000000) AS window_end,
  sum(price * volume) FILTER (WHERE NOT late) / nullif(sum(volume::BIGINT) FILTER (WHERE NOT late), 0) AS published_vwap,
  sum(price * volume) / nullif(sum(volume::BIGINT), 0) AS corrected_vwap,
  count(*) FILTER (WHERE late) AS late_trades, CAST(sum(volume::BIGINT) FILTER (WHERE late) AS BIGINT) AS late_volume
FROM f GROUP BY stock_code, w HAVING late_trades > 0
"""
)


def minute_bars(trades_df: DataFrame, size_s: int = 60) -> DataFrame:
    """Open, high, low and close prices per stock and window, with volume,
    trade count and VWAP.  Open and close are the first and last trades in
    (event time, line_id) order."""
    from eventlens.operators.vwap import vwap_aggs
    from eventlens.operators.windows import time_windows

    order = F.struct(F.col("et"), F.col("line_id"))
    return time_windows(
        trades_df,
        ["stock_code"],
        "et",
        size_s,
        [
            F.min_by("price", order).alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", order).alias("close"),
            *vwap_aggs(),
        ],
    ).select("stock_code", "window_start", "window_end", "open", "high", "low", "close", "volume", "trades", "vwap")


def trade_minute_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-minute OHLC bars per stock from dated trades."""
    return minute_bars(dated_trades(_lines(spark, base_dir)))


TRADE_MINUTE_BARS_SQL = (
    "WITH"
    + TRADES_CTE
    + DATED_CTE
    + """
SELECT stock_code,
  make_timestamp(CAST(floor(et_s / 60) AS BIGINT) * 60 * 1000000) AS window_start,
  make_timestamp((CAST(floor(et_s / 60) AS BIGINT) * 60 + 60) * 1000000) AS window_end,
  arg_min(price, (et_s, line_id)) AS open, max(price) AS high, min(price) AS low,
  arg_max(price, (et_s, line_id)) AS close,
  sum(CAST(volume AS BIGINT)) AS volume, count(*) AS trades,
"""
    + VWAP_SELECT
    + """
FROM dated
GROUP BY stock_code, CAST(floor(et_s / 60) AS BIGINT)
"""
)


def trade_text_files_vwap(
    spark: SparkSession, text_dir: str, out_dir: str, mode: str = "errorifexists"
) -> DataFrame:
    """The tick-file job over text files: read every file under ``text_dir``
    line by line with a fixed one-column schema, validate each line, write
    ``stock_code,vwap`` text lines to ``out_dir/vwap`` and malformed lines
    (with their file and line number) to ``out_dir/rejects``.  Returns the
    written lines."""
    from eventlens.sources.textfiles import read_text_lines, write_lines

    from eventlens.functions.parsing import trade_fields

    lines = read_text_lines(spark, text_dir)
    f = trade_fields(F.col("line"))
    parsed = lines.select(
        "file", "line_no", "line", *[f[c].alias(c) for c in ("stock_code", "price", "volume", "day_s")],
        f["valid"].alias("_valid"),
    )
    timed = parsed.where("_valid").withColumn("tod", F.timestamp_seconds(F.col("day_s")))
    result = vwap(timed, "tod", 60).select("stock_code", "window_start", "window_end", "vwap")
    write_lines(result, ["stock_code", "vwap"], f"{out_dir}/vwap", mode=mode)
    parsed.where(~F.col("_valid")).select("file", "line_no", "line").write.mode(mode).parquet(
        f"{out_dir}/rejects"
    )
    return spark.read.text(f"{out_dir}/vwap")


def volume_profile(trades_df: DataFrame, size_s: int = 60) -> DataFrame:
    """Per stock and window of the time of day, the mean share of a day's volume that is traded in it.

    Every date on which the stock has volume weighs the same; a date without
    a trade in the window counts as a share of 0.  ``days`` is the number of
    those dates.  After the first aggregate a stock has at most one row per
    date and window, so the windows below stay small however busy it is.
    """
    window = F.floor(F.col("day_s") / size_s).cast("bigint")
    traded = (
        trades_df.where("volume > 0")
        .groupBy("stock_code", "trade_date", window.alias("_window"))
        .agg(F.sum(F.col("volume").cast("bigint")).alias("_volume"))
    )
    day = Window.partitionBy("stock_code", "trade_date")
    shares = traded.select(
        "stock_code",
        "_window",
        (F.col("_volume") / F.sum("_volume").over(day)).alias("_share"),
        (F.row_number().over(day.orderBy("_window")) == 1).cast("bigint").alias("_new_day"),
    )
    summed = shares.groupBy("stock_code", "_window").agg(F.sum("_share").alias("_share"), F.sum("_new_day").alias("_days"))
    days = F.sum("_days").over(Window.partitionBy("stock_code"))
    return summed.select(
        "stock_code",
        F.timestamp_seconds(F.col("_window") * size_s).alias("window_start"),
        (F.col("_share") / days).alias("mean_share"),
        days.alias("days"),
    )


def trade_volume_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average share of the day's volume per stock and minute, to schedule orders that aim at the VWAP."""
    return volume_profile(dated_trades(_lines(spark, base_dir)))


TRADE_VOLUME_PROFILE_SQL = (
    "WITH"
    + TRADES_CTE
    + DATED_CTE
    + """,
days AS (
  SELECT stock_code, trade_day, sum(CAST(volume AS BIGINT)) AS total FROM dated WHERE volume > 0 GROUP BY ALL
),
n AS (SELECT stock_code, count(*) AS days FROM days GROUP BY stock_code),
minutes AS (
  SELECT stock_code, trade_day, CAST(floor(day_s / 60) AS BIGINT) AS w, sum(CAST(volume AS BIGINT)) AS v
  FROM dated WHERE volume > 0 GROUP BY ALL
)
SELECT m.stock_code, make_timestamp(m.w * 60000000) AS window_start,
  sum(CAST(m.v AS DOUBLE) / CAST(d.total AS DOUBLE)) / any_value(n.days) AS mean_share,
  CAST(any_value(n.days) AS BIGINT) AS days
FROM minutes m JOIN days d ON m.stock_code = d.stock_code AND m.trade_day = d.trade_day
  JOIN n ON m.stock_code = n.stock_code
GROUP BY m.stock_code, m.w
"""
)
