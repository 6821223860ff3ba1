"""Typed views of the raw feeds, with malformed lines split off as rejects.

Each ``split_*`` function returns ``(good, rejects)``: ``good`` holds one
typed row per valid line and ``rejects`` one ``(line_id, line)`` row per
malformed line, so together they account for every input line.  With
``strict=True`` the typed output raises an error on the first malformed
line instead, as the original jobs did.  Both outputs derive from one scan
expression; Spark evaluates the parse once per action.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.parsing import sensor_reading_fields, threshold_value, trade_fields


def _fail_on_invalid(df: DataFrame, id_col: str, what: str) -> DataFrame:
    message = F.concat(F.lit(f"malformed {what} line "), F.col(id_col).cast("string"))
    return df.withColumn("_valid", F.when(F.col("_valid"), F.col("_valid")).otherwise(F.raise_error(message)))


def parse_sensor_feed(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Sensor feed lines (``line_id``, ``line``, ...) with the fields of a reading and ``_valid``.

    Jobs that need readings and rejects write this table once and split it with :func:`split_parsed_sensors`.
    """
    f = sensor_reading_fields(F.col("line"))
    return lines.select(
        F.col("line_id"),
        F.col("line"),
        *[F.col(c) for c in keep],
        f["id"].alias("id"),
        f["ts"].alias("ts"),
        f["vc"].alias("vc"),
        f["et"].alias("et"),
        f["valid"].alias("_valid"),
    )


def split_parsed_sensors(parsed: DataFrame, keep: tuple[str, ...] = ()):
    """Typed readings and rejects of a parsed sensor feed."""
    good = parsed.where("_valid").select(
        F.col("line_id").alias("seq"), "line_id", "id", "ts", "vc", "et", *keep
    )
    rejects = parsed.where(~F.col("_valid")).select("line_id", "line", *keep)
    return good, rejects


def split_sensor_feed(lines: DataFrame, strict: bool = False, keep: tuple[str, ...] = ()):
    """Sensor feed lines (``line_id``, ``line``, ...) to typed readings and rejects.

    Readings carry ``seq`` (the line_id, i.e. arrival order), ``line_id``,
    ``id``, ``ts`` (epoch seconds), ``vc`` and ``et`` (``ts`` as a
    timestamp), plus any ``keep`` columns of the feed.
    """
    parsed = parse_sensor_feed(lines, keep)
    if strict:
        parsed = _fail_on_invalid(parsed, "line_id", "sensor")
    return split_parsed_sensors(parsed, keep)


def sensor_readings(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid readings only; malformed lines take no part."""
    return split_sensor_feed(lines, keep=keep)[0]


def parse_trade_feed(lines: DataFrame, require_date: bool = False) -> DataFrame:
    """Trade tick lines with the fields of a trade and ``_valid``, for :func:`split_parsed_trades`."""
    f = trade_fields(F.col("line"))
    valid = f["valid"] & f["date_ok"] if require_date else f["valid"]
    return lines.select(
        "line_id",
        "line",
        *[f[c].alias(c) for c in ("stock_code", "trade_date", "trade_time", "price", "volume", "day_s")],
        f["et_dated"].alias("et"),
        valid.alias("_valid"),
    )


def split_parsed_trades(parsed: DataFrame):
    """Typed trades and rejects of a parsed tick feed."""
    good = parsed.where("_valid").drop("_valid", "line")
    rejects = parsed.where(~F.col("_valid")).select("line_id", "line")
    return good, rejects


def split_trade_feed(lines: DataFrame, strict: bool = False, require_date: bool = False):
    """Trade tick lines to typed trades and rejects.

    Trades carry ``line_id``, ``stock_code``, ``trade_date``, ``trade_time``
    (text as written), ``price``, ``volume``, ``day_s`` (time of day in
    seconds) and ``et`` (the date plus time of day as UTC wall-clock time,
    NULL when the date is not a real calendar date).  With
    ``require_date=True`` a line without a real ``yyyyMMdd`` date is a
    reject too.
    """
    parsed = parse_trade_feed(lines, require_date)
    if strict:
        parsed = _fail_on_invalid(parsed, "line_id", "trade")
    return split_parsed_trades(parsed)


def trades(lines: DataFrame, require_date: bool = False) -> DataFrame:
    """Valid trades only."""
    return split_trade_feed(lines, require_date=require_date)[0]


def split_threshold_feed(lines: DataFrame):
    """Threshold control lines to ``(change_id, changed, threshold)`` and rejects."""
    parsed = lines.select("change_id", "changed", "line", threshold_value(F.col("line")).alias("threshold"))
    good = parsed.where(F.col("threshold").isNotNull()).drop("line")
    rejects = parsed.where(F.col("threshold").isNull()).select("change_id", "line")
    return good, rejects


def threshold_changes(lines: DataFrame) -> DataFrame:
    """Valid threshold changes only."""
    return split_threshold_feed(lines)[0]
