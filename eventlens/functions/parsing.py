"""Validation and typing of raw feed lines as JVM-side column expressions.

Every rule is written with built-in functions so parsing stays inside
whole-stage code generation: no Python touches a row.

Regular expressions are anchored with ``\\A`` and ``\\z`` rather than ``^``
and ``$``: Spark evaluates ``rlike`` with Java's ``find``, and Java's ``$``
also matches just before a final line terminator, which would accept a
number followed by a carriage return.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlens.functions.time import epoch_seconds_to_ts

# An optional sign followed by ASCII digits only (the range check is separate).
INT_TEXT = r"\A[+-]?[0-9]+\z"
# A finite decimal: optional sign, digits, optional fraction, optional exponent.
PRICE_TEXT = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# Exactly six ASCII digits, HHmmss.
TIME_TEXT = r"\A[0-9]{6}\z"
# Exactly eight ASCII digits, yyyyMMdd.
DATE_TEXT = r"\A[0-9]{8}\z"


def checked_int(text: Column, sql_type: str) -> Column:
    """``text`` as ``sql_type`` when it is a signed ASCII integer in range, else NULL."""
    return F.when(text.rlike(INT_TEXT), text.try_cast(sql_type))


def sensor_reading_fields(line: Column) -> dict[str, Column]:
    """Typed fields of a ``id,ts,vc`` sensor line.

    A line is a valid reading when it has at least three comma-separated
    fields, the second is a signed integer within BIGINT and the third a
    signed integer within INT.  The id is the first field exactly as written.
    Further fields are ignored.  ``valid`` is false for every other line.
    """
    # At most four pieces: the three fields and the unsplit rest, so long
    # extra fields are never cut up.
    parts = F.split(line, ",", 4)
    ts = checked_int(F.get(parts, 1), "bigint")
    vc = checked_int(F.get(parts, 2), "int")
    valid = (F.size(parts) >= 3) & ts.isNotNull() & vc.isNotNull()
    return {
        "id": F.get(parts, 0),
        "ts": ts,
        "vc": vc,
        "et": epoch_seconds_to_ts(ts),
        "valid": F.coalesce(valid, F.lit(False)),
    }


def trade_fields(line: Column) -> dict[str, Column]:
    """Typed fields of a ``stock_code,trade_date,trade_time,price,volume`` line.

    Valid trades have at least five fields, a six-digit trade_time, a finite
    decimal price and a volume that is a signed integer within INT.  The
    trade_date is not checked here; ``date_ok`` tells whether it is a real
    ``yyyyMMdd`` calendar date, which dated event time needs.  ``day_s`` is
    the time of day in seconds and ``et_dated`` the date plus time of day as
    a UTC wall-clock timestamp (NULL without a real date).
    """
    # At most six pieces: the five fields and the unsplit rest.
    parts = F.split(line, ",", 6)
    trade_date = F.get(parts, 1)
    trade_time = F.get(parts, 2)
    price_text = F.get(parts, 3)
    price = F.when(price_text.rlike(PRICE_TEXT), price_text.try_cast("double"))
    price = F.when(F.abs(price) < F.lit(float("inf")), price)
    volume = checked_int(F.get(parts, 4), "int")
    time_ok = trade_time.rlike(TIME_TEXT)
    valid = (F.size(parts) >= 5) & time_ok & price.isNotNull() & volume.isNotNull()
    day_s = (
        F.substring(trade_time, 1, 2).cast("int") * 3600
        + F.substring(trade_time, 3, 2).cast("int") * 60
        + F.substring(trade_time, 5, 2).cast("int")
    )
    parsed_date = F.when(
        trade_date.rlike(DATE_TEXT) & (F.substring(trade_date, 1, 4) != "0000"),
        F.try_to_date(trade_date, "yyyyMMdd"),
    )
    day_s = F.when(time_ok, day_s)
    return {
        "stock_code": F.get(parts, 0),
        "trade_date": trade_date,
        "trade_time": trade_time,
        "price": price,
        "volume": volume,
        "day_s": day_s,
        "date_ok": F.coalesce(parsed_date.isNotNull(), F.lit(False)),
        "et_dated": F.timestamp_seconds(F.unix_date(parsed_date).cast("bigint") * 86400 + day_s),
        "valid": F.coalesce(valid, F.lit(False)),
    }


def threshold_value(line: Column) -> Column:
    """The threshold in a control line: a signed integer within INT, else NULL."""
    return checked_int(line, "int")
