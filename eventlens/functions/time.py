"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest magnitude of epoch seconds whose microseconds fit Spark's 64-bit
# TIMESTAMP; times beyond it have no timestamp.
MAX_TS_SECONDS = (2**63 - 1) // 1_000_000
MIN_TS_SECONDS = -MAX_TS_SECONDS


def epoch_seconds_to_ts(seconds: Column) -> Column:
    """Epoch seconds as a TIMESTAMP; NULL when the value does not fit one."""
    return F.when(
        seconds.between(MIN_TS_SECONDS, MAX_TS_SECONDS), F.timestamp_seconds(seconds)
    )


def window_start_seconds(seconds: Column, size_s: int, offset_s: int = 0) -> Column:
    """Start, in epoch seconds, of the epoch-aligned tumbling window holding ``seconds``."""
    return F.floor((seconds - offset_s) / F.lit(size_s)).cast("bigint") * size_s + offset_s


def utc_day(seconds: Column) -> Column:
    """The UTC calendar day of an epoch-seconds value; NULL when it does not fit a TIMESTAMP."""
    day = F.floor(seconds / F.lit(86400))
    return F.date_from_unix_date(F.when(seconds.between(MIN_TS_SECONDS, MAX_TS_SECONDS), day).cast("int"))
