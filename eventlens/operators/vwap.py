"""Volume-weighted average price per stock and time window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.operators.windows import time_windows


def vwap_aggs() -> list[Column]:
    """``vwap``, ``volume`` and ``trades`` of a group of trades.

    ``vwap = sum(price * volume) / sum(volume)``, NULL when the volumes sum
    to 0 (a window of zero-volume trades has no average price).
    """
    notional = F.sum(F.col("price") * F.col("volume"))
    volume = F.sum(F.col("volume").cast("bigint"))
    return [
        F.when(volume != 0, notional / volume).alias("vwap"),
        volume.alias("volume"),
        F.count(F.lit(1)).alias("trades"),
    ]


def vwap(
    trades: DataFrame,
    time_col: str,
    size_s: int = 60,
    slide_s: int | None = None,
    key: str = "stock_code",
) -> DataFrame:
    """VWAP per ``key`` and window of ``time_col``: ``key, window_start,
    window_end, vwap, volume, trades``."""
    return time_windows(trades, [key], time_col, size_s, vwap_aggs(), slide_s)
