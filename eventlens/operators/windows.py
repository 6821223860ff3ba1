"""Time, session and count windows.

Time windows are half-open ``[start, end)`` and aligned to the epoch, as
Spark's ``window`` function makes them.  Grouping by ``(key, window)``
gives Spark a partial (map-side) aggregate before the exchange, so a hot
key costs one partial row per task and window, not one row per reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators.running import arrival_rank, spread


def _seconds(n: int) -> str:
    return f"{int(n)} seconds"


def time_windows(
    df: DataFrame,
    keys: list[str],
    time_col: str,
    size_s: int,
    aggs: list[Column],
    slide_s: int | None = None,
) -> DataFrame:
    """Aggregate per key and tumbling (or, with ``slide_s``, sliding) window.

    Rows whose time is NULL fall in no window.  The result has ``keys``,
    ``window_start``, ``window_end`` and the aggregates.
    """
    win = (
        F.window(time_col, _seconds(size_s))
        if slide_s is None
        else F.window(time_col, _seconds(size_s), _seconds(slide_s))
    )
    grouped = df.where(F.col(time_col).isNotNull()).groupBy(*keys, win.alias("_w")).agg(*aggs)
    rest = [c for c in grouped.columns if c not in (*keys, "_w")]
    return grouped.select(
        *keys,
        F.col("_w.start").alias("window_start"),
        F.col("_w.end").alias("window_end"),
        *rest,
    )


def session_windows(df: DataFrame, keys: list[str], time_col: str, gap_s: int, aggs: list[Column]) -> DataFrame:
    """Sessions per key: consecutive rows in time order whose times differ by
    at most ``gap_s`` share a session, so rows exactly one gap apart merge
    and equal times always share a session.

    Rows whose time is NULL are in no session.  Returns ``keys``,
    ``session_start`` (first time), ``session_end`` (last time plus the gap)
    and the aggregates.
    """
    window = F.session_window(time_col, _seconds(gap_s)).alias("_w")
    grouped = df.where(F.col(time_col).isNotNull()).groupBy(*keys, window).agg(*aggs)
    rest = [c for c in grouped.columns if c not in (*keys, "_w")]
    return grouped.select(*keys, F.col("_w.start").alias("session_start"), F.col("_w.end").alias("session_end"), *rest)


def count_windows(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    size: int,
    aggs: list[Column],
    width: int | None = None,
    rank: str | None = None,
) -> DataFrame:
    """One result per ``size`` consecutive rows of a key in arrival order.

    Rows are numbered per key (hot-key safe); window ``w`` holds rows
    ``size*(w-1)+1 .. size*w``.  An incomplete last window is not emitted.
    ``rank`` names a column that already numbers the rows.
    """
    ranked = arrival_rank(df, keys, order, "_r", width) if rank is None else df.withColumn("_r", F.col(rank))
    grouped = ranked.withColumn("window_no", F.floor((F.col("_r") - 1) / F.lit(size)).cast("bigint") + 1)
    return (
        spread(grouped, [*keys, "window_no"], df.count())
        .groupBy(*keys, "window_no")
        .agg(F.count(F.lit(1)).alias("_n"), *aggs)
        .where(F.col("_n") == size)
        .drop("_n")
    )


def sliding_count_windows(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    size: int,
    slide: int,
    value: str,
    chunk: int = 4096,
    width: int | None = None,
    rank: str | None = None,
) -> DataFrame:
    """At every ``slide``-th row of a key, count and sum the last ``size`` rows.

    Rows are numbered per key, then cut into chunks of ``chunk`` consecutive
    numbers; each row is also copied into the later chunks its frames reach
    (the next one when ``chunk >= size - 1``), so every frame lies inside one
    chunk.  The frame window is therefore bounded by ``chunk + size`` rows
    whatever the key skew.
    Returns ``keys``, the order columns of the emitting row, ``n`` and
    ``vc_sum``.  ``rank`` names a column that already numbers the rows.
    """
    ranked = arrival_rank(df, keys, order, "_r", width) if rank is None else df.withColumn("_r", F.col(rank))
    ranked = ranked.select(*keys, *order, value, "_r")

    def chunk_of(r):
        return F.floor((r - 1) / F.lit(chunk)).cast("bigint")

    # Row r is in the frames of rows r .. r + size - 1, so it goes to its own
    # chunk and, marked as a copy, to every later chunk those rows fall in.
    own = chunk_of(F.col("_r"))
    reach = F.sequence(own, chunk_of(F.col("_r") + (size - 1)))
    placed = ranked.select("*", F.explode(reach).alias("_chunk")).withColumn("_copy", F.col("_chunk") != own)
    placed = spread(placed, [*keys, "_chunk"], df.count())
    frame = Window.partitionBy(*keys, "_chunk").orderBy("_r").rowsBetween(-(size - 1), 0)
    return (
        placed.select(
            *keys,
            *order,
            "_r",
            "_copy",
            F.count(F.lit(1)).over(frame).alias("n"),
            F.sum(F.col(value).cast("bigint")).over(frame).alias("vc_sum"),
        )
        .where(~F.col("_copy") & (F.col("_r") % slide == 0))
        .drop("_copy", "_r")
    )
