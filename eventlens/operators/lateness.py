"""Watermarks that advance after every row, computed without a stream.

A stream engine advances its watermark as rows arrive: before a row, the
watermark is the greatest event time seen so far minus a delay.  Whether a
row counts as late therefore depends only on the rows that arrived before
it, which makes lateness a global running maximum in arrival order.  The
running maximum uses the block prefix of :mod:`eventlens.operators.running`
with no key, so only the small table of block summaries is ever ordered in
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.operators.running import Summary, running_fold


def earlier_max(
    df: DataFrame,
    order: list[str],
    time_col: str,
    counts: Column | None = None,
    name: str = "max_before",
    initial_max: Column | None = None,
    width: int | None = None,
) -> DataFrame:
    """Add ``name``: the greatest ``time_col`` over strictly earlier rows in
    ``order`` for which ``counts`` is true (all rows when ``counts`` is
    None); NULL when there are none.  ``initial_max`` is a carried maximum
    from earlier input (a literal or NULL)."""
    value = F.col(time_col) if counts is None else F.when(counts, F.col(time_col))
    out = running_fold(df, [], order, {name: Summary("max", value)}, width=width, inclusive=False)
    if initial_max is not None:
        out = out.withColumn(name, F.greatest(F.col(name), initial_max))
    return out


def future_dated(et: Column, arrived: Column, horizon_s: int = 3600) -> Column:
    """True when the event time lies more than ``horizon_s`` after arrival."""
    return F.coalesce(et > arrived + F.expr(f"INTERVAL {int(horizon_s)} SECONDS"), F.lit(False))


def window_end_of(et: Column, size_s: int) -> Column:
    """End of the epoch-aligned tumbling window of size ``size_s`` holding ``et``."""
    return F.window(et, f"{int(size_s)} seconds").end


def drop_late_for_windows(
    df: DataFrame,
    order: list[str],
    time_col: str,
    size_s: int,
    delay_s: int = 0,
    excluded: Column | None = None,
    initial_max: Column | None = None,
    width: int | None = None,
) -> DataFrame:
    """Mark rows a windowed stream would drop: ``_late`` is true when the row's
    window end is at or below (greatest earlier event time - ``delay_s``).

    Rows where ``excluded`` is true (for example future-dated rows) neither
    count towards the greatest event time nor survive; ``_kept`` is true for
    rows that are neither late nor excluded.
    """
    counts = F.lit(True) if excluded is None else ~excluded
    out = earlier_max(df, order, time_col, counts, "_max_before", initial_max, width)
    limit = F.col("_max_before") - F.expr(f"INTERVAL {int(delay_s)} SECONDS")
    late = F.coalesce(window_end_of(F.col(time_col), size_s) <= limit, F.lit(False))
    kept = ~late if excluded is None else (~late & ~excluded)
    return out.withColumn("_late", late).withColumn("_kept", kept & F.col(time_col).isNotNull())
