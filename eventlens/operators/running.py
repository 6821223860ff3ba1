"""Running (per-row) aggregates in arrival order, safe for hot keys.

A running aggregate emits one row per input row holding the aggregate of
that key's rows so far.  The textbook plan, one window partitioned by key
and ordered by arrival, puts every row of a key into one task; one hot key
holding a third of the data would then serialise the job.

These operators cut each key's rows into blocks of consecutive arrival
numbers (``block = floor(seq / width)``).  Because arrival numbers are
unique, a block holds at most ``width`` rows of any key, so every window
below is bounded.  The plan is:

1. summarise each (key, block) with a partial aggregate (map-side combine),
2. run an exclusive prefix over the small table of block summaries,
3. join that prefix back to the rows on (key, block) and finish with a
   window partitioned by (key, block), which reuses the join's exchange
   (or the rows' own exchange when the prefix table is broadcast).

Carried state from an earlier run (the previous micro-batches of a stream)
enters as one extra summary row per key that sorts before every block.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK = "_block"
# Block number given to carried-in state so that it precedes every real block.
STATE_BLOCK = -(2**63)
# Target number of rows per block when the width is derived from the data.
DEFAULT_ROWS_PER_BLOCK = 1 << 17

# Rows that one task sorts at a time, on average, once a table is large.
ROWS_PER_TASK = 1 << 18

SUMMARY_KINDS = ("sum", "count", "min", "max", "first", "last")


@dataclass(frozen=True)
class Summary:
    """A mergeable per-key summary used by the block prefix.

    ``kind`` is one of ``sum``, ``count``, ``min``, ``max`` (any orderable
    type, structs included), ``first`` and ``last`` (value at the smallest
    or greatest arrival order).
    """

    kind: str
    expr: Column

    def __post_init__(self):
        if self.kind not in SUMMARY_KINDS:
            raise ValueError(f"unknown summary kind {self.kind!r}")


def block_width_for(
    df: DataFrame, seq: str, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK, robust: bool = False
) -> int:
    """A block width in ``seq`` units giving about ``rows_per_block`` rows per block.

    Runs one small aggregate over the single column ``seq`` and returns one
    row.  Pass a cheap source (a raw table's id or arrival-time column)
    rather than a parsed feed, so the probe reads one column.  With
    ``robust=True`` the span is taken between the 1st and 99th percentiles,
    so a few extreme values (such as times written in milliseconds) do not
    stretch every block.
    """
    if robust:
        row = df.agg(
            F.percentile_approx(F.col(seq), [0.01, 0.99], 1000).alias("q"), F.count(seq).alias("n")
        ).first()
        if row is None or not row["n"] or row["q"] is None:
            return 1
        lo, hi, n = int(row["q"][0]), int(row["q"][1]), int(row["n"] * 0.98)
    else:
        row = df.agg(F.min(seq).alias("lo"), F.max(seq).alias("hi"), F.count(seq).alias("n")).first()
        if row is None or not row["n"]:
            return 1
        lo, hi, n = int(row["lo"]), int(row["hi"]), int(row["n"])
    return max(1, (hi - lo + 1) * rows_per_block // max(1, n))


def spread(df: DataFrame, cols: list[str], rows: int) -> DataFrame:
    """Bring equal ``cols`` together, in tasks of about ``ROWS_PER_TASK`` of the table's ``rows``.

    Spark merges shuffle partitions by their compressed size.  Readings compress
    so well that a task would get tens of millions of rows to sort, so large
    tables get a number of partitions that follows from their rows.
    """
    if rows <= 4 * ROWS_PER_TASK:
        return df
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(usual, -(-rows // ROWS_PER_TASK)), *cols)


def _order_struct(order: list[str]) -> Column:
    # A single order column is used directly so min_by/max_by keep a
    # fixed-width buffer and run as hash aggregates.
    if len(order) == 1:
        return F.col(order[0])
    return F.struct(*[F.col(c) for c in order])


def _summary_agg(kind: str, expr: Column, order_key: Column) -> Column:
    if kind == "sum":
        return F.sum(expr)
    if kind == "count":
        return F.count(expr)
    if kind == "min":
        return F.min(expr)
    if kind == "max":
        return F.max(expr)
    if kind == "first":
        return F.min_by(expr, order_key)
    return F.max_by(expr, order_key)


def _merge_agg(kind: str, col: Column, block: Column) -> Column:
    """Merge summaries of several blocks (groupBy form)."""
    if kind in ("sum", "count"):
        return F.sum(col)
    if kind == "min":
        return F.min(col)
    if kind == "max":
        return F.max(col)
    if kind == "first":
        return F.min_by(col, block)
    return F.max_by(col, block)


def _prefix_over(kind: str, col: Column, window) -> Column:
    """Merge summaries of all earlier blocks (window form, frame ends before this block)."""
    if kind in ("sum", "count"):
        return F.sum(col).over(window)
    if kind == "min":
        return F.min(col).over(window)
    if kind == "max":
        return F.max(col).over(window)
    if kind == "first":
        return F.first(col).over(window)
    return F.last(col).over(window)


def block_summaries(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    summaries: dict[str, Summary],
    width: int,
) -> DataFrame:
    """One row per (key, block): the block's partial summaries."""
    return _summarise(_with_blocks(df, order, width), keys, order, summaries)


def _with_blocks(df: DataFrame, order: list[str], width: int) -> DataFrame:
    return df.withColumn(BLOCK, F.floor(F.col(order[0]) / F.lit(width)).cast("bigint"))


def _summarise(blocked: DataFrame, keys: list[str], order: list[str], summaries: dict[str, Summary]) -> DataFrame:
    order_key = _order_struct(order)
    return blocked.groupBy(*keys, BLOCK).agg(
        *[_summary_agg(s.kind, s.expr, order_key).alias(n) for n, s in summaries.items()]
    )


def _needs_sort(df: DataFrame, order: list[str], summaries: dict[str, Summary]) -> bool:
    """Whether Spark sorts the rows to summarise them; it hashes them only if all values have a fixed width."""
    values = df.select(*[s.expr.alias(n) for n, s in summaries.items() if s.kind != "count"]).schema
    wide = (T.StructType, T.ArrayType, T.StringType, T.BinaryType)
    by_struct = len(order) > 1 and any(s.kind in ("first", "last") for s in summaries.values())
    return by_struct or any(isinstance(f.dataType, wide) for f in values)


def with_block_prefix(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    summaries: dict[str, Summary],
    width: int | None = None,
    initial: DataFrame | None = None,
    prefix_name: str = "p_{}",
):
    """Attach to every row the merged summaries of all earlier rows of its key
    that lie in earlier blocks (or in the carried ``initial`` state).

    Returns ``(rows, in_block)``: ``rows`` has the input columns, ``_block``
    and one ``p_<name>`` column per summary (NULL when nothing precedes the
    block); ``in_block`` is the running window over rows of the same key and
    block, ordered by ``order``.  Callers finish the aggregate with
    ``in_block``.
    """
    if width is None:
        width = block_width_for(df, order[0], robust=True)
    blocked = _with_blocks(df, order, width)
    rows = spread(blocked, [*keys, BLOCK], df.count())
    # Summaries are partially aggregated before their exchange, so only one
    # row per (task, key, block) crosses the network for them.  Those that need
    # a sort are made from the spread rows, so that no task sorts a whole file.
    summ = _summarise(rows if _needs_sort(df, order, summaries) else blocked, keys, order, summaries)
    if initial is not None:
        summ = summ.unionByName(
            initial.select(*keys, F.lit(STATE_BLOCK).cast("bigint").alias(BLOCK), *summaries.keys())
        )
    before = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    prefix = summ.select(
        *keys,
        BLOCK,
        *[_prefix_over(s.kind, F.col(n), before).alias(prefix_name.format(n)) for n, s in summaries.items()],
    )
    # Carried-state rows have no matching rows block, so the inner join
    # drops them.
    joined = rows.join(prefix, [*keys, BLOCK], "inner")
    in_block = (
        Window.partitionBy(*keys, BLOCK)
        .orderBy(*[F.col(c) for c in order])
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return joined, in_block


def _finish(kind: str, prefix: Column, expr: Column, in_block, inclusive: bool = True) -> Column:
    if kind == "sum":
        return F.coalesce(prefix, F.lit(0)) + F.coalesce(F.sum(expr).over(in_block), F.lit(0))
    if kind == "count":
        return F.coalesce(prefix, F.lit(0)) + F.count(expr).over(in_block)
    if kind == "min":
        return F.least(prefix, F.min(expr).over(in_block))
    if kind == "max":
        return F.greatest(prefix, F.max(expr).over(in_block))
    if kind == "first":
        return F.coalesce(prefix, F.first(expr).over(in_block))
    if inclusive:
        return F.last(expr).over(in_block)
    return F.coalesce(F.last(expr).over(in_block), prefix)


def running_fold(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    summaries: dict[str, Summary],
    width: int | None = None,
    initial: DataFrame | None = None,
    inclusive: bool = True,
) -> DataFrame:
    """Add one column per summary holding its value over the key's rows so far.

    ``order`` lists the arrival-order columns; the first must be an integral
    column.  With ``inclusive=False`` each value covers only the strictly
    earlier rows (NULL, or 0 for sums and counts, when there are none).
    ``initial`` optionally carries per-key state (one column per summary,
    as returned by :func:`fold_state`) from earlier input.  An empty
    ``keys`` list folds over the whole table in one global order; only the
    small table of block summaries is then ordered in a single task.
    """
    joined, in_block = with_block_prefix(df, keys, order, summaries, width, initial)
    if not inclusive:
        in_block = in_block.rowsBetween(Window.unboundedPreceding, -1)
    return joined.select(
        *df.columns,
        *[
            _finish(s.kind, F.col(f"p_{n}"), s.expr, in_block, inclusive).alias(n)
            for n, s in summaries.items()
        ],
    )


def fold_state(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    summaries: dict[str, Summary],
    width: int = 1 << 20,
    initial: DataFrame | None = None,
) -> DataFrame:
    """Per-key summaries over all of ``df`` merged with ``initial``: the state
    to carry into the next run of :func:`running_fold`."""
    summ = block_summaries(df, keys, order, summaries, width)
    if initial is not None:
        summ = summ.unionByName(
            initial.select(*keys, F.lit(STATE_BLOCK).cast("bigint").alias(BLOCK), *summaries.keys())
        )
    return summ.groupBy(*keys).agg(
        *[_merge_agg(s.kind, F.col(n), F.col(BLOCK)).alias(n) for n, s in summaries.items()]
    )


def arrival_rank(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    name: str = "rank",
    width: int | None = None,
    initial: DataFrame | None = None,
) -> DataFrame:
    """Number each key's rows 1, 2, 3, ... in arrival order (hot-key safe)."""
    return running_fold(df, keys, order, {name: Summary("count", F.lit(1))}, width, initial)
