"""Block widths for the hot-key-safe folds, from cheap single-column stats.

The folds cut rows into blocks of arrival order (or time).  Their width is
derived from a raw table's id or arrival-time column, which Spark reads
alone thanks to column pruning, instead of from the parsed feed, so sizing
the blocks never costs a second pass over the parsed data.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from eventlens.operators.running import DEFAULT_ROWS_PER_BLOCK, block_width_for
from eventlens.sources.tables import read_table


def id_width(
    spark: SparkSession, base_dir: str, table: str, col: str = "line_id", rows_per_block: int = DEFAULT_ROWS_PER_BLOCK
) -> int:
    """Width, in id units, of blocks of about ``rows_per_block`` rows of ``table``."""
    return block_width_for(read_table(spark, base_dir, table).select(col), col, rows_per_block)


def time_width_seconds(
    spark: SparkSession,
    base_dir: str,
    table: str,
    col: str = "arrived",
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
) -> int:
    """Width, in seconds, of time blocks holding about ``rows_per_block`` rows
    of ``table``, judged from its landing-time column."""
    secs = read_table(spark, base_dir, table).select(F.unix_seconds(F.col(col)).alias("_s"))
    return block_width_for(secs, "_s", rows_per_block)
