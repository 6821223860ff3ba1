"""Placing rows on partitions: by key, evenly, and per-task mapping.

These operators move rows between tasks without changing them and report
which partition holds each row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.running import Summary, running_fold


def key_by(df: DataFrame, key: str, partitions: int) -> DataFrame:
    """Hash-partition rows by ``key`` so equal keys share one partition; adds
    ``partition``, the index of the partition holding the row."""
    return df.repartition(partitions, F.col(key)).withColumn("partition", F.spark_partition_id())


def _slot_keys(df: DataFrame, partitions: int) -> DataFrame:
    """One small integer per target partition whose hash lands on that partition.

    ``repartition(n, col)`` places a row on ``pmod(hash(col), n)``; choosing,
    for every slot ``s``, a value whose hash lands on ``s`` lets a computed
    slot decide the partition exactly.  The table has ``partitions`` rows.
    """
    spark = df.sparkSession
    span = partitions * 64
    while True:
        cand = spark.range(span).select(
            F.col("id").alias("_slot_key"), F.pmod(F.hash(F.col("id")), F.lit(partitions)).alias("_slot")
        )
        table = cand.groupBy("_slot").agg(F.min("_slot_key").alias("_slot_key"))
        if table.count() == partitions:
            return table
        span *= 4


def rebalance(df: DataFrame, order: str, partitions: int, width: int | None = None) -> DataFrame:
    """Spread rows round-robin in ``order`` over ``partitions`` partitions.

    Row ``i`` in ``order`` goes to partition ``i mod partitions``, so the
    partitions' row counts differ by at most one whatever the key skew, and
    a retried task places its rows identically.  The global row number uses
    the block prefix (no single-task sort); the slot table broadcast here
    has exactly ``partitions`` rows.
    """
    numbered = running_fold(df, [], [order], {"_idx": Summary("count", F.lit(1))}, width=width, inclusive=False)
    slots = F.broadcast(_slot_keys(df, partitions))
    placed = numbered.withColumn("_slot", F.pmod(F.col("_idx"), F.lit(partitions)).cast("int")).join(
        slots, "_slot", "inner"
    )
    return (
        placed.repartition(partitions, F.col("_slot_key"))
        .withColumn("partition", F.spark_partition_id())
        .drop("_idx", "_slot", "_slot_key")
    )


def random_rebalance(df: DataFrame, row_id: str, partitions: int, seed: int = 42) -> DataFrame:
    """Spread rows over partitions by a seeded hash of ``row_id``: random-like
    but the same on every retry."""
    return df.repartition(partitions, F.xxhash64(F.col(row_id), F.lit(seed))).withColumn(
        "partition", F.spark_partition_id()
    )


def partition_map(
    df: DataFrame,
    fn: Callable[[pd.DataFrame, int], pd.DataFrame],
    schema: str,
    setup: Callable[[int], object] | None = None,
    teardown: Callable[[int, object], None] | None = None,
) -> DataFrame:
    """Map each Arrow batch with ``fn(batch, task_index)``, with per-task
    ``setup`` before the first row and ``teardown`` after the last one.

    ``teardown`` runs even when the task fails.  ``task_index`` is the
    partition the task processes.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        task = ctx.partitionId() if ctx is not None else 0
        resource = setup(task) if setup is not None else None
        try:
            for batch in batches:
                yield fn(batch, task)
        finally:
            if teardown is not None:
                teardown(task, resource)

    return df.mapInPandas(run, schema)


def add_one(batch: pd.DataFrame, task: int) -> pd.DataFrame:
    """The per-task map of the increment job: ``value = vc + 1`` and the task index."""
    return pd.DataFrame(
        {
            "seq": batch["seq"].astype("int64"),
            "value": batch["vc"].astype("int64") + 1,
            "task": pd.Series([task] * len(batch), dtype="int32"),
        }
    )
