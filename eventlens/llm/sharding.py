"""Uniform shuffle of a corpus into shards of exact size.

Sending every row to a random shard leaves the shards uneven.  Here the
number of rows that each local partition sends to each shard is drawn first,
from the distribution that a perfectly uniform shuffle would have: a matrix of
counts whose rows add up to the partitions and whose columns add up to the
shards (multivariate hypergeometric).  Rows are then permuted within their
partition, cut by the matrix, exchanged, and permuted again within the shard.

All randomness comes from ``seed`` and from hashes of the rows, so a task
that runs again after an executor is lost makes the same choices.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from eventlens.llm.columns import literal_table, nested, ranked, unnested
from eventlens.sources.tables import read_table


def _hypergeometric(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` items are good, drawn without replacement from ``good`` and ``bad`` ones."""
    if good + bad < 10**9:  # NumPy's own limit
        return int(rng.hypergeometric(good, bad, drawn))
    log_choose = lambda n, k: math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
    low, high = max(0, drawn - bad), min(good, drawn)
    left = mode = min(high, max(low, (drawn + 1) * (good + 1) // (good + bad + 2)))
    p = math.exp(log_choose(good, mode) + log_choose(bad, drawn - mode) - log_choose(good + bad, drawn))
    below = above = p
    right, u = mode, rng.random() - p
    while u > 0 and (left > low or right < high):  # walk out from the most likely count
        if left > low:
            below *= left * (bad - drawn + left) / ((good - left + 1) * (drawn - left + 1))
            left, u = left - 1, u - below
            if u <= 0:
                return left
        if right < high:
            above *= (good - right) * (drawn - right) / ((right + 1) * (bad - drawn + right + 1))
            right, u = right + 1, u - above
            if u <= 0:
                return right
    return mode


def communication_matrix(partitions: list[int], shards: int, seed: int) -> list[list[int]]:
    """Rows that each partition sends to each shard; shard sizes differ by one at most."""
    rng, total = np.random.default_rng(seed), sum(partitions)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = []
    for size in partitions:
        row, rest = [], sum(room)
        for s in range(shards):
            rest -= room[s]
            row.append(_hypergeometric(rng, room[s], rest, size - sum(row)) if size > sum(row) else 0)
        room = [r - n for r, n in zip(room, row)]
        matrix.append(row)
    return matrix


def shuffle_into_shards(docs: DataFrame, shards: int = 24, seed: int = 0, partition_rows: int = 200_000) -> DataFrame:
    """Every row of ``docs`` with its ``shard`` and its ``slot``, the place in the shard from 0.

    ``docs`` has ``doc_id`` and ``text``.  Only one count per local partition
    of about ``partition_rows`` rows goes through the driver.

    Nulls are hashed like other values, so rows with a null id or text are
    placed too; repeated rows are separate rows.  An empty table gives an
    empty result.  Columns of the input named ``shard``, ``slot``, ``size`` or
    ``text_crc32`` are replaced.
    """
    text = F.encode(F.coalesce(F.col("text"), F.lit("")), "UTF-8")
    rows = nested(
        docs,
        doc_id=F.col("doc_id"),
        size=(F.octet_length(text) + 8).cast("long"),
        text_crc32=F.crc32(text),
    ).withColumn("place", F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text_crc32"), F.col("size")))
    total = docs.count()
    parts = max(1, -(-total // partition_rows))
    rows = rows.withColumn("part", F.pmod("place", F.lit(parts)).cast("int"))

    sizes = dict(rows.groupBy("part").count().collect())
    matrix = communication_matrix([sizes.get(p, 0) for p in range(parts)], shards, seed)
    ends = [{"part": p, "ends": np.cumsum(row).tolist()} for p, row in enumerate(matrix)]
    cuts = F.broadcast(literal_table(docs.sparkSession, ends, "part:int,ends:array<bigint>"))  # a row per partition

    # Copies of a row have equal hashes, so rows are numbered first and permuted by their numbers.
    numbered = lambda step: F.xxhash64(F.lit(seed), F.lit(step), F.col("part"), F.col("number"))
    sent = (
        rows.withColumn("number", F.row_number().over(W.partitionBy("part").orderBy("place", "doc_id", "text_crc32", "size")))
        .withColumn("local", F.row_number().over(W.partitionBy("part").orderBy(numbered("local"), "number")) - 1)
        .join(cuts, "part")
        .withColumn("shard", F.size(F.filter("ends", lambda end: end <= F.col("local"))))
        .withColumn("order", numbered("shard"))
        .drop("ends", "local", "number", "part", "place")
    )
    placed = ranked(sent, "shard", "order", ["doc_id", "text_crc32", "size"], rows=total // shards)
    results = {c: F.col(c) for c in ("size", "text_crc32", "shard")}
    return unnested(placed, docs.columns, **results, slot=F.col("rank").cast("long"))


def document_shards(spark: SparkSession, base_dir: str, shards: int = 24) -> DataFrame:
    """Shard and slot of every document of the table ``documents``."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return shuffle_into_shards(docs, shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def sharded_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pipeline stage: the documents with their shard and slot; odd rows are placed as in :func:`shuffle_into_shards`."""
    return shuffle_into_shards(docs)
