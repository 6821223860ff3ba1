"""Interleave sources so that every stretch of the corpus has the target mix.

Each source's documents are cut into blocks.  A source with weight ``w`` is
owed one block every ``1 / w`` slots: its block ``j`` is released at slot
``floor(j / w)`` and due by ``ceil((j + 1) / w)``.  Filling each slot with the
released block that is due first (Pfair scheduling) keeps every source less
than one block away from its share of the slots at every point of the result.

The slots are planned over the whole length of the mix and rounded up once for
each source.  A source's slots therefore exceed its target by less than two
blocks, and fall short by at most one block per source, however long the mix.

Nothing is left out: the result is long enough for every document to appear,
and sources that would run out earlier start another pass.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.columns import literal_table, nested, ranked, unnested
from eventlens.sources.tables import read_table


def slot_shares(weights: dict[str, float], period: int) -> dict[str, int]:
    """Slots per ``period`` of each source: at least one, adding up to the period, by largest remainder."""
    whole = sum(weights.values())
    exact = {s: w / whole * (period - len(weights)) for s, w in weights.items()}
    shares = {s: 1 + int(x) for s, x in exact.items()}
    short = period - sum(shares.values())
    for s in sorted(exact, key=lambda s: (int(exact[s]) - exact[s], s))[:short]:
        shares[s] += 1
    return shares


def pfair_slots(shares: dict[str, int]) -> dict[str, list[int]]:
    """The slots that each source gets in one period, earliest deadline first among released blocks."""
    period = sum(shares.values())
    slots: dict[str, list[int]] = {s: [] for s in shares}
    due = lambda s, j: (-(-(j + 1) * period // shares[s]), s, j)
    waiting = [(0, *due(s, 0)) for s in shares]
    heapq.heapify(waiting)
    released: list[tuple[int, str, int]] = []
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            heapq.heappush(released, heapq.heappop(waiting)[1:])
        _, source, j = heapq.heappop(released)
        slots[source].append(slot)
        if j + 1 < shares[source]:
            heapq.heappush(waiting, ((j + 1) * period // shares[source], *due(source, j + 1)))
    return slots


def interleave(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    damping: float = 0.9,
    block_rows: int = 16,
    seed: int = 0,
) -> DataFrame:
    """Every row of ``docs`` with its ``pass`` from 0, ``block``, ``slot`` and ``position`` in the mix.

    ``weights`` gives the target share of each source; by default a source's
    share is its size to the power ``damping``, which lifts small sources.
    Weights must be positive.  Rows of a source come in a random order that
    depends only on ``seed`` and the rows.  Ordering by ``position`` gives the
    mix; only the last two blocks of a source can leave positions unused.

    A null source counts as the empty string; sources without a weight get the
    smallest one.  Repeated rows are separate rows, and an empty table gives
    an empty result.  Columns of the input named like a result are replaced.
    """
    spark = docs.sparkSession
    rows = nested(
        docs,
        source=F.coalesce(F.col("source").cast("string"), F.lit("")),
        doc_id=F.col("doc_id"),
        order=F.xxhash64(F.lit(seed), *docs.columns),
    )
    sizes = {r["source"]: r["count"] for r in rows.groupBy("source").count().collect()}  # one row per source
    given = weights or {s: n**damping for s, n in sizes.items()}
    targets = {s: given.get(s, min(given.values())) for s in sizes}
    if any(w <= 0 for w in targets.values()):
        raise ValueError("weights must be positive")
    whole = sum(targets.values())
    length = max((n * whole / targets[s] for s, n in sizes.items()), default=0)  # rows until every document has appeared
    plan = [{"source": s, "size": n, "wanted": max(n, int(length * targets[s] / whole))} for s, n in sizes.items()]
    plan_table = F.broadcast(literal_table(spark, plan, "source:string,size:bigint,wanted:bigint"))  # one row per source
    slots = pfair_slots(slot_shares(targets, int(length / block_rows) + 1 + len(sizes))) if sizes else {}
    schedule = spark.createDataFrame(
        pa.table(
            {
                "source": pa.array(np.repeat(np.array(list(slots), object), [len(x) for x in slots.values()]), pa.string()),
                "block": pa.array([j for x in slots.values() for j in range(len(x))], pa.int64()),
                "slot": pa.array([slot for x in slots.values() for slot in x], pa.int64()),
            }
        )
    )
    placed = ranked(rows, "source", "order", ["doc_id"], rows=max(sizes.values(), default=0)).join(plan_table, "source")
    again = F.expr("sequence(0L, (wanted - 1 - rank) div size)")
    place = F.col("rank") + F.col("pass") * F.col("size")
    scheduled = (
        placed.withColumn("pass", F.explode(again))
        .withColumn("place", place)
        .withColumn("block", F.expr(f"place div {block_rows}"))
        .join(schedule, ["source", "block"])
    )
    return unnested(
        scheduled,
        docs.columns,
        **{"pass": F.col("pass"), "block": F.col("block"), "slot": F.col("slot")},
        position=F.col("slot") * block_rows + F.col("place") % block_rows,
    )


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mixing schedule of the table ``documents``: a row for each time a document is used."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "source")
    return interleave(docs).select("doc_id", "source", "pass", "block", "slot", "position")


def mixed_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pipeline stage: the documents as often as the mix uses them, some of them in several passes.

    Nulls, empty sources and repeated rows are treated as in
    :func:`interleave`; further columns of any name come through unchanged.
    The rows are not sorted by position, since shards are shuffled anyway.
    """
    whole = docs.select("doc_id", "source", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))
    return interleave(whole).select("document.*")
