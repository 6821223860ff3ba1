"""What each quality filter removes, in every order in which the filters could run.

Filters overlap, so what one of them removes depends on those before it.  A
document that fails some of the filters survives exactly the sets of filters
that contain none of those.  With five filters there are 32 sets, so a
document becomes a 32-bit word with one bit for each set it survives, and the
number of survivors of every set is the number of ones at each bit position.
Those 32 counts answer all questions about all 120 orders.

The ones are counted for many words at once: three words of equal weight are
replaced by their bitwise sum and a carry of double weight until two are left.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from eventlens.sources.storage import checkpointed
from eventlens.sources.tables import read_table

#: A: under 100 words.  B: under 80 % of the words are distinct.  C: over 10 % capitals.  D: a symbol.  E: a copy.
FILTERS = "ABCDE"
SETS = 1 << len(FILTERS)
COPY = 1 << FILTERS.index("E")

#: By the filters a document fails (one bit each): a bit for each set of filters that it survives.
SURVIVED = np.array([sum(1 << kept for kept in range(SETS) if not kept & failed) for failed in range(SETS)], np.uint32)

CAPITALS = bytes(range(65, 91))
SYMBOLS = b"#$%&*|"


def positional_counts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit ``words`` have a one at each bit position, lowest bit first."""
    counts, weight = np.zeros(32, np.int64), 1
    while len(words):
        carries = [words[:0]]
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[: 3 * third].reshape(3, third)
            carries.append(a & b | c & (a ^ b))
            words = np.concatenate((a ^ b ^ c, words[3 * third :]))
        bits = np.unpackbits(words.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
        counts += weight * bits.sum(axis=0, dtype=np.int64)
        words, weight = np.concatenate(carries), 2 * weight
    return counts


def _count_survivors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for part, rows in batch.groupby("part"):
            words = SURVIVED[rows["failed"].to_numpy()]
            good, toxic = (positional_counts(words[rows[label].to_numpy(bool)]) for label in ("good", "toxic"))
            yield pd.DataFrame(
                {"part": part, "kept": np.arange(SETS), "n": positional_counts(words), "good": good, "toxic": toxic}
            )


def filter_interactions(judged: DataFrame) -> DataFrame:
    """For each part, order of the filters and step: what that step keeps, removes and costs.

    ``judged`` has one row per document: ``part`` (not null), ``failed`` (one
    bit for each filter that it fails, A lowest) and the conditions ``good`` and
    ``toxic``.  ``removed`` counts the documents that this step takes out,
    ``redundant`` those failing its filter that were gone already, and
    ``unique_fails`` those that fail no other filter.  ``shapley`` is what the
    filter removes, summed over all orders.  A part without documents has no rows.
    """
    counts = judged.mapInPandas(_count_survivors, "part string, kept int, n long, good long, toxic long")
    counts = counts.groupBy("part", "kept").agg(*[F.sum(c).alias(c) for c in ("n", "good", "toxic")])
    survivors = counts.groupBy("part").agg(F.sort_array(F.collect_list(F.struct("kept", "n", "good", "toxic"))).alias("s"))  # 32 each
    steps = []
    for order in permutations(FILTERS):
        before = 0
        for step, name in enumerate(order, 1):
            own = 1 << FILTERS.index(name)
            steps.append({"filter_order": "".join(order), "step": step, "filter": name, "own": own, "before": before})
            before |= own
    schema = "array<struct<filter_order string, step int, filter string, own int, before int>>"
    rows = survivors.select("part", "s", F.inline(F.from_json(F.lit(json.dumps(steps)), schema)))

    def left(count: str, kept: Column) -> Column:
        return F.get("s", kept).getField(count)

    own, before = F.col("own"), F.col("before")
    after = before.bitwiseOR(own)
    removed = left("n", before) - left("n", after)
    others = F.lit(SETS - 1) - own
    result = rows.select(
        "part",
        "filter_order",
        "step",
        "filter",
        left("n", after).alias("kept"),
        removed.alias("removed"),
        (left("n", F.lit(0)) - left("n", own) - removed).alias("redundant"),
        (left("n", others) - left("n", F.lit(SETS - 1))).alias("unique_fails"),
        (left("good", before) - left("good", after)).alias("good_lost"),
        (left("toxic", before) - left("toxic", after)).alias("toxic_lost"),
    )
    return result.withColumn("shapley", F.sum("removed").over(W.partitionBy("part", "filter")))


def judge_texts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """The filters A to D that each text fails, and its digest; null counts as empty."""
    for texts in batches:
        failed, digests = [], []
        for text in texts:
            text = text or ""
            data = text.encode("utf-8", "surrogatepass")
            words = data.split()
            rules = (
                len(words) < 100,
                100 * len(set(words)) < 80 * len(words),
                100 * (len(data) - len(data.translate(None, CAPITALS))) > 10 * len(text),
                len(data) > len(data.translate(None, SYMBOLS)),
            )
            failed.append(sum(1 << bit for bit, fails in enumerate(rules) if fails))
            digests.append(hashlib.sha256(data).digest())
        yield pd.DataFrame({"failed": np.array(failed, np.int32), "digest": digests})


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part``, ``failed``, ``good`` and ``toxic`` for every row of ``docs`` (``doc_id``, ``text``, ``lang``).

    A document fails filter E if a smaller ``doc_id`` has the same text.  Rows
    that share an id are no copies of each other, and a null id is neither
    smaller nor larger than others and has no labels.  The part is the language, an empty string
    for null.  A document is ``good`` or ``toxic`` if any row of ``labels``
    says so.  Other columns are not read.

    Copies are found by their smallest id, not by joining them with each
    other, so a text that fills a third of the table burdens no single task.
    """
    judge = F.pandas_udf(judge_texts, "failed int, digest binary")
    judged = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), judge("text").alias("verdict"))
    judged = checkpointed(judged.select("doc_id", "part", "verdict.*"))
    firsts = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    joined = judged.join(firsts, ["doc_id", "digest"], "left").join(marks, "doc_id", "left")
    copy = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return joined.select(
        "part",
        F.when(copy, F.col("failed") + COPY).otherwise(F.col("failed")).alias("failed"),
        *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")],
    )


def document_filter_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """What five text filters remove from the table ``documents``, by language and order of the filters."""
    docs, labels = (read_table(spark, base_dir, name) for name in ("documents", "labels"))
    return filter_interactions(judge_documents(docs, labels))
