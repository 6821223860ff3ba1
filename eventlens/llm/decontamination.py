"""Find benchmark items that leaked into documents.

Every item is compared with document windows of its own length in words.
A window can only resemble an item if the two share a run of five words, so
windows are laid where such a run aligns them.  A SimHash fingerprint of the
window's shingles is then looked up among the items of that length: the 64
bits are cut into one block more than the allowed number of differing bits, so
any item within the radius agrees on at least one whole block.  Candidates are
verified with the exact weighted similarity of their shingles.

Everything runs in built-in functions; document texts are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.columns import bound, words
from eventlens.sources.storage import checkpointed
from eventlens.sources.tables import read_table

SHINGLE = 5
#: Most benchmark shingles that are broadcast to the scan of the documents; beyond it Spark joins by shuffle.
BROADCAST_SHINGLES = 2_000_000


def _shingles(text: Column) -> Column:
    """Hashes of all runs of five words of ``text``, in order; none for shorter texts."""
    runs = lambda tokens: F.transform(
        F.slice(tokens, 1, F.greatest(F.size(tokens) - (SHINGLE - 1), F.lit(0))),
        lambda w, i: F.xxhash64(w, *[F.get(tokens, i + k) for k in range(1, SHINGLE)]),
    )
    return bound(words(F.lower(text)), runs)


def _simhash(shingles: str) -> Column:
    """64-bit SimHash of an array column of hashes: each bit is the majority of that bit."""
    one = lambda b: F.call_function("shiftleft", F.lit(1).cast("long"), b)
    ones = lambda b: F.size(F.filter(shingles, lambda h: h.bitwiseAND(one(b)) != 0))
    bits = F.transform(
        F.sequence(F.lit(0), F.lit(63)),
        lambda b: F.when(2 * ones(b) > F.size(shingles), one(b)).otherwise(F.lit(0).cast("long")),
    )
    return F.aggregate(bits, F.lit(0).cast("long"), lambda a, x: a.bitwiseOR(x))


def _blocks(fingerprint: str, radius: int) -> Column:
    """``radius + 1`` (number, value) blocks that cover the 64 bits."""
    edges = [64 * k // (radius + 1) for k in range(radius + 2)]
    return F.array(
        *[
            F.struct(
                F.lit(k).alias("block"),
                F.shiftrightunsigned(fingerprint, a).bitwiseAND(F.lit((1 << (b - a)) - 1)).alias("value"),
            )
            for k, (a, b) in enumerate(zip(edges, edges[1:]))
        ]
    )


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Items with their shingles, the number of these and fingerprint.

    Items under five words say too little to be told from ordinary prose; they
    and null texts are left out.
    """
    return (
        benchmark.select("item_id", _shingles(F.col("text")).alias("item_shingles"))
        .where(F.size("item_shingles") > 0)
        .withColumn("length", F.size("item_shingles"))
        .withColumn("item_print", _simhash("item_shingles"))
    )


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.75, radius: int = 20) -> DataFrame:
    """One row per document and benchmark item found in it: ``doc_id``, ``item_id``, best ``similarity`` and ``start``.

    ``start`` is the word at which the most similar window begins.  The
    similarity is the weighted Jaccard coefficient of the five-word shingles,
    a shingle's weight being the number of its occurrences.  Fingerprints of
    sets this similar differ in about 11 of 64 bits, so the default radius
    leaves a wide margin.

    Case is ignored.  Null, empty and very short texts match nothing;
    repeated rows give one result; empty tables give an empty result.
    """
    items = checkpointed(benchmark_items(benchmark))
    anchors = items.select("length", F.posexplode("item_shingles").alias("item_at", "shingle")).distinct()
    if anchors.count() <= BROADCAST_SHINGLES:
        anchors = F.broadcast(anchors)
    shingled = docs.select("doc_id", F.xxhash64("text").alias("text"), _shingles(F.col("text")).alias("shingles"))
    # A shingle shared with an item fixes where a window of the item's length would start.
    windows = (
        shingled.select("*", F.posexplode_outer("shingles").alias("at", "shingle"))
        .join(anchors, "shingle")
        .withColumn("start", F.greatest(F.col("at") - F.col("item_at"), F.lit(0)))
        .withColumn("window", F.slice("shingles", F.col("start") + 1, F.col("length")))
        .groupBy("doc_id", "text", "length", "start")
        .agg(F.first("window").alias("window"))
    )
    prints = windows.withColumn("print", _simhash("window"))
    candidates = (
        prints.withColumn("b", F.explode(_blocks("print", radius)))
        .join(items.withColumn("b", F.explode(_blocks("item_print", radius))), ["length", "b"])
        .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= radius)
        .dropDuplicates(["doc_id", "text", "start", "item_id"])
    )
    times = lambda shingles, h: F.size(F.filter(shingles, lambda x: x == h))
    shared = F.aggregate(
        F.array_intersect("window", "item_shingles"),
        F.lit(0),
        lambda n, h: n + F.least(times("window", h), times("item_shingles", h)),
    )
    return (
        candidates.withColumn("shared", shared)
        .withColumn("similarity", F.col("shared") / (F.size("window") + F.size("item_shingles") - F.col("shared")))
        .where(F.col("similarity") >= similarity)
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("similarity", -F.col("start"))).alias("best"))
        .select("doc_id", "item_id", "best.similarity", (-F.col("best.col2")).alias("start"))
    )


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents of the table ``documents`` that hold an item of the table ``benchmark``."""
    return find_leaks(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def clean_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pipeline stage: the documents that hold no benchmark item.

    Nulls, empty texts and repeated rows are treated as in :func:`find_leaks`;
    further columns of any name come through unchanged.
    """
    leaks = find_leaks(docs, read_table(spark, base_dir, "benchmark")).select(F.col("doc_id").alias("leaking")).distinct()
    return docs.join(leaks, docs["doc_id"].eqNullSafe(leaks["leaking"]), "left_anti")
