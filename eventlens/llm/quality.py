"""Quality rules whose thresholds come from the corpus itself.

Fixed cut-offs suit one language or one source and misjudge the next.  Here
each (language, source) group gets its own limits: a mergeable quantile
sketch summarises every statistic over the group's documents, and a document
is rejected when a statistic lies far outside the group's middle half.
Groups with few documents borrow the merged sketch of their language, and
rare languages that of the whole corpus.

All work is done with built-in functions.  Texts are never shuffled; what is
shuffled is one sketch per group and task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from eventlens.llm.columns import bound, unnested, words
from eventlens.sources.storage import checkpointed
from eventlens.sources.tables import read_table

#: Most (language, source) groups whose limits are broadcast; beyond it Spark joins by shuffle.
BROADCAST_GROUPS = 20_000
SYMBOLS = "#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

#: Statistic -> smallest distance from the median that can reject a document.
#: It keeps groups whose documents are all alike from rejecting small deviations.
STATISTICS = {
    "chars_per_word": 2.0,
    "symbols_per_word": 0.1,
    "repeated_share": 0.4,
    "dup_lines_per_word": 0.02,
    "upper_share": 0.2,
}


def _repeated_words(tokens: Column) -> Column:
    """Words lying in a 3-word window that occurs at least twice in ``tokens``."""
    left = lambda v, n: F.call_function("shiftleft", v, n)

    def count(x: Column) -> Column:
        # A window is one long: its hash above, its position in the lowest bits.  Sorted, equal
        # windows are neighbours, so long texts cost n log n.
        tokens, bits = x.tokens, x.bits
        windows = F.transform(
            F.slice(tokens, 1, F.greatest(F.size(tokens) - 2, F.lit(0))),
            lambda w, i: left(F.xxhash64(w, F.get(tokens, i + 1), F.get(tokens, i + 2)), bits).bitwiseOR(i),
        )
        equal = lambda v, w: F.call_function("shiftright", v.bitwiseXOR(w), bits) == 0  # null beyond the end
        pair = lambda s: lambda w, j: F.when(equal(w, F.get(s, j + 1)), F.array(w, F.get(s, j + 1)))
        twice = lambda s: F.flatten(F.filter(F.transform(s, pair(s)), lambda both: both.isNotNull()))
        place = lambda w: w.bitwiseAND(left(F.lit(1).cast("long"), bits) - 1)
        covered = F.transform(F.transform(bound(F.sort_array(windows), twice), place), lambda i: F.array(i, i + 1, i + 2))
        return F.size(F.array_distinct(F.flatten(covered)))

    sized = lambda t: F.struct(t.alias("tokens"), F.length(F.bin(F.size(t))).alias("bits"))
    return bound(bound(tokens, sized), count).cast("long")


def text_statistics(docs: DataFrame, carried: list[str]) -> DataFrame:
    """``COUNTS`` and the judged ``STATISTICS`` of each document; a null text counts as empty.

    The columns ``carried`` come along in the struct ``row``, language and
    source also by name, with the empty string for null.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    group = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    counted = (
        docs.select(
            F.struct(*[F.col(f"`{c}`") for c in carried]).alias("row"), group("lang"), group("source"), text.alias("text")
        )
        .withColumn("tokens", words(F.col("text")))
        .withColumn("lines", F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
        .select(
            "row",
            "lang",
            "source",
            F.size("tokens").cast("long").alias("n_words"),
            F.length(F.array_join("tokens", "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace("text", rf"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            _repeated_words(F.col("tokens")).alias("n_repeat_words"),
            F.length(F.regexp_replace("text", r"[^\p{Lu}]+", "")).alias("n_upper"),
        )
    )
    per = lambda value, whole: F.col(value) / F.greatest(F.col(whole), F.lit(1)).cast("double")
    return counted.select(
        "row",
        "lang",
        "source",
        *COUNTS,
        per("word_chars", "n_words").alias("chars_per_word"),
        per("n_symbols", "n_words").alias("symbols_per_word"),
        per("n_repeat_words", "n_words").alias("repeated_share"),
        per("n_dup_lines", "n_words").alias("dup_lines_per_word"),
        per("n_upper", "word_chars").alias("upper_share"),
    )


def base_failed(min_words: int = 50) -> Column:
    """Texts that no threshold has to judge: too short, or mostly repeated."""
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def group_limits(stats: DataFrame, min_docs: int = 200, spread: float = 4.0) -> DataFrame:
    """One row per (language, source): a lower and an upper limit of each statistic.

    Only documents that pass the base rules count.  A limit lies ``spread`` times the
    interquartile range beyond the quartiles, and at least the statistic's
    smallest distance from the median.  Groups under ``min_docs`` documents
    use the sketch merged over their language, or over everything.
    """
    names = list(STATISTICS)
    sketches = checkpointed(
        stats.groupBy("lang", "source").agg(
            F.count_if(~F.col("base_failed")).alias("n"),
            *[F.kll_sketch_agg_double(F.when(~F.col("base_failed"), F.col(c))).alias(c) for c in names],
        )
    )
    lang, corpus = W.partitionBy("lang"), W.partitionBy()  # one row per group, never per document
    limits = sketches.select(
        "*",
        F.sum("n").over(lang).alias("lang_n"),
        *[F.kll_merge_agg_double(c).over(lang).alias(f"lang_{c}") for c in names],
        *[F.kll_merge_agg_double(c).over(corpus).alias(f"all_{c}") for c in names],
    )
    columns = ["lang", "source"]
    for c, least in STATISTICS.items():
        sketch = (
            F.when(F.col("n") >= min_docs, F.col(c))
            .when(F.col("lang_n") >= min_docs, F.col(f"lang_{c}"))
            .otherwise(F.col(f"all_{c}"))
        )
        low, mid, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.5, 0.75))
        beyond = spread * (high - low)
        columns += [
            F.least(low - beyond, mid - least).alias(f"{c}_low"),
            F.greatest(high + beyond, mid + least).alias(f"{c}_high"),
        ]
    limits = limits.select(*columns)
    return F.broadcast(limits) if sketches.count() <= BROADCAST_GROUPS else limits


def judge(docs: DataFrame, carried: list[str] | None = None, min_docs: int = 200, spread: float = 4.0) -> DataFrame:
    """Every document with its counts, ``base_failed`` and ``kept``.

    ``carried`` names the columns of ``docs`` to return, all by default.
    Without ``text`` among them the statistics are checkpointed, and texts are
    read only once.

    Nulls: a null text has no words and fails the base rules; a null language
    or source forms a group with the empty string.  Repeated rows are judged
    alike.  Columns of the input named like a result are replaced.
    """
    carried = docs.columns if carried is None else carried
    stats = text_statistics(docs, carried).withColumn("base_failed", base_failed())
    if "text" not in carried:
        stats = checkpointed(stats)
    limits = group_limits(stats, min_docs, spread)
    within = F.lit(True)
    for c in STATISTICS:
        within = within & F.col(c).between(F.col(f"{c}_low"), F.col(f"{c}_high"))
    kept = F.when(F.col("base_failed"), False).otherwise(F.coalesce(within, F.lit(False)))
    judged = stats.join(limits, ["lang", "source"], "left")
    return unnested(judged, carried, **{c: F.col(c) for c in COUNTS}, base_failed=F.col("base_failed"), kept=kept)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The counts and the verdict of every document of the table ``documents``."""
    return judge(read_table(spark, base_dir, "documents"), ["doc_id"])


def good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pipeline stage: the documents that pass the quality rules.

    Nulls, empty and very long texts and repeated rows are judged as in
    :func:`judge`; further columns of any name come through unchanged, and an
    empty table stays empty.
    """
    whole = docs.select("doc_id", "text", "lang", "source", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))
    return judge(whole, ["document", "text"]).where("kept").select("document.*")
