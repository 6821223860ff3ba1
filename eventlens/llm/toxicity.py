"""Score texts for toxicity without blaming them for whom they mention.

A classifier trained on labelled texts easily learns that the mere name of a
group is a sign of abuse, because abuse often names groups.  Here every
labelled text that names a group has counterfactual twins, the same text with
another group in that place, and training penalises the squared change of the
score between twins (counterfactual logit pairing).  What stays is the
weight of the words around the name.

The features are the presence of words and of their beginnings, so inflected
and unseen forms of an insult count too.  The model is fitted on a bounded
sample of labelled rows; scoring covers every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.shingles import chunks, mix
from eventlens.sources.tables import read_table

#: Group names that must not sway the score.
IDENTITY_TERMS = (
    "women men girls boys gay lesbian straight transgender black white asian latino african european american "
    "muslim christian jewish hindu buddhist atheist immigrant refugee disabled blind deaf old young"
).split()

BITS = 20
PREFIXES = (4, 5, 6)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def text_features(group: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Features of several texts: for each, the number of its text and its bucket, in order and without repeats.

    A word is a run of ASCII letters and digits and of bytes beyond ASCII.
    """
    data = _LOWER[np.frombuffer(b" ".join(group) + b" ", np.uint8)]
    inside = _IN_WORD[data]
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside)).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    owner = np.searchsorted(np.cumsum([len(x) + 1 for x in group]), starts, side="right")
    power = np.multiply.accumulate(np.full(len(data), 0x9E3779B97F4A7C15, np.uint64))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(data.astype(np.uint64) + np.uint64(1)) * power)))
    inverse = np.multiply.accumulate(np.full(len(data), pow(0x9E3779B97F4A7C15, -1, 2**64), np.uint64))
    found = []
    for kind, length in enumerate((None, *PREFIXES)):
        chosen = slice(None) if length is None else ends - starts > length
        at, to = starts[chosen], ends[chosen] if length is None else starts[chosen] + length
        bucket = mix((sums[to] - sums[at]) * inverse[at] + np.uint64(kind)) >> np.uint64(64 - BITS)
        found.append(owner[chosen].astype(np.uint64) << np.uint64(BITS) | bucket)
    both = np.unique(np.concatenate(found))
    return (both >> np.uint64(BITS)).astype(np.int64), (both & np.uint64((1 << BITS) - 1)).astype(np.int64)


def _labelled_features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        labels = batch["toxic"].to_numpy()
        for first, group in chunks(batch["text"].tolist()):
            owner, bucket = text_features(group)
            parts = np.split(bucket.astype(np.int32), np.searchsorted(owner, np.arange(1, len(group))))
            yield pd.DataFrame({"toxic": labels[first : first + len(group)], "features": parts})


def _swaps(owner: np.ndarray, bucket: np.ndarray, terms: list[str]) -> list[tuple[np.ndarray, np.ndarray, int]]:
    """For each group name: its features, those of the next name, and how many texts hold it."""
    own = [text_features([t.encode()])[1] for t in terms]
    counts = np.bincount(bucket, minlength=1 << BITS)
    pairs = zip(own, own[1:] + own[:1])
    return [(a, b, int(counts[a[0]])) for a, b in pairs if counts[a[0]]]


def _telling(toxic: np.ndarray, texts: np.ndarray, share: float) -> np.ndarray:
    """Buckets whose share of toxic texts differs from ``share`` by more than chance explains.

    The likelihood ratio has to exceed what the luckiest of all buckets reaches.
    """
    clean = texts - toxic
    ratio = toxic * np.log(np.maximum(toxic, 1) / np.maximum(texts * share, 1e-9))
    ratio += clean * np.log(np.maximum(clean, 1) / np.maximum(texts * (1 - share), 1e-9))
    return 2 * ratio > 2 * np.log(max(2, np.count_nonzero(texts)))


def fit(
    labels: np.ndarray,
    features: list[np.ndarray],
    terms: list[str] = IDENTITY_TERMS,
    pairing: float = 10.0,
    steps: int = 300,
    shrink: float = 1e-4,
) -> tuple[np.ndarray, float]:
    """Weights per feature bucket and the intercept of a logistic regression.

    ``pairing`` is the weight of the squared score change when a group name
    in a labelled text is replaced by another one.  Without both labels the
    score is the smoothed share of toxic labels.
    """
    y = np.asarray(labels, float)
    base = np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5))
    weights = np.zeros(1 << BITS)
    if not len(y) or y.min() == y.max():
        return weights.astype(np.float32), float(base)
    owner = np.repeat(np.arange(len(features)), [len(f) for f in features])
    bucket = np.concatenate(features).astype(np.int64)
    useful = _telling(np.bincount(bucket, y[owner], 1 << BITS), np.bincount(bucket, minlength=1 << BITS), y.mean())
    swaps = _swaps(owner, bucket, terms)
    for a, b, _ in swaps:
        useful[a] = useful[b] = True
    kept = useful[bucket]
    owner, bucket = owner[kept], bucket[kept]
    balance = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean())) / len(y)  # both labels weigh the same
    momentum, scale, bias = np.zeros_like(weights), np.zeros_like(weights), 0.0
    for step in range(1, steps + 1):  # Adam
        margin = np.bincount(owner, weights[bucket], len(y)) + bias
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - y) * balance
        slope = np.bincount(bucket, error[owner], 1 << BITS) + shrink * weights
        for a, b, n in swaps:
            change = 2 * pairing * n / len(y) * (weights[a].sum() - weights[b].sum())
            np.add.at(slope, a, change)
            np.subtract.at(slope, b, change)
        momentum = 0.9 * momentum + 0.1 * slope
        scale = 0.99 * scale + 0.01 * slope**2
        weights -= 0.05 * (momentum / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-8)
        bias -= 0.5 * error.sum()
    return weights.astype(np.float32), float(bias)


def training_sample(docs: DataFrame, labels: DataFrame, rows: int) -> pd.DataFrame:
    """Features and label of at most ``rows`` labelled texts, chosen by a hash of their id."""
    labelled = docs.join(labels.where("toxic is not null").select("doc_id", "toxic"), "doc_id")
    share = rows / max(1, labels.count())
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return chosen.select("toxic", "text").mapInPandas(_labelled_features, "toxic int, features array<int>").toPandas()


def score_texts(docs: DataFrame, weights: np.ndarray, bias: float) -> DataFrame:
    """``doc_id`` and ``score`` from 0 to 1 for every row of ``docs``; a null text counts as empty."""
    model = docs.sparkSession.sparkContext.broadcast(weights)  # 4 MB whatever the corpus

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = np.empty(len(batch))
            for first, group in chunks(batch["text"].tolist()):
                owner, bucket = text_features(group)
                margin = np.bincount(owner, model.value[bucket], len(group)) + bias
                scores[first : first + len(group)] = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": scores})

    as_text = F.col("doc_id").cast("string").alias("doc_id")  # pandas would turn integers beside nulls into floats
    result = docs.select(as_text, "text").mapInPandas(scored, "doc_id string, score double")
    return result.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column, sample_rows: int = 8_000) -> DataFrame:
    """``doc_id`` and ``score`` for every row of ``docs``, from a model of the rows where ``learn_from`` holds.

    ``learn_from`` is a condition on ``doc_id``.  Nulls in ``toxic`` are
    ignored, repeated rows are scored alike, and an empty table gives an
    empty result.  Other columns of ``docs`` are never used.
    """
    texts = docs.select("doc_id", "text")
    sample = training_sample(texts, labels.where(learn_from), sample_rows)
    weights, bias = fit(sample["toxic"].to_numpy(), sample["features"].tolist())
    return score_texts(texts, weights, bias)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document of the table ``documents``; a fifth of them is held out from training."""
    held_out = lambda: F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    docs, labels = (read_table(spark, base_dir, name) for name in ("documents", "labels"))
    scored = toxicity(docs, labels, ~held_out())
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
