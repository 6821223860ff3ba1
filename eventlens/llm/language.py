"""Identify the language of texts with character language models.

Each language has an interpolated Kneser-Ney model of four characters, trained
on the labelled documents.  A text gets the language whose model needs the
fewest bits per character.  Texts that even the best model describes much
worse than that language's own documents are marked as rejected.

Spark counts the character sequences of all training texts.  The models keep
sequences that make up more than a fixed share of a language's characters, so
their size has a bound that does not depend on the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.sources.storage import checkpointed
from eventlens.sources.tables import read_table

ORDER = 4
UNKNOWN = "und"
#: Texts scored together, so that memory stays small whatever the batch size.
CHUNK_CHARS = 1_000_000

_NOT_LETTERS = re.compile(r"[\W\d_]+")


def letters(text: str | None) -> str:
    """The words of a text in lower case between single spaces; empty if it has no letter."""
    words = _NOT_LETTERS.sub(" ", (text or "").lower()).strip()
    return f" {words} " if any(c.isalpha() for c in words) else ""  # fractions and the like are no letters


def character_keys(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit key for each character and the three before it in its text, and where each text starts.

    A key holds 16 bits for each character, 0 before the start of the text;
    characters beyond the basic plane share one code.
    """
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.minimum(codes, 0xFFFF).astype(np.uint64)
    starts = np.cumsum([0] + [len(t) for t in texts])[:-1]
    place = np.arange(len(codes)) - np.repeat(starts, [len(t) for t in texts])
    keys = codes.copy()
    for back in range(1, ORDER):
        keys[back:] |= np.where(place[back:] >= back, codes[:-back], 0) << np.uint64(16 * back)
    return keys, starts


class CharacterModels:
    """Kneser-Ney models of several languages over sorted arrays of keys.

    ``keys[n]`` are the known sequences of ``n + 1`` characters and ``logs[n]``
    their log probabilities, one column per language.  ``contexts[n]`` and
    ``backoffs[n]`` give what a language leaves to shorter sequences.
    """

    def __init__(self, counts: pd.DataFrame, discount: float = 0.75):
        """``counts`` has ``lang``, ``key`` (sequences of four characters) and ``n``."""
        self.languages = sorted(counts["lang"].unique())
        levels = []
        for lang in self.languages:
            own = counts[counts["lang"] == lang]
            keys, n = own["key"].to_numpy().astype(np.uint64), own["n"].to_numpy(float)
            grams = []
            for order in range(ORDER, 0, -1):
                order_sorted = np.argsort(keys)
                grams.append((keys[order_sorted], n[order_sorted]))
                # Shorter sequences count the distinct characters seen before them.
                keys, n = np.unique(keys & np.uint64((1 << 16 * (order - 1)) - 1), return_counts=True)
                n = n.astype(float)
            levels.append(grams[::-1])
        self.keys = [np.unique(np.concatenate([g[n][0] for g in levels])) for n in range(ORDER)]
        self.contexts = [np.unique(k >> np.uint64(16)) for k in self.keys]
        self.logs, self.backoffs = [], []
        lower = np.full((1, len(levels)), 1 / 65536)
        for order in range(ORDER):
            keys, contexts = self.keys[order], self.contexts[order]
            at = np.searchsorted(contexts, keys >> np.uint64(16))
            seen = np.zeros((len(keys), len(levels)))
            for column, grams in enumerate(levels):
                seen[np.searchsorted(keys, grams[order][0]), column] = grams[order][1]
            total, kinds = np.zeros((2, len(contexts), len(levels)))
            np.add.at(total, at, seen)
            np.add.at(kinds, at, seen > 0)
            left = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
            if order:
                shorter = np.searchsorted(self.keys[order - 1], keys & np.uint64((1 << 16 * order) - 1))
                below = lower[shorter]
            else:
                below = lower
            chance = np.maximum(seen - discount, 0) / np.maximum(total, 1)[at] + left[at] * below
            self.logs.append(np.log(chance).astype(np.float32))
            self.backoffs.append(np.log(left).astype(np.float32))
            lower = chance

    def log_chances(self, keys: np.ndarray) -> np.ndarray:
        """Log probability of each key's last character after the others, one column per language."""
        found = np.zeros((len(keys), len(self.languages)), np.float32)
        open_ = np.arange(len(keys))
        for order in range(ORDER - 1, -1, -1):
            wanted = keys[open_] & np.uint64((1 << 16 * (order + 1)) - 1)
            known = self.keys[order]
            at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
            hit = known[at] == wanted
            found[open_[hit]] += self.logs[order][at[hit]]
            open_, wanted = open_[~hit], wanted[~hit]
            contexts = self.contexts[order]
            at = np.minimum(np.searchsorted(contexts, wanted >> np.uint64(16)), len(contexts) - 1)
            hit = contexts[at] == wanted >> np.uint64(16)
            found[open_[hit]] += self.backoffs[order][at[hit]]
        found[open_] += np.float32(np.log(1 / 65536))
        return found

    def cross_entropies(self, texts: list[str]) -> np.ndarray:
        """Mean negative log probability per character of each text (not empty) under each language."""
        results, group, size = [], [], 0
        for i, text in enumerate(texts):
            group.append(text)
            size += len(text)
            if size > CHUNK_CHARS or i == len(texts) - 1:
                keys, starts = character_keys(group)
                logs = np.add.reduceat(self.log_chances(keys), starts, axis=0)
                results.append(-logs / np.array([len(t) for t in group])[:, None])
                group, size = [], 0
        return np.concatenate(results) if results else np.empty((0, len(self.languages)))


def _count_characters(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            parts = [t for t in map(letters, texts) if t]
            for first in range(0, len(parts), 500):
                keys, n = np.unique(character_keys(parts[first : first + 500])[0], return_counts=True)
                yield pd.DataFrame({"lang": lang, "key": keys.astype(np.int64), "n": n})


def train(docs: DataFrame, least_share: float = 1e-6) -> CharacterModels:
    """Models of all languages of ``docs`` (``text``, ``lang``); rows with a null in either are ignored.

    Sequences under ``least_share`` of a language's characters are left out,
    so a language has at most ``1 / least_share`` of them.
    """
    labelled = docs.where("text is not null and lang is not null").select("lang", "text")
    counts = checkpointed(
        labelled.mapInPandas(_count_characters, "lang string, key long, n long").groupBy("lang", "key").agg(F.sum("n").alias("n"))
    )
    totals = counts.groupBy("lang").agg((F.sum("n") * least_share).alias("least"))
    return CharacterModels(counts.join(F.broadcast(totals), "lang").where("n >= least").select("lang", "key", "n").toPandas())


def identify(docs: DataFrame, learn_from: Column, sharpness: float = 8.0) -> DataFrame:
    """``lang_pred``, ``score`` and ``rejected`` for every row of ``docs`` (``doc_id``, ``text``, ``lang``).

    Only rows where ``learn_from`` holds are used to train and calibrate.
    ``score`` is the weight of the chosen language when the models' bits per
    character are compared.  A text is ``rejected`` if it needs more bits per
    character than 99.9 % of that language's training documents, and a tenth more on top.

    Texts that are null or have no letter get ``und`` with score 0, and so
    does everything when there is nothing to learn from.
    """
    spark = docs.sparkSession
    learned = docs.where(learn_from)
    models = None if learned.where("text is not null and lang is not null").isEmpty() else train(learned)
    shared = spark.sparkContext.broadcast(models)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        models = shared.value
        for batch in batches:
            result = batch[["doc_id", "learned", "lang"]].assign(lang_pred=UNKNOWN, score=0.0, bits=0.0)
            texts = [letters(t) for t in batch["text"]]
            some = np.flatnonzero([bool(t) for t in texts])
            if models is not None and len(some):
                costs = models.cross_entropies([texts[i] for i in some])
                best = costs.argmin(axis=1)
                lowest = costs[np.arange(len(some)), best]
                result.iloc[some, 3] = np.array(models.languages, object)[best]
                result.iloc[some, 4] = 1 / np.exp(sharpness * (lowest[:, None] - costs)).sum(axis=1)
                result.iloc[some, 5] = lowest / np.log(2)
            yield result

    as_text = F.col("doc_id").cast("string").alias("doc_id")  # pandas would turn integers beside nulls into floats
    scored = checkpointed(
        docs.select(as_text, "text", "lang", F.coalesce(learn_from, F.lit(False)).alias("learned"))
        .mapInPandas(predict, "doc_id string, learned boolean, lang string, lang_pred string, score double, bits double")
        .withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))
    )
    limits = (
        scored.where("learned and lang = lang_pred")
        .groupBy("lang_pred")
        .agg((1.1 * F.percentile_approx("bits", 0.999)).alias("limit"))
    )
    return scored.join(F.broadcast(limits), "lang_pred", "left").select(  # one row per language
        "doc_id", "lang_pred", "score", F.coalesce(F.col("bits") > F.col("limit"), F.lit(True)).alias("rejected")
    )


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document of the table ``documents``; a quarter of them is held out from training."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    held_out = lambda: F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    found = identify(docs, ~held_out())
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")
