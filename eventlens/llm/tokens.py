"""Count the tokens of texts under a byte-level byte-pair vocabulary, without producing them.

A vocabulary of this kind lists pairs of symbols in order of rank.  A piece of
text starts as one symbol per byte, and the adjacent pair of lowest rank is
merged until no listed pair is left.  The pairs wait in a heap and the symbols
form a linked list, so a piece of n bytes takes n log n steps.  Every merge
removes one symbol, so the count is the number of bytes less the merges.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.sources.tables import read_table

#: Merges never cross the ends of these pieces of a text.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    r"| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)

#: Vocabulary files write a byte as the printable character of that code, and the other bytes as characters from 256 on.
_HIDDEN = [b for b in range(256) if chr(b) == " " or not chr(b).isprintable()]
BYTE_SYMBOLS = {b: chr(256 + place) for place, b in enumerate(_HIDDEN)}

_LOW = (1 << 32) - 1


class PieceCounts(dict):
    """Number of tokens by piece of text, counted when a piece is first met.

    ``alphabet`` has the symbol of each byte.  ``ranks`` gives the rank of a
    pair of symbols, packed as ``left << 32 | right``, and ``merged`` the
    symbol that the pair of a rank becomes.  Frequent pieces are counted once;
    the memory is emptied when it holds ``room`` pieces, and pieces over 100
    characters are not kept.
    """

    def __init__(self, alphabet: list[int], ranks: dict[int, int], merged: list[int], room: int = 500_000):
        super().__init__()
        self.alphabet, self.ranks, self.merged, self.room = alphabet, ranks, merged, room

    def __missing__(self, piece: str) -> int:
        count = self.merged_length(piece.encode("utf-8", "surrogatepass"))
        if len(piece) <= 100:
            if len(self) >= self.room:
                self.clear()
            self[piece] = count
        return count

    def merged_length(self, piece: bytes) -> int:
        """Number of symbols of ``piece`` once no listed pair is left."""
        size, ranks, merged = len(piece), self.ranks, self.merged
        symbols = [self.alphabet[b] for b in piece]
        symbols.append(-1)  # stands for the end and for merged places; it is in no pair
        before, after = list(range(-1, size)), list(range(1, size + 2))
        heap = []  # rank << 32 | place
        for place in range(size):
            rank = ranks.get(symbols[place] << 32 | symbols[place + 1])
            if rank is not None:
                heap.append(rank << 32 | place)
        heapify(heap)
        merges = 0
        while heap:
            entry = heappop(heap)
            rank, place = entry >> 32, entry & _LOW
            follower = after[place]
            if ranks.get(symbols[place] << 32 | symbols[follower]) != rank:
                continue  # one of the two has been merged since
            symbols[place] = symbol = merged[rank]
            symbols[follower] = -1
            after[place] = follower = after[follower]
            before[follower] = place
            merges += 1
            rank = ranks.get(symbol << 32 | symbols[follower])
            if rank is not None:
                heappush(heap, rank << 32 | place)
            left = before[place]
            if left >= 0:
                rank = ranks.get(symbols[left] << 32 | symbol)
                if rank is not None:
                    heappush(heap, rank << 32 | left)
        return size - merges


class TokenCounter:
    """Counts the tokens of texts as the library ``tokenizers`` does for the same file.

    The strings of special tokens count as one token each.  Only files of
    byte-level pairs that leave the text as it is are accepted.
    """

    def __init__(self, vocabulary: dict):
        model, splitter = vocabulary["model"], vocabulary["pre_tokenizer"] or {}
        byte_level = splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True) and not splitter["add_prefix_space"]
        if model["type"] != "BPE" or not byte_level or vocabulary["normalizer"] or model.get("ignore_merges"):
            raise ValueError("the file does not hold a plain byte-level byte-pair vocabulary")
        symbols = model["vocab"]
        pairs = [tuple(p.split(" ")) if isinstance(p, str) else tuple(p) for p in model["merges"]]
        alphabet = [symbols[BYTE_SYMBOLS.get(b, chr(b))] for b in range(256)]
        ranks = {symbols[left] << 32 | symbols[right]: rank for rank, (left, right) in enumerate(pairs)}
        self.tables = alphabet, ranks, [symbols[left + right] for left, right in pairs]
        special = sorted((t["content"] for t in vocabulary["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")
        self.counts = PieceCounts(*self.tables)

    def __getstate__(self) -> dict:
        return {"tables": self.tables, "special": self.special}

    def __setstate__(self, state: dict) -> None:
        self.__dict__ |= state | {"counts": PieceCounts(*state["tables"])}

    def count(self, text: str | None) -> int:
        """Number of tokens of ``text``; 0 for null."""
        parts = self.special.split(text or "")
        return len(parts) - 1 + sum(self.counts[m[0]] for part in parts for m in PIECES.finditer(part))


def token_count(spark: SparkSession, vocabulary_file: str) -> Column:
    """A function from a column of texts to their numbers of tokens.

    ``vocabulary_file`` is read where this is called; the tasks receive its
    pairs, whose number does not depend on the texts.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(TokenCounter(json.load(file)))

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = shared.value
        for texts in batches:
            yield pd.Series([counter.count(text) for text in texts], dtype="int64")

    return counted


def count_tokens(docs: DataFrame, vocabulary_file: str, limit: int = 512) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` for every row of ``docs`` (``doc_id``, ``text``).

    A null text counts as empty and has no tokens.  Repeated rows and null ids
    stay as they are, other columns are not read, and an empty table gives an
    empty result.  Memory grows with the longest run of letters, digits, signs
    or blanks, by about 200 bytes for each of its bytes, not with the text.
    """
    tokens = token_count(docs.sparkSession, vocabulary_file)
    counted = docs.select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        tokens("text").alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_tokens(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document of the table ``documents``, to find texts beyond a context of 512 tokens.

    The vocabulary is ``byte_bpe_50k.json`` in ``tokenizer_dir``, by default the folder that
    the environment variable ``TOKENIZER_DIR`` names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(read_table(spark, base_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"))
