"""Token counts against the library that reads the same vocabulary."""

import json
import os
import random

import pytest
from tokenizers import Tokenizer

from eventlens.llm.tokens import TokenCounter, count_tokens


@pytest.fixture(scope="module")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def odd_texts():
    """Invented texts of letters, blanks, signs, several scripts and special strings."""
    rng = random.Random(3)
    alphabet = "aeiou  \n\t'sdtmREll1234éß日本😀\u0085 ‍\x1c  #.<|>"
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randrange(80))) for _ in range(500)]
    texts += [f"{a}<|endoftext|>{b}" for a, b in zip(texts[:50], texts[50:100])]
    return [*texts, None, "", " ", "<|endoftext|>", "a" * 30_000, " " * 3_000 + "x", "hello world " * 20_000, "aaaa" * 30, texts[0]]


def test_counts_equal_those_of_the_library(spark, vocabulary):
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string, n_bytes int")
    got = {r.doc_id: r for r in count_tokens(docs, vocabulary).collect()}
    library = Tokenizer.from_file(vocabulary)
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        expected = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (got[i].n_bytes, got[i].n_tokens, got[i].over_limit) == (len((text or "").encode()), expected, expected > 512)


def test_null_ids_repeated_rows_and_no_rows(spark, vocabulary):
    docs = spark.createDataFrame([(None, "one"), (None, "one"), (2, None)], "doc_id long, text string")
    assert sorted(count_tokens(docs, vocabulary).collect(), key=str) == sorted([(None, 3, 1, False), (None, 3, 1, False), (2, 0, 0, False)], key=str)
    assert count_tokens(docs.limit(0), vocabulary).count() == 0


def test_other_kinds_of_vocabularies_are_refused(vocabulary):
    with open(vocabulary, encoding="utf-8") as file:
        content = json.load(file)
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter(content | {"normalizer": {"type": "Lowercase"}})
