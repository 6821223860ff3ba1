"""Filter interactions against running the filters one after the other."""

import random
import re
from itertools import permutations

import numpy as np

from eventlens.llm.filter_audit import filter_interactions, judge_documents, positional_counts

DOCS = "doc_id long, text string, lang string, part string, failed string, good int, digest string"
COLUMNS = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def audit_by_hand(rows, labels):
    judged = []
    for doc_id, text, lang in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, _ in rows),
        }
        good, toxic = (any(row[0] is not None and row[0] == doc_id and row[k] == 1 for row in labels) for k in (1, 2))
        judged.append((lang or "", {f for f, fails in failed.items() if fails}, good, toxic))
    result = []
    for part in {j[0] for j in judged}:
        shares, own_rows = dict.fromkeys("ABCDE", 0), []
        for order in permutations("ABCDE"):
            left = [j for j in judged if j[0] == part]
            gone = []
            for step, name in enumerate(order, 1):
                out = [j for j in left if name in j[1]]
                left = [j for j in left if name not in j[1]]
                alone = sum(j[0] == part and j[1] == {name} for j in judged)
                redundant = sum(name in j[1] for j in gone)
                own_rows.append([part, "".join(order), step, len(left), len(out), redundant, alone, sum(j[2] for j in out), sum(j[3] for j in out)])
                shares[name] += len(out)
                gone += out
        result += [(*r, shares[r[1][r[2] - 1]]) for r in own_rows]
    return sorted(result)


def test_positional_counts():
    rng = np.random.default_rng(2)
    for size in (0, 1, 2, 3, 4, 1000, 4097):
        words = rng.integers(0, 2**32, size, dtype=np.uint32)
        assert positional_counts(words).tolist() == [int((words >> np.uint32(b) & np.uint32(1)).sum()) for b in range(32)]


def test_audit_matches_running_the_filters(spark):
    rng = random.Random(9)
    vocabulary = [a + b + c for a in "bdfgklm" for b in "aeiou" for c in "nrst"]
    rows = []
    for i in range(150):  # invented texts that fail random sets of the filters
        words = rng.sample(vocabulary, 120) if rng.random() < 0.6 else rng.choices(vocabulary[:20], k=rng.choice([30, 150]))
        if rng.random() < 0.3:
            words = [w.upper() for w in words]
        if rng.random() < 0.3:
            words.append("#")
        rows.append((i, " ".join(words), rng.choice(["en", "de", None, ""])))
    rows += [(200 + i, rng.choice(rows)[1], "en") for i in range(40)]
    rows += [(300, None, "en"), (301, "", "de"), (None, "", "de"), (None, rows[0][1], None), rows[3], rows[3], (302, "é\x0b\x1c " * 20_000, "fr")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 200, 2)] + [(4, 1, 0), (None, 1, 1), (999, 1, 1)]
    docs = spark.createDataFrame([(*r, "p", "f", 1, "d") for r in rows], DOCS).repartition(4)
    table = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = filter_interactions(judge_documents(docs, table)).select(COLUMNS)
    assert sorted(map(tuple, got.collect())) == audit_by_hand(rows, labels)
    assert filter_interactions(judge_documents(docs.limit(0), table)).count() == 0
