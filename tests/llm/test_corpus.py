"""Corpus operators on small invented texts, against plain Python where a result is exact."""

import base64
import hashlib
import random
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventlens.llm import (
    columns,
    components,
    decontamination,
    jaccard,
    language,
    licenses,
    mixing,
    quality,
    sharding,
    suffixes,
    toxicity,
    warc,
)
from eventlens.sources.storage import new_work_dir

SCHEMA = "doc_id long, text string, lang string, source string, shard string, slot string, kept string, size string, block string"


def sentence(rng, words, vocabulary=None):
    vocabulary = vocabulary or [a + b for a in "bcdfgklmnprst" for b in ("a", "eno", "il", "orum", "u")]
    return " ".join(rng.choice(vocabulary) for _ in range(words))


def odd_documents():
    """Invented texts with nulls, empty, tiny and very long texts, repeated rows and columns named like results."""
    rng = random.Random(5)
    base = [sentence(rng, n) for n in (60, 90, 120, 300, 20_000)]
    changed = base[2].replace(base[2].split()[50], "changed", 1)
    texts = [*base, base[2], changed, base[3] + " more", base[0][:200] + " " + sentence(rng, 70), "", None, "one", "ONE", " \n\t", "é 😀 ß"]
    rows = [(i, t, "en" if i % 3 else None, "a" if i % 2 else None, "x", "y", "z", "s", "b") for i, t in enumerate(texts)]
    return rows + [rows[1], rows[9], rows[10]]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(odd_documents(), SCHEMA).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def rows_of(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


# --- quality ---


def counts_by_hand(text):
    tokens = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
    windows = [tuple(tokens[i : i + 3]) for i in range(len(tokens) - 2)]
    twice = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)} if len(tokens) < 2000 else None
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\x0b\x0c\r")]
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(c in "#*$%&|<>" for c in text or ""),
        len(lines) - len(set(lines)),
        len(twice) if twice is not None else None,
    )


def test_quality_counts_match_plain_python(spark):
    rng = random.Random(2)
    few = ["a", "b", "c"]
    texts = [sentence(rng, n, few) for n in range(0, 40, 3)] + ["x y\nx y\n \n\nx y", "a#b * |", None, "", "é é é é", "a\x0bb\x0cc\rd"]
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    got = rows_of(quality.judge(docs, ["doc_id"]).select("doc_id", *quality.COUNTS), "doc_id")
    assert [g[1:] for g in got] == [counts_by_hand(t) for t in texts]


def test_quality_thresholds_follow_the_group(spark):
    rng = random.Random(3)
    # Source "code" is full of symbols by nature, source "prose" is not; one text of prose looks like code.
    code = [(i, " ".join(f"{w}#" for w in sentence(rng, 80).split()), "en", "code") for i in range(40)]
    prose = [(100 + i, sentence(rng, 80), "en", "prose") for i in range(40)]
    docs = spark.createDataFrame([*code, *prose, (999, code[0][1], "en", "prose")], "doc_id long, text string, lang string, source string")
    judged = quality.judge(docs, ["doc_id"], min_docs=20)
    assert [r.doc_id for r in judged.where("not kept").collect()] == [999]


def test_quality_of_odd_rows(odd, nothing):
    judged = quality.judge(odd)
    assert sorted(judged.columns) == sorted({*odd.columns, *quality.COUNTS, "base_failed", "kept"})
    assert judged.count() == odd.count()
    assert judged.where("n_words < 50 and kept").count() == 0
    assert judged.where("kept").count() > 0
    assert quality.judge(nothing).count() == 0


# --- near duplicates ---


def test_jaccard_groups_match_all_pairs(spark, odd, nothing):
    rng = random.Random(4)
    rows = [(r[0], r[1]) for r in odd_documents()]
    for group in range(12):  # near copies around the limit of 75 %
        words = sentence(rng, rng.choice([6, 12, 40, 200])).split()
        for copy in range(25):
            edited = list(words)
            for _ in range(rng.randrange(0, 1 + len(words) // 15)):
                edited[rng.randrange(len(edited))] = "edit"
            rows.append((100 + 100 * group + copy, " ".join(edited)))

    def shingles(text):
        w = (text or "").lower().split()
        return {tuple(w[i : i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())

    sets = [shingles(t) for _, t in rows]
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b):
                parent[root(i)] = root(j)
    lowest = {}
    for i, (doc_id, _) in enumerate(rows):
        lowest[root(i)] = min(doc_id, lowest.get(root(i), doc_id))
    expected = sorted((d, len(sets[i]), lowest[root(i)]) for i, (d, _) in enumerate(rows))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert rows_of(jaccard.jaccard_groups(docs).drop("set_id"), "doc_id", "component_id") == expected
    assert jaccard.jaccard_groups(nothing).count() == 0


def test_copies_that_resemble_only_their_original_are_grouped(spark):
    # Invented: each copy is near the original, but no two copies are near each other.
    rng = random.Random(3)
    original = sentence(rng, 304).split()
    texts = [original]
    for copy in range(400):
        texts.append(list(original))
        for k in range(7):
            texts[-1][rng.randrange(6 + 42 * k, 36 + 42 * k)] = f"edit{copy}x{k}"
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r["component_id"] for r in jaccard.jaccard_groups(docs).collect()} == {0}


def test_distinct_documents_keep_one_of_each_group(spark, odd):
    kept = jaccard.distinct_documents(spark, odd, "")
    assert kept.columns == odd.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 3, 4, 8, 9, 10, 11, 13, 14]


def test_connected_components(spark):
    chain = [(i, i + 1) for i in range(0, 30)] + [(50, 40), (40, 60), (7, 7)]
    found = components.connected_components(spark.createDataFrame(chain, "a long, b long"))
    assert dict(map(tuple, found.collect())) == {**{i: 0 for i in range(31)}, 40: 40, 50: 40, 60: 40}


# --- decontamination ---


def test_leaks_are_found_exact_and_edited(spark, odd, nothing):
    rng = random.Random(6)
    items = [(i, sentence(rng, 40)) for i in range(30)] + [(90, None), (91, ""), (92, "too short")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    edited = items[3][1].split()
    edited[20] = "other"
    texts = {
        1: f"{sentence(rng, 30)}\n{items[0][1].upper()} {sentence(rng, 10)}",
        2: f"{sentence(rng, 50)} {' '.join(edited)}",
        3: items[5][1],
        4: sentence(rng, 300),
        5: " ".join(items[7][1].split()[:20]) + " " + sentence(rng, 50),  # half an item is no leak
    }
    docs = spark.createDataFrame([*texts.items(), (1, texts[1]), (None, items[8][1])], "doc_id long, text string")
    found = decontamination.find_leaks(docs, benchmark)
    assert {(r.doc_id, r.item_id, r.start) for r in found.collect()} == {(1, 0, 30), (2, 3, 50), (3, 5, 0), (None, 8, 0)}
    assert decontamination.find_leaks(odd, benchmark).count() == 0
    assert decontamination.find_leaks(nothing, benchmark).count() == 0
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0


# --- mixing ---


def test_pfair_slots_stay_within_one_block():
    shares = mixing.slot_shares({"a": 5.0, "b": 1.0, "c": 0.01, "d": 2.2}, 1024)
    assert sum(shares.values()) == 1024 and min(shares.values()) >= 1
    for source, slots in mixing.pfair_slots(shares).items():
        got = np.cumsum(np.isin(np.arange(1024), slots))
        assert np.abs(got - np.arange(1, 1025) * shares[source] / 1024).max() < 1


def test_mix_uses_every_document_and_keeps_the_shares(spark, odd, nothing):
    rows = [(i, "big" if i % 10 else "small") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string")
    mix = mixing.interleave(docs, {"big": 0.5, "small": 0.5}, block_rows=4).toPandas().sort_values("position")
    assert mix["position"].is_unique and set(mix["doc_id"]) == set(range(4000))
    assert abs((mix["source"] == "small").mean() - 0.5) < 0.01
    assert (mix[mix["source"] == "big"]["pass"] == 0).all()
    assert abs((mix["source"][:800] == "small").mean() - 0.5) < 0.01
    mixed = mixing.interleave(odd)
    assert mixed.dropDuplicates(["doc_id", "text"]).count() == odd.dropDuplicates(["doc_id", "text"]).count()
    assert mixing.interleave(nothing).count() == 0


def test_tiny_sources_keep_their_share(spark):
    docs = spark.range(200_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") == 0, "tiny").otherwise("big").alias("source"))
    used = {r["source"]: r["count"] for r in mixing.interleave(docs).groupBy("source").count().collect()}
    assert used["big"] == 199_999
    assert abs(used["tiny"] - 199_999**0.1) <= 1


# --- sharding ---


def test_communication_matrix_has_exact_margins():
    matrix = np.array(sharding.communication_matrix([100, 0, 7, 393], 24, seed=1))
    assert matrix.sum(axis=1).tolist() == [100, 0, 7, 393]
    assert set(matrix.sum(axis=0)) == {20, 21}


def test_hypergeometric_of_large_populations():
    rng = np.random.default_rng(0)
    draws = [sharding._hypergeometric(rng, 4 * 10**9, 8 * 10**9, 9000) for _ in range(300)]
    assert abs(np.mean(draws) - 3000) < 15 and 38 < np.std(draws) < 52


def test_shards_are_exact_gapless_and_repeatable(spark, odd, nothing):
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))
    first = sharding.shuffle_into_shards(docs, 24, partition_rows=300)
    got = first.toPandas()
    slots = got.groupby("shard")["slot"].apply(sorted)
    assert set(slots.map(len)) == {208, 209}
    assert all(s == list(range(len(s))) for s in slots)
    again = sharding.shuffle_into_shards(docs.repartition(7), 24, partition_rows=300).toPandas()
    assert set(map(tuple, again.to_numpy())) == set(map(tuple, got.to_numpy()))
    assert abs(np.corrcoef(got["doc_id"], got["shard"])[0, 1]) < 0.05
    placed = sharding.shuffle_into_shards(odd, 4)
    assert placed.count() == odd.count() and placed.select("shard", "slot").distinct().count() == odd.count()
    assert sharding.shuffle_into_shards(nothing).count() == 0


def test_ranks_span_buckets(spark):
    df = spark.range(1000).select((F.col("id") % 2).alias("g"), F.xxhash64("id").alias("h"), "id")
    ranks = columns.ranked(df, "g", "h", ["id"], rows=500, bucket_rows=20).toPandas().sort_values(["g", "h"])
    positive = ranks[ranks["h"] >= 0]
    assert sorted(ranks[ranks["g"] == 0]["rank"]) == list(range(500))
    assert positive.groupby("g")["rank"].apply(lambda r: r.is_monotonic_increasing).all()


# --- licences ---


def test_licence_lines(spark, odd, nothing):
    # Invented texts around the usual wording of notices.
    granted = (
        "Permission is hereby granted, free of charge, to any person obtaining a copy\n * of this software and associated"
        " documentation files (the \"Software\"), to deal\n * in the Software without restriction"
    )
    share_alike = "This work is licensed under a Creative Commons\nAttribution-ShareAlike 4.0 International License."
    texts = [
        "Some text\nreleased under   the MIT license!\nmore",
        "All rights reserved.\nAll rights reserved.",
        "All the rights of man are reserved to all",
        None,
        "",
        f"/*\n * {granted} */",
        "Copyright 2020 Example Corp. All rights reserved. " + "and so on " * 30_000,
        "word " * 20_000 + share_alike + " And then some more. All rights reserved.",
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, license string")
    found = licenses.scan_licenses(docs)
    assert rows_of(found, "doc_id", "word") == [
        (0, "MIT", 1.0, 2, 1),
        (1, "proprietary", 1.0, 0, 2),
        (5, "MIT", 1.0, 0, 1),
        (6, "proprietary", 1.0, 4, 1),
        (7, "CC-BY-SA-4.0", 1.0, 20_000, 1),
        (7, "proprietary", 1.0, 20_018, 1),
    ]
    assert licenses.scan_licenses(odd).count() == licenses.scan_licenses(nothing).count() == 0


def test_license_windows_match_plain_python(spark):
    """The best similarity of each licence equals that of a search over all windows."""
    rng = random.Random(3)
    templates = {"one": ["a b c d e f g h"], "two": ["x y z x y w"]}
    texts = [" ".join(rng.choice(t[0].split() if rng.random() < 0.9 else ["q"]) for _ in range(5)) for t in templates.values()]
    for words in [t[0].split() for t in templates.values()] * 40:
        changed = [w if rng.random() < 0.95 else "q" for w in words]
        texts.append(" ".join(["q"] * rng.randrange(9) + changed + ["p"] * rng.randrange(9)))
    grams = lambda words: set(zip(words, words[1:]))

    def best(text, template):
        words, wanted = text.split(), grams(template.split())
        n = len(template.split())
        return max(2 * len(w & wanted) / (len(w) + len(wanted)) for w in (grams(words[i : i + n]) for i in range(len(words) - 1)))

    expected = {
        (i, name): best(text, t) for i, text in enumerate(texts) for name, (t,) in templates.items() if best(text, t) >= 0.8
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.license): r.similarity for r in licenses.scan_licenses(docs, templates).collect()}
    assert found == pytest.approx(expected) and len(expected) > 20


# --- web archives ---


def test_a_page_with_two_payloads_keeps_both_and_files_are_read_in_many_tasks(spark):
    pages = [(1, "a", "<p>x</p>"), (2, "b", "<p>x</p>"), (2, "b", "<p>other</p>"), (3, "c", "<p>other</p>"), (3, "c", "<p>x</p>")]
    folder = new_work_dir(spark, "test-warc")
    manifest = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder, file_bytes=1)
    records = warc.read_archives(manifest, folder)
    got = {(r.page_id, r.payload_digest, r.record_type, r.refers_to) for r in records.collect()}
    digest = lambda s: base64.b32encode(hashlib.sha1(s.encode()).digest()).decode()
    first = {"<p>x</p>": 1, "<p>other</p>": 2}
    kind = lambda page, html: ("response", None) if page == first[html] else ("revisit", str(first[html]))
    assert got == {(str(page), digest(html), *kind(page, html)) for page, _, html in pages}
    assert records.select(F.spark_partition_id()).distinct().count() > 1


def test_archives_round_trip(spark):
    pages = [(1, "http://a/ü", "<p>x</p>"), (2, None, None), (3, "http://b", "<p>x</p>"), (4, "u", ""), (5, "u", "é" * 70_000), (5, "u", "é" * 70_000), (None, "n", "z")]
    table = spark.createDataFrame([(*p, "e") for p in pages], "page_id long, url string, html string, target string")

    def run():
        folder = new_work_dir(spark, "test-warc")
        manifest = warc.write_archives(table, folder, shard_bytes=50_000, file_bytes=100)
        return manifest, warc.read_archives(manifest, folder)

    manifest, records = run()
    got = {(r.page_id, r.url, r.record_type, r.refers_to, r.payload_digest, r.payload_bytes) for r in records.collect()}
    digest = lambda s: base64.b32encode(hashlib.sha1((s or "").encode()).digest()).decode()
    refers = {3: "1", 4: "2"}
    assert got == {
        (str(p or ""), u or "", "revisit" if p in refers else "response", refers.get(p), digest(h), len((h or "").encode()))
        for p, u, h in pages
    }
    assert records.count() == len(pages) and manifest.count() > 2
    assert rows_of(run()[0], "file") == rows_of(manifest, "file")  # the same pages give the same files
    folder = new_work_dir(spark, "test-warc")
    assert warc.read_archives(warc.write_archives(table.limit(0), folder), folder).count() == 0


# --- repeated passages ---


def test_removed_passages_match_plain_python(spark, odd, nothing):
    rng = random.Random(8)
    shared = [sentence(rng, n) for n in (8, 9, 10, 30, 100)]
    texts = [f"{sentence(rng, 20)}{rng.choice(shared)}{sentence(rng, 5)}{rng.choice(shared)[3:]}" for _ in range(60)]
    texts += ["ab" * 60, "ab" * 80, "x" * 50, "x" * 49, "é" * 40, "é" * 60, None, ""]
    rows = [*enumerate(texts), (3, texts[3]), (4, texts[10])]
    first = {}
    for doc_id, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - 49):
            first[data[i : i + 50]] = min(doc_id, first.get(data[i : i + 50], doc_id))
    expected = []
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 49):
            if first[data[i : i + 50]] < doc_id:
                gone[i : i + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(data, gone) if not g)
        expected.append((doc_id, len(data), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest(), kept))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [(*r[:5], bytes(r[5])) for r in suffixes.without_repeats(docs).collect()]
    assert sorted(got) == sorted(expected)
    assert suffixes.without_repeats(odd).count() == odd.count()
    assert suffixes.without_repeats(nothing).count() == 0


def test_pieces_of_a_large_corpus_stay_at_home():
    """The bitmap has several bits for each piece, so few lone pieces hit a bit that is taken."""
    for n_bytes in (10**7, 10**9, 9 * 10**9):
        pieces = n_bytes / 16
        assert 2 ** suffixes.slot_bits(n_bytes) > 5 * pieces
    assert suffixes.slot_bits(10**12) == suffixes.SLOT_BITS


def test_suffix_levels_grow_geometrically():
    index, rng = suffixes.SuffixLevels(), np.random.default_rng(0)
    seen = set()
    for batch in range(40):
        keys = rng.integers(0, 3000, 100).astype(np.uint64)
        assert index.add(keys, np.full(100, batch)).tolist() == [k in seen for k in keys.tolist()]
        seen.update(keys.tolist())
    assert len(index.levels) < 8


# --- languages ---


def test_languages_of_held_out_texts(spark, odd, nothing):
    rng = random.Random(9)
    made = {"xx": ["banu", "keto", "miral", "sodu"], "yy": ["grth", "plskn", "vrost", "zhil"]}  # two invented languages
    rows = [(i, sentence(rng, 30, made[lang]), lang) for i, lang in enumerate(["xx", "yy"] * 40)]
    rows += [(100, None, "xx"), (101, "12 + 3!", "yy"), (102, "banu keto sodu", None), (103, "ωωψ " * 30, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language.identify(docs, F.col("doc_id") < 40).collect()}
    assert all(found[i].lang_pred == lang and not found[i].rejected for i, _, lang in rows[:80])
    assert found[100].lang_pred == found[101].lang_pred == "und" and found[100].score == 0
    assert found[102].lang_pred == "xx" and found[103].rejected
    assert language.identify(odd, F.lit(True)).count() == odd.count()
    assert {r.lang_pred for r in language.identify(odd, F.lit(False)).collect()} == {"und"}
    assert language.identify(nothing, F.lit(True)).count() == 0


def test_character_model_is_a_distribution():
    counts = pd.DataFrame({"lang": "a", "key": language.character_keys([" abcabdab "])[0].astype(np.int64), "n": 1})
    model = language.CharacterModels(counts.groupby(["lang", "key"], as_index=False).sum())
    context = np.uint64(sum(ord(c) << 16 * k for k, c in zip((3, 2, 1), "cab")))
    chances = np.exp(model.log_chances(context | np.arange(1 << 16, dtype=np.uint64)))
    assert chances.sum() == pytest.approx(1, abs=1e-3) and chances.argmax() == ord("d")


# --- toxicity ---


def test_toxicity_ignores_who_is_mentioned(spark, odd, nothing):
    rng = random.Random(10)
    # Made up for the test: "zork" is the insult, and insulting texts happen to name one group more often.
    rows = []
    for i in range(600):
        toxic = i % 3 == 0
        words = sentence(rng, 20).split() + (["zork"] if toxic else []) + (["muslim"] if rng.random() < (0.8 if toxic else 0.1) else [])
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(toxic)))
    features = [toxicity.text_features([t.encode()])[1] for _, t, _ in rows]
    labels = np.array([y for *_, y in rows])
    change = lambda w: abs(w[toxicity.text_features([b"muslim"])[1]].sum() - w[toxicity.text_features([b"christian"])[1]].sum())
    fair, plain = toxicity.fit(labels, features)[0], toxicity.fit(labels, features, pairing=0.0)[0]
    assert change(fair) < 0.2 * change(plain)
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scores = toxicity.toxicity(docs, docs, F.col("doc_id") < 400).join(docs.select("doc_id", "toxic"), "doc_id")
    assert scores.where("(score >= 0.5) <> (toxic = 1)").count() == 0
    assert toxicity.toxicity(odd, docs, F.lit(True)).where("score between 0 and 1").count() == odd.count()
    assert toxicity.toxicity(nothing, docs, F.lit(True)).count() == 0


def test_texts_without_letters_have_no_language():
    assert [language.letters(t) for t in ("\u00bd \u00b2", "12 _", "", None)] == ["", "", "", ""]
    assert language.letters("\u00bd Liter") == " \u00bd liter "
