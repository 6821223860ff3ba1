"""The corpus pipeline from raw documents to shards."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from eventlens.llm import sharding
from eventlens.sources.tables import read_table


def test_pipeline_gives_clean_distinct_documents_in_even_shards(spark, sf_dir):
    docs = read_table(spark, sf_dir, "documents")
    result = corpus_pipeline.run(spark, sf_dir)
    assert result.columns == [*docs.columns, "size", "text_crc32", "shard", "slot"]
    sizes = [r["count"] for r in result.groupBy("shard").count().collect()]
    assert len(sizes) == 24 and max(sizes) - min(sizes) <= 1
    ids = {r.doc_id for r in result.select("doc_id").distinct().collect()}
    labels = read_table(spark, sf_dir, "labels").where("quality = 0")
    assert not ids & {r.doc_id for r in labels.collect()}
    assert len(ids) > 0.7 * docs.count()


def test_stages_accept_empty_documents(spark, sf_dir):
    nothing = read_table(spark, sf_dir, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, nothing, sf_dir).count() == 0


def test_columns_of_any_name_come_through_all_stages(spark, tmp_path):
    """Invented documents whose extra columns are named like results and helpers of the stages."""
    rng = random.Random(8)
    words = [a + b for a in "bcdfgklmnprst" for b in ("a", "eno", "il", "orum", "u")]
    extra = ["first", "leaking", "kept", "position", "pass", "block", "document", "row", "n_words", "order"]
    rows = [(i, " ".join(rng.choices(words, k=80)), "en", "web", 0, *[f"{c}-{i}" for c in extra]) for i in range(60)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{c}` string" for c in extra)
    spark.createDataFrame([(1, "an item that no document holds at all")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame(rows, schema)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == [c.split()[0].strip("`") for c in schema.split(", ")]
    result = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert sorted(tuple(r[c] for c in ("doc_id", *extra)) for r in result.collect()) == [(r[0], *r[5:]) for r in rows]


def test_copies_are_spread_over_the_shards(spark):
    docs = spark.createDataFrame([(i // 2, f"text {i // 2}") for i in range(400)], "doc_id long, text string")
    placed = sharding.shuffle_into_shards(docs, shards=8)
    apart = placed.groupBy("doc_id").agg(F.countDistinct("shard").alias("n")).where("n = 2").count()
    assert apart > 150  # by chance 7 of 8 pairs
