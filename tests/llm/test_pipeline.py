import random

import pytest

import corpus_pipeline


def test_pipeline_keeps_columns_and_shards(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    found = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    assert found.columns == [*docs.columns, "shard", "slot"]
    assert found.join(docs, docs.columns, "left_semi").count() == found.count() > 150


def test_language_is_corrected_and_gibberish_goes(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    draw = random.Random(3)
    # Made up for the test: letters drawn at random, and a wrong label.
    noise = "".join(draw.choices("abcdefghijklmnopqrstuvwxyz ", k=600))
    german = docs.where("lang = 'de' and n_chars > 500").first()
    added = [(-1, noise, "en", "s", 600), (-2, german.text, "en", "s", german.n_chars)]
    found = corpus_pipeline.identify_language(spark, docs.union(spark.createDataFrame(added, docs.schema)), "")
    langs = {r.doc_id: r.lang for r in found.select("doc_id", "lang").collect()}
    assert -1 not in langs and langs[-2] == "de"
    assert len(langs) == docs.count() + 1
