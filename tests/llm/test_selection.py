"""Decontamination, mixing, sharding and the classifiers."""

import re

import numpy as np
from chemledger.llm.language_id import predict_language, train_language_model
from chemledger.llm.sharding import communication_matrix, hypergeometric
from pyspark.sql import functions as F


def test_matrix_draws_exact_counts():
    matrix = communication_matrix([5, 0, 1000, 17], 8, seed=1)
    assert matrix.sum(axis=1).tolist() == [5, 0, 1000, 17] and np.ptp(matrix.sum(axis=0)) <= 1


def test_draws_follow_the_distribution():
    rng = np.random.default_rng(3)
    for good, bad, drawn in [(5, 7, 4), (0, 9, 3), (9, 0, 3), (1, 2, 0), (0, 0, 0), (300, 5, 290), (40, 4000, 100)]:
        counts = np.array([hypergeometric(good, bad, drawn, rng) for _ in range(4000)])
        usual = rng.hypergeometric(good, bad, drawn, 200_000)
        values = np.arange(min(good, drawn) + 1)
        share = lambda drawn_counts: (drawn_counts[:, None] <= values).mean(axis=0)
        assert np.abs(share(counts) - share(usual)).max() < 0.04


def test_matrix_of_more_than_a_billion_rows():
    counts = [7_000_000_000, 3, 2_000_000_001]
    matrix = communication_matrix(counts, 4, seed=1)
    assert matrix.sum(axis=1).tolist() == counts and np.ptp(matrix.sum(axis=0)) <= 1
    # The standard deviation is some 17,000 rows.
    assert 0 < np.abs(matrix[0] - counts[0] / 4).max() < 120_000


def test_language_of_held_out_documents(spark, data_dir):
    texts = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    model = train_language_model(texts.where("doc_id % 2 = 0"))
    rest = texts.where("doc_id % 2 = 1").withColumn("found", predict_language(model, F.col("text")))
    assert rest.agg(F.avg((F.col("found.lang_pred") == F.col("lang")).cast("double"))).first()[0] > 0.98
