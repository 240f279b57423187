"""The text operators applied to the tables of a folder: one job per operator.

Every job reads whole tables of ``sf_dir``. Those over ``documents`` return a row
per document, searches a row per result. A null text has no words, bytes or spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chemledger.llm import personal_data, secret_scan
from chemledger.llm.decontamination import find_contamination
from chemledger.llm.exact_duplicates import find_exact_duplicates
from chemledger.llm.language_id import predict_language, train_language_model
from chemledger.llm.lexical_search import rank_documents
from chemledger.llm.mixing import mix_sources, mixing_rows
from chemledger.llm.near_duplicates import find_near_duplicates
from chemledger.llm.nearest_neighbours import nearest_neighbours
from chemledger.llm.repeated_passages import remove_repeated_passages
from chemledger.llm.sharding import shard_rows
from chemledger.llm.spans import span_list
from chemledger.llm.staging import staged
from chemledger.llm.toxicity import score_toxicity, train_toxicity_model


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _id_remainder(folds: int) -> Column:
    """Fold of a document: the checksum of its id, so folds stay the same as data grows."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from each document.

    Sources weigh 5, 2 and 1 in turn, share one and a half times all words, and
    are read twice at most.
    """
    documents = _table(spark, sf_dir, "documents").withColumn("row", F.monotonically_increasing_id())
    placed, mix = mix_sources(staged(mixing_rows(documents), "mix-sizes"))
    taken = mix.groupBy("row").agg(F.sum("n_words").alias("taken"))
    return placed.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of each document, learned from three quarters of the labels."""
    documents = _table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(_id_remainder(4) == 2, F.lit(False))
    model = train_language_model(documents.where(~held_out))
    return (
        documents.select("doc_id", held_out.alias("held_out"), predict_language(model, F.col("text")).alias("_found"))
        .select("doc_id", "held_out", "_found.*")
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents shuffled into eight shards whose row counts differ by one at most."""
    rows = _table(spark, sf_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return shard_rows(rows, shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )


def _span_columns(base: tuple) -> list[Column]:
    """Counts of the base kinds, a digest of their spans, and the list of all spans."""
    kinds = [rule.kind for rule in base]

    def of(*wanted: str) -> Column:
        return F.filter("found", lambda s: s["kind"].isin(*wanted))

    return [
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in kinds],
        F.sha2(span_list(of(*kinds)).cast("binary"), 256).alias("base_sha256"),
        span_list(F.col("found")).alias("spans"),
    ]


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assigned secrets, access keys, long hex strings and keys of known services."""
    documents = _table(spark, sf_dir, "documents").select("doc_id", "text")
    return secret_scan.find_secrets(documents).select("doc_id", *_span_columns(secret_scan.BASE_RULES))


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers, and more by checksum or context."""
    documents = _table(spark, sf_dir, "documents").select("doc_id", "text")
    return personal_data.find_personal_data(documents).select("doc_id", *_span_columns(personal_data.BASE_RULES))


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of equal texts, of which the document with the largest id stays."""
    return find_exact_duplicates(spark, f"{sf_dir}/documents.parquet")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of each document inside ten-word windows of benchmark items."""
    documents = _table(spark, sf_dir, "documents").select("doc_id", "text")
    listed = F.array_join("hit_items", ",")
    return find_contamination(documents, _table(spark, sf_dir, "benchmark")).select(
        "doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(listed.cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents linked by 80 % or more of their four-word shingles, one kept of each group."""
    return find_near_duplicates(_table(spark, sf_dir, "documents"), shingle_words=4)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of each document, learned from four fifths of the labels."""
    documents = _table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(_id_remainder(5) == 0, F.lit(False))
    model = train_toxicity_model(documents, _table(spark, sf_dir, "labels").where(~held_out))
    return score_toxicity(model, documents).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes of each document in 100-byte passages that start earlier, and what is left."""
    cut = remove_repeated_passages(_table(spark, sf_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def similar_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product."""
    return nearest_neighbours(_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def documents_for_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match the terms of each benchmark item best."""
    return rank_documents(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"), k=10)
