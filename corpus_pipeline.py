"""From raw documents to shuffled training shards.

Each stage takes the session, the documents its predecessor kept and the folder
of tables, and returns a DataFrame. :func:`run` writes every stage's result to
the shared folder before the next one starts, so a restart or a lost executor
never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chemledger.llm.decontamination import find_contamination
from chemledger.llm.language_id import UNDETERMINED, tell_language, train_language_model
from chemledger.llm.mixing import mixed_documents
from chemledger.llm.near_duplicates import find_near_duplicates
from chemledger.llm.sharding import shard_rows
from chemledger.llm.staging import numbered, small_side, small_text_batches, staged


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language can be told, and write it to ``lang``.

    Those without any letter go, and so do those far from every language that
    the labelled documents are in. Where no document has a ``lang`` to learn
    from, every text with a letter stays, its ``lang`` null.
    """
    small_text_batches(spark)
    model = train_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.withColumn("_found", tell_language(model, F.col("text"))).where(F.col("_found") != UNDETERMINED)
    return found.withColumn("lang", F.col("_found")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group linked by 80 % of their five-word shingles.

    Rows are told apart by their number, so of rows that repeat an id, or have
    none, one stays as well. Documents without words all stay.
    """
    small_text_batches(spark)
    rows = numbered(docs)
    groups = find_near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"), shingle_words=5)
    dropped = small_side(staged(groups.where("not kept").select(F.col("doc_id").alias("_row")), "near-duplicates"))
    return rows.join(dropped, "_row", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    checked = find_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return checked.where("n_hit = 0").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources come near their target weights."""
    return mixed_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle the documents into eight shards of equal size; adds ``shard`` and ``slot``."""
    return shard_rows(docs, shards=8)


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return docs
