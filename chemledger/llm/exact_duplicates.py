"""Exact deduplication as a stream with state that never expires.

The texts pass through a streaming aggregation keyed by their SHA-256 digest.
Its state, kept on disk by RocksDB and saved to the checkpoint, remembers for
every digest how often it came, the id that stays and where its content lies.
A later run with the same checkpoint reads only files that are new and compares
them with everything seen before.

A repeated digest is a hit. The full bytes of all hits are compared, so a
collision of digests would be found and could not drop a text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chemledger.llm.staging import small_side, staged
from chemledger.session import new_work_dir

#: Disk-backed state with a bound on the memory that all its parts share in an executor.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    # Without this every part of the state reserves some MB of disk, however small it is.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def text_digest() -> Column:
    """Lower-case hex SHA-256 of the text's UTF-8 bytes; null counts as empty."""
    return F.sha2(F.coalesce(F.col("text"), F.lit("")).cast("binary"), 256)


def text_location() -> Column:
    """File and row of a document read from Parquet."""
    return F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))


def remember_texts(spark: SparkSession, path: str, checkpoint: str) -> DataFrame:
    """Stream the Parquet documents at ``path`` into the state kept at ``checkpoint``.

    Returns the state, one row per digest ever seen: ``text_sha256, group_size,
    keep_id`` and ``located``, the file and row of the text that stays. It is
    the one with the largest ``doc_id``; ids that are null come last.
    """
    schema = spark.read.parquet(path).schema
    # A plain path of a stream must be a folder; a pattern may also match one file.
    arriving = spark.readStream.schema(schema).parquet(f"{path[:-1]}[{path[-1]}]")
    seen = (
        arriving.select(text_digest().alias("text_sha256"), "doc_id", text_location().alias("located"))
        .groupBy("text_sha256")
        .agg(F.count("*"), F.max(F.struct("doc_id", "located")))
    )
    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    try:
        for name, value in STATE_SETTINGS.items():
            spark.conf.set(name, value)
        query = (
            seen.writeStream.format("noop").outputMode("update")
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        )
        query.awaitTermination()
        state = spark.read.format("statestore").load(checkpoint).select(
            "key.text_sha256", F.col("value.count").alias("group_size"),
            F.col("value.max.doc_id").alias("keep_id"), F.col("value.max.located").alias("located"),
        )
        return staged(state, "remembered-texts")
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def check_hits(documents: DataFrame, state: DataFrame) -> None:
    """Compare the full bytes of all texts whose digest came more than once.

    Raises ``ValueError`` if two different texts share a digest.
    """
    hits = small_side(staged(state.where("group_size > 1").select("text_sha256"), "digest-hits"))
    text = F.coalesce("text", F.lit(""))
    differing = (
        documents.select(text_digest().alias("text_sha256"), text.alias("text"))
        .join(hits, "text_sha256")
        .groupBy("text_sha256").agg(F.min("text").alias("_first"), F.max("text").alias("_last"))
        .where("_first != _last").select("text_sha256").take(1)
    )
    if differing:
        raise ValueError(f"different texts share the digest {differing[0][0]}")


def find_exact_duplicates(spark: SparkSession, path: str, checkpoint: str | None = None) -> DataFrame:
    """Mark all but one of each group of equal texts at ``path``.

    Returns a row per document, dropped ones too: ``doc_id, keep_id, group_size,
    kept, text_sha256``. Exactly one row of a group is kept, also where rows
    repeat or ids are null. With the ``checkpoint`` of an earlier run, its texts
    count as well; by default nothing was seen before.
    """
    state = remember_texts(spark, path, checkpoint or new_work_dir(spark, "text-state"))
    documents = spark.read.parquet(path)
    check_hits(documents, state)
    rows = documents.select("doc_id", text_digest().alias("text_sha256"), text_location().alias("_own"))
    return rows.join(state, "text_sha256").select(
        "doc_id", "keep_id", "group_size", (F.col("_own") == F.col("located")).alias("kept"), "text_sha256"
    )
