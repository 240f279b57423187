"""Load the feed into any keyed table, from a map of headings to typed columns.

The compound registry is one table that the feed can fill. Others take further
columns of the same files, under a key of their own, such as the documents that
mention a compound.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chemledger.functions import compound_id_of_text
from chemledger.operators.registry import BATCH_ORDER, taken_rows, without_nulls
from chemledger.plans.batches import FILE_SCHEMA, LoadFailure
from chemledger.plans.feed import Feed
from chemledger.plans.loads import stage
from chemledger.sources.store import TableStore, Version
from chemledger.sources.tsv import scan_fields

#: Compounds and the documents that mention them.
DOCUMENT_COLUMNS = {
    "compound_id": T.IntegerType(), "doc_ref": T.StringType(), "name": T.StringType(), "corpus_count": T.IntegerType(),
}
DOCUMENT_KEY = ("compound_id", "doc_ref")
DOCUMENT_HEADINGS = {
    "compound_id": "Compound ID", "doc_ref": "Doc Ref", "name": "Name", "corpus_count": "Corpus Count",
}


def mapped_store(spark: SparkSession, location: str, columns: Mapping[str, T.DataType], keys: Sequence[str]) -> TableStore:
    """The store of a table with these columns and key, empty if it is new."""
    schema = T.StructType([T.StructField(name, kind) for name, kind in columns.items()])
    return TableStore(spark, location, schema.add("row_pos", T.LongType()), keys)


def _typed(name: str, kind: T.DataType) -> Column:
    if name == "compound_id":
        return compound_id_of_text(F.col(name))
    return F.col(name) if isinstance(kind, T.StringType) else F.col(name).try_cast(kind)


def load_mapped_table(
    feed: Feed, store: TableStore, headings: Mapping[str, str], files: Sequence[tuple], quarantine: str, label: str = "load"
) -> dict:
    """Merge the chosen files into the table; returns the commit row with its counts.

    ``headings`` name the heading that feeds each column of the store; only these
    are required. ``files`` are rows of :data:`~chemledger.plans.batches.FILE_SCHEMA`.
    Within a batch the first row of a key wins, across batches the last batch
    holding it.

    A missing file or heading and a line without a valid ``compound_id`` fail the
    load, which publishes nothing. Lines that lack another part of the key are not
    loaded but written to the folder ``quarantine``. Numbers that cannot be read
    are NULL.
    """
    types = {field.name: field.dataType for field in store.schema if field.name in store.columns}
    paths = sorted({file[4] for file in files if file[5]})
    lines = scan_fields(feed.spark, feed.root, paths, {name: headings[name] for name in types})
    rows = stage(lines.select(
        "path", "line_no", F.col("row_seq").alias("line_seq"), "has_all_columns", "raw_text",
        *[_typed(name, kind).alias(name) for name, kind in types.items()],
    ), "mapped-lines")
    problem = F.when(~F.col("has_all_columns"), "missing_column").when(F.col("compound_id").isNull(), "bad_id")
    wrong = rows.withColumn("problem", problem).where("problem is not null").groupBy("path").agg(F.min("problem"))
    reasons = [f"missing file {file[4]}" for file in files if not file[5]]
    reasons += [f"{reason} in {path}" for path, reason in sorted(wrong.collect())]
    if reasons:
        store.record_failure(label, "; ".join(reasons))
        raise LoadFailure("; ".join(reasons))
    rows.where(~without_nulls(store.keys)).select("path", "line_no", "raw_text").write.parquet(quarantine)
    chosen = stage(feed.spark.createDataFrame(list(files), FILE_SCHEMA), "mapped-files")
    batches = rows.where(without_nulls(store.keys)).join(chosen, "path").select(*store.columns, *BATCH_ORDER)
    taken = taken_rows(batches, "replace", store.keys)
    return store.publish_changes(taken.withColumn("entry", F.lit(0)), [Version(label)])[0]


def document_store(spark: SparkSession, location: str) -> TableStore:
    """One row per compound and document that mentions it."""
    return mapped_store(spark, location, DOCUMENT_COLUMNS, DOCUMENT_KEY)


def document_index(store: TableStore) -> DataFrame:
    return store.read().select(*DOCUMENT_COLUMNS)
