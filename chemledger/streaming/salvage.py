"""Bring the usable lines of skipped days into the registry, each in its day's turn.

The stream skips a day with a bad line or a missing file and gives it a version
that changes nothing. Salvaging reads those days again and takes what is usable.
A row goes in unless a later version than its day's has changed the compound, so
newer data stays, and doing it twice changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chemledger.operators.registry import first_per_key
from chemledger.plans.batches import FILE_SCHEMA, collect_files, front_batch_files
from chemledger.plans.feed import Feed
from chemledger.plans.loads import stage
from chemledger.sources.catalog import describe_files
from chemledger.sources.store import Version
from chemledger.streaming.ingest import FrontfileIngest


def salvage_skipped_days(ingest: FrontfileIngest, quarantine: str) -> dict | None:
    """Publish the usable lines of the days ``ingest`` skipped; returns the commit row.

    The rest goes to the folder ``quarantine``: ``lines`` with path, number, text
    and problem, and ``missing_files`` with day and path. Without skipped days
    nothing is published or written.
    """
    store, spark = ingest.store, ingest.spark
    skipped = store.commits().where("kind = 'stream' and status = 'failed'").select("version", "label").collect()
    if not skipped:
        return None
    catalog = ingest.arrivals().select("path", "modified_at")
    feed = Feed(spark, ingest.root, catalog)
    turns = spark.createDataFrame(
        [(day.version, 1, dt.date.fromisoformat(day.label)) for day in skipped], "batch_seq int, part_seq int, feed_date date"
    )
    # Each day reads what it would have read when it was published.
    published = describe_files(catalog).groupBy("feed_date").agg(F.min("modified_at").alias("as_of"))
    files = collect_files(front_batch_files(feed, stage(turns.join(published, "feed_date"), "skipped-days"))[1])
    chosen = stage(spark.createDataFrame(files, FILE_SCHEMA), "skipped-files")
    chosen.where("not in_catalog").select("feed_date", "path").write.parquet(f"{quarantine}/missing_files")

    typed = feed.typed(sorted({file[4] for file in files if file[5]})).drop("chem_id_text", "has_all_columns")
    # Only the quarantine needs a line as it was written.
    lines = stage(typed.withColumn("raw_text", F.when(F.col("problem").isNotNull(), F.col("raw_text"))), "skipped-lines")
    unusable = lines.where("problem is not null").select("path", "line_no", "raw_text", "problem")
    unusable.write.parquet(f"{quarantine}/lines")
    usable = lines.where("problem is null").join(chosen.where("in_catalog"), "path")
    latest = first_per_key(usable, ["compound_id"], [F.desc("batch_seq"), F.col("file_seq"), F.col("row_seq")])
    taken = _not_changed_since(latest, store.last_changes())
    return store.publish_changes(taken.withColumn("entry", F.lit(0)), [Version("skipped days")], kind="salvage")[0]


def _not_changed_since(rows: DataFrame, changes: DataFrame) -> DataFrame:
    """Rows whose compound no version after the row's own (``batch_seq``) has changed."""
    newer = changes.select(F.col("compound_id").alias("_id"), F.col("version").alias("_version"))
    return rows.join(newer, (F.col("compound_id") == F.col("_id")) & (F.col("_version") > F.col("batch_seq")), "left_anti")
