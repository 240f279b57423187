"""Turn load requests into ordered compound rows, and check them.

A *request* names what one or more batches read:

* frontfile: ``(batch_seq, part_seq, feed_date, as_of)``: the day
  ``feed_date`` is part ``part_seq`` of batch ``batch_seq``, resolved against
  the catalog as it stood at ``as_of`` (NULL: the whole catalog);
* backfile: ``(batch_seq, year_dir, as_of)``: every '.tsv.gz' file of the
  year directory, in path order.

Resolution runs on metadata only (one row per file and manifest line), with
equi-joins on the day or the path. The files chosen are then scanned once,
however many batches read them, and the one-row-per-file assignment is
joined back onto the compound rows. The result feeds
:func:`chemledger.operators.registry.merge_batches`, which deduplicates all
batches in a single shuffle by compound id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chemledger.functions import FRONTFILE_ROOT
from chemledger.functions.paths import BACK_DATA_SUFFIX, FRONT_DATA_SUFFIX
from chemledger.operators.feed import keep_manifest_lines
from chemledger.plans.feed import Feed
from chemledger.session import new_work_dir

FILE_SCHEMA = T.StructType(
    [
        T.StructField("batch_seq", T.IntegerType()),
        T.StructField("part_seq", T.IntegerType()),
        T.StructField("feed_date", T.DateType()),
        T.StructField("file_seq", T.IntegerType()),
        T.StructField("path", T.StringType()),
        T.StructField("in_catalog", T.BooleanType()),
    ]
)


class LoadFailure(RuntimeError):
    """A batch holds a line or file that must not be loaded."""


def _visible(as_of_col: str = "as_of") -> F.Column:
    return F.col(as_of_col).isNull() | (F.col("modified_at") <= F.col(as_of_col))


def front_day_status(feed: Feed, requests: DataFrame) -> DataFrame:
    """Per request: does the day exist, and does it have a manifest, at ``as_of``?"""
    files = feed.files().where(F.col("feed_date").isNotNull()).select(
        "feed_date", "path", "modified_at", "kind"
    )
    seen = requests.join(files, "feed_date", "left").withColumn(
        "_vis", F.col("path").isNotNull() & _visible()
    )
    return seen.groupBy("batch_seq", "part_seq", "feed_date", "as_of").agg(
        (F.count(F.when(F.col("_vis"), 1)) > 0).alias("exists"),
        (F.count(F.when(F.col("_vis") & (F.col("kind") == "manifest"), 1)) > 0).alias(
            "has_manifest"
        ),
    )


def front_batch_files(
    feed: Feed, requests: DataFrame, one_per_dir: bool = True
) -> tuple[DataFrame, DataFrame]:
    """``(day_status, files)`` for frontfile requests.

    ``files`` is one row per (batch, day, file read), as in
    :data:`FILE_SCHEMA`; ``in_catalog`` is false for a manifest entry naming
    a file that was not published at ``as_of``. With ``one_per_dir`` (the
    feed's convention) a manifest directory contributes only the last file
    it names; without it every named file is read, in order of first mention.
    """
    status = front_day_status(feed, requests)
    catalog = feed.files().select("path", "modified_at", "feed_date", "file_name")

    manifest_days = status.where("exists AND has_manifest")
    kept = keep_manifest_lines(feed.manifest_lines(requests.select("feed_date")))
    listed = manifest_days.join(kept, "feed_date")
    if one_per_dir:
        per_dir = listed.groupBy("batch_seq", "part_seq", "feed_date", "as_of", "dir").agg(
            F.max_by("file_name", "line_no").alias("file_name"),
            F.min("line_no").alias("first_line"),
        )
    else:
        per_dir = listed.groupBy("batch_seq", "part_seq", "feed_date", "as_of", "dir", "file_name").agg(
            F.min("line_no").alias("first_line")
        )
    w = Window.partitionBy("batch_seq", "part_seq").orderBy("first_line")
    from_manifest = per_dir.select(
        "batch_seq",
        "part_seq",
        "feed_date",
        "as_of",
        F.row_number().over(w).cast("int").alias("file_seq"),
        F.concat(F.lit(FRONTFILE_ROOT), F.col("dir"), F.lit("/"), F.col("file_name")).alias("path"),
    )

    fallback_days = status.where("exists AND NOT has_manifest")
    own = catalog.where(F.col("file_name").endswith(FRONT_DATA_SUFFIX))
    fallback = (
        fallback_days.join(own, "feed_date")
        .where(_visible())
        .groupBy("batch_seq", "part_seq", "feed_date", "as_of")
        .agg(F.max("path").alias("path"))
        .select("batch_seq", "part_seq", "feed_date", "as_of", F.lit(1).alias("file_seq"), "path")
    )
    chosen = from_manifest.unionByName(fallback)
    published = catalog.select(F.col("path").alias("_p"), F.col("modified_at"))
    checked = (
        chosen.join(published, chosen["path"] == published["_p"], "left")
        .withColumn("_ok", F.col("_p").isNotNull() & _visible())
        .groupBy("batch_seq", "part_seq", "feed_date", "file_seq", "path")
        .agg(F.max("_ok").alias("in_catalog"))
    )
    return status, checked.select(*FILE_SCHEMA.fieldNames())


def back_batch_files(feed: Feed, requests: DataFrame) -> DataFrame:
    """Files of backfile requests ``(batch_seq, year_dir, as_of)``, in path order."""
    files = feed.files().where(
        (F.col("tree") == "backfile") & F.col("file_name").endswith(BACK_DATA_SUFFIX)
    ).select("year_dir", "path", "modified_at")
    chosen = requests.join(files, "year_dir").where(_visible())
    w = Window.partitionBy("batch_seq").orderBy("path")
    return chosen.select(
        "batch_seq",
        F.lit(1).alias("part_seq"),
        F.lit(None).cast("date").alias("feed_date"),
        F.row_number().over(w).cast("int").alias("file_seq"),
        "path",
        F.lit(True).alias("in_catalog"),
    )


def collect_files(files: DataFrame) -> list[tuple]:
    """The chosen files on the driver: one small row per (batch, file)."""
    return [tuple(r) for r in files.select(*FILE_SCHEMA.fieldNames()).collect()]


def batch_rows(
    feed: Feed, file_rows: list[tuple], line_numbers: bool = False, folder: str | None = None
) -> DataFrame:
    """Compound rows of the chosen files, tagged with their batch order.

    Columns: the order columns ``batch_seq, part_seq, feed_date, file_seq,
    line_seq`` (plus ``line_no`` on request), ``path``, the text and typed
    compound fields, and ``problem``. The result reads from ``folder``, where
    the files' lines are kept (default: a new one in the shared folder).
    """
    folder = folder or new_work_dir(feed.spark, "feed-lines")
    paths = sorted({r[4] for r in file_rows if r[5]})
    lines = feed.typed(paths, folder=folder).withColumnRenamed("row_seq", "line_seq").drop("raw_text")
    # Written, so that Spark knows its size when it chooses how to join it.
    chosen = feed.spark.createDataFrame(file_rows, FILE_SCHEMA).where("in_catalog").drop("in_catalog")
    chosen.coalesce(1).write.parquet(f"{folder}/chosen")
    chosen = feed.spark.read.schema(chosen.schema).parquet(f"{folder}/chosen")
    return (lines if line_numbers else lines.drop("line_no")).join(chosen, "path")


def batch_failures(file_rows: list[tuple], rows: DataFrame) -> DataFrame:
    """Per failing batch: the first reason it must not be loaded.

    A batch fails when a file it names is missing, or any of its lines has a
    problem. The output has one row per failing batch (a handful at most).
    """
    spark = rows.sparkSession
    missing = sorted({(r[0], r[4]) for r in file_rows if not r[5]})
    missing_df = spark.createDataFrame(
        [(b, f"missing file {p}") for b, p in missing], "batch_seq int, reason string"
    )
    bad = rows.where(F.col("problem").isNotNull()).groupBy("batch_seq").agg(
        F.min(F.concat(F.col("problem"), F.lit(" in "), F.col("path"))).alias("reason")
    )
    return missing_df.unionByName(bad).groupBy("batch_seq").agg(F.min("reason").alias("reason"))


def front_days_request(spark, days, batch_seq: int = 1, as_of=None) -> DataFrame:
    """A request for the given days (in order) as parts of one batch."""
    rows = [(batch_seq, i + 1, d, as_of) for i, d in enumerate(days)]
    return spark.createDataFrame(
        rows, "batch_seq int, part_seq int, feed_date date, as_of timestamp"
    )
