"""Read the ``newfiles.txt`` manifests of the frontfile days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chemledger.functions import feed_date_of_path
from chemledger.sources.catalog import describe_files
from chemledger.sources.files import absolute_path, relative_path

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("feed_date", T.DateType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)


def manifest_paths(catalog: DataFrame) -> list[str]:
    """Catalog paths of the frontfile manifests (one per day at most).

    Only paths reach the driver, as any file scan needs them there.
    """
    files = describe_files(catalog)
    rows = (
        files.where((F.col("kind") == "manifest") & F.col("feed_date").isNotNull())
        .select("path")
        .distinct()
        .collect()
    )
    return sorted(r.path for r in rows)


def scan_manifests(spark: SparkSession, root: str, catalog: DataFrame) -> DataFrame:
    """One row per manifest line: its day, 1-based line number and text.

    A manifest is small, so each is read whole; lines are split on LF, the
    empty piece after a final LF is dropped and at most one trailing CR is
    removed, so CRLF manifests read as LF ones. Text is otherwise verbatim.
    """
    paths = manifest_paths(catalog)
    if not paths:
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    raw = spark.read.text([absolute_path(root, p) for p in paths], wholetext=True).select(
        relative_path(F.col("_metadata.file_path"), root).alias("path"), "value"
    )
    pieces = raw.select(
        "path",
        F.posexplode(F.split("value", "\n")).alias("pos", "piece"),
        F.size(F.split("value", "\n")).alias("n"),
    )
    lines = pieces.where(~((F.col("pos") == F.col("n") - 1) & (F.col("piece") == "")))
    return lines.select(
        "path",
        feed_date_of_path(F.col("path")).alias("feed_date"),
        (F.col("pos") + 1).cast("int").alias("line_no"),
        F.regexp_replace("piece", "\\r\\z", "").alias("line"),
    )
