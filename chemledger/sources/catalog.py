"""The feed catalog: one row per file of the mirror, with its path and mtime.

A catalog is any DataFrame with ``path`` (relative to the mirror root) and
``modified_at``. :func:`list_feed_tree` lists a real mirror; a recorded
listing table works as well, which is how a job can be replayed against the
feed "as it stood" at an earlier time (filter ``modified_at``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chemledger.functions import (
    feed_date_of_path,
    file_kind,
    file_name_of_path,
    tree_of_path,
    year_dir_of_path,
)
from chemledger.sources.files import qualify_root, relative_path


def list_feed_tree(spark: SparkSession, root: str) -> DataFrame:
    """List every file under the mirror root (no file content is read)."""
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(qualify_root(root))
        .select(F.col("_metadata.file_path").alias("_uri"), "modificationTime", "length")
    )
    return listing.select(
        relative_path(F.col("_uri"), root).alias("path"),
        F.col("modificationTime").alias("modified_at"),
        F.col("length"),
    )


def describe_files(catalog: DataFrame) -> DataFrame:
    """Classify every catalog file and derive its day or year directory.

    Adds ``tree`` ('frontfile' or 'backfile'), ``feed_date`` (frontfile day),
    ``year_dir`` (backfile directory), ``file_name`` and ``kind`` ('manifest',
    'front_data', 'back_data' or 'other'); other columns pass through.
    """
    path = F.col("path")
    return catalog.select(
        "*",
        tree_of_path(path).alias("tree"),
        F.when(tree_of_path(path) == "frontfile", feed_date_of_path(path)).alias("feed_date"),
        year_dir_of_path(path).alias("year_dir"),
        file_name_of_path(path).alias("file_name"),
        file_kind(path).alias("kind"),
    )


def visible_at(catalog: DataFrame, as_of) -> DataFrame:
    """The catalog as it stood at ``as_of``: files modified at or before it."""
    return catalog.where(F.col("modified_at") <= F.lit(as_of).cast("timestamp"))
