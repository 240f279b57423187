"""The feed mirror as one object: root, catalog and the reads built on them."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chemledger.functions import REQUIRED_HEADINGS
from chemledger.operators import feed as feed_ops
from chemledger.sources.catalog import describe_files, list_feed_tree, visible_at
from chemledger.sources.manifest import scan_manifests
from chemledger.sources.tsv import read_headers, scan_feed_tsv, stage_lines, type_compound_fields


@dataclass(frozen=True)
class Feed:
    """A feed mirror: files under ``root`` described by ``catalog``.

    ``catalog`` needs ``path`` (relative to root) and ``modified_at``. The
    ``headings`` of the id, SMILES, InChI and InChIKey columns are those of the
    feed's files; a file that lacks one cannot be loaded.
    """

    spark: SparkSession
    root: str
    catalog: DataFrame
    headings: tuple[str, ...] = REQUIRED_HEADINGS

    @classmethod
    def listed(cls, spark: SparkSession, root: str, headings: tuple[str, ...] = REQUIRED_HEADINGS) -> "Feed":
        """The mirror as it is now, listed from the file system."""
        return cls(spark, root, list_feed_tree(spark, root), headings)

    def as_of(self, moment) -> "Feed":
        """The mirror as it stood at ``moment``: later files do not exist yet."""
        if moment is None:
            return self
        return replace(self, catalog=visible_at(self.catalog, moment))

    def files(self) -> DataFrame:
        return describe_files(self.catalog.select("path", "modified_at"))

    def manifest_lines(self, days: DataFrame | None = None) -> DataFrame:
        """Lines of all manifests, or of those of ``days`` (``feed_date``); no other is opened."""
        catalog = self.catalog
        if days is not None:
            catalog = self.files().join(days, "feed_date", "left_semi").select("path", "modified_at")
        return scan_manifests(self.spark, self.root, catalog)

    def resolved(self) -> DataFrame:
        """What each existing frontfile day's load reads, in order."""
        return feed_ops.resolve_day_files(self.files(), self.manifest_lines())

    def data_paths(self, kind: str) -> list[str]:
        """Catalog paths of one kind ('front_data' or 'back_data')."""
        rows = self.files().where(F.col("kind") == kind).select("path").distinct().collect()
        return sorted(r.path for r in rows)

    def lines(self, paths) -> DataFrame:
        """Every line of the given files, read once and kept in the shared folder."""
        return stage_lines(self.spark, self.root, paths)

    def headers(self, paths, lines: DataFrame | None = None) -> DataFrame:
        return read_headers(self.spark, self.root, paths, lines)

    def scan(self, paths, lines: DataFrame | None = None, folder: str | None = None,
             optional: dict[str, str] | None = None) -> DataFrame:
        """Text fields of every data line of the given files.

        ``optional`` maps further columns to headings that a file may lack.
        """
        return scan_feed_tsv(self.spark, self.root, paths, lines, folder, self.headings, optional)

    def typed(self, paths, lines: DataFrame | None = None, folder: str | None = None,
              optional: dict[str, str] | None = None) -> DataFrame:
        """Scanned lines with ``compound_id`` and ``problem``."""
        return type_compound_fields(self.scan(paths, lines, folder, optional))


def tsv_paths(feed: Feed) -> list[str]:
    """Every gzip TSV file of the catalog, in both trees."""
    rows = feed.catalog.where(F.col("path").endswith(".tsv.gz")).select("path").distinct().collect()
    return sorted(r.path for r in rows)
