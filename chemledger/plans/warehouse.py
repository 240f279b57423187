"""Jobs over a folder of Parquet tables.

The folder holds the tables a registry team keeps next to the feed mirror:
``chem_registry`` (the stored registry with ``row_pos``), ``inhouse_compounds``
(the collection to link), ``feed_files`` (a recorded listing of the mirror,
with each data file's header), ``backlog_days`` and ``load_runs`` (the
scheduler's log). Each function takes ``(spark, tables_dir)`` and returns a
lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chemledger.operators import feed as feed_ops
from chemledger.operators import linking
from chemledger.operators import registry as reg
from chemledger.plans import reports
from chemledger.sources.catalog import describe_files

FEED_SPAN = (dt.date(2020, 11, 1), dt.date(2021, 2, 28))
REPLAY_AS_OF = dt.datetime(2021, 3, 1, tzinfo=dt.timezone.utc)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored_registry(spark, tables_dir) -> DataFrame:
    return table(spark, tables_dir, "chem_registry").select(*reg.STORED_COLUMNS)


def registry(spark, tables_dir) -> DataFrame:
    """The registry readers see: the latest stored row per id."""
    return reg.current_registry(stored_registry(spark, tables_dir))


def inhouse(spark, tables_dir) -> DataFrame:
    return table(spark, tables_dir, "inhouse_compounds")


def catalog_files(spark, tables_dir) -> DataFrame:
    return describe_files(table(spark, tables_dir, "feed_files"))


# registry ------------------------------------------------------------------
def read_registry_table(spark, tables_dir):
    return stored_registry(spark, tables_dir)


def count_registry_rows(spark, tables_dir):
    return reg.count_rows(stored_registry(spark, tables_dir))


def dedup_registry_keep_last(spark, tables_dir):
    return reg.keep_last_stored(stored_registry(spark, tables_dir))


def dedup_registry_keep_first(spark, tables_dir):
    return reg.keep_first_stored(stored_registry(spark, tables_dir))


def registry_key_violations(spark, tables_dir):
    return reg.key_violations(stored_registry(spark, tables_dir))


def registry_inchi_fanout(spark, tables_dir):
    return reg.inchi_fanout(registry(spark, tables_dir))


# linking -------------------------------------------------------------------
def strip_stereo_layers(spark, tables_dir):
    return reports.strip_stereo_layers(inhouse(spark, tables_dir))


def link_exact(spark, tables_dir):
    return linking.link_exact(inhouse(spark, tables_dir), registry(spark, tables_dir))


def unmatched_inhouse(spark, tables_dir):
    return linking.unmatched_inhouse(inhouse(spark, tables_dir), registry(spark, tables_dir))


def link_stereo_fallback(spark, tables_dir):
    return linking.link_stereo_fallback(inhouse(spark, tables_dir), registry(spark, tables_dir))


def link_inhouse_compounds(spark, tables_dir, stereo_fallback: bool = True):
    return linking.link_compounds(
        inhouse(spark, tables_dir), registry(spark, tables_dir), stereo_fallback=stereo_fallback
    )


def link_coverage_summary(spark, tables_dir):
    rows = inhouse(spark, tables_dir)
    links = linking.link_compounds(rows, registry(spark, tables_dir))
    return linking.link_coverage(rows, links)


def project_link_coverage(spark, tables_dir):
    rows = inhouse(spark, tables_dir)
    coverage = linking.link_coverage(rows, linking.link_compounds(rows, registry(spark, tables_dir)))
    return linking.project_coverage(rows, coverage)


# catalog -------------------------------------------------------------------
def list_feed_files(spark, tables_dir):
    return catalog_files(spark, tables_dir).select(
        "file_id", "path", "tree", "feed_date", "year_dir", "file_name", "kind", "modified_at"
    )


def feed_dir_of_date(spark, tables_dir):
    return feed_ops.day_dirs(catalog_files(spark, tables_dir))


def year_of_backfile_dir(spark, tables_dir):
    return feed_ops.backfile_dirs(catalog_files(spark, tables_dir))


def select_backfile_dirs(spark, tables_dir, start_year: int = 1950, end_year: int = 2018):
    return feed_ops.select_backfile_dirs(catalog_files(spark, tables_dir), start_year, end_year)


def select_frontfile_days(spark, tables_dir, day=None, month=1, year=2021):
    return feed_ops.select_frontfile_days(catalog_files(spark, tables_dir), day, month, year)


def late_feed_files(spark, tables_dir):
    return feed_ops.late_files(catalog_files(spark, tables_dir))


def missing_feed_days(spark, tables_dir, first_day=FEED_SPAN[0], last_day=FEED_SPAN[1]):
    return feed_ops.missing_days(
        catalog_files(spark, tables_dir), table(spark, tables_dir, "backlog_days"), first_day, last_day
    )


def feed_header_layouts(spark, tables_dir):
    files = table(spark, tables_dir, "feed_files").where(F.col("path").endswith(".tsv.gz"))
    return reports.header_layouts(files.select("path", "header"))


def backlog_record(spark, tables_dir):
    return reports.backlog_record(
        table(spark, tables_dir, "feed_files"), table(spark, tables_dir, "load_runs")
    )


def backlog_replay(spark, tables_dir, as_of=REPLAY_AS_OF):
    return reports.backlog_replay(
        table(spark, tables_dir, "feed_files"), table(spark, tables_dir, "backlog_days"), as_of
    )
