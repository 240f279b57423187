"""Choose the feed files a load reads.

Every input here is metadata: the catalog (one row per file) and the manifest
lines (a few per day). These DataFrames grow with the number of files, not
with the number of compound rows, so their windows stay small.

Frontfile rules:

* a day *exists* when its ``YYYY/MM/DD`` directory holds any file;
* a day with a ``newfiles.txt`` reads the manifest's kept lines: lines naming
  main chemicals files (containing 'chemicals', not containing 'supp'), only
  the last kept line per directory, directories in order of first mention;
  a manifest with no kept line reads nothing;
* a day without a manifest reads the greatest chemicals file of its own
  directory.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chemledger.functions import (
    FRONTFILE_ROOT,
    feed_dir_of_date,
    front_path_of_manifest_entry,
    manifest_entry_dir,
    manifest_entry_file,
    year_of_dir,
)
from chemledger.functions.paths import BACK_DATA_SUFFIX, FRONT_DATA_SUFFIX, utc_date


def existing_days(files: DataFrame) -> DataFrame:
    """``(feed_date, has_manifest)`` for every frontfile day directory with a file."""
    return (
        files.where(F.col("feed_date").isNotNull())
        .groupBy("feed_date")
        .agg(F.max(F.col("kind") == "manifest").alias("has_manifest"))
    )


def keep_manifest_lines(manifest_lines: DataFrame) -> DataFrame:
    """Manifest lines naming main chemicals files, split into dir and file name.

    A line is kept when it contains 'chemicals' and not 'supp' anywhere in
    the line, case-sensitive.
    """
    line = F.col("line")
    kept = manifest_lines.where(line.contains("chemicals") & ~line.contains("supp"))
    return kept.select(
        "feed_date",
        "line_no",
        manifest_entry_dir(line).alias("dir"),
        manifest_entry_file(line).alias("file_name"),
    )


def last_file_per_dir(kept: DataFrame) -> DataFrame:
    """Per day and directory: the last file named, first mention and its rank."""
    per_dir = kept.groupBy("feed_date", "dir").agg(
        F.max_by("file_name", "line_no").alias("file_name"),
        F.min("line_no").alias("first_line"),
        F.count(F.lit(1)).alias("named"),
    )
    w = Window.partitionBy("feed_date").orderBy("first_line")
    return per_dir.withColumn("dir_seq", F.row_number().over(w).cast("int"))


def resolve_day_files(files: DataFrame, manifest_lines: DataFrame) -> DataFrame:
    """``(feed_date, file_seq, path, in_catalog)``: what each day's load reads."""
    days = existing_days(files)
    listed = last_file_per_dir(keep_manifest_lines(manifest_lines)).select(
        "feed_date",
        F.col("dir_seq").alias("file_seq"),
        front_path_of_manifest_entry(F.col("dir"), F.col("file_name")).alias("path"),
    )
    manifest_days = days.where("has_manifest").select("feed_date")
    listed = listed.join(manifest_days, "feed_date", "left_semi")
    own_dir_data = files.where(
        F.col("feed_date").isNotNull() & F.col("file_name").endswith(FRONT_DATA_SUFFIX)
    )
    fallback = (
        own_dir_data.join(days.where(~F.col("has_manifest")), "feed_date", "left_semi")
        .groupBy("feed_date")
        .agg(F.max("path").alias("path"))
        .select("feed_date", F.lit(1).alias("file_seq"), "path")
    )
    chosen = listed.unionByName(fallback)
    catalog_paths = files.select(F.col("path").alias("_p"), F.lit(True).alias("_in")).distinct()
    return chosen.join(catalog_paths, chosen["path"] == catalog_paths["_p"], "left").select(
        "feed_date", "file_seq", "path", F.coalesce("_in", F.lit(False)).alias("in_catalog")
    )


def dangling_entries(files: DataFrame, kept: DataFrame) -> DataFrame:
    """Kept manifest lines whose file is not in the catalog."""
    named = kept.select(
        "feed_date",
        "line_no",
        front_path_of_manifest_entry(F.col("dir"), F.col("file_name")).alias("path"),
    )
    return named.join(files.select("path"), "path", "left_anti").select(
        "feed_date", "line_no", "path"
    )


def unread_files(files: DataFrame, manifest_lines: DataFrame, resolved: DataFrame) -> DataFrame:
    """Frontfile chemicals files no day's load reads, and whether a manifest names them."""
    chem = files.where(
        (F.col("tree") == "frontfile") & F.col("path").endswith(FRONT_DATA_SUFFIX)
    ).select("path", "feed_date")
    unread = chem.join(resolved.select("path"), "path", "left_anti")
    # A line names a file when it ends with the file's path below the
    # frontfile root; equal last segments narrow the pairs to compare.
    entries = manifest_lines.select(
        F.regexp_replace("line", "\\r\\z", "").alias("_line")
    ).distinct().withColumn("_name", F.substring_index("_line", "/", -1))
    below_root = F.substring(F.col("path"), len(FRONTFILE_ROOT) + 1, 1 << 30)
    named = (
        unread.withColumn("_name", F.substring_index("path", "/", -1))
        .join(entries, "_name")
        .where(F.col("_line").endswith(below_root))
        .select("path", F.lit(True).alias("named"))
        .distinct()
    )
    return unread.join(named, "path", "left").select(
        "path", "feed_date", F.coalesce("named", F.lit(False)).alias("named")
    )


def late_files(files: DataFrame) -> DataFrame:
    """Frontfile chemicals files published after the day their directory names."""
    published = utc_date(F.col("modified_at"))
    late = files.where(
        (F.col("tree") == "frontfile")
        & F.col("path").endswith(FRONT_DATA_SUFFIX)
        & F.col("feed_date").isNotNull()
        & (published > F.col("feed_date"))
    )
    return late.select(
        "path",
        "feed_date",
        published.alias("published_on"),
        F.datediff(published, F.col("feed_date")).alias("days_late"),
    )


def day_dirs(files: DataFrame) -> DataFrame:
    """Every frontfile day directory: its date and the directory text."""
    days = files.where(F.col("feed_date").isNotNull()).select("feed_date").distinct()
    return days.select("feed_date", feed_dir_of_date(F.col("feed_date")).alias("dir"))


def backfile_dirs(files: DataFrame) -> DataFrame:
    """Backfile year directories with their year (NULL if not numeric)."""
    dirs = files.where(F.col("year_dir").isNotNull()).select("year_dir").distinct()
    return dirs.select("year_dir", year_of_dir(F.col("year_dir")).alias("year"))


def select_backfile_dirs(files: DataFrame, start_year: int = 1950, end_year: int = 2018) -> DataFrame:
    """Backfile directories whose leading year is in range, with their batch order.

    ``batch_seq`` ranks the chosen directory names in code-point order;
    ``data_files`` counts their '.tsv.gz' files. The year table is one row per
    directory, so the global rank runs on a handful of rows.
    """
    per_dir = (
        files.where(F.col("year_dir").isNotNull())
        .groupBy("year_dir")
        .agg(F.count(F.when(F.col("file_name").endswith(BACK_DATA_SUFFIX), 1)).alias("data_files"))
        .withColumn("year", year_of_dir(F.col("year_dir")))
    )
    chosen = per_dir.where(F.col("year").between(start_year, end_year))
    w = Window.orderBy("year_dir")
    return chosen.select(
        "year_dir", "year", F.row_number().over(w).cast("int").alias("batch_seq"), "data_files"
    )


def _check_date(year, month, day) -> dt.date:
    try:
        return dt.date(int(year), int(month), int(day))
    except (TypeError, ValueError) as exc:
        raise ValueError(f"impossible date: {year}-{month}-{day}") from exc


def period_bounds(day=None, month=None, year=None) -> tuple[dt.date, dt.date, bool]:
    """``(first, last, exact_day)`` of a requested period.

    One day needs day, month and year (and must be a real date); one month
    needs month and year; one year needs the year alone. Any other
    combination is an error.
    """
    if day is not None and month is not None and year is not None:
        d = _check_date(year, month, day)
        return d, d, True
    if day is None and month is not None and year is not None:
        if not 1 <= int(month) <= 12:
            raise ValueError(f"impossible month: {year}-{month}")
        last = calendar.monthrange(int(year), int(month))[1]
        return dt.date(int(year), int(month), 1), dt.date(int(year), int(month), last), False
    if day is None and month is None and year is not None:
        return dt.date(int(year), 1, 1), dt.date(int(year), 12, 31), False
    raise ValueError(
        f"a period is a day, a month or a year; got day={day}, month={month}, year={year}"
    )


def select_frontfile_days(files: DataFrame, day=None, month=None, year=None) -> DataFrame:
    """``(feed_date, exists)`` for the days of a requested period.

    A single day is returned whether its directory exists or not; a month or
    a year expands to its existing days and must hold at least one.
    """
    first, last, exact_day = period_bounds(day, month, year)
    days = existing_days(files).select("feed_date")
    spark = files.sparkSession
    if exact_day:
        wanted = spark.createDataFrame([(first,)], "feed_date date")
        return wanted.join(days.withColumn("exists", F.lit(True)), "feed_date", "left").select(
            "feed_date", F.coalesce("exists", F.lit(False)).alias("exists")
        )
    chosen = days.where(F.col("feed_date").between(first, last)).select(
        "feed_date", F.lit(True).alias("exists")
    )
    if chosen.limit(1).count() == 0:
        raise ValueError(f"no frontfile day exists between {first} and {last}")
    return chosen


def calendar_days(spark, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """One row per date from first_day to last_day, both included."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("feed_date")
    )


def missing_days(
    files: DataFrame, backlog: DataFrame, first_day: dt.date, last_day: dt.date
) -> DataFrame:
    """Days of a span without a published directory, and whether the backlog has them."""
    span = calendar_days(files.sparkSession, first_day, last_day)
    missing = span.join(existing_days(files), "feed_date", "left_anti")
    tracked = backlog.select("feed_date").distinct().withColumn("in_backlog", F.lit(True))
    return missing.join(tracked, "feed_date", "left").select(
        "feed_date", F.coalesce("in_backlog", F.lit(False)).alias("in_backlog")
    )
