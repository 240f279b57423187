"""Registry loads: frontfile days, months, years, the daily run and backfiles.

Every load follows the same steps:

1. resolve the files of its batch(es) on metadata;
2. scan them once and stage the typed rows as a Parquet table in the shared
   folder (this cuts the lineage, so a lost executor never re-reads the feed,
   and lets the checks and the merge read only the columns they need);
3. fail without publishing when a named file is missing or any line has a
   problem;
4. keep one row per id of all batches, with one shuffle by id;
5. publish these rows through :class:`RegistryStore`, which checks the key and
   commits them atomically, together with the report and the new backlog.
"""

from __future__ import annotations

import datetime as dt
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chemledger.operators import feed as feed_ops
from chemledger.operators.registry import first_per_key, matching, merge_batches, taken_rows
from chemledger.plans.batches import (
    LoadFailure,
    back_batch_files,
    batch_failures,
    batch_rows,
    collect_files,
    front_batch_files,
    front_days_request,
)
from chemledger.plans.feed import Feed
from chemledger.session import new_work_dir
from chemledger.sources.store import RegistryStore, Version


@dataclass(frozen=True)
class LoadReport:
    """What one load did: batch size, rows added (may be negative), final size."""

    batch_rows: int
    new_rows: int
    final_rows: int


def stage(df: DataFrame, purpose: str = "batch") -> DataFrame:
    """Write a DataFrame to a fresh folder of the shared folder and read it back."""
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)


def _remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder this run created and no longer reads, on any file system Spark knows."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def staged(df: DataFrame, purpose: str):
    """A DataFrame written to a fresh folder of the shared folder, for the duration of a block."""
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    try:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        _remove_folder(spark, path)


@contextmanager
def staged_batch(feed: Feed, file_rows: list[tuple], purpose: str = "batch"):
    """The chosen files' typed rows, staged for the duration of a load.

    The text they are parsed from is removed as soon as they are written, the
    rows themselves when the block ends. Use it only where everything read from
    the stage is written out (the published snapshot) before that.
    """
    spark = feed.spark
    path, text = new_work_dir(spark, purpose), new_work_dir(spark, "feed-lines")
    try:
        try:
            typed = batch_rows(feed, file_rows, folder=text).drop("chem_id_text", "has_all_columns")
            typed.write.option("compression", "zstd").parquet(path)
        finally:
            _remove_folder(spark, text)
        yield spark.read.parquet(path)
    finally:
        _remove_folder(spark, path)


def _raise_failures(failures: DataFrame, store: RegistryStore | None = None, label: str = "load") -> None:
    """Fail if any batch must not be loaded; the store keeps every reason."""
    bad = failures.orderBy("batch_seq").collect()
    if bad:
        message = "; ".join(f"batch {r.batch_seq}: {r.reason}" for r in bad)
        if store is not None:
            store.record_failure(label, message)
        raise LoadFailure(message)


def read_batches(feed: Feed, file_rows: list[tuple], fail: bool = True) -> tuple[DataFrame, DataFrame]:
    """Scan, stage and check the chosen files; ``(rows, failures)``.

    With ``fail`` the first failing batch raises :class:`LoadFailure`.
    """
    rows = stage(batch_rows(feed, file_rows))
    failures = batch_failures(file_rows, rows)
    if fail:
        _raise_failures(failures)
    return rows, failures


def _batch_size(rows: DataFrame) -> int:
    """Rows the batches keep after their own dedup: distinct ids per batch."""
    return rows.agg(F.countDistinct("batch_seq", "compound_id")).first()[0]


def merge_and_publish(
    store: RegistryStore,
    rows: DataFrame,
    on_conflict: str = "replace",
    backlog: list[dt.date] | None = None,
    label: str = "load",
) -> LoadReport:
    """Publish what staged batch rows change in the store's registry.

    Only those rows are written. A registry that still repeats ids is written anew
    once by ``keep``, as its survivors are not the rows that readers see.
    """
    before, batch_size = store.row_count, _batch_size(rows)
    about = Version(label, "loaded" if batch_size else "empty", batch_size, backlog=backlog)
    if on_conflict == "keep" and store.has_repeated_keys:
        store.publish(merge_batches(store.read(), rows, on_conflict), about)
    elif batch_size == 0:
        store.publish(None, about, kind="load")
    elif on_conflict == "append":
        order = ["batch_seq", "part_seq", "file_seq", "line_seq"]
        first = first_per_key(rows, ["batch_seq", "compound_id"], [F.col(name) for name in order[1:]])
        store.publish_changes(first.withColumn("entry", F.lit(0)), [about], append=True, order=order)
    else:
        known = None
        if on_conflict == "keep":
            known = matching(store.stored_keys(), rows.select("compound_id").distinct(), ["compound_id"], "left_semi").distinct()
        taken = taken_rows(rows, on_conflict, known=known)
        store.publish_changes(taken.withColumn("entry", F.lit(0)), [about])
    return LoadReport(batch_size, store.row_count - before, store.row_count)


def load_front_days(
    feed: Feed,
    store: RegistryStore,
    days: list[dt.date],
    on_conflict: str = "replace",
    as_of=None,
    label: str = "frontfile",
    one_per_dir: bool = True,
) -> LoadReport:
    """Load the given existing days as ONE batch, earlier list entries first."""
    request = front_days_request(feed.spark, days, 1, as_of)
    _, files = front_batch_files(feed, request, one_per_dir)
    file_rows = collect_files(files)
    with staged_batch(feed, file_rows) as rows:
        _raise_failures(batch_failures(file_rows, rows), store, label)
        return merge_and_publish(store, rows, on_conflict, label=label)


def load_frontfile_day(
    feed: Feed, store: RegistryStore, day: int, month: int, year: int, on_conflict: str = "replace"
) -> LoadReport:
    """Load one day directory, or add the day to the backlog if it is missing."""
    first, _, _ = feed_ops.period_bounds(day, month, year)
    chosen = feed_ops.select_frontfile_days(feed.files(), day, month, year).first()
    if not chosen.exists:
        backlog = [row.feed_date for row in store.read_backlog().collect()]
        store.publish(None, Version(f"frontfile {first}", "missing", 0, backlog=[*backlog, first]), kind="load")
        return LoadReport(0, 0, store.row_count)
    return load_front_days(feed, store, [first], on_conflict, label=f"frontfile {first}")


def existing_days_in(feed: Feed, first: dt.date, last: dt.date) -> list[dt.date]:
    days = feed_ops.existing_days(feed.files()).where(F.col("feed_date").between(first, last))
    return sorted(r.feed_date for r in days.select("feed_date").collect())


def load_frontfile_period(
    feed: Feed, store: RegistryStore, month: int | None, year: int, on_conflict: str = "replace"
) -> LoadReport:
    """Load every existing day of a month (or a whole year) as one batch."""
    first, last, _ = feed_ops.period_bounds(None, month, year)
    days = existing_days_in(feed, first, last)
    if not days:
        raise ValueError(f"no frontfile day exists between {first} and {last}")
    return load_front_days(feed, store, days, on_conflict, label=f"frontfile {first}..{last}")


def load_frontfile_today(
    feed: Feed, store: RegistryStore, as_of, on_conflict: str = "replace"
) -> LoadReport:
    """The scheduled run: today, then the backlog days, as one batch.

    Only files published by ``as_of`` exist. Afterwards the backlog holds
    exactly the run's days whose directory does not exist yet; it is
    committed with the snapshot, so a failed run leaves both unchanged.
    """
    as_of = _as_timestamp(as_of)
    today = as_of.astimezone(dt.timezone.utc).date()
    backlog_days = sorted({r.feed_date for r in store.read_backlog().collect()})
    days = [today] + [d for d in backlog_days if d != today]
    request = front_days_request(feed.spark, days, 1, as_of)
    status, files = front_batch_files(feed, request)
    missing = [r.feed_date for r in status.where("NOT exists").select("feed_date").collect()]
    file_rows = collect_files(files)
    with staged_batch(feed, file_rows) as rows:
        _raise_failures(batch_failures(file_rows, rows), store, f"today {today}")
        return merge_and_publish(store, rows, on_conflict, backlog=missing, label=f"today {today}")


def backfile_request(feed: Feed, start_year: int, end_year: int, as_of=None, first_seq: int = 1):
    """Chosen year directories as batches ``(batch_seq, year_dir, as_of)``."""
    dirs = feed_ops.select_backfile_dirs(feed.files(), start_year, end_year)
    chosen = dirs.orderBy("batch_seq").collect()
    rows = [(first_seq + r.batch_seq - 1, r.year_dir, as_of) for r in chosen]
    return feed.spark.createDataFrame(rows, "batch_seq int, year_dir string, as_of timestamp")


def load_backfile_years(
    feed: Feed,
    store: RegistryStore,
    start_year: int = 1950,
    end_year: int = 2018,
    on_conflict: str = "replace",
    as_of=None,
) -> LoadReport:
    """Load the history of a year range, one batch per year directory.

    Directories merge in name order, so with 'replace' a later directory wins.
    All directories are merged in one pass, which gives the same registry as
    merging them one after another; any bad line fails the whole job.
    """
    request = backfile_request(feed, start_year, end_year, _as_timestamp(as_of))
    file_rows = collect_files(back_batch_files(feed, request))
    with staged_batch(feed, file_rows) as rows:
        _raise_failures(batch_failures(file_rows, rows), store, f"backfile {start_year}-{end_year}")
        return merge_and_publish(store, rows, on_conflict, label=f"backfile {start_year}-{end_year}")


def _as_timestamp(value):
    if value is None or isinstance(value, dt.datetime):
        return value
    return dt.datetime.fromisoformat(str(value))
