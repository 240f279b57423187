"""Replay a scheduler's run log against the feed as it stood at each run.

Each run sees only files published by its ``run_at`` and starts from the
previous run's registry and backlog; a failed run changes neither.

1. What a load of a day reads changes only when one of its files appears. Each day
   is resolved once per such moment, so the work grows with the files and not
   with runs times days. A run uses the last moment before it.
2. Every file that a run may read is read once, typed and checked.
3. The run log is walked to carry the backlog and to tell which runs fail. That
   needs one small row per day and moment, never a feed line.
4. The rows of all runs are published as one change set, with a version per run
   that holds its report and the backlog after it. So the registry after any run
   is the store's version of that run.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_right
from collections import defaultdict
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chemledger.functions.paths import BACK_DATA_SUFFIX
from chemledger.operators import feed as feed_ops
from chemledger.operators.registry import first_per_key
from chemledger.plans.batches import front_batch_files
from chemledger.plans.feed import Feed
from chemledger.plans.loads import stage
from chemledger.sources.store import RegistryStore, Version

ASSIGNED = "entry int, batch_seq int, part_seq int, file_seq int, path string"


def _asked_days(run) -> tuple[dt.date, dt.date, str]:
    """First and last day that a frontfile run names, and whether it is ``today``, a ``day`` or a ``period``.

    Raises ValueError for a combination without meaning and for impossible dates.
    """
    asked = (run.custom_day, run.custom_month, run.custom_year)
    if asked == (None, None, None):
        today = run.run_at.astimezone(dt.timezone.utc).date()
        return today, today, "today"
    if run.custom_year is None or (run.custom_day is not None and run.custom_month is None):
        raise ValueError("a run needs a day, a month or a year, or none of them")
    first, last, single = feed_ops.period_bounds(*asked)
    return first, last, "day" if single else "period"


@dataclass
class _Timeline:
    """The files a load of one day reads, from each moment on that changes them."""

    moments: list[dt.datetime] = field(default_factory=list)
    files: list[list[tuple[int, str, bool]]] = field(default_factory=list)

    def at(self, moment: dt.datetime) -> list[tuple[int, str, bool]] | None:
        """``file_seq, path, in_catalog`` of each file; None while the day has no directory."""
        place = bisect_right(self.moments, moment)
        return self.files[place - 1] if place else None


def day_timelines(feed: Feed, days: DataFrame) -> dict[dt.date, _Timeline]:
    """Resolve each of ``days`` (``feed_date``) at every moment one of its files appeared."""
    files = feed.files()
    own = files.join(days, "feed_date", "left_semi").select("feed_date", "modified_at")
    named = feed_ops.keep_manifest_lines(feed.manifest_lines(days)).select(
        "feed_date", feed_ops.front_path_of_manifest_entry(F.col("dir"), F.col("file_name")).alias("path")
    )
    named = named.join(files.select("path", "modified_at"), "path").select("feed_date", "modified_at")
    first = own.groupBy("feed_date").agg(F.min("modified_at").alias("_first"))
    moments = own.unionByName(named).distinct().join(first, "feed_date").where("modified_at >= _first")
    found = sorted((r.feed_date, r.modified_at) for r in moments.collect())
    request = feed.spark.createDataFrame(
        [(n, 1, day, moment) for n, (day, moment) in enumerate(found)],
        "batch_seq int, part_seq int, feed_date date, as_of timestamp",
    )
    _, chosen = front_batch_files(feed, request)
    reads = defaultdict(list)
    for r in chosen.collect():
        reads[r.batch_seq].append((r.file_seq, r.path, r.in_catalog))
    timelines: dict[dt.date, _Timeline] = defaultdict(_Timeline)
    for n, (day, moment) in enumerate(found):
        timelines[day].moments.append(moment)
        timelines[day].files.append(sorted(reads[n]))
    return timelines


def _needed_days(feed: Feed, runs: list, backlog: list[dt.date]) -> DataFrame:
    """Existing days that some run may read."""
    periods = {(day, day) for day in backlog}
    for run in runs:
        if run.frontfile:
            try:
                periods.add(_asked_days(run)[:2])
            except ValueError:  # the run fails, which the walk records
                continue
    periods = feed.spark.createDataFrame(sorted(periods), "_first date, _last date")
    days = feed.files().where(F.col("feed_date").isNotNull()).select("feed_date").distinct()
    return days.join(periods, F.col("feed_date").between(F.col("_first"), F.col("_last")), "left_semi")


def replay_runs(feed: Feed, store: RegistryStore, runs: DataFrame) -> None:
    """Replay ``runs`` (the run log) in order of ``run_id``; every run becomes a version of the store.

    A version's label is its ``run_id``; :func:`run_reports` lists them.
    """
    spark = feed.spark
    log = runs.orderBy("run_id").collect()
    backlog = sorted(r.feed_date for r in store.read_backlog().collect())
    timelines = day_timelines(feed, stage(_needed_days(feed, log, backlog), "replay-days"))
    history = feed.files().where((F.col("tree") == "backfile") & F.col("file_name").endswith(BACK_DATA_SUFFIX))
    years = {r.year_dir: r.year for r in feed_ops.backfile_dirs(feed.files()).where("year is not null").collect()}
    in_history = sorted((r.year_dir, r.path, r.modified_at) for r in history.collect() if r.year_dir in years)
    if all(run.frontfile for run in log):
        in_history = []

    paths = {path for line in timelines.values() for files in line.files for _, path, ok in files if ok}
    rows = stage(feed.typed(sorted(paths | {path for _, path, _ in in_history})).drop("raw_text"), "replay-rows")
    problems = dict(
        rows.where(F.col("problem").isNotNull()).groupBy("path").agg(F.min("problem")).collect()
    )

    versions, assigned = [], []
    for entry, run in enumerate(log):
        about = Version(str(run.run_id), backlog=backlog)
        try:
            if run.frontfile:
                picked, backlog = _front_files(run, timelines, backlog)
                # One batch; its days are parts in the order they are read.
                picked = [(1, part, *file) for part, files in enumerate(picked, 1) for file in files]
            else:
                dirs = sorted(d for d, year in years.items() if run.start_year <= year <= run.end_year)
                picked = [
                    (dirs.index(d) + 1, 1, n, path, True)
                    for n, (d, path, moment) in enumerate(in_history) if d in dirs and moment <= run.run_at
                ]
            wrong = [f"missing file {path}" for *_, path, ok in picked if not ok]
            wrong += [f"{problems[path]} in {path}" for *_, path, ok in picked if ok and path in problems]
            if wrong:
                raise ValueError("; ".join(wrong))
        except ValueError as exc:
            about.status, about.message = "failed", str(exc)
            backlog = about.backlog
        else:
            about.status, about.backlog = "done", backlog
            assigned += [(entry, batch, part, seq, path) for batch, part, seq, path, _ in picked]
        versions.append(about)

    files = stage(spark.createDataFrame(assigned, ASSIGNED), "replay-files")
    taken = first_per_key(
        rows.join(files, "path"), ["entry", "compound_id"],
        [F.desc("batch_seq"), F.col("part_seq"), F.col("file_seq"), F.col("row_seq")],
    )
    store.publish_changes(taken, versions, kind="run")


def _front_files(run, timelines: dict[dt.date, _Timeline], backlog: list[dt.date]) -> tuple[list, list[dt.date]]:
    """Files of each day a frontfile run reads, and the backlog it leaves."""
    first, last, mode = _asked_days(run)
    if mode == "period":
        days = sorted(day for day in timelines if first <= day <= last)
        found = [files for day in days if (files := timelines[day].at(run.run_at)) is not None]
        if not found:
            raise ValueError(f"no frontfile day exists between {first} and {last}")
        return found, backlog
    wanted = [first, *(day for day in backlog if day != first)] if mode == "today" else [first]
    reads = {day: timelines[day].at(run.run_at) if day in timelines else None for day in wanted}
    missing = {day for day, files in reads.items() if files is None}
    left = missing if mode == "today" else missing | set(backlog)
    return [files for files in reads.values() if files is not None], sorted(left)


def run_reports(store: RegistryStore, runs: DataFrame) -> DataFrame:
    """One row per replayed run: ``run_id, status, batch_rows, new_rows, final_rows, backlog, message``.

    ``batch_rows`` is null for failed runs and for loads of the history. A failed
    run has no new rows and says why it failed.
    """
    log = store.commits().where("kind = 'run'").withColumn("run_id", F.col("label").cast("bigint"))
    front = (F.col("status") == "done") & F.col("frontfile")
    return log.join(runs.select("run_id", "frontfile"), "run_id").select(
        "run_id", "status", F.when(front, F.coalesce("batch_rows", F.lit(0))).alias("batch_rows"),
        F.coalesce("new_rows", F.lit(0)).cast("bigint").alias("new_rows"), F.col("row_count").alias("final_rows"),
        "backlog", "message",
    )


def version_of_run(store: RegistryStore, run_id: int) -> int:
    """The store's version that a replayed run left."""
    row = store.commits().where((F.col("kind") == "run") & (F.col("label") == str(run_id))).first()
    if row is None:
        raise ValueError(f"run {run_id} was never replayed")
    return row.version
