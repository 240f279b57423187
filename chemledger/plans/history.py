"""Registry history: many batches merged in one pass.

Loading N daily batches one after another with 'replace' gives each id the
row of the latest batch holding it (its first row there), else its stored
row. That is one ``row_number`` window over all batches at once, ordered by
``batch_seq`` descending, instead of N rewrites of the registry; the jobs
here use that equivalence for point-in-time views, rebuilds and
comparisons.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chemledger.operators import feed as feed_ops
from chemledger.operators import linking
from chemledger.operators.registry import (
    REGISTRY_COLUMNS,
    current_registry,
    first_per_key,
    merge_batches,
)
from chemledger.plans.batches import (
    back_batch_files,
    batch_rows,
    collect_files,
    front_batch_files,
)
from chemledger.plans.feed import Feed
from chemledger.plans.loads import backfile_request, existing_days_in, read_batches


def days_request(spark, days, first_seq: int = 1, as_of=None, one_batch: bool = False) -> DataFrame:
    """Frontfile days as separate batches (or, with ``one_batch``, as parts of one)."""
    if one_batch:
        rows = [(first_seq, i + 1, d, as_of) for i, d in enumerate(days)]
    else:
        rows = [(first_seq + i, 1, d, as_of) for i, d in enumerate(days)]
    return spark.createDataFrame(rows, "batch_seq int, part_seq int, feed_date date, as_of timestamp")


def front_rows(feed: Feed, request: DataFrame, line_numbers: bool = False) -> DataFrame:
    """Unchecked compound rows of a frontfile request (for reports)."""
    _, files = front_batch_files(feed, request)
    return batch_rows(feed, collect_files(files), line_numbers=line_numbers)


def checked_rows(feed: Feed, front_request: DataFrame | None = None,
                 back_request: DataFrame | None = None) -> DataFrame:
    """Staged rows of all requested batches; raises if any batch must fail."""
    file_rows: list[tuple] = []
    if back_request is not None:
        file_rows += collect_files(back_batch_files(feed, back_request))
    if front_request is not None:
        _, files = front_batch_files(feed, front_request)
        file_rows += collect_files(files)
    rows, _ = read_batches(feed, file_rows)
    return rows


def union_feed_batches(feed: Feed, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Every line every existing day of the span reads, with its order columns."""
    days = existing_days_in(feed, first_day, last_day)
    rows = front_rows(feed, days_request(feed.spark, days, one_batch=True), line_numbers=True)
    return rows.select(
        "feed_date", "file_seq", "path", "line_no", "chem_id_text", "smiles", "std_inchi",
        "std_inchikey", "compound_id", "problem",
    )


def compound_first_seen(union_rows: DataFrame) -> DataFrame:
    ok = union_rows.where(F.col("problem").isNull())
    return ok.groupBy("compound_id").agg(
        F.min("feed_date").alias("first_day"),
        F.max("feed_date").alias("last_day"),
        F.countDistinct("feed_date").alias("days"),
        F.count(F.lit(1)).alias("lines"),
    )


def registry_as_of_day(feed: Feed, stored: DataFrame, first_day: dt.date, day: dt.date) -> DataFrame:
    """The registry after loading each existing day up to ``day`` as its own batch."""
    days = existing_days_in(feed, first_day, day)
    rows = checked_rows(feed, days_request(feed.spark, days))
    return merge_batches(stored, rows, "replace")


def month_batch_vs_daily(feed: Feed, year: int, month: int) -> DataFrame:
    """Ids whose row differs between a one-batch month load and daily loads.

    Either way an id in the month takes its row from the month, so the stored
    registry has no part in it: one load takes the id's first row of its first
    day, the other the first row of its last day.
    """
    first, last, _ = feed_ops.period_bounds(None, month, year)
    days = existing_days_in(feed, first, last)
    rows = checked_rows(feed, days_request(feed.spark, days, one_batch=True))
    row = F.struct(*REGISTRY_COLUMNS[1:])
    return (
        rows.groupBy("compound_id")
        .agg(
            F.min_by(row, F.struct("part_seq", "file_seq", "line_seq")).alias("_as_month"),
            F.min_by(row, F.struct(-F.col("part_seq"), "file_seq", "line_seq")).alias("_as_days"),
            F.min("feed_date").alias("batch_day"),
            F.max("feed_date").alias("daily_day"),
        )
        .where(~F.col("_as_month").eqNullSafe(F.col("_as_days")))
        .select("compound_id", "batch_day", "daily_day")
    )


def registry_growth_by_day(feed: Feed, stored: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Per day loaded one by one: batch ids, new ids, changed ids, ids after.

    An id's row before day d is its row from the latest earlier day holding
    it, else its stored row; the per-id day sequence is at most one row per
    day, so the window by id stays small even for the most common compound.
    """
    days = existing_days_in(feed, first_day, last_day)
    rows = checked_rows(feed, days_request(feed.spark, days))
    per_day = first_per_key(
        rows, ["compound_id", "feed_date"], [F.col("file_seq"), F.col("line_seq")]
    ).select("compound_id", "feed_date", *REGISTRY_COLUMNS[1:])
    w = Window.partitionBy("compound_id").orderBy("feed_date")
    prev = per_day.select(
        "*",
        *[F.lag(c).over(w).alias("p_" + c) for c in REGISTRY_COLUMNS[1:]],
        F.lag("feed_date").over(w).alias("p_day"),
    )
    base = current_registry(stored).select(
        "compound_id", *[F.col(c).alias("s_" + c) for c in REGISTRY_COLUMNS[1:]],
        F.lit(True).alias("_stored"),
    )
    j = prev.join(base, "compound_id", "left")
    had_before = F.col("p_day").isNotNull() | F.col("_stored").isNotNull()
    before = {
        c: F.when(F.col("p_day").isNotNull(), F.col("p_" + c)).otherwise(F.col("s_" + c))
        for c in REGISTRY_COLUMNS[1:]
    }
    changed = had_before & (
        ~F.col("smiles").eqNullSafe(before["smiles"])
        | ~F.col("std_inchi").eqNullSafe(before["std_inchi"])
        | ~F.col("std_inchikey").eqNullSafe(before["std_inchikey"])
    )
    daily = j.groupBy("feed_date").agg(
        F.count(F.lit(1)).alias("batch_rows"),
        F.count(F.when(~had_before, 1)).alias("new_ids"),
        F.count(F.when(changed, 1)).alias("changed_ids"),
    )
    stored_ids = stored.where(F.col("compound_id").isNotNull()).select("compound_id").distinct().count()
    running = Window.orderBy("feed_date").rowsBetween(Window.unboundedPreceding, 0)
    all_days = feed.spark.createDataFrame([(d,) for d in days], "feed_date date")
    zero = F.lit(0).cast("bigint")
    out = all_days.join(daily, "feed_date", "left").select(
        "feed_date",
        F.coalesce("batch_rows", zero).alias("batch_rows"),
        F.coalesce("new_ids", zero).alias("new_ids"),
        F.coalesce("changed_ids", zero).alias("changed_ids"),
    )
    return out.withColumn("total_ids", F.lit(stored_ids) + F.sum("new_ids").over(running))


def rebuild_rows(feed: Feed, start_year: int, end_year: int,
                 first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Backfile directories, then every existing frontfile day, each its own batch."""
    return read_batches(feed, rebuild_files(feed, start_year, end_year, first_day, last_day))[0]


def rebuild_files(feed: Feed, start_year: int, end_year: int,
                  first_day: dt.date, last_day: dt.date) -> list[tuple]:
    """The files of the whole history and every existing day, in the order they are loaded."""
    back = backfile_request(feed, start_year, end_year)
    days = existing_days_in(feed, first_day, last_day)
    _, front = front_batch_files(feed, days_request(feed.spark, days, first_seq=back.count() + 1))
    return collect_files(back_batch_files(feed, back)) + collect_files(front)


def link_changes(inhouse: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Per (cmpd_id, compound_id, tier): link counts before and after, where they differ."""
    keys = ["cmpd_id", "compound_id", "tier"]

    def counts(reg: DataFrame, name: str) -> DataFrame:
        links = linking.link_compounds(inhouse, current_registry(reg))
        return links.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))

    b = counts(before, "before_count")
    a = counts(after, "after_count").select(*[F.col(k).alias("_" + k) for k in keys], "after_count")
    cond = None
    for k in keys:
        c = b[k].eqNullSafe(a["_" + k])
        cond = c if cond is None else cond & c
    j = b.join(a, cond, "full_outer")
    zero = F.lit(0).cast("bigint")
    return j.select(
        *[F.coalesce(F.col(k), F.col("_" + k)).alias(k) for k in keys],
        F.coalesce("before_count", zero).alias("before_count"),
        F.coalesce("after_count", zero).alias("after_count"),
    ).where(F.col("before_count") != F.col("after_count"))


def links_to_new_ids(inhouse: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Links computed on ``after`` that point at ids absent from ``before``."""
    links = linking.link_compounds(inhouse, current_registry(after))
    old_ids = before.select("compound_id").distinct()
    return links.join(old_ids, "compound_id", "left_anti").select("cmpd_id", "compound_id", "tier")
