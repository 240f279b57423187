"""Keyed-table operations on the compound registry.

A stored registry is a DataFrame of the four compound columns plus
``row_pos``, its storage order (a later write has a higher value). The key
``compound_id`` is meant to be unique but was not always enforced, so every
operation here states which duplicate survives.

Batches to merge carry their own order columns: ``batch_seq`` (one per load,
in load order), ``part_seq`` (the day within a multi-day batch), ``file_seq``
and ``line_seq`` (position within the file). Every dedup is a ``row_number``
window partitioned by the key; Catalyst turns ``row_number() == 1`` into a
partial group limit on both sides of the shuffle, so a compound that fills a
large share of the feed is cut to one row per input partition before it is
shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

REGISTRY_COLUMNS = ("compound_id", "smiles", "std_inchi", "std_inchikey")
STORED_COLUMNS = REGISTRY_COLUMNS + ("row_pos",)
BATCH_ORDER = ("batch_seq", "part_seq", "file_seq", "line_seq")
ON_CONFLICT = ("replace", "keep", "append")


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first whole row per key in the given order.

    NULL keys form one group, like any other value.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def keep_last_stored(stored: DataFrame, key: str = "compound_id") -> DataFrame:
    """Per key, the stored row with the highest ``row_pos``; NULL-key rows all stay."""
    keyed = first_per_key(stored.where(F.col(key).isNotNull()), [key], [F.col("row_pos").desc()])
    return keyed.unionByName(stored.where(F.col(key).isNull()))


def keep_first_stored(stored: DataFrame, key: str = "compound_id") -> DataFrame:
    """Per key, the stored row with the lowest ``row_pos``; NULL keys collapse to one."""
    return first_per_key(stored, [key], [F.col("row_pos").asc()])


def current_registry(stored: DataFrame) -> DataFrame:
    """The registry as its readers see it: the latest stored row per id."""
    return keep_last_stored(stored).select(*STORED_COLUMNS)


def count_rows(df: DataFrame) -> DataFrame:
    """One row with ``row_count``: every row, duplicates included."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def key_violations(stored: DataFrame, key: str = "compound_id") -> DataFrame:
    """Key values that are NULL or occur in more than one row, with their counts."""
    counts = stored.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.where(F.col(key).isNull() | (F.col("row_count") > 1))


def inchi_fanout(registry: DataFrame) -> DataFrame:
    """Standard InChIs held by two or more ids, with the ids in ascending order."""
    held = registry.where(F.col("std_inchi").isNotNull() & F.col("compound_id").isNotNull())
    per_inchi = held.groupBy("std_inchi").agg(
        F.countDistinct("compound_id").alias("id_count"),
        F.array_sort(F.collect_set("compound_id")).alias("ids"),
    )
    return per_inchi.where(F.col("id_count") >= 2)


def max_row_pos(stored: DataFrame) -> int:
    """Highest stored ``row_pos`` (0 for an empty table); answered from file statistics."""
    value = stored.agg(F.max("row_pos")).first()[0]
    return 0 if value is None else int(value)


def matching(rows: DataFrame, others: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Semi or anti join by key, NULLs being equal; only the keys of ``others`` are read."""
    named = others.select(*[F.col(k).alias(f"_other_{k}") for k in keys])
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_other_{k}")) for k in keys])
    return rows.join(named, same, how)


def without_nulls(keys: Sequence[str]) -> Column:
    """Whether no part of a row's key is NULL."""
    return reduce(and_, [F.col(key).isNotNull() for key in keys])


def taken_rows(
    batch: DataFrame, on_conflict: str, keys: Sequence[str] = ("compound_id",), known: DataFrame | None = None
) -> DataFrame:
    """The rows a merge takes from its batches, one per key.

    ``replace`` takes the latest batch holding a key, NULL keys left out;
    ``keep`` takes the earliest and leaves out the ``known`` keys.
    """
    within = [F.col(c).asc() for c in BATCH_ORDER[1:]]
    if on_conflict == "replace":
        return first_per_key(batch.where(without_nulls(keys)), keys, [F.col("batch_seq").desc(), *within])
    return first_per_key(matching(batch, known, keys, "left_anti"), keys, [F.col("batch_seq").asc(), *within])


def _one_per_key(stored: DataFrame, keys: Sequence[str], order: Column) -> DataFrame:
    """Stored rows with one left per key; only rows of repeated keys are shuffled."""
    repeated = stored.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    return matching(stored, repeated, keys, "left_anti").unionByName(
        first_per_key(matching(stored, repeated, keys, "left_semi"), keys, [order])
    )


def merge_batches(
    stored: DataFrame,
    batch: DataFrame,
    on_conflict: str = "replace",
    keys: Sequence[str] = ("compound_id",),
    columns: Sequence[str] = REGISTRY_COLUMNS,
) -> DataFrame:
    """Merge batch rows into a stored table without shuffling the stored rows.

    ``stored`` holds ``columns`` (the ``keys`` among them) and ``row_pos``;
    ``batch`` holds ``columns`` and :data:`BATCH_ORDER`. The batch may span
    several batches (``batch_seq``) and need not be deduplicated. Within a
    batch the first row per key wins. Across batches and against the stored
    rows:

    * ``replace``: the latest batch holding the key wins, else the stored row
      with the highest ``row_pos``; stored rows with a NULL in the key all stay,
      batch rows with one are left out;
    * ``keep``: the stored row with the lowest ``row_pos`` wins, else the
      earliest batch holding the key; NULL is a key value like any other.

    Whole rows are taken, NULL fields included, and no key is removed. Rows
    taken from the batch get new ``row_pos`` values above every stored one.

    Stored rows are only matched against keys, so a small batch is broadcast and
    the wide columns of a large table stay where they are.
    """
    if on_conflict not in ("replace", "keep"):
        raise ValueError(f"on_conflict must be 'replace' or 'keep', not {on_conflict!r}")
    base = max_row_pos(stored) + 1
    old = stored.select(*columns, "row_pos")
    taken = taken_rows(batch, on_conflict, keys, old)
    if on_conflict == "replace":
        complete = without_nulls(keys)
        batch = batch.where(complete)
        untouched = matching(old, batch.select(*keys).distinct(), keys, "left_anti")
        kept = _one_per_key(untouched.where(complete), keys, F.col("row_pos").desc()).unionByName(
            untouched.where(~complete)
        )
    else:
        kept = _one_per_key(old, keys, F.col("row_pos").asc())
    numbered = taken.select(*columns, (F.lit(base) + F.monotonically_increasing_id()).alias("row_pos"))
    return kept.unionByName(numbered)


def append_batch(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Append-only write: every stored row, then every batch row after them.

    New ``row_pos`` values exceed the stored maximum and increase in batch
    order; the range-partitioned sort keeps this distributed.
    """
    base = max_row_pos(stored) + 1
    return stored.select(*STORED_COLUMNS).unionByName(
        number_in_order(batch, [F.col(c).asc() for c in BATCH_ORDER], base).select(*STORED_COLUMNS)
    )


def number_in_order(df: DataFrame, order: Sequence[Column], start: int) -> DataFrame:
    """Add ``row_pos`` = start, start+1, ... following ``order``, without one-task windows.

    The rows are range-partitioned and sorted, checkpointed so the numbering
    sees one fixed layout, counted per partition (one small row each), and
    each row gets its partition's offset plus its place in the partition.
    """
    low_bits = (1 << 33) - 1
    ordered = (
        df.orderBy(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_mid"), 33)
    counts = sorted(
        (r["_p"], r["_n"])
        for r in ordered.groupBy(part.alias("_p")).agg(F.count(F.lit(1)).alias("_n")).collect()
    )
    sizes = [n for _, n in counts]
    offsets = df.sparkSession.createDataFrame(
        [(p, start + before) for (p, _), before in zip(counts, accumulate(sizes, initial=0))],
        "_part bigint, _offset bigint",
    )
    # One row per partition, so the offsets are always small enough to broadcast.
    return (
        ordered.join(F.broadcast(offsets), part == F.col("_part"))
        .withColumn("row_pos", F.col("_offset") + F.col("_mid").bitwiseAND(F.lit(low_bits)))
        .drop("_mid", "_part", "_offset")
    )


def _differs(a: str, b: str) -> Column:
    return ~F.col(a).eqNullSafe(F.col(b))


def registry_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Classify ids of two registries: 'new', 'replaced' or 'unchanged'.

    Values are compared on smiles, std_inchi and std_inchikey with NULLs equal.
    Ids only in ``before`` are reported as 'removed' (a merge never removes).
    """
    b = before.select(*[F.col(c).alias("b_" + c) for c in REGISTRY_COLUMNS])
    a = after.select(*[F.col(c).alias("a_" + c) for c in REGISTRY_COLUMNS])
    j = a.join(b, a["a_compound_id"] == b["b_compound_id"], "full_outer")
    changed = _differs("a_smiles", "b_smiles") | _differs("a_std_inchi", "b_std_inchi") | _differs(
        "a_std_inchikey", "b_std_inchikey"
    )
    return j.select(
        F.coalesce("a_compound_id", "b_compound_id").alias("compound_id"),
        F.when(F.col("b_compound_id").isNull(), F.lit("new"))
        .when(F.col("a_compound_id").isNull(), F.lit("removed"))
        .when(changed, F.lit("replaced"))
        .otherwise(F.lit("unchanged"))
        .alias("change"),
    )
