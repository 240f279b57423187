"""How long each in-house link holds while the registry changes.

A period is half-open: it holds from version ``since`` up to, but not at, version
``until``; a NULL ``until`` means that it still holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chemledger.functions import strip_stereo
from chemledger.operators.linking import EXACT, STEREO

NEVER = (1 << 63) - 1


def merge_periods(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join periods of a key that overlap or touch into one; NULL is a key value like any other."""
    in_order = Window.partitionBy(*keys).orderBy("since", "_end")
    reached = F.max("_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce((F.col("since") > reached).cast("int"), F.lit(1))
    ends = periods.select(*keys, "since", F.coalesce("until", F.lit(NEVER)).alias("_end")).distinct()
    runs = ends.withColumn("_starts", starts).withColumn("_run", F.sum("_starts").over(in_order))
    return runs.groupBy(*keys, "_run").agg(F.min("since").alias("since"), F.max("_end").alias("_end")).select(
        *keys, "since", F.when(F.col("_end") < NEVER, F.col("_end")).alias("until")
    )


def _gaps(merged: DataFrame, key: str, first: int) -> DataFrame:
    """The periods from version ``first`` on that a key's merged periods leave free."""
    in_order = Window.partitionBy(key).orderBy("since")
    before = F.struct(F.lag("until", 1, first).over(in_order).alias("free_since"), F.col("since").alias("free_until"))
    after = F.struct(
        F.when(F.lead("since").over(in_order).isNull(), F.col("until")).alias("free_since"),
        F.lit(None).cast("long").alias("free_until"),
    )
    around = merged.select(key, F.array(before, after).alias("_around")).select(key, F.inline("_around"))
    return around.where("free_since < coalesce(free_until, free_since + 1)")


def link_periods(inhouse: DataFrame, registry: DataFrame, first: int) -> DataFrame:
    """The periods of both linking tiers: ``cmpd_id, compound_id, tier, since, until``.

    ``inhouse`` holds ``cmpd_id`` and ``inchi``; ``registry`` the InChI that each
    compound had from version ``since`` to ``until``, starting with ``first``. At any
    version the links are those of :func:`chemledger.operators.linking.link_compounds`,
    repeats left out: a stereo link rests while its in-house id has an exact one, and
    NULL ids, which count as one value, keep both.
    """
    wanted = inhouse.select("cmpd_id", "inchi", strip_stereo(F.col("inchi")).alias("_flat"))
    link = ["cmpd_id", "compound_id"]
    exact = wanted.join(registry, F.col("inchi") == F.col("std_inchi")).select(*link, "since", "until")
    flat = wanted.join(registry, F.col("_flat") == F.col("std_inchi")).select(*link, "since", "until")
    blocked = merge_periods(exact.where("cmpd_id is not null"), ["cmpd_id"])
    free = flat.join(blocked.select("cmpd_id"), "cmpd_id", "left_anti")
    between = flat.join(_gaps(blocked, "cmpd_id", first), "cmpd_id").select(
        *link,
        F.greatest("since", "free_since").alias("since"),
        F.least("until", "free_until").alias("until"),
    ).where("until is null or since < until")
    both = exact.withColumn("tier", F.lit(EXACT)).unionByName(free.unionByName(between).withColumn("tier", F.lit(STEREO)))
    return merge_periods(both, [*link, "tier"])
