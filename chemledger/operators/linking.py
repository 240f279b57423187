"""Link an in-house compound collection to the registry by InChI.

Two tiers, as chemists use them:

* ``exact``: the in-house InChI equals a registry standard InChI, byte for byte;
* ``stereo``: for in-house ids without any exact link, the in-house InChI with
  its double-bond (``/b``) and tetrahedral (``/t``) layers cut off equals a
  registry InChI. Only the in-house side is cut, so a stereo compound can find
  its flat registry entry, never the reverse.

Exclusion from the second tier is by id, not by row, and a NULL id always
counts as unmatched. NULL InChIs never match. Registry InChIs are not unique,
so one in-house row may link to several ids; the result is a multiset.

All joins are plain equi-joins; Catalyst picks the algorithm, and adaptive
execution splits partitions skewed by a very common InChI.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chemledger.functions import strip_stereo

EXACT = "exact"
STEREO = "stereo"


def _registry_keys(registry: DataFrame) -> DataFrame:
    return registry.select("compound_id", "std_inchi").where(F.col("std_inchi").isNotNull())


def link_exact(
    inhouse: DataFrame, registry: DataFrame, id_col: str = "cmpd_id", inchi_col: str = "inchi"
) -> DataFrame:
    """First tier: one row per (in-house row, registry row) with equal InChIs."""
    left = inhouse.select(F.col(id_col).alias("_id"), F.col(inchi_col).alias("_inchi"))
    reg = _registry_keys(registry)
    return left.join(reg, left["_inchi"] == reg["std_inchi"], "inner").select(
        F.col("_id").alias(id_col), "compound_id"
    )


def unmatched_inhouse(
    inhouse: DataFrame,
    registry: DataFrame,
    id_col: str = "cmpd_id",
    inchi_col: str = "inchi",
    exact: DataFrame | None = None,
) -> DataFrame:
    """In-house rows whose id has no exact link (NULL ids always qualify)."""
    if exact is None:
        exact = link_exact(inhouse, registry, id_col, inchi_col)
    matched_ids = exact.select(F.col(id_col).alias("_mid")).where(F.col("_mid").isNotNull())
    rows = inhouse.select(F.col(id_col), F.col(inchi_col))
    return rows.join(matched_ids, rows[id_col] == matched_ids["_mid"], "left_anti")


def link_stereo_fallback(
    inhouse: DataFrame,
    registry: DataFrame,
    id_col: str = "cmpd_id",
    inchi_col: str = "inchi",
    exact: DataFrame | None = None,
) -> DataFrame:
    """Second tier: unmatched rows joined on their stripped InChI."""
    pending = unmatched_inhouse(inhouse, registry, id_col, inchi_col, exact)
    probe = pending.select(
        F.col(id_col).alias("_id"), strip_stereo(F.col(inchi_col)).alias("_stripped")
    ).where(F.col("_stripped").isNotNull())
    reg = _registry_keys(registry)
    return probe.join(reg, probe["_stripped"] == reg["std_inchi"], "inner").select(
        F.col("_id").alias(id_col), "compound_id"
    )


def link_compounds(
    inhouse: DataFrame,
    registry: DataFrame,
    id_col: str = "cmpd_id",
    inchi_col: str = "inchi",
    stereo_fallback: bool = True,
) -> DataFrame:
    """Both tiers as one multiset: (id, compound_id, tier)."""
    exact = link_exact(inhouse, registry, id_col, inchi_col)
    out = exact.withColumn("tier", F.lit(EXACT))
    if stereo_fallback:
        stereo = link_stereo_fallback(inhouse, registry, id_col, inchi_col, exact)
        out = out.unionByName(stereo.withColumn("tier", F.lit(STEREO)))
    return out


def _null_safe_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    cond: Column = left[key].eqNullSafe(right["_k"])
    return left.join(right, cond, "left").drop("_k")


def link_coverage(
    inhouse: DataFrame, links: DataFrame, id_col: str = "cmpd_id"
) -> DataFrame:
    """Per in-house id (NULL ids as one group): rows, links per tier, status.

    ``status`` is 'exact' when the id has an exact link, else 'stereo' when it
    has a stereo link, else 'none'.
    """
    rows = inhouse.groupBy(id_col).agg(F.count(F.lit(1)).alias("in_rows"))
    per_id = links.groupBy(F.col(id_col).alias("_k")).agg(
        F.count(F.when(F.col("tier") == EXACT, 1)).alias("exact_links"),
        F.count(F.when(F.col("tier") == STEREO, 1)).alias("stereo_links"),
        F.countDistinct("compound_id").alias("distinct_registry_ids"),
    )
    joined = _null_safe_join(rows, per_id, id_col)
    zero = F.lit(0).cast("bigint")
    exact_links = F.coalesce(F.col("exact_links"), zero)
    stereo_links = F.coalesce(F.col("stereo_links"), zero)
    return joined.select(
        F.col(id_col),
        F.col("in_rows"),
        exact_links.alias("exact_links"),
        stereo_links.alias("stereo_links"),
        F.coalesce(F.col("distinct_registry_ids"), zero).alias("distinct_registry_ids"),
        F.when(exact_links > 0, F.lit(EXACT))
        .when(stereo_links > 0, F.lit(STEREO))
        .otherwise(F.lit("none"))
        .alias("status"),
    )


def project_coverage(
    inhouse: DataFrame,
    coverage: DataFrame,
    id_col: str = "cmpd_id",
    project_col: str = "project",
) -> DataFrame:
    """Per project (NULL as its own group): rows by link status of their id."""
    status = coverage.select(F.col(id_col).alias("_k"), "status")
    rows = _null_safe_join(inhouse.select(id_col, project_col), status, id_col)
    return rows.groupBy(project_col).agg(
        F.count(F.lit(1)).alias("compounds"),
        F.count(F.when(F.col("status") == EXACT, 1)).alias("exact"),
        F.count(F.when(F.col("status") == STEREO, 1)).alias("stereo"),
        F.count(F.when(F.col("status") == "none", 1)).alias("unlinked"),
    )
