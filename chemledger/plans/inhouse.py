"""What the patent feed says about the in-house collection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chemledger.functions import feed_date_of_path, strip_stereo, tree_of_path
from chemledger.operators import linking
from chemledger.plans.loads import stage

FEED, STEREO_VARIANT = "feed", "stereo_variant"


def suggest_links(inhouse: DataFrame, registry: DataFrame, lines: DataFrame) -> DataFrame:
    """``cmpd_id, compound_id, reason`` to review for in-house ids without any link.

    ``feed``: a usable line of the feed (``compound_id, std_inchi, problem``) gives
    the compound the very InChI, though the registry holds another one now.
    ``stereo_variant``: the InChIs are equal once both lose their stereo layers.
    Rows without a ``cmpd_id`` count as one id.
    """
    links = linking.link_compounds(inhouse, registry).select(F.col("cmpd_id").alias("_linked")).distinct()
    open_rows = stage(
        inhouse.where("inchi is not null").select("cmpd_id", "inchi").distinct()
        .join(links, F.col("cmpd_id").eqNullSafe(F.col("_linked")), "left_anti"),
        "unlinked-compounds",
    )
    mentioned = lines.where("problem is null").select("compound_id", F.col("std_inchi").alias("inchi"))
    # Only lines with an InChI that is looked for are kept, before they are made distinct.
    mentioned = mentioned.join(open_rows.select("inchi").distinct(), "inchi", "left_semi").distinct()
    from_feed = open_rows.join(mentioned, "inchi").select("cmpd_id", "compound_id", F.lit(FEED).alias("reason"))
    flat = registry.select("compound_id", strip_stereo(F.col("std_inchi")).alias("_flat"))
    variants = open_rows.withColumn("_flat", strip_stereo(F.col("inchi"))).join(flat, "_flat")
    return from_feed.unionByName(
        variants.select("cmpd_id", "compound_id", F.lit(STEREO_VARIANT).alias("reason"))
    ).distinct()


def report_mentions(inhouse: DataFrame, registry: DataFrame, lines: DataFrame) -> DataFrame:
    """How often, in how many documents and since when the feed mentions linked compounds.

    ``lines`` are typed lines with ``doc_ref``. One row per link, also without any
    mention; ``first_day`` and ``last_day`` are days of the daily feed, and
    ``in_history`` tells of mentions in the yearly history.
    """
    links = linking.link_compounds(inhouse, registry).distinct()
    wanted = links.select("compound_id").distinct()
    day = feed_date_of_path(F.col("path"))
    mentions = (
        lines.where("problem is null").join(wanted, "compound_id", "left_semi").groupBy("compound_id").agg(
            F.count("*").alias("mentions"), F.count_distinct("doc_ref").alias("documents"),
            F.max(tree_of_path(F.col("path")) == "backfile").alias("in_history"),
            F.min(day).alias("first_day"), F.max(day).alias("last_day"),
        )
    )
    none = F.lit(0).cast("bigint")
    return links.join(mentions, "compound_id", "left").select(
        "cmpd_id", "compound_id", "tier", F.coalesce("mentions", none).alias("mentions"),
        F.coalesce("documents", none).alias("documents"), F.coalesce("in_history", F.lit(False)).alias("in_history"),
        "first_day", "last_day",
    )
