"""A stored table of in-house links that follows the registry's versions.

Relinking the whole collection after every load costs the same however little a
load changed. This table looks only at in-house compounds whose InChI, whole or
without stereo layers, a changed compound had before or has now. It keeps every
period in which a link held, so it also tells since when a link exists and which
links were lost.

The table is a :class:`TableStore` with one version for each version of the
registry, named by its number. A restart goes on behind the last one committed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chemledger.functions import strip_stereo
from chemledger.operators.link_periods import link_periods
from chemledger.operators.linking import link_compounds
from chemledger.operators.registry import current_registry, matching
from chemledger.plans.loads import stage
from chemledger.sources.store import RegistryStore, TableStore, Version

# ``holder`` is the in-house id behind a "=", or empty for links of rows without an id.
LINK_SCHEMA = (
    T.StructType().add("holder", T.StringType()).add("compound_id", T.IntegerType()).add("tier", T.StringType())
    .add("since", T.LongType()).add("until", T.LongType()).add("row_pos", T.LongType())
)
LINK = ["holder", "compound_id", "tier"]


def _named(links: DataFrame) -> DataFrame:
    return links.withColumn("holder", F.coalesce(F.concat(F.lit("="), "cmpd_id"), F.lit(""))).drop("cmpd_id")


class LinkTable:
    """In-house links by registry version.

    ``inhouse`` holds ``cmpd_id`` and ``inchi`` and must stay as it was when the
    table was created; a changed collection needs a new table.
    """

    def __init__(self, registry: RegistryStore, inhouse: DataFrame, location: str):
        self.registry = registry
        self.inhouse = inhouse.select("cmpd_id", "inchi")
        self.table = TableStore(registry.spark, location, LINK_SCHEMA, [*LINK, "since"])

    @classmethod
    def create(cls, registry: RegistryStore, inhouse: DataFrame, location: str, version: int | None = None) -> LinkTable:
        """A table that starts with the links of a registry version (default: the latest)."""
        links = cls(registry, inhouse, location)
        if links.table.version == 0:
            start = registry.version if version is None else version
            held = link_compounds(links.inhouse, current_registry(registry.read(start))).distinct()
            rows = _named(held).withColumns({
                "since": F.lit(start).cast("long"), "until": F.lit(None).cast("long"),
                "row_pos": F.monotonically_increasing_id(),
            })
            links.table.publish(rows, Version(str(start)), kind="create")
        return links

    @property
    def followed(self) -> int:
        """The registry version up to which the links are known."""
        return int(self.table.commits().orderBy(F.desc("version")).first().label)

    def follow(self, version: int | None = None) -> None:
        """Bring the links up to a registry version (default: the latest)."""
        after, upto = self.followed, self.registry.version if version is None else version
        if upto <= after:
            return
        log = self.registry.commits().where((F.col("version") > after) & (F.col("version") <= upto))
        if log.where("kind in ('snapshot', 'withdraw')").limit(1).count():
            raise ValueError("the registry was replaced as a whole; create a new link table")
        periods = stage(self._periods(after, upto), "link-periods")
        still_open = self.table.read().where("until is null").select(*LINK, F.col("since").alias("_opened"))
        begun = periods.where(F.col("since") > after).withColumns(
            {"at": F.col("since"), "until": F.lit(None).cast("long")})
        ended = periods.where("until is not null").withColumn("at", F.col("until"))
        carried = ended.where(F.col("since") == after).join(still_open, LINK).withColumn("since", F.col("_opened"))
        changes = begun.unionByName(ended.where(F.col("since") > after)).unionByName(carried.drop("_opened"))
        self.table.publish_changes(
            changes.withColumn("entry", F.col("at") - (after + 1)),
            [Version(str(number)) for number in range(after + 1, upto + 1)], kind="follow",
        )

    def _periods(self, after: int, upto: int) -> DataFrame:
        """Periods from version ``after`` on of every link that may have changed up to ``upto``."""
        before = current_registry(self.registry.read(after)).select("compound_id", "std_inchi")
        # Written, as it is read several times and putting it together moves the registry.
        before = stage(before.withColumn("since", F.lit(after).cast("long")), "registry-before")
        feed = self.registry.change_feed(after, ["compound_id", "std_inchi"]).where(F.col("version") <= upto)
        changed = stage(feed.select("compound_id", "std_inchi", F.col("version").alias("since")), "changed-compounds")
        in_turn = Window.partitionBy("compound_id").orderBy("since")
        moved = matching(before, changed, ["compound_id"], "left_semi").unionByName(changed)
        moved = stage(moved.withColumn("until", F.lead("since").over(in_turn)), "changed-structures")
        still = matching(before, changed, ["compound_id"], "left_anti").withColumn("until", F.lit(None).cast("long"))

        inchis = moved.select("std_inchi").where("std_inchi is not null").distinct()
        rows = self.inhouse.distinct()
        touched = rows.join(inchis, F.col("inchi") == F.col("std_inchi"), "left_semi").unionByName(
            rows.join(inchis, strip_stereo(F.col("inchi")) == F.col("std_inchi"), "left_semi"))
        # An exact link of any row decides over the stereo links of its id, so ids are taken whole.
        # Rows without an id do not depend on each other.
        whole = rows.join(touched.select("cmpd_id").distinct(), "cmpd_id", "left_semi")
        affected = whole.unionByName(touched.where("cmpd_id is null")).distinct()
        return _named(link_periods(stage(affected, "affected-compounds"), still.unionByName(moved), after))

    def history(self) -> DataFrame:
        """One row per link and unbroken period: ``cmpd_id, compound_id, tier, since, until`` as versions."""
        rows = self.table.read()
        cmpd_id = F.when(F.col("holder") != "", F.expr("substring(holder, 2)"))
        return rows.select(cmpd_id.alias("cmpd_id"), "compound_id", "tier", "since", "until")

    def by_day(self) -> DataFrame:
        """The history with the feed days whose loads began and ended each link.

        ``linked_on`` is NULL for links the table started with, ``ended_on`` for
        those that still hold.
        """
        start = int(self.table.commits().where("kind = 'create'").first().label)
        log = self.registry.commits().where((F.col("kind") == "stream") & (F.col("version") > start))
        days = [(row.version, dt.date.fromisoformat(row.label)) for row in log.select("version", "label").collect()]
        days = self.registry.spark.createDataFrame(days, "version bigint, day date")
        began = F.broadcast(days.select(F.col("version").alias("since"), F.col("day").alias("linked_on")))
        ended = F.broadcast(days.select(F.col("version").alias("until"), F.col("day").alias("ended_on")))
        dated = self.history().join(began, "since", "left").join(ended, "until", "left")
        return dated.select("cmpd_id", "compound_id", "tier", "linked_on", "ended_on")
