"""Keep the registry current as frontfile days are published.

A Structured Streaming query reads *file arrivals* (``path, modified_at``)
and hands each micro-batch to :class:`FrontfileIngest` through
``foreachBatch``. The handler

1. appends the arrivals to an arrival log, keyed by the micro-batch id, so a
   replayed micro-batch rewrites the same rows;
2. finds the day directories that have become available (the earliest
   ``modified_at`` of any file in them) and that no earlier micro-batch
   loaded or failed (the commit log says which); a publication moment counts
   once a later file has arrived, as files of one moment may be split
   between micro-batches;
3. resolves each such day as of its own availability moment, in
   (availability, date) order, each day its own batch;
4. writes the rows of all days as one change set and commits a version per day,
   each with its load report, at once. A day that fails gets a version that
   changes nothing and says why.

The streaming checkpoint plus the commit log make a restart resume where it
stopped: a day whose commit row exists is never loaded again, and a day
whose commit row is missing is loaded in full.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chemledger.functions import strip_stereo
from chemledger.operators import linking
from chemledger.operators.registry import REGISTRY_COLUMNS, current_registry, first_per_key, matching
from chemledger.plans.batches import batch_failures, collect_files, front_batch_files
from chemledger.plans.feed import Feed
from chemledger.plans.loads import stage, staged, staged_batch
from chemledger.sources.catalog import describe_files
from chemledger.sources.files import qualify_root, relative_path
from chemledger.sources.store import RegistryStore, Version, is_missing
from chemledger.streaming.links import LinkTable

LINK_SCHEMA = "feed_date date, cmpd_id string, compound_id int, tier string"
DAY_REPORT_SCHEMA = (
    "feed_date date, seq int, status string, batch_rows bigint, new_rows bigint, "
    "final_rows bigint, message string"
)


def arrivals_from_tree(spark: SparkSession, root: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """A stream of ``(path, modified_at)`` for files appearing under the mirror root.

    Only the listing columns are selected, so file contents are never read.
    """
    stream = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("maxFileAge", "3650d")
        .load(qualify_root(root))
    )
    return stream.select(
        relative_path(F.col("path"), root).alias("path"), F.col("modificationTime").alias("modified_at")
    )


class FrontfileIngest:
    """The ``foreachBatch`` handler of the frontfile stream."""

    def __init__(self, spark: SparkSession, root: str, store: RegistryStore, state_dir: str,
                 inhouse: DataFrame | None = None, links: LinkTable | None = None):
        self.spark = spark
        self.root = root
        self.store = store
        self.state_dir = state_dir.rstrip("/")
        self.inhouse = inhouse
        self.links = links

    # state -------------------------------------------------------------------
    def arrivals(self) -> DataFrame:
        try:
            return self.spark.read.schema("path string, modified_at timestamp").parquet(
                f"{self.state_dir}/arrivals"
            )
        except AnalysisException as exc:  # nothing has been written yet
            if not is_missing(exc):
                raise
            return self.spark.createDataFrame([], "path string, modified_at timestamp")

    def _days(self) -> list:
        """The log rows of the days loaded or skipped so far, in load order."""
        return self.store.commits().where("kind = 'stream'").orderBy("version").collect()

    def day_reports(self) -> DataFrame:
        """One report per day the stream loaded or skipped, in load order."""
        rows = [
            (dt.date.fromisoformat(day.label), seq, day.status, day.batch_rows, day.new_rows,
             day.row_count if day.status == "loaded" else None, day.message)
            for seq, day in enumerate(self._days(), 1)
        ]
        return self.spark.createDataFrame(rows, DAY_REPORT_SCHEMA)

    def changes(self) -> DataFrame:
        """What each day did to the registry: ``feed_date, seq, change`` and the values since.

        Days come from the commit log, so neither the size of the micro-batches nor
        restarts have a bearing on the rows.
        """
        days = self._days()
        names = [(day.version, dt.date.fromisoformat(day.label), seq) for seq, day in enumerate(days, 1)]
        named = self.spark.createDataFrame(names, "version bigint, feed_date date, seq int")
        first = days[0].version if days else self.store.version + 1
        return self.store.change_feed(first - 1).join(F.broadcast(named), "version").drop("version")

    def new_links(self) -> DataFrame:
        """Links to the ids each loaded day inserted or replaced, tagged with the day."""
        committed = self.store.version
        try:
            links = self.spark.read.schema(f"{LINK_SCHEMA}, version bigint").parquet(f"{self.state_dir}/links")
            return links.where(F.col("version") <= committed).select(
                "feed_date", "cmpd_id", "compound_id", "tier"
            )
        except AnalysisException as exc:  # nothing has been written yet
            if not is_missing(exc):
                raise
            return self.spark.createDataFrame([], LINK_SCHEMA)

    # the handler -------------------------------------------------------------
    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.select("path", "modified_at").write.mode("overwrite").parquet(
            f"{self.state_dir}/arrivals/batch_id={batch_id}"
        )
        self.catch_up()

    def catch_up(self, final: bool = False) -> None:
        """Load every available day not loaded yet, then bring the link table up to date."""
        if pending := self.pending_days(final):
            self._load(pending)
        if self.links is not None:
            self.links.follow()

    def pending_days(self, final: bool = False) -> list:
        """``feed_date, available_at`` of the days to load next, in order.

        Files published at the same instant may reach the stream in different
        micro-batches, so a moment counts as complete only once a later file
        has arrived; days of the newest moment wait, unless ``final`` says
        the stream has delivered everything it will.
        """
        catalog = self.arrivals()
        files = describe_files(catalog).where(F.col("feed_date").isNotNull())
        available = files.groupBy("feed_date").agg(F.min("modified_at").alias("available_at"))
        done = {day.label for day in self._days()}
        latest = catalog.agg(F.max("modified_at")).first()[0]
        return [
            r for r in available.orderBy("available_at", "feed_date").collect()
            if str(r.feed_date) not in done and (final or r.available_at < latest)
        ]

    def _load(self, pending: list) -> None:
        feed = Feed(self.spark, self.root, self.arrivals().select("path", "modified_at"))
        request = self.spark.createDataFrame(
            [(i + 1, 1, r.feed_date, r.available_at) for i, r in enumerate(pending)],
            "batch_seq int, part_seq int, feed_date date, as_of timestamp",
        )
        _, chosen = front_batch_files(feed, request)
        file_rows = collect_files(chosen)
        with staged_batch(feed, file_rows, "stream-batch") as rows:
            failed = {r.batch_seq: r.reason for r in batch_failures(file_rows, rows).collect()}
            good = first_per_key(
                rows.where(~F.col("batch_seq").isin(list(failed))), ["compound_id", "batch_seq"], [F.col("file_seq"), F.col("line_seq")]
            )
            days = [
                Version(str(r.feed_date), "failed" if seq in failed else "loaded", message=failed.get(seq))
                for seq, r in enumerate(pending, 1)
            ]
            self.store.publish_changes(
                good.select(*REGISTRY_COLUMNS, (F.col("batch_seq") - 1).alias("entry")), days, kind="stream",
                before_commit=None if self.inhouse is None else partial(self._write_links, [r.feed_date for r in pending]),
            )

    def _write_links(self, days: list[dt.date], written: DataFrame) -> None:
        """Per loaded day: links on the registry after that day to the ids it loaded.

        After day d an id of d's batch holds d's row, so the exact links of day d
        are the in-house rows equal to those rows, and the stereo tier excludes
        in-house ids with any exact link valid on day d. One plan of joins,
        whatever the number of days. Written under the first version about to be
        committed; readers ignore versions never committed, and a retry overwrites
        them.
        """
        version = self.store.version + 1
        day_rows = written.select("compound_id", (F.col("version") - self.store.version).cast("int").alias("seq"), "std_inchi")
        dates = F.broadcast(self.spark.createDataFrame(list(enumerate(days, 1)), "seq int, feed_date date"))
        inh = self.inhouse.select("cmpd_id", "inchi")
        wanted = inh.select("cmpd_id", F.col("inchi").alias("_wanted"), F.lit(linking.EXACT).alias("tier")).unionByName(
            inh.select("cmpd_id", strip_stereo(F.col("inchi")).alias("_wanted"), F.lit(linking.STEREO).alias("tier")))
        # Both sides grow with the data, so neither is ever sent to every executor.
        found = wanted.hint("merge").join(day_rows, F.col("_wanted") == F.col("std_inchi"))
        found = found.join(dates, "seq").select("feed_date", "cmpd_id", "compound_id", "tier", "seq")
        with staged(found, "day-links") as found:
            candidates = found.where(F.col("tier") == linking.STEREO)
            with staged(self._exact_periods(candidates, day_rows), "exact-periods") as matched:
                # a NULL in-house id never counts as matched, so it is never blocked
                free = candidates.join(
                    matched,
                    (candidates["cmpd_id"] == matched["_c"])
                    & (matched["_from"] <= candidates["seq"]) & (candidates["seq"] <= matched["_to"]),
                    "left_anti",
                )
                out = found.where(F.col("tier") == linking.EXACT).unionByName(free).drop("seq")
                out.write.mode("overwrite").parquet(f"{self.state_dir}/links/version={version}")

    def _exact_periods(self, candidates: DataFrame, day_rows: DataFrame) -> DataFrame:
        """When the in-house ids of ``candidates`` have exact links: ``_c, _from, _to`` as days.

        Each registry id's row over the micro-batch is a list of versions valid
        from one day to the next; the stored row is version 0. Only ids that hold
        or held an InChI of these in-house ids are looked at, so the registry
        itself stays where it is.
        """
        rivals = self.inhouse.select("cmpd_id", "inchi").join(candidates.select("cmpd_id").distinct(), "cmpd_id", "left_semi")
        with_inchi = self.store.stored("compound_id", "std_inchi").unionByName(day_rows.select("compound_id", "std_inchi"))
        # Hashes are small to send; other InChIs that share one only add ids without a match.
        hashes = rivals.where("inchi is not null").select(F.xxhash64("inchi").alias("_hash")).distinct()
        hashed = with_inchi.where("std_inchi is not null").select("compound_id", F.xxhash64("std_inchi").alias("_hash"))
        ids = hashed.join(hashes, "_hash", "left_semi").select("compound_id").distinct()
        ids = stage(ids, "rival-ids")
        stored = current_registry(self.store.read(only=ids)).select("compound_id", F.lit(0).alias("_from"), "std_inchi")
        loaded = matching(day_rows, ids, ["compound_id"], "left_semi").select(
            "compound_id", F.col("seq").alias("_from"), "std_inchi")
        w = Window.partitionBy("compound_id").orderBy("_from")
        versions = stored.unionByName(loaded).withColumn(
            "_to", F.coalesce(F.lead("_from").over(w) - 1, F.lit(1 << 30))
        )
        return rivals.join(versions, F.col("inchi") == F.col("std_inchi")).select(F.col("cmpd_id").alias("_c"), "_from", "_to")

    # running -------------------------------------------------------------------
    def run(self, source: DataFrame, checkpoint: str):
        """Process everything available now, then stop; restartable from ``checkpoint``."""
        query = (
            source.writeStream.foreachBatch(self)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        self.catch_up(final=True)
        return query
