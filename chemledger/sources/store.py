"""Keyed tables as a base snapshot plus change sets, with an atomic commit step.

Parquet tables can neither be updated in place nor overwritten while they are
read. A load therefore writes only the rows it adds or replaces, as a change set
in a folder of its own, and then appends one row to the commit log for every
version it makes. A version is a base snapshot with all change sets up to it, so
any version can be read, and a load's cost follows its own size. Readers take the
highest committed version, so a failed or half-written load is never seen. One
writer at a time is assumed.

The commit row also holds what moves together with the data: the load report and
the backlog of missing feed days. Layout under the store location::

    snapshots/v=<id>/   whole tables; ``latest`` marks the row of each key that readers see
    changes/v=<id>/     change sets; ``version`` says to which version a row belongs
    commits/            one row per version
    failures/           one row per load that failed and changed nothing

:meth:`TableStore.compact` writes a new base. It is never done by a load.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chemledger.operators.registry import first_per_key, matching, without_nulls

REGISTRY_SCHEMA = (
    T.StructType().add("compound_id", T.IntegerType())
    .add("smiles", T.StringType()).add("std_inchi", T.StringType()).add("std_inchikey", T.StringType())
    .add("row_pos", T.LongType())
)
COMMIT_SCHEMA = (
    "version bigint, snapshot bigint, changes bigint, appended boolean, row_count bigint, key_count bigint, "
    "last_pos bigint, backlog array<date>, kind string, label string, status string, batch_rows bigint, "
    "new_rows bigint, message string, committed_at timestamp"
)
FAILURE_SCHEMA = "version bigint, label string, message string, recorded_at timestamp"


def is_missing(error: Exception) -> bool:
    """Whether a read failed because its folder is not there yet."""
    return "PATH_NOT_FOUND" in str(error) or "does not exist" in str(error)


class KeyViolation(RuntimeError):
    """A version would break the table's primary key."""


@dataclass
class Version:
    """What the commit log says about a version besides its data.

    ``batch_rows`` defaults to the number of rows changed; ``backlog`` to that of
    the version before.
    """

    label: str | None = None
    status: str = "loaded"
    batch_rows: int | None = None
    message: str | None = None
    backlog: Sequence[dt.date] | None = None


@dataclass(frozen=True)
class _State:
    """The log's last row, or what an empty store counts as."""

    version: int = 0
    snapshot: int = 0
    row_count: int = 0
    key_count: int = 0
    last_pos: int = 0
    backlog: list = field(default_factory=list)


def _new_id() -> int:
    return uuid.uuid4().int >> 65


class TableStore:
    """A table with a primary key, kept as committed versions in one folder.

    ``schema`` holds the table's columns and ``row_pos``, the storage order: a
    later write has a higher value.
    """

    def __init__(self, spark: SparkSession, location: str, schema: T.StructType, keys: Sequence[str]):
        self.spark = spark
        self.location = location.rstrip("/")
        self.schema = schema
        self.keys = tuple(keys)
        self.columns = tuple(name for name in schema.names if name != "row_pos")
        last = self.commits().orderBy(F.desc("version")).select(*_State.__dataclass_fields__).first()
        self._state = _State(*last) if last else _State()

    # reading -----------------------------------------------------------------
    def _read_or_empty(self, folder: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.location}/{folder}")
        except AnalysisException as exc:  # nothing has been written yet
            if not is_missing(exc):
                raise
            return self.spark.createDataFrame([], schema)

    def commits(self) -> DataFrame:
        """The commit log: one row per version with its load report and backlog."""
        return self._read_or_empty("commits", COMMIT_SCHEMA)

    def failures(self) -> DataFrame:
        """Loads that failed, with the version they left as it was."""
        return self._read_or_empty("failures", FAILURE_SCHEMA)

    @property
    def version(self) -> int:
        return self._state.version

    @property
    def row_count(self) -> int:
        """Rows of the latest version, as counted when it was written."""
        return self._state.row_count

    @property
    def has_repeated_keys(self) -> bool:
        return self._state.row_count > self._state.key_count

    def _snapshot_rows(self, snapshot: int) -> DataFrame:
        schema = T.StructType([*self.schema.fields, T.StructField("latest", T.BooleanType())])
        if snapshot == 0:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.location}/snapshots/v={snapshot}")

    def _changed_rows(self, folders: Sequence[int]) -> DataFrame:
        schema = T.StructType([*self.schema.fields, T.StructField("version", T.LongType())])
        if not folders:
            return self.spark.createDataFrame([], schema)
        paths = [f"{self.location}/changes/v={folder}" for folder in sorted(set(folders))]
        return self.spark.read.schema(schema).parquet(*paths)

    def read(self, version: int | None = None, only: DataFrame | None = None) -> DataFrame:
        """The rows of a committed version (default: the latest).

        From the first merge on, each key has one row. Rows appended since the
        last merge, and those a new store began with, are returned as they are.
        With ``only``, rows whose keys it does not hold are left out from the start.
        """
        version = self.version if version is None else version
        if version == 0:
            return self.spark.createDataFrame([], self.schema)
        log = self.commits().where(F.col("version") <= version).select("version", "snapshot", "changes", "appended")
        log = sorted(log.collect())
        if not log or log[-1].version != version:
            raise ValueError(f"version {version} was never committed")
        base = self._snapshot_rows(log[-1].snapshot)
        sets = [row for row in log if row.snapshot == log[-1].snapshot and row.changes is not None]
        merged = max((row.version for row in sets if not row.appended), default=0)
        changed = self._changed_rows([row.changes for row in sets]).where(F.col("version") <= version)
        if only is not None:
            base, changed = (matching(rows, only, self.keys, "left_semi") for rows in (base, changed))
        added = changed.where(F.col("version") > merged).select(*self.schema.names)
        if not merged:
            return base.select(*self.schema.names).unionByName(added)
        return self._merged(base, changed.where(F.col("version") <= merged)).unionByName(added)

    def _merged(self, base: DataFrame, changed: DataFrame) -> DataFrame:
        """A base with the latest change of each key in place of its row."""
        complete = without_nulls(self.keys)
        latest = first_per_key(changed.where(complete), self.keys, [F.desc("version"), F.desc("row_pos")])
        latest = latest.unionByName(changed.where(~complete))
        kept = matching(base.where("latest"), latest.where(complete), self.keys, "left_anti")
        return kept.select(*self.schema.names).unionByName(latest.select(*self.schema.names))

    def read_without(self, versions: Sequence[int]) -> DataFrame:
        """The latest rows as if some versions had changed nothing, one row per key.

        Works from the base before the first of them, so it needs their change sets
        and fails if a load has replaced the whole table since.
        """
        log = sorted(self.commits().select("version", "snapshot", "changes", "kind").collect())
        snapshot = max(row for row in log if row.version < min(versions)).snapshot
        start = min(row.version for row in log if row.snapshot == snapshot)
        later = [row for row in log if row.version > start]
        if any(row.kind == "snapshot" and row.snapshot != snapshot for row in later):
            raise ValueError("the table was replaced as a whole after these versions")
        changed = self._changed_rows([row.changes for row in later if row.changes is not None])
        kept = changed.where((F.col("version") > start) & (F.col("version") <= self.version) & ~F.col("version").isin(list(versions)))
        return self._merged(self._snapshot_rows(snapshot), kept)

    def read_backlog(self, version: int | None = None) -> DataFrame:
        """``feed_date`` of the days a version still waits for."""
        days = self._state.backlog
        if version is not None:
            row = self.commits().where(F.col("version") == version).select("backlog").first()
            if row is None:
                raise ValueError(f"version {version} was never committed")
            days = row.backlog
        return self.spark.createDataFrame([(day,) for day in days], "feed_date date")

    def change_feed(self, after: int = 0, columns: Sequence[str] | None = None) -> DataFrame:
        """What each version after ``after`` did to the table, for copies that follow it.

        One row per version and key that the version ``inserted`` or ``replaced``
        with other values: ``version, change`` and the table's columns as they are
        from then on. Applied in order to version ``after``, they give the latest.
        Copies that hold only some ``columns``, the keys among them, name these; other
        columns are not read and a change of them alone is none.
        """
        columns = tuple(columns or self.columns)
        log = self.commits().where((F.col("version") > after) & F.col("changes").isNotNull())
        changed = self._changed_rows([row.changes for row in log.select("changes").distinct().collect()])
        changed = changed.where((F.col("version") > after) & without_nulls(self.keys)).select(*columns, "row_pos", "version")
        before = matching(self.read(after), changed.select(*self.keys).distinct(), self.keys, "left_semi").select(*columns, "row_pos")
        before = first_per_key(before, self.keys, [F.desc("row_pos")]).withColumn("version", F.lit(after).cast("long"))
        earlier = Window.partitionBy(*self.keys).orderBy("version", "row_pos")
        value = F.struct(*columns)
        steps = before.unionByName(changed).withColumn("_before", F.lag(value).over(earlier))
        change = F.when(F.col("_before").isNull(), "inserted").when(~F.col("_before").eqNullSafe(value), "replaced")
        return steps.where(F.col("version") > after).select("version", change.alias("change"), *columns).where(
            "change is not null"
        )

    # writing -----------------------------------------------------------------
    def _commit(self, rows: list[dict]) -> None:
        """Append the log rows of one or more versions in a single file."""
        now = dt.datetime.now(dt.timezone.utc)
        names = [field.split()[0] for field in COMMIT_SCHEMA.split(", ")]
        log = [tuple((row | {"committed_at": now}).get(name) for name in names) for row in rows]
        self.spark.createDataFrame(log, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.location}/commits")
        self._state = _State(**{name: rows[-1][name] for name in _State.__dataclass_fields__})

    def _entry(self, kind: str, about: Version, before: dict, **values) -> dict:
        entry = before | {"changes": None, "appended": None, "kind": kind} | values
        entry["version"] = before["version"] + 1
        if about.backlog is not None:
            entry["backlog"] = sorted(set(about.backlog))
        new_rows = None if about.status == "failed" else entry["row_count"] - before["row_count"]
        return entry | {"label": about.label, "status": about.status, "message": about.message,
                        "batch_rows": about.batch_rows, "new_rows": new_rows}

    def _before(self) -> dict:
        return {name: getattr(self._state, name) for name in _State.__dataclass_fields__}

    def publish(self, table: DataFrame | None, about: Version | None = None, kind: str = "snapshot",
                check_key: bool = True) -> int:
        """Commit a whole table as a new base, or only a note if it is None; return the version.

        The key is checked on what was written. On any failure the previous
        version stays the current one.
        """
        values = {}
        if table is not None:
            snapshot = _new_id()
            path = f"{self.location}/snapshots/v={snapshot}"
            self._with_latest(table.select(*self.schema.names)).write.parquet(path)
            written = self._snapshot_rows(snapshot)
            sizes = written.agg(F.count("*"), F.count_if("latest"), F.coalesce(F.max("row_pos"), F.lit(0))).first()
            nulls = written.where(~without_nulls(self.keys)).limit(1).count() if check_key else 0
            if check_key and (nulls or sizes[0] > sizes[1]):
                raise KeyViolation(f"a new base would repeat {sizes[0] - sizes[1]} keys or hold null ones")
            values = dict(zip(("row_count", "key_count", "last_pos"), sizes, strict=True), snapshot=snapshot)
        self._commit([self._entry(kind, about or Version(), self._before(), **values)])
        return self.version

    def _with_latest(self, table: DataFrame) -> DataFrame:
        """Mark the row of each key that was stored last; only repeated keys are shuffled whole."""
        repeated = table.where(without_nulls(self.keys)).groupBy(*self.keys).count().where("count > 1")
        order = Window.partitionBy(*self.keys).orderBy(F.desc("row_pos"))
        again = matching(table, repeated, self.keys, "left_semi").withColumn("latest", F.row_number().over(order) == 1)
        return matching(table, repeated, self.keys, "left_anti").withColumn("latest", F.lit(True)).unionByName(again)

    def publish_changes(self, changes: DataFrame, versions: Sequence[Version], kind: str = "load",
                        append: bool = False, order: Sequence[str] = (),
                        before_commit: Callable[[DataFrame], None] | None = None) -> list[dict]:
        """Write rows that join or replace those of their keys, and commit their versions at once.

        ``changes`` holds the table's columns and ``entry``, the place in
        ``versions`` (from 0) of the version a row belongs to; versions without
        rows leave the table as it is. With ``append`` no row is replaced and rows
        are stored in ``order``; otherwise a version has one row per key, so they are
        written where they are. ``before_commit`` gets the rows as written, with
        their ``version``, for tables that must be complete when readers see it.
        Returns the new rows of the commit log.
        """
        first, folder = self.version + 1, _new_id()
        extra = [name for name in order if name not in self.columns]
        placed = changes.select(*self.columns, *extra, (F.col("entry") + first).cast("long").alias("version"))
        if append:
            order = ["version", *(order or self.keys)]
            placed = placed.repartitionByRange(*order).sortWithinPartitions(*order)
        placed = placed.withColumn("row_pos", F.lit(self._state.last_pos + 1) + F.monotonically_increasing_id())
        placed.select(*self.schema.names, "version").write.parquet(f"{self.location}/changes/v={folder}")
        written = self._changed_rows([folder])
        per_key = written.groupBy("version", *self.keys).agg(F.count("*").alias("_n"), F.max("row_pos").alias("_top"))
        sizes = {r.version: r for r in per_key.groupBy("version").agg(
            F.sum("_n").alias("n"), F.max("_top").alias("top"), F.count_if((F.col("_n") > 1) | ~without_nulls(self.keys)).alias("bad")
        ).collect()}
        if not append and any(size.bad for size in sizes.values()):
            raise KeyViolation(f"changes repeat {sum(size.bad for size in sizes.values())} keys or hold null ones")
        new_keys = dict(self._new_keys(written).collect()) if sizes else {}
        if before_commit is not None:
            before_commit(written)
        log, state = [], self._before()
        for number, about in enumerate(versions, first):
            values = {}
            if number in sizes:
                keys = state["key_count"] + new_keys.get(number, 0)
                rows = state["row_count"] + sizes[number].n if append else keys
                top = max(state["last_pos"], sizes[number].top)
                values = {"changes": folder, "appended": append, "row_count": rows, "key_count": keys, "last_pos": top}
            entry = self._entry(kind, about, state, **values)
            if about.batch_rows is None and about.status != "failed":
                entry["batch_rows"] = sizes[number].n if number in sizes else 0
            log.append(entry)
            state = {name: entry[name] for name in state}
        self._commit(log)
        return log

    def stored_keys(self) -> DataFrame:
        """Every key stored so far, some of them more than once; reads no other column."""
        return self.stored(*self.keys)

    def stored(self, *columns: str) -> DataFrame:
        """These columns of every row stored since the last base, replaced rows too."""
        log = self.commits().where((F.col("snapshot") == self._state.snapshot) & F.col("changes").isNotNull())
        changed = self._changed_rows([row.changes for row in log.select("changes").distinct().collect()])
        changed = changed.where(F.col("version") <= self.version)
        return self._snapshot_rows(self._state.snapshot).select(*columns).unionByName(changed.select(*columns))

    def _new_keys(self, written: DataFrame) -> DataFrame:
        """How many keys each version is the first to hold.

        Only keys move here. They are sorted and merged, as a set of keys takes far more
        memory, once broadcast, than its size on disk lets Spark expect.
        """
        firsts = written.groupBy(*self.keys).agg(F.min("version").alias("version"))
        return matching(firsts.hint("merge"), self.stored_keys(), self.keys, "left_anti").groupBy("version").count()

    def last_changes(self) -> DataFrame:
        """The last version that changed each key, since the store was created."""
        log = self.commits().where(F.col("changes").isNotNull()).select("changes").distinct()
        changed = self._changed_rows([row.changes for row in log.collect()])
        return changed.groupBy(*self.keys).agg(F.max("version").alias("version"))

    def compact(self) -> int:
        """Write the latest version as a new base, so that reads need no change sets."""
        return self.publish(self.read(), kind="compact", check_key=False)

    def record_failure(self, label: str, message: str) -> None:
        """Note why a load failed; the table stays as it is."""
        row = (self.version, label, message, dt.datetime.now(dt.timezone.utc))
        self.spark.createDataFrame([row], FAILURE_SCHEMA).write.mode("append").parquet(f"{self.location}/failures")


class RegistryStore(TableStore):
    """The compound registry and its backlog."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location, REGISTRY_SCHEMA, ["compound_id"])

    @classmethod
    def create(cls, spark: SparkSession, location: str, registry: DataFrame | None = None,
               backlog: DataFrame | None = None) -> RegistryStore:
        """A store whose first version holds ``registry`` (empty if None) as stored.

        The initial rows are kept as they are, repeated ids included; the key is
        enforced from the first load on.
        """
        store = cls(spark, location)
        if store.version == 0:
            rows = registry if registry is not None else spark.createDataFrame([], REGISTRY_SCHEMA)
            days = [row.feed_date for row in backlog.select("feed_date").distinct().collect()] if backlog is not None else []
            store.publish(rows, Version(backlog=days), kind="create", check_key=False)
        return store
