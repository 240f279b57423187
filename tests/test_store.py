"""Versions of a stored table: change sets, appends, failed attempts and the change feed."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chemledger.functions.fields import compound_id_of_text
from chemledger.functions.paths import utc_date
from chemledger.sources.store import REGISTRY_SCHEMA, KeyViolation, RegistryStore, Version


def registry(spark, *ids):
    return spark.createDataFrame([(i, "C", "x", "k", n) for n, i in enumerate(ids)], REGISTRY_SCHEMA)


def changes(spark, *rows):
    """Rows ``(entry, id, smiles)`` of a change set."""
    return spark.createDataFrame(
        [(entry, i, smiles, "x", "k") for entry, i, smiles in rows],
        "entry int, compound_id int, smiles string, std_inchi string, std_inchikey string",
    )


def held(store, version=None):
    return sorted((r.compound_id, r.smiles) for r in store.read(version).collect())


def files_below(folder, name):
    import os

    return sum(len(files) for _, _, files in os.walk(f"{folder}/{name}"))


def test_versions_are_a_base_and_change_sets(spark, scratch):
    stored = spark.createDataFrame([(1, "a", "x", "k", 5), (1, "b", "x", "k", 7), (2, "c", "x", "k", 6)], REGISTRY_SCHEMA)
    store = RegistryStore.create(spark, scratch, stored)
    before = files_below(scratch, "snapshots")
    log = store.publish_changes(changes(spark, (0, 2, "d"), (2, 2, "e"), (2, 3, "f")), [Version("p"), Version("q"), Version("r")])
    assert files_below(scratch, "snapshots") == before
    assert held(store, 1) == [(1, "a"), (1, "b"), (2, "c")]
    assert held(store, 2) == held(store, 3) == [(1, "b"), (2, "d")]
    assert held(store) == [(1, "b"), (2, "e"), (3, "f")]
    assert [(r["label"], r["batch_rows"], r["new_rows"], r["row_count"]) for r in log] == [
        ("p", 1, -1, 2), ("q", 0, 0, 2), ("r", 2, 1, 3)]
    assert sorted((r.version, r.change, r.compound_id, r.smiles) for r in store.change_feed(1).collect()) == [
        (2, "replaced", 2, "d"), (4, "inserted", 3, "f"), (4, "replaced", 2, "e")]
    reopened = RegistryStore(spark, scratch)
    reopened.publish_changes(changes(spark, (0, 3, "f"), (0, 1, "g")), [Version()])
    assert [(r.change, r.compound_id) for r in reopened.change_feed(4).collect()] == [("replaced", 1)]
    latest = held(reopened)
    reopened.compact()
    assert held(reopened) == latest == [(1, "g"), (2, "e"), (3, "f")] and held(reopened, 3) == [(1, "b"), (2, "d")]
    reopened.publish_changes(changes(spark, (0, 4, "h")), [Version()])
    assert held(reopened) == [*latest, (4, "h")] and reopened.row_count == 4


def test_appended_rows_stay_until_the_next_merge(spark, scratch):
    store = RegistryStore.create(spark, scratch, registry(spark, 1, 2))
    store.publish_changes(changes(spark, (0, 1, "a"), (0, 1, "b")), [Version()], append=True, order=["smiles"])
    assert held(store) == [(1, "C"), (1, "a"), (1, "b"), (2, "C")] and store.row_count == 4
    store.publish_changes(changes(spark, (0, 3, "c")), [Version()])
    assert held(store) == [(1, "b"), (2, "C"), (3, "c")] and store.row_count == 3


def test_changes_keep_the_key(spark, scratch):
    store = RegistryStore.create(spark, scratch, registry(spark, 1))
    for broken in ([(0, 2, "a"), (0, 2, "b")], [(0, None, "a")]):
        with pytest.raises(KeyViolation):
            store.publish_changes(changes(spark, *broken), [Version()])
    assert store.version == 1 and held(store) == [(1, "C")]
    store.publish_changes(changes(spark, (0, 2, "a")), [Version()])
    assert held(store) == [(1, "C"), (2, "a")]


def test_publish_works_after_a_key_violation(spark, scratch):
    store = RegistryStore.create(spark, scratch, registry(spark, 1))
    with pytest.raises(KeyViolation):
        store.publish(registry(spark, 2, 2))
    assert store.read().count() == 1
    store.publish(registry(spark, 1, 2))
    assert sorted(r[0] for r in RegistryStore(spark, scratch).read().select("compound_id").collect()) == [1, 2]


def test_publish_works_after_a_failed_write(spark, scratch):
    days = spark.createDataFrame([(dt.date(2021, 1, 3),)], "feed_date date")
    store = RegistryStore.create(spark, scratch, registry(spark, 1), days)
    broken = registry(spark, 5).withColumn("smiles", F.raise_error(F.lit("lost")).cast("string"))
    with pytest.raises(Exception, match="lost"):
        store.publish(broken)
    reopened = RegistryStore(spark, scratch)
    assert reopened.publish(registry(spark, 7)) == 2
    assert [r[0] for r in reopened.read_backlog().collect()] == [dt.date(2021, 1, 3)]
    assert reopened.read(1).first()["compound_id"] == 1


def test_an_id_with_a_line_break_is_no_id(spark):
    ids = spark.createDataFrame([("7",), ("7\n",)], "t string").select(compound_id_of_text(F.col("t")))
    assert [r[0] for r in ids.collect()] == [7, None]


def test_utc_date_ignores_the_session_time_zone(spark):
    moment = F.timestamp_seconds(F.lit(1_610_000_000 // 86_400 * 86_400 + 3_600))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        found = set()
        for name in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", name)
            found.add(spark.range(1).select(utc_date(moment).cast("string")).first()[0])
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == {"2021-01-07"}


def test_reads_of_some_keys_and_columns(spark, scratch):
    store = RegistryStore.create(spark, scratch, registry(spark, 1, 2, 2, 3))
    store.publish_changes(changes(spark, (0, 2, "d"), (0, 4, "e")), [Version()])
    only = spark.createDataFrame([(2,), (3,), (9,)], "compound_id int")
    assert sorted((r.compound_id, r.smiles) for r in store.read(only=only).collect()) == [(2, "d"), (3, "C")]
    assert [r.compound_id for r in store.read(1, only).orderBy("compound_id").collect()] == [2, 2, 3]
    # Only the SMILES of 2 changed, which a copy without that column need not know.
    feed = store.change_feed(1, ["compound_id", "std_inchi"])
    assert [tuple(r) for r in feed.collect()] == [(2, "inserted", 4, "x")]


def test_new_keys_are_counted_without_a_broadcast(spark, scratch, capsys):
    store = RegistryStore.create(spark, scratch, registry(spark, 1, 2, 2))
    written = spark.createDataFrame([(2, 2), (3, 2), (3, 3), (4, 3)], "compound_id int, version bigint")
    counted = store._new_keys(written)
    counted.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert dict(counted.collect()) == {2: 1, 3: 1}


def test_keyed_changes_are_written_where_they_are(spark, scratch):
    store = RegistryStore.create(spark, scratch, registry(spark, 1))
    seen = []

    def look(written):
        files = written.select(F.col("_metadata.file_path")).distinct().count()
        seen.append((store.version, files, sorted((r.version, r.compound_id, r.smiles) for r in written.collect())))

    # Rows of the later version come first, so their place alone does not tell which is newer.
    rows = spark.range(0, 2, 1, 2).selectExpr(
        "cast(1 - id as int) entry", "2 compound_id", "if(id = 0, 'new', 'old') smiles", "'x' std_inchi", "'k' std_inchikey")
    store.publish_changes(rows, [Version("p"), Version("q")], before_commit=look)
    assert seen == [(1, 2, [(2, 2, "old"), (3, 2, "new")])]
    assert held(store) == [(1, "C"), (2, "new")] and held(store, 2) == [(1, "C"), (2, "old")]
    store.publish_changes(changes(spark, (0, 1, "a")), [Version()], append=True)
    places = {(r.compound_id, r.smiles): r.row_pos for r in store.read().collect()}
    assert max(places, key=places.get) == (1, "a")
