"""Recalled days leave the registry as if they had never been loaded; compounds are made up."""

import datetime as dt
import random

from chemledger.sources.store import REGISTRY_SCHEMA, RegistryStore, Version
from chemledger.streaming.withdraw import withdraw_days

CHANGES = "entry int, compound_id int, smiles string, std_inchi string, std_inchikey string"


def day(number):
    return dt.date(2021, 1, number)


def held(store):
    return sorted((row.compound_id, row.smiles) for row in store.read().collect())


def loaded(spark, location, rows, days):
    """A store with ids 1 (stored twice) and 2, then ``rows`` of (day, id, smiles)."""
    stored = spark.createDataFrame([(1, "old", "x", "k", 1), (1, "new", "x", "k", 2), (2, "b", "x", "k", 3)], REGISTRY_SCHEMA)
    store = RegistryStore.create(spark, location, stored)
    changes = spark.createDataFrame([(number - 1, cid, smiles, "x", None) for number, cid, smiles in rows], CHANGES)
    store.publish_changes(changes, [Version(str(day(number))) for number in range(1, days + 1)], kind="stream")
    return store


def test_rows_return_to_what_other_days_held(spark, scratch):
    rows = [(1, 2, "day1"), (2, 1, "day2"), (2, 2, "day2"), (2, 3, "day2"), (3, 2, "day3"), (3, 4, "day3")]
    store = loaded(spark, scratch, rows, 3)
    assert withdraw_days(store, day(8), day(9)) == withdraw_days(store, day(3), day(2)) == 4
    withdraw_days(store, day(2), day(2))
    assert held(store) == [(1, "new"), (2, "day3"), (4, "day3")]
    store.compact()
    withdraw_days(store, day(3), day(3))
    assert held(store) == [(1, "new"), (2, "day1")]
    # Days go on being loaded, and the version before the recall can still be read.
    store.publish_changes(spark.createDataFrame([(0, 3, "c", "x", None)], CHANGES), [Version(str(day(4)))], kind="stream")
    assert held(store) == [(1, "new"), (2, "day1"), (3, "c")]
    assert store.read(4).count() == 4


def test_the_order_of_withdrawals_does_not_matter(spark, scratch):
    draw = random.Random(3)
    rows = [(number, cid, f"{number}") for number in range(1, 6) for cid in range(1, 9) if draw.random() < 0.4]
    left = {1: "new", 2: "b"} | {cid: smiles for number, cid, smiles in rows if number in (1, 5)}
    for name, ranges in {"-a": [(2, 4)], "-b": [(4, 4), (2, 2), (3, 3)], "-c": [(3, 4), (2, 3)]}.items():
        store = loaded(spark, scratch + name, rows, 5)
        for first, last in ranges:
            withdraw_days(store, day(first), day(last))
        assert held(store) == sorted(left.items())
