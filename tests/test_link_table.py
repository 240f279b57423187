"""The stored link table against full relinking, on made-up compounds."""

import datetime as dt
import random

from feed_files import write_day

from chemledger.sources.store import REGISTRY_SCHEMA, RegistryStore, Version
from chemledger.streaming.ingest import FrontfileIngest
from chemledger.streaming.links import LinkTable

INCHIS = ["A", "A/t1", "A/b1/t1", "B", "B/t2", None]
CHANGES = "entry int, compound_id int, smiles string, std_inchi string, std_inchikey string"


def relinked(inhouse, registry):
    """Every link of both tiers, from plain loops; ``registry`` maps ids to InChIs."""
    exact = {(name, cid) for name, inchi in inhouse for cid, held in registry.items() if inchi and inchi == held}
    linked = {name for name, _ in exact if name is not None}
    flat = [(name, inchi.split("/b")[0].split("/t")[0]) for name, inchi in inhouse if inchi and name not in linked]
    stereo = {(name, cid) for name, inchi in flat for cid, held in registry.items() if inchi == held}
    return {(*link, "exact") for link in exact} | {(*link, "stereo") for link in stereo}


def test_periods_equal_a_full_relink_at_every_version(spark, scratch):
    draw = random.Random(1)
    stored = [(n % 5, "C", draw.choice(INCHIS), "k", n) for n in range(7)]
    store = RegistryStore.create(spark, scratch, spark.createDataFrame(stored, REGISTRY_SCHEMA))
    ids = ["a", "b", "c", "d", "", None, None]
    rows = [(draw.choice(ids), draw.choice([*INCHIS, "A/t9", "B/b7"])) for _ in range(12)]
    inhouse = spark.createDataFrame(rows, "cmpd_id string, inchi string")
    links = LinkTable.create(store, inhouse, scratch + "-links")
    registries = [{cid: inchi for cid, _, inchi, *_ in stored}]
    for days in (1, 8):
        taken = [(day, cid, "C", draw.choice(INCHIS), "k") for day in range(days) for cid in range(7) if draw.random() < 0.4]
        versions = [Version(f"2021-01-0{day + 1}") for day in range(days)]
        for day in range(days):
            registries.append(registries[-1] | {cid: inchi for at, cid, _, inchi, _ in taken if at == day})
        store.publish_changes(spark.createDataFrame(taken, CHANGES), versions, kind="stream")
        links = LinkTable(store, inhouse, scratch + "-links")
        links.follow()
        links.follow()
    assert links.followed == store.version == 10 and links.table.version == 10
    history = [tuple(row) for row in links.history().collect()]
    for version, registry in enumerate(registries, 1):
        held = [row[:3] for row in history if row[3] <= version and (row[4] is None or version < row[4])]
        assert len(held) == len(set(held))
        assert set(held) == relinked(rows, registry), version


def test_an_exact_match_ends_a_stereo_link_on_its_day(spark, scratch):
    root = scratch + "-feed"
    days = [write_day(root, "2021/01/04", "1:A"), write_day(root, "2021/01/05", "2:A/t1"), write_day(root, "2021/01/06", "x:broken"),
            write_day(root, "2021/01/07", "2:B")]
    inhouse = spark.createDataFrame([("a", "InChI=1S/A/t1"), (None, "InChI=1S/A/t1")], "cmpd_id string, inchi string")
    arrivals = [(path, dt.datetime(2021, 1, day, tzinfo=dt.timezone.utc)) for day, path in enumerate(days, 4)]
    LinkTable.create(RegistryStore.create(spark, scratch), inhouse, scratch + "-links")
    for number, some in enumerate((arrivals[:3], arrivals[3:])):  # stopped and started again
        store = RegistryStore(spark, scratch)
        links = LinkTable(store, inhouse, scratch + "-links")
        ingest = FrontfileIngest(spark, root, store, scratch + "-state", links=links)
        ingest(spark.createDataFrame(some, "path string, modified_at timestamp"), number)
    ingest.catch_up(final=True)
    day = lambda number: dt.date(2021, 1, number)
    assert {tuple(row) for row in links.by_day().collect()} == {
        ("a", 1, "stereo", day(4), day(5)), ("a", 2, "exact", day(5), day(7)), ("a", 1, "stereo", day(7), None),
        (None, 1, "stereo", day(4), None), (None, 2, "exact", day(5), day(7)),
    }
