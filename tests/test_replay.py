"""A run log of made-up runs, replayed against a feed that grows between them."""

import datetime as dt

from feed_files import BACK, FRONT, HEADER, compound_lines, write_day, write_file

from chemledger.plans import replay
from chemledger.plans.feed import Feed
from chemledger.sources import manifest
from chemledger.sources.store import REGISTRY_SCHEMA, RegistryStore

RUNS = (
    "run_id bigint, run_at timestamp, frontfile boolean, custom_day int, custom_month int, custom_year int, "
    "start_year int, end_year int"
)


def at(day, hour=6):
    return dt.datetime(2021, 1, day, hour, tzinfo=dt.timezone.utc)


def held(store, version=None):
    return sorted(f"{r.compound_id}:{r.smiles}" for r in store.read(version).collect())


def test_runs_see_the_feed_of_their_time(spark, scratch):
    root = scratch + "-feed"
    published = {
        write_day(root, "2021/01/04", "1:a 2:b"): at(4, 5),
        write_day(root, "2021/01/05", "2:c 3:d"): at(6, 5),
        write_day(root, "2021/01/06", "3:e"): at(6, 5),
        write_day(root, "2021/01/07", "x:f"): at(7, 5),
        f"{FRONT}/2021/01/04/y.chemicals.tsv.gz": at(8, 5),
        f"{BACK}/1990/a.tsv.gz": at(1),
    }
    write_file(root, f"{FRONT}/2021/01/04/y.chemicals.tsv.gz", [HEADER, *compound_lines("1:z")])
    write_file(root, f"{BACK}/1990/a.tsv.gz", [HEADER, *compound_lines("2:old 9:old")])
    feed = Feed(spark, root, spark.createDataFrame(list(published.items()), "path string, modified_at timestamp"))
    stored = spark.createDataFrame([(1, "s", "i", "k", 1), (1, "t", "i", "k", 2), (8, "u", "i", "k", 3)], REGISTRY_SCHEMA)
    runs = spark.createDataFrame([
        (1, at(4), True, None, None, None, None, None),
        (2, at(5), True, None, None, None, None, None),  # the day's directory is a day late
        (3, at(6), True, None, None, None, None, None),  # today first, then the late day
        (4, at(7), True, None, None, None, None, None),  # a line without an id
        (5, at(8), True, 4, 1, 2021, None, None),  # the same day again, with a file added since
        (6, at(8), False, None, None, None, 1980, 1999),
        (7, at(8), True, 30, 2, 2021, None, None),  # no such date
        (8, at(8), True, 9, 1, 2021, None, None),  # not published yet
    ], RUNS)
    store = RegistryStore.create(spark, scratch, stored)
    replay.replay_runs(feed, store, runs)

    found = {r.run_id: r for r in replay.run_reports(store, runs).collect()}
    late = dt.date(2021, 1, 5)
    assert [tuple(found[n])[1:6] for n in range(1, 9)] == [
        ("done", 2, 0, 3, []),
        ("done", 0, 0, 3, [late]),
        ("done", 2, 1, 4, []),
        ("failed", None, 0, 4, []),
        ("done", 1, 0, 4, []),
        ("done", None, 1, 5, []),
        ("failed", None, 0, 5, []),
        ("done", 0, 0, 5, [dt.date(2021, 1, 9)]),
    ]
    assert "bad_id" in found[4].message and "impossible date" in found[7].message
    assert held(store, replay.version_of_run(store, 1)) == ["1:a", "2:b", "8:u"]
    assert held(store, replay.version_of_run(store, 3)) == ["1:a", "2:c", "3:e", "8:u"]
    assert held(store) == ["1:z", "2:old", "3:e", "8:u", "9:old"]


def test_a_load_opens_the_manifests_of_its_days_only(spark, scratch, monkeypatch):
    root = scratch + "-feed"
    for day in ("2021/01/04", "2021/01/05"):
        write_day(root, day, "1:a")
        write_file(root, f"{FRONT}/{day}/newfiles.txt", [f"/{day}/x.chemicals.tsv.gz"])
    opened = []
    listed = manifest.manifest_paths
    monkeypatch.setattr(manifest, "manifest_paths", lambda catalog: opened.extend(found := listed(catalog)) or found)
    from chemledger.plans import loads

    loads.load_frontfile_day(Feed.listed(spark, root), RegistryStore.create(spark, scratch), 5, 1, 2021)
    assert opened == [f"{FRONT}/2021/01/05/newfiles.txt"]
