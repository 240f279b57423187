"""Links that each streamed day brings, against relinking after every day, on made-up compounds."""

import datetime as dt
import random
from collections import Counter

from feed_files import write_day

from chemledger.operators.linking import link_compounds
from chemledger.operators.registry import current_registry
from chemledger.sources.store import REGISTRY_SCHEMA, RegistryStore
from chemledger.streaming.ingest import FrontfileIngest

INCHIS = ["A", "A/t1", "A/b1/t1", "B", "B/t2"]


def test_day_links_equal_a_relink_after_each_day(spark, scratch):
    draw = random.Random(3)
    full = [f"InChI=1S/{inchi}" for inchi in INCHIS]
    stored = [(cid, "C", draw.choice([*full, None]), "k", n) for n, cid in enumerate([1, 2, 2, 3, 4])]
    store = RegistryStore.create(spark, scratch, spark.createDataFrame(stored, REGISTRY_SCHEMA))
    rows = [(draw.choice(["a", "b", "c", "d", None]), draw.choice([*full, None])) for _ in range(10)]
    inhouse = spark.createDataFrame(rows, "cmpd_id string, inchi string")
    days = {day: {cid: draw.choice(INCHIS) for cid in draw.sample(range(1, 8), 3)} for day in range(4, 8)}
    paths = [write_day(scratch + "-feed", f"2021/01/0{day}", " ".join(f"{cid}:{inchi}" for cid, inchi in held.items()))
             for day, held in days.items()]
    arrivals = [(path, dt.datetime(2021, 1, day, tzinfo=dt.timezone.utc)) for day, path in zip(days, paths)]
    ingest = FrontfileIngest(spark, scratch + "-feed", store, scratch + "-state", inhouse)
    for number, some in enumerate((arrivals[:3], arrivals[3:])):
        ingest(spark.createDataFrame(some, "path string, modified_at timestamp"), number)
    ingest.catch_up(final=True)

    expected = Counter()
    for version, (day, held) in enumerate(days.items(), 2):
        for link in link_compounds(inhouse, current_registry(store.read(version))).collect():
            expected[(dt.date(2021, 1, day), *link)] += link.compound_id in held
    found = Counter(tuple(row) for row in ingest.new_links().collect())
    assert found == +expected and {link[3] for link in found} == {"exact", "stereo"}
