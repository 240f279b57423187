"""A small hand-made feed mirror and the registry each kind of load leaves."""

import datetime as dt
import gzip
import os

import pytest
from pyspark.sql import functions as F

from chemledger.plans import history, loads
from chemledger.plans.batches import LoadFailure
from chemledger.plans.feed import Feed
from chemledger.sources.store import RegistryStore

HEADER = "Compound ID\tSMILES\tStandard InChi\tStandard InChiKey"
FRONT = "data/external/frontfile"
BACK = "data/external/backfile"


def _rows(spec):
    out = []
    for item in spec.split():
        cid, smi = item.split(":")
        out.append(f"{cid}\t{smi}\tInChI=1S/{smi}\tKEY{cid}")
    return out


def _write(root, rel, lines, gz=True):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = "".join(line + "\n" for line in lines).encode()
    with open(path, "wb") as fh:
        fh.write(gzip.compress(data) if gz else data)


@pytest.fixture(scope="module")
def mirror(spark):
    from chemledger.session import new_work_dir

    root = new_work_dir(spark, "mirror")
    _write(root, f"{FRONT}/2018/12/31/late.chemicals.tsv.gz", [HEADER] + _rows("3:f 4:g"))
    _write(root, f"{FRONT}/2019/01/24/x.chemicals.tsv.gz", [HEADER] + _rows("1:a 2:b 1:c"))
    _write(root, f"{FRONT}/2019/01/25/a.chemicals.tsv.gz", [HEADER] + _rows("9:z"))
    _write(root, f"{FRONT}/2019/01/25/b.chemicals.tsv.gz", [HEADER] + _rows("2:d 3:e"))
    _write(root, f"{FRONT}/2019/01/25/b.supp.chemicals.tsv.gz", [HEADER] + _rows("8:y"))
    _write(root, f"{FRONT}/2019/01/25/newfiles.txt", [
        "/2019/01/25/a.chemicals.tsv.gz", "/2018/12/31/late.chemicals.tsv.gz\r",
        "/2019/01/25/b.chemicals.tsv.gz", "/2019/01/25/b.supp.chemicals.tsv.gz",
        "/2019/01/25/b.biblio.json.gz"], gz=False)
    _write(root, f"{FRONT}/2019/01/26/c.chemicals.tsv.gz", [HEADER] + _rows("7:x"))
    _write(root, f"{FRONT}/2019/01/26/newfiles.txt", ["/2019/01/26/c.biblio.json.gz"], gz=False)
    _write(root, f"{BACK}/1950_1970/a.tsv.gz", [HEADER] + _rows("1:a 2:b"))
    _write(root, f"{BACK}/1950_1970/b.tsv.gz", [HEADER] + _rows("2:c 3:d"))
    _write(root, f"{BACK}/1950_1970/notes.txt", ["not data"], gz=False)
    _write(root, f"{BACK}/1971/a.tsv.gz", [HEADER] + _rows("3:e"))
    return root


@pytest.fixture()
def store(spark, scratch):
    return RegistryStore.create(spark, scratch)


def _reg(store):
    return sorted(f"{r.compound_id}:{r.smiles}" for r in store.read().collect())


def test_listing_finds_every_file(spark, mirror):
    feed = Feed.listed(spark, mirror)
    paths = {r.path for r in feed.catalog.collect()}
    assert f"{FRONT}/2019/01/25/newfiles.txt" in paths and len(paths) == 12


def test_day_without_manifest_falls_back(spark, mirror, store):
    loads.load_frontfile_day(Feed.listed(spark, mirror), store, 24, 1, 2019)
    assert _reg(store) == ["1:a", "2:b"]


def test_day_with_manifest(spark, mirror, store):
    loads.load_frontfile_day(Feed.listed(spark, mirror), store, 25, 1, 2019)
    assert _reg(store) == ["2:d", "3:e", "4:g"]


def test_manifest_without_usable_line_reads_nothing(spark, mirror, store):
    report = loads.load_frontfile_day(Feed.listed(spark, mirror), store, 26, 1, 2019)
    assert _reg(store) == [] and report.batch_rows == 0


def test_missing_day_goes_to_backlog(spark, mirror, store):
    loads.load_frontfile_day(Feed.listed(spark, mirror), store, 27, 1, 2019)
    assert _reg(store) == []
    assert [r.feed_date for r in store.read_backlog().collect()] == [dt.date(2019, 1, 27)]


def test_month_is_one_batch(spark, mirror, store):
    loads.load_frontfile_period(Feed.listed(spark, mirror), store, 1, 2019)
    assert _reg(store) == ["1:a", "2:b", "3:e", "4:g"]


@pytest.mark.parametrize("mode,expected", [("replace", ["1:a", "2:d", "3:e", "4:g"]),
                                           ("keep", ["1:a", "2:b", "3:e", "4:g"])])
def test_two_daily_batches(spark, mirror, store, mode, expected):
    feed = Feed.listed(spark, mirror)
    loads.load_frontfile_day(feed, store, 24, 1, 2019, mode)
    report = loads.load_frontfile_day(feed, store, 25, 1, 2019, mode)
    assert _reg(store) == expected
    if mode == "replace":
        assert (report.batch_rows, report.new_rows, report.final_rows) == (3, 2, 4)


def test_repeating_a_load_changes_nothing(spark, mirror, store):
    feed = Feed.listed(spark, mirror)
    loads.load_frontfile_day(feed, store, 25, 1, 2019)
    first = _reg(store)
    loads.load_frontfile_day(feed, store, 25, 1, 2019)
    assert _reg(store) == first


def test_today_beats_backlog(spark, mirror, scratch):
    catalog = Feed.listed(spark, mirror).catalog.withColumn(
        "modified_at", F.lit(dt.datetime(2019, 1, 20, tzinfo=dt.timezone.utc))
    )
    feed = Feed(spark, mirror, catalog)
    backlog = spark.createDataFrame([(dt.date(2019, 1, 24),), (dt.date(2019, 1, 28),)], "feed_date date")
    store = RegistryStore.create(spark, scratch, backlog=backlog)
    loads.load_frontfile_today(feed, store, dt.datetime(2019, 1, 25, 6, tzinfo=dt.timezone.utc))
    assert _reg(store) == ["1:a", "2:d", "3:e", "4:g"]
    assert [r.feed_date for r in store.read_backlog().collect()] == [dt.date(2019, 1, 28)]


@pytest.mark.parametrize("start,end,expected", [(1950, 1970, ["1:a", "2:b", "3:d"]),
                                                (1950, 1972, ["1:a", "2:b", "3:e"]),
                                                (1960, 1971, ["3:e"])])
def test_backfile_ranges(spark, mirror, store, start, end, expected):
    loads.load_backfile_years(Feed.listed(spark, mirror), store, start, end)
    assert _reg(store) == expected


def test_bad_line_fails_and_publishes_nothing(spark, mirror, scratch):
    root = scratch + "-bad"
    _write(root, f"{FRONT}/2019/02/01/d.chemicals.tsv.gz", [HEADER, "5\ta\tI\tK", "ID7\tb\tI\tK"])
    store = RegistryStore.create(spark, scratch)
    with pytest.raises(LoadFailure):
        loads.load_frontfile_day(Feed.listed(spark, root), store, 1, 2, 2019)
    assert store.version == 1 and _reg(store) == []


def test_columns_by_heading_and_quoting(spark, scratch):
    root = scratch + "-quoted"
    # Made-up rows for the test: reordered headings, an extra column, a quoted
    # field holding a quote, a backslash, a short row and null tokens.
    _write(root, f"{FRONT}/2019/03/01/q.chemicals.tsv.gz", [
        "Name\tStandard InChiKey\tSMILES\tCompound ID\tStandard InChi",
        'n1\tK1\t"a""b"\t1\tI1',
        "n2\tNA\tF/C=C\\F\t2\tnull",
        "n3\tK3\tc\t3",
    ])
    feed = Feed.listed(spark, root)
    rows = {r.chem_id_text: r for r in feed.scan([f"{FRONT}/2019/03/01/q.chemicals.tsv.gz"]).collect()}
    assert rows["1"].smiles == 'a"b' and rows["1"].std_inchikey == "K1" and rows["1"].line_no == 1
    assert rows["2"].smiles == "F/C=C\\F" and rows["2"].std_inchikey is None and rows["2"].std_inchi is None
    assert rows["3"].std_inchi is None and rows["3"].line_no == 3


def _arrivals(spark, scratch, mirror, per_chunk=3):
    """Arrival chunks of the mirror's files, oldest first, one chunk per micro-batch."""
    import time

    catalog = Feed.listed(spark, mirror).catalog.orderBy("path").collect()
    folder = scratch + "-arrivals"
    os.makedirs(folder, exist_ok=True)
    base = time.time() - 1000
    for i in range(0, len(catalog), per_chunk):
        rows = [(r.path, dt.datetime(2019, 1, 20 + i // per_chunk, tzinfo=dt.timezone.utc))
                for r in catalog[i:i + per_chunk]]
        chunk = f"{folder}/chunk-{i:04d}.parquet"
        spark.createDataFrame(rows, "path string, modified_at timestamp").toPandas().to_parquet(
            chunk, coerce_timestamps="us", allow_truncated_timestamps=True)
        os.utime(chunk, (base + i, base + i))
    return folder


def _stream(spark, folder):
    return (spark.readStream.schema("path string, modified_at timestamp")
            .option("maxFilesPerTrigger", 1).option("maxFileAge", "3650d").parquet(folder))


def test_stream_restart_equals_uninterrupted_run(spark, mirror, scratch):
    from chemledger.streaming.ingest import FrontfileIngest

    folder = _arrivals(spark, scratch, mirror)
    full = FrontfileIngest(spark, mirror, RegistryStore.create(spark, scratch + "-a"), scratch + "-sa")
    full.run(_stream(spark, folder), scratch + "-ca")

    class OneDay(FrontfileIngest):
        def pending_days(self, final=False):
            return super().pending_days(final)[:1]

        def catch_up(self, final=False):
            super().catch_up(final)
            if self.store.version > 1:
                raise RuntimeError("stopped after a day")

    store = RegistryStore.create(spark, scratch + "-b")
    with pytest.raises(Exception, match="stopped after a day"):
        OneDay(spark, mirror, store, scratch + "-sb").run(_stream(spark, folder), scratch + "-cb")
    assert store.version == 2
    cut = FrontfileIngest(spark, mirror, store, scratch + "-sb")
    cut.run(_stream(spark, folder), scratch + "-cb")

    assert _reg(full.store) == _reg(cut.store)
    days = sorted((str(r.feed_date), r.status) for r in cut.day_reports().collect())
    assert days == sorted((str(r.feed_date), r.status) for r in full.day_reports().collect())
    assert len(days) == len({d for d, _ in days})
    changes = sorted(tuple(r) for r in cut.changes().collect())
    assert changes == sorted(tuple(r) for r in full.changes().collect()) and changes
    # One version per day, however many days a micro-batch held.
    assert full.store.version == cut.store.version == 1 + len(days)


def test_every_named_file_when_asked(spark, mirror, store):
    feed = Feed.listed(spark, mirror)
    days = [dt.date(2019, 1, 25)]
    loads.load_front_days(feed, store, days, one_per_dir=False)
    # every named file in order of first mention: a (9:z), late (3:f 4:g), b (2:d 3:e)
    assert _reg(store) == ["2:d", "3:f", "4:g", "9:z"]


def test_paths_with_space_and_plus(spark, scratch):
    root = scratch + "-odd names"
    rel = f"{FRONT}/2019/04/01/a b+c.chemicals.tsv.gz"
    _write(root, rel, [HEADER] + _rows("6:q"))
    feed = Feed.listed(spark, root)
    assert [r.path for r in feed.catalog.collect()] == [rel]
    assert [(r.path, r.chem_id_text) for r in feed.scan([rel]).collect()] == [(rel, "6")]


def test_stream_from_the_tree_itself(spark, mirror, scratch):
    from chemledger.streaming.ingest import FrontfileIngest, arrivals_from_tree

    # publish every file at one instant, so each day sees its whole directory
    for folder, _, names in os.walk(mirror):
        for name in names:
            os.utime(os.path.join(folder, name), (1_600_000_000, 1_600_000_000))
    ingest = FrontfileIngest(spark, mirror, RegistryStore.create(spark, scratch), scratch + "-state")
    ingest.run(arrivals_from_tree(spark, mirror), scratch + "-checkpoint")
    # each day its own batch, in date order: 12-31, 01-24, 01-25 (01-26 reads nothing)
    assert _reg(ingest.store) == ["1:a", "2:d", "3:e", "4:g"]
    statuses = {str(r.feed_date): r.status for r in ingest.day_reports().collect()}
    assert statuses == {"2018-12-31": "loaded", "2019-01-24": "loaded",
                        "2019-01-25": "loaded", "2019-01-26": "loaded"}


def test_blank_and_quoted_lines_are_kept(spark, scratch):
    # Made-up lines for the test: a blank line, a quoted line break, a quote
    # inside a field, and one that is never closed.
    rel = f"{FRONT}/2019/04/01/l.chemicals.tsv.gz"
    _write(scratch, rel, [
        HEADER, "1\ta\tI\tK", "", '2\t"b', 'c""d', '\te"\tI\tK', '3\t5" f\tI\tK', '4\t"g\tI\tK', "5\th\tI\tK",
    ])
    rows = Feed.listed(spark, scratch).typed([rel]).orderBy("line_no").collect()
    assert [r.line_no for r in rows] == [1, 2, 3, 4, 5, 6]
    assert [r.compound_id for r in rows] == [1, None, 2, 3, 4, 5]
    assert [r.smiles for r in rows][:4] == ["a", None, 'b\nc"d\n\te', '5" f'] and rows[5].smiles == "h"
    assert rows[1].problem == "bad_id" and rows[1].raw_text == ""


def test_file_without_header_fails_the_load(spark, scratch):
    rel = f"{FRONT}/2019/04/02/l.chemicals.tsv.gz"
    _write(scratch, rel, ["", "", ""])
    feed = Feed.listed(spark, scratch)
    assert [(r.line_no, r.problem) for r in feed.typed([rel]).orderBy("line_no").collect()] == [
        (1, "missing_column"), (2, "missing_column")]
    assert feed.headers([rel]).first().header is None
    store = RegistryStore.create(spark, scratch + "-store")
    with pytest.raises(LoadFailure, match="missing_column"):
        loads.load_frontfile_day(feed, store, 2, 4, 2019)


def test_headers_of_files(spark, mirror):
    paths = sorted(r.path for r in Feed.listed(spark, mirror).catalog.collect() if r.path.endswith(".tsv.gz"))
    headers = {r.path: r.header for r in Feed.listed(spark, mirror).headers(paths).collect()}
    assert sorted(headers) == paths and all(h == HEADER.split("\t") for h in headers.values())


def test_other_headings_load_only_when_named(spark, scratch, tmp_path):
    root = str(tmp_path)
    header = "Structure No\tSMILES\tStandard InChi\tStandard InChiKey"
    _write(root, f"{FRONT}/2019/01/24/x.chemicals.tsv.gz", [header] + _rows("1:a 2:b"))
    store = RegistryStore.create(spark, scratch)
    with pytest.raises(LoadFailure, match="missing_column"):
        loads.load_frontfile_day(Feed.listed(spark, root), store, 24, 1, 2019)
    named = Feed.listed(spark, root, ("Structure No", "SMILES", "Standard InChi", "Standard InChiKey"))
    loads.load_frontfile_day(named, store, 24, 1, 2019)
    assert _reg(store) == ["1:a", "2:b"]


def test_month_in_one_batch_differs_from_daily_loads(spark, tmp_path):
    root = str(tmp_path)
    _write(root, f"{FRONT}/2019/01/24/x.chemicals.tsv.gz", [HEADER] + _rows("1:a 2:b 3:c 3:z"))
    _write(root, f"{FRONT}/2019/01/25/x.chemicals.tsv.gz", [HEADER] + _rows("1:a 2:d 4:e"))
    _write(root, f"{FRONT}/2019/01/26/x.chemicals.tsv.gz", [HEADER] + _rows("2:f 2:g"))
    rows = history.month_batch_vs_daily(Feed.listed(spark, root), 2019, 1).collect()
    assert [tuple(r) for r in rows] == [(2, dt.date(2019, 1, 24), dt.date(2019, 1, 26))]
