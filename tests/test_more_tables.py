"""Other tables from the feed, salvaged days and the in-house reports, on made-up rows."""

import datetime as dt

import pytest
from feed_files import BACK, FRONT, HEADER, compound_lines, write_day, write_file

from chemledger.plans import inhouse, mapped_tables
from chemledger.plans.batches import LoadFailure
from chemledger.plans.feed import Feed
from chemledger.sources.store import RegistryStore
from chemledger.streaming.ingest import FrontfileIngest
from chemledger.streaming.salvage import salvage_skipped_days


def test_document_index(spark, scratch):
    root = scratch + "-feed"
    header = "Doc Ref\tSubstance No\tName\tCorpus Count"
    write_file(root, "a.tsv.gz", [header, "D1\t1\tfirst\t5", "D1\t1\tagain\t6", "D2\t1\tNA\tx", "\t2\tlost\t1", "d1\t1\tcase\t2"])
    write_file(root, "b.tsv.gz", [header, "D2\t1\tlater\t9", "D2\t3"])
    feed = Feed.listed(spark, root)
    files = [(1, 1, None, 1, "a.tsv.gz", True), (2, 1, None, 1, "b.tsv.gz", True)]
    store = mapped_tables.document_store(spark, scratch)
    with pytest.raises(LoadFailure, match="missing_column"):
        mapped_tables.load_mapped_table(feed, store, mapped_tables.DOCUMENT_HEADINGS, files, scratch + "-q")
    with pytest.raises(LoadFailure, match="missing file c.tsv.gz"):
        mapped_tables.load_mapped_table(
            feed, store, mapped_tables.DOCUMENT_HEADINGS, [(1, 1, None, 1, "c.tsv.gz", False)], scratch + "-q")
    assert store.version == 0 and store.failures().count() == 2
    headings = mapped_tables.DOCUMENT_HEADINGS | {"compound_id": "Substance No"}
    report = mapped_tables.load_mapped_table(feed, store, headings, files, scratch + "-quarantine")
    assert report["new_rows"] == 4
    assert sorted(tuple(r) for r in mapped_tables.document_index(store).collect()) == [
        (1, "D1", "first", 5), (1, "D2", "later", 9), (1, "d1", "case", 2), (3, "D2", None, None)]
    assert [r.raw_text for r in spark.read.parquet(scratch + "-quarantine").collect()] == ["\t2\tlost\t1"]


def test_salvaged_rows_take_their_days_turn(spark, scratch):
    root = scratch + "-feed"
    days = {
        write_day(root, "2021/01/04", "1:a 2:b"): 4,
        write_day(root, "2021/01/05", "1:c 2:d x:y 3:e 3:f"): 5,
        write_day(root, "2021/01/06", "2:g"): 6,
        f"{FRONT}/2021/01/07/newfiles.txt": 7,
    }
    write_file(root, f"{FRONT}/2021/01/07/newfiles.txt", ["/2021/01/07/gone.chemicals.tsv.gz"])
    ingest = FrontfileIngest(spark, root, RegistryStore.create(spark, scratch), scratch + "-state")
    arrivals = [(path, dt.datetime(2021, 1, day, tzinfo=dt.timezone.utc)) for path, day in days.items()]
    ingest(spark.createDataFrame(arrivals, "path string, modified_at timestamp"), 0)
    ingest.catch_up(final=True)

    def held():
        return sorted(f"{r.compound_id}:{r.smiles}" for r in ingest.store.read().collect())

    assert held() == ["1:a", "2:g"]
    salvage_skipped_days(ingest, scratch + "-q1")
    # The skipped day comes after the first and before the third.
    assert held() == ["1:c", "2:g", "3:e"]
    unusable = spark.read.parquet(scratch + "-q1/lines").collect()
    assert [(r.line_no, r.raw_text.split("\t")[0], r.problem) for r in unusable] == [(3, "x", "bad_id")]
    assert [r.path for r in spark.read.parquet(scratch + "-q1/missing_files").collect()] == [
        f"{FRONT}/2021/01/07/gone.chemicals.tsv.gz"]
    assert salvage_skipped_days(ingest, scratch + "-q2")["batch_rows"] == 0
    assert held() == ["1:c", "2:g", "3:e"]


def test_inhouse_reports(spark, scratch):
    root = scratch + "-feed"
    header = HEADER + "\tDoc Ref"
    line = lambda spec, doc: f"{compound_lines(spec)[0]}\t{doc}"
    paths = [f"{FRONT}/2021/01/04/x.chemicals.tsv.gz", f"{FRONT}/2021/01/06/x.chemicals.tsv.gz", f"{BACK}/1990/a.tsv.gz"]
    write_file(root, paths[0], [header, line("1:A", "D1"), line("1:A", "D1"), line("2:old", "NA")])
    write_file(root, paths[1], [HEADER, *compound_lines("1:A x:A")])
    write_file(root, paths[2], [header, line("1:B", "D2")])
    lines = Feed.listed(spark, root).typed(paths, optional={"doc_ref": "Doc Ref"})
    registry = spark.createDataFrame(
        [(1, "InChI=1S/A"), (2, "InChI=1S/new"), (3, "InChI=1S/C/t1-"), (4, "InChI=1S/E")], "compound_id int, std_inchi string")
    compounds = spark.createDataFrame([
        ("a", "InChI=1S/A"), ("a", "InChI=1S/A"), ("b", "InChI=1S/old"), ("c", "InChI=1S/C/t2+"), ("d", "InChI=1S/E"),
        ("e", None), (None, "InChI=1S/old"), ("f", "inchi=1S/a"),
    ], "cmpd_id string, inchi string")
    suggested = inhouse.suggest_links(compounds, registry, lines).collect()
    assert {tuple(r) for r in suggested} == {("b", 2, "feed"), (None, 2, "feed"), ("c", 3, "stereo_variant")}
    assert len(suggested) == 3
    found = {r.cmpd_id: tuple(r)[1:] for r in inhouse.report_mentions(compounds, registry, lines).collect()}
    assert found == {
        "a": (1, "exact", 4, 2, True, dt.date(2021, 1, 4), dt.date(2021, 1, 6)),
        "d": (4, "exact", 0, 0, False, None, None),
    }
