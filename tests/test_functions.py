import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chemledger.functions import (
    compound_id_of_text,
    feed_date_of_path,
    file_kind,
    manifest_entry_dir,
    manifest_entry_file,
    null_tokens_to_null,
    strip_stereo,
    year_of_dir,
)
from chemledger.sources.files import relative_path


def _eval(spark, expr, values, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_strip_stereo_cases(spark):
    values = ["InChI=1S/A/h1/t2-/m0/s1", "InChI=1S/B/h1/b3-2+/t2-", "InChI=1S/A/h1/i1+1",
              "InChI=1S/A/h1/t2+/m1/s1/i1+1", None, "InChI=1S/A/h1/B/T"]
    assert _eval(spark, strip_stereo, values) == [
        "InChI=1S/A/h1", "InChI=1S/B/h1", "InChI=1S/A/h1/i1+1", "InChI=1S/A/h1", None,
        "InChI=1S/A/h1/B/T",
    ]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet="/bt=1SAhmi+-", max_size=20), min_size=1, max_size=20))
def test_strip_stereo_laws(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select("v", strip_stereo(F.col("v")).alias("s"),
                     strip_stereo(strip_stereo(F.col("v"))).alias("ss")).collect()
    for r in rows:
        assert r.s == r.ss
        assert r.v.startswith(r.s)


def test_compound_id_of_text(spark):
    values = ["12", "0012", "2147483647", "2147483648", "12.0", "ID12", "", None, " 12",
              "12345678901", "-1"]
    assert _eval(spark, compound_id_of_text, values) == [
        12, 12, 2147483647, None, None, None, None, None, None, None, None,
    ]


def test_null_tokens(spark):
    values = ["NA", "N/A", "null", "", "#N/A N/A", "-nan", "none", "F/C=C\\F"]
    assert _eval(spark, null_tokens_to_null, values) == [
        None, None, None, None, None, None, "none", "F/C=C\\F",
    ]


def test_year_of_dir(spark):
    values = ["1950_1970", "2016_2", "1971", "misc", "", "12345678901"]
    assert _eval(spark, year_of_dir, values) == [1950, 2016, 1971, None, None, None]


def test_paths(spark):
    paths = [
        "data/external/frontfile/2019/01/25/newfiles.txt",
        "data/external/frontfile/2019/01/25/a.chemicals.tsv.gz",
        "data/external/frontfile/2019/02/31/a.chemicals.tsv.gz",
        "data/external/backfile/1950_1970/a.tsv.gz",
        "data/external/backfile/1950_1970/notes.txt",
    ]
    assert _eval(spark, feed_date_of_path, paths) == [
        dt.date(2019, 1, 25), dt.date(2019, 1, 25), None, None, None,
    ]
    assert _eval(spark, file_kind, paths) == [
        "manifest", "front_data", "front_data", "back_data", "other",
    ]
    lines = ["/2019/01/25/a.chemicals.tsv.gz", "noslash"]
    assert _eval(spark, manifest_entry_dir, lines) == ["/2019/01/25", ""]
    assert _eval(spark, manifest_entry_file, lines) == ["a.chemicals.tsv.gz", "noslash"]


def test_relative_path_of_file_uris(spark):
    uris = ["file:///feed (1)/m/a+b/x.gz", "file:///feed%20(1)/m/a+b%25/x.gz", "hdfs://host:1/feed (1)/m/y", "/feed (1)/m/z",
            "file:///other/feed (1)/m/x", "file:///feed (1)/mm/x", None]
    assert _eval(spark, lambda c: relative_path(c, "/feed (1)/m/"), uris) == ["a+b/x.gz", "a+b%/x.gz", "y", "z", None, None, None]
