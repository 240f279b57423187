"""Every table job equals its reference SQL, run on DuckDB over the same tables."""

import datetime as dt
import math
from collections import Counter

import duckdb
import pytest

from chemledger.plans import warehouse
from chemledger.plans.sql import reference_sql

TABLES = ["feed_files", "manifest_lines", "feed_rows", "chem_registry", "inhouse_compounds",
          "backlog_days", "load_runs"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01"])
def tables(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return folder, con


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_job_matches_reference_sql(spark, tables, name):
    folder, con = tables
    df = getattr(warehouse, name)(spark, folder)
    got = Counter(tuple(_norm(x) for x in r) for r in df.collect())
    rel = con.execute(reference_sql()[name])
    assert df.columns == [d[0] for d in rel.description]
    want = Counter(tuple(_norm(x) for x in r) for r in rel.fetchall())
    assert got == want
