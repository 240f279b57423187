"""Registry merges against a brute-force model on small generated inputs."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chemledger.operators.registry import append_batch, merge_batches

STORED = "compound_id int, smiles string, std_inchi string, std_inchikey string, row_pos bigint"
BATCH = ("compound_id int, smiles string, std_inchi string, std_inchikey string, "
         "batch_seq int, part_seq int, file_seq int, line_seq bigint")

ids = st.integers(min_value=1, max_value=6)
text = st.one_of(st.none(), st.sampled_from(["a", "b", "c", "F/C=C\\F"]))


@st.composite
def inputs(draw):
    n_stored = draw(st.integers(0, 8))
    positions = draw(st.lists(st.integers(1, 10_000), min_size=n_stored, max_size=n_stored, unique=True))
    stored = [(draw(ids), draw(text), draw(text), draw(text), p) for p in positions]
    n_batch = draw(st.integers(0, 10))
    keys = draw(st.lists(st.tuples(st.integers(1, 3), st.integers(1, 2), st.integers(1, 2),
                                   st.integers(1, 50)), min_size=n_batch, max_size=n_batch, unique=True))
    batch = [(draw(ids), draw(text), draw(text), draw(text), *k) for k in keys]
    return stored, batch


def model(stored, batch, mode):
    out = {}
    for cid in {r[0] for r in stored} | {r[0] for r in batch}:
        s = [r for r in stored if r[0] == cid]
        b = [r for r in batch if r[0] == cid]
        if mode == "replace":
            if b:
                top = max(r[4] for r in b)
                row = min((r for r in b if r[4] == top), key=lambda r: (r[5], r[6], r[7]))
            else:
                row = max(s, key=lambda r: r[4])
        else:
            if s:
                row = min(s, key=lambda r: r[4])
            else:
                row = min(b, key=lambda r: (r[4], r[5], r[6], r[7]))
        out[cid] = row[:4]
    return out


@settings(max_examples=25, deadline=None)
@given(inputs(), st.sampled_from(["replace", "keep"]), st.integers(1, 4))
def test_merge_matches_model(spark, data, mode, partitions):
    stored, batch = data
    s = spark.createDataFrame(stored, STORED).repartition(partitions)
    b = spark.createDataFrame(batch, BATCH).repartition(partitions)
    got = {r.compound_id: tuple(r)[:4] for r in merge_batches(s, b, mode).collect()}
    assert got == model(stored, batch, mode)
    rows = merge_batches(s, b, mode).collect()
    assert len(rows) == len(got)
    kept_stored = {r[4] for r in stored}
    max_pos = max(kept_stored, default=0)
    for r in rows:
        assert r.row_pos in kept_stored or r.row_pos > max_pos


@settings(max_examples=10, deadline=None)
@given(inputs())
def test_replace_twice_changes_nothing(spark, data):
    stored, batch = data
    s = spark.createDataFrame(stored, STORED)
    b = spark.createDataFrame(batch, BATCH)
    once = merge_batches(s, b, "replace")
    twice = merge_batches(once, b, "replace")
    assert sorted(tuple(r)[:4] for r in once.collect()) == sorted(tuple(r)[:4] for r in twice.collect())


def test_append_numbers_in_batch_order(spark):
    stored = spark.createDataFrame([(1, "a", None, None, 7), (1, "b", None, None, 3)], STORED)
    batch = spark.createDataFrame(
        [(5, "x", None, None, 1, 2, 1, 9), (4, "y", None, None, 1, 1, 2, 1), (1, "z", None, None, 1, 1, 1, 4)],
        BATCH,
    ).repartition(3)
    rows = sorted((r.row_pos, r.compound_id, r.smiles) for r in append_batch(stored, batch).collect())
    assert rows == [(3, 1, "b"), (7, 1, "a"), (8, 1, "z"), (9, 4, "y"), (10, 5, "x")]


@pytest.mark.parametrize("mode, kept", [
    ("replace", {("a", 1, "new"), ("a", 2, "high"), ("b", 1, "first"), (None, 1, "x"), (None, 1, "y")}),
    ("keep", {("a", 1, "old"), ("a", 2, "low"), ("b", 1, "first"), (None, 1, "x")}),
])
def test_merge_into_a_table_with_two_keys(spark, mode, kept):
    stored = spark.createDataFrame(
        [("a", 1, "old", 1), ("a", 2, "low", 2), ("a", 2, "high", 3), (None, 1, "x", 4), (None, 1, "y", 5)],
        "site string, no int, note string, row_pos bigint",
    )
    batch = spark.createDataFrame(
        [("a", 1, "new", 1, 1, 1, 1), ("b", 1, "first", 1, 1, 1, 2), ("b", 1, "second", 1, 1, 1, 3),
         (None, 1, "z", 1, 1, 1, 4)],
        "site string, no int, note string, batch_seq int, part_seq int, file_seq int, line_seq bigint",
    )
    merged = merge_batches(stored, batch, mode, keys=("site", "no"), columns=("site", "no", "note"))
    rows = [tuple(r)[:3] for r in merged.collect()]
    assert set(rows) == kept and len(rows) == len(kept)


def test_small_batch_leaves_stored_text_in_place(spark, scratch):
    spark.range(1000).selectExpr(
        "cast(id as int) compound_id", "'s' smiles", "'i' std_inchi", "'k' std_inchikey", "id row_pos"
    ).write.parquet(f"{scratch}/stored")
    stored = spark.read.parquet(f"{scratch}/stored")
    batch = spark.createDataFrame([(5, "new", None, None, 1, 1, 1, 1)], BATCH)
    batch.write.parquet(f"{scratch}/batch")
    merged = merge_batches(stored, spark.read.parquet(f"{scratch}/batch"))
    plan = merged._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" in plan
    physical = merged._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" not in physical and "BroadcastHashJoin" in physical
    assert merged.count() == 1000 and merged.where("smiles = 'new'").count() == 1
