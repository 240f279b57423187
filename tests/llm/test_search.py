import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from chemledger.llm import lexical_search, nearest_neighbours

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def ranked_by_hand(docs, items, k):
    """Score every document for every item, one at a time."""
    counted = [(doc, Counter(WORDS.findall((text or "").translate(LOWER)))) for doc, text in docs]
    counted = [(doc, words) for doc, words in counted if words]
    n_docs, n_words = len(counted), sum(words.total() for _, words in counted)
    holding = Counter(word for _, words in counted for word in words)
    queries = {}
    for item, text in items:
        queries.setdefault(item, set()).update(WORDS.findall((text or "").translate(LOWER)))
    rows = set()
    for item, terms in queries.items():
        scored = []
        for doc, words in counted:
            damping = 10 + 90 * words.total() * n_docs // n_words
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                * (10**9 * words[t] // (1000 * words[t] + 8 * damping))
                for t in terms if words[t]
            )
            if score > 0 and doc is not None:
                scored.append((-score, doc))
        rows |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k], 1)}
    return rows


def test_shared_terms_are_summed_once():
    queries = [list("abcdx"), list("abcdy"), list("abcdz")]
    plan = lexical_search.QueryPlan(queries)
    # Pairs of the four common letters, then the set of all four.
    assert [len(left) for left, _ in plan.levels] == [2, 1]
    scores = np.arange(1, len(plan.terms) + 1).reshape(-1, 1) ** 3
    value = dict(zip(plan.terms, scores[:, 0], strict=True))
    assert plan.scores(scores)[:, 0].tolist() == [sum(value[t] for t in terms) for terms in queries]


def test_hilbert_keys_visit_neighbours():
    cells = np.array([(a, b, c) for a in range(8) for b in range(8) for c in range(8)])
    keys = nearest_neighbours.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("sizes", [(4096, 16_384, 100_000), (16, 20, 7)])
def test_neighbours_equal_brute_force(spark, monkeypatch, sizes):
    for name, value in zip(("WINDOW_ROWS", "BLOCK_ROWS", "QUERIES_PER_TASK"), sizes, strict=True):
        monkeypatch.setattr(nearest_neighbours, name, value)
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(5, 12)) * 4
    vectors = {k: (centres[k % 5] + draw.normal(size=12)).tolist() for k in range(300)}
    vectors |= {k: vectors[7] for k in range(300, 400)}
    odd = {1000: None, 1005: [0.0] * 12, 1010: [float("nan")] * 12, 1015: [None, *[1.0] * 11], 1020: [float("inf"), *[1.0] * 11],
           1025: [1.0, 2.0], 1030: [2.0, 1.0], None: [1.0] * 12}
    table = spark.createDataFrame([*vectors.items(), *odd.items(), (5, vectors[5])], "vec_id long, embedding array<double>")
    found = nearest_neighbours.nearest_neighbours(table.withColumn("rank", F.lit("x")), F.col("vec_id") % 5 == 0, k=6)
    rows = {}
    for r in found.orderBy("query_id", "rank").collect():
        rows.setdefault(r.query_id, []).append((r.vec_id, r.score))
    ids, matrix = np.array(list(vectors)), np.array(list(vectors.values()))
    for query in range(0, 400, 5):
        scores = (matrix * vectors[query]).sum(axis=1)
        order = [k for k in np.lexsort((ids, -scores)) if ids[k] != query][:6]
        assert rows.pop(query) == [(ids[k], scores[k]) for k in order]
    assert rows == {1025: [(1030, 4.0)], 1030: [(1025, 4.0)]}
