from collections import Counter

from chemledger.operators import linking

# Made-up InChI-like strings for the test; they describe no real molecules.
P = "InChI=1S/"
REGISTRY = [(1, P + "A/h1"), (2, P + "A/h1/t2-/m0/s1"), (3, P + "B/h1"), (4, P + "B/h1"),
            (5, P + "C/h1/t2-/m0/s1"), (6, None)]
INHOUSE = [("a", P + "A/h1/t2-/m0/s1"), ("b", P + "A/h1/t2+/m1/s1"), ("c", P + "B/h1/b3-2+/t2-"),
           ("d", P + "C/h1"), ("e", P + "C/h1/t2+/m1/s1"), ("f", P + "A/h1/i1+1"),
           ("g", P + "A/h1/t2+/m1/s1/i1+1"), ("h", None), ("i", P + "A/h1"), ("i", P + "B/h1/t2-"),
           (None, P + "A/h1")]


def _frames(spark):
    reg = spark.createDataFrame(REGISTRY, "compound_id int, std_inchi string")
    inh = spark.createDataFrame(INHOUSE, "cmpd_id string, inchi string")
    return inh, reg


def test_two_tier_golden(spark):
    inh, reg = _frames(spark)
    got = Counter(tuple(r) for r in linking.link_compounds(inh, reg).collect())
    assert got == Counter([
        ("a", 2, "exact"), ("i", 1, "exact"), (None, 1, "exact"),
        ("b", 1, "stereo"), ("c", 3, "stereo"), ("c", 4, "stereo"), ("g", 1, "stereo"),
        (None, 1, "stereo"),
    ])


def test_exact_only(spark):
    inh, reg = _frames(spark)
    got = Counter(tuple(r) for r in linking.link_compounds(inh, reg, stereo_fallback=False).collect())
    assert sum(got.values()) == 3


def test_unmatched_is_by_id(spark):
    inh, reg = _frames(spark)
    ids = Counter(r.cmpd_id for r in linking.unmatched_inhouse(inh, reg).collect())
    assert "i" not in ids and "a" not in ids
    assert ids[None] == 1 and ids["h"] == 1


def test_coverage_status(spark):
    inh, reg = _frames(spark)
    cov = {r.cmpd_id: r for r in linking.link_coverage(inh, linking.link_compounds(inh, reg)).collect()}
    assert cov["a"].status == "exact" and cov["b"].status == "stereo" and cov["d"].status == "none"
    assert cov["i"].in_rows == 2 and cov[None].exact_links == 1 and cov[None].stereo_links == 1
    assert cov["c"].distinct_registry_ids == 2
