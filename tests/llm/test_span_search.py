"""Secrets and personal data against the plain regular expressions of the re module."""

import re

from chemledger.llm.personal_data import BASE_RULES, find_personal_data, mod97_valid
from chemledger.llm.secret_scan import find_secrets, trigram_query
from pyspark.sql import functions as F

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def digits(value):
    return re.sub("[^0-9]", "", value)


def luhn(value):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits(value)))]
    return sum(n - 9 if n > 9 else n for n in doubled) % 10 == 0


PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m[0])) <= 19 and luhn(m[0])),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m[0])) <= 15),
}
SECRETS = {
    "assign": (ASSIGN, lambda m: len(m[2]) >= 12),
    "access": ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18),
    "hex": ("[0-9a-f]+", lambda m: len(m[0]) >= 16),
}


def expected(text, kinds):
    return sorted(
        (kind, m.start(), m.end()) for kind, (pattern, valid) in kinds.items()
        for m in re.finditer(pattern, text or "") if valid(m)
    )


def check(found, rows, kinds):
    result = sorted((r["doc_id"] or -1, sorted((s["kind"], s["start"], s["end"]) for s in r["found"] if s["kind"] in kinds))
                    for r in found.select("doc_id", "found").collect())
    assert result == sorted((r[0] or -1, expected(r[1], kinds)) for r in rows)


def test_account_checksum(spark):
    # Published example of an account number, and the same with one digit changed.
    values = spark.createDataFrame([("DE89 3704 0044 0532 0130 00",), ("DE89 3704 0044 0532 0130 01",)], "v string")
    assert [r[0] for r in values.select(mod97_valid(F.col("v"))).collect()] == [True, False]


def test_trigram_queries():
    assert trigram_query("AKIA[A-Z0-9]+") == [{"aki", "kia"}]
    assert trigram_query("(?:token|api_?key)=") == [{"tok", "oke", "ken", "en="}, {"api", "key", "ey="}]
    assert trigram_query("[0-9a-f]{16,}") is None
