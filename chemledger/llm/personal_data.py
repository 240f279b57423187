"""Personal data in texts: patterns propose spans, checksums confirm, context scores.

All work is done by built-in column expressions, row by row: one pass over the
texts, no shuffle.

The patterns are written so that a search stays linear on very long runs of
digits or letters: a run is only entered at its start, and groups that repeat
are bounded. ``\\G`` lets a match begin where the last one ended.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chemledger.llm.spans import match_spans

#: Characters before a span that are searched for context words.
CONTEXT = 40
#: A span that is not certain by its form alone needs this score.
LEAST_SCORE = 0.5


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn_valid(value: Column) -> Column:
    """Whether the digits of a value pass the Luhn check."""
    digits = F.transform(F.split(F.reverse(_digits(value)), ""), lambda d: d.cast("int"))
    # From the right, every second digit is doubled and its own digits are summed.
    parts = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d).otherwise(d * 2 - F.when(d > 4, 9).otherwise(0)))
    return F.aggregate(parts, F.lit(0), lambda total, d: total + d) % 10 == 0


def mod97_valid(value: Column) -> Column:
    """Whether an account number passes the mod-97 check (letters count from 10)."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    turned = F.split(F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4))), "")

    def step(rest: Column, c: Column) -> Column:
        code = F.ascii(c)
        return F.when(code < 65, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97

    return F.aggregate(turned, F.lit(0), step) == 1


def _digit_count(least: int, most: int):
    return lambda value: F.length(_digits(value)).between(least, most)


def _small_parts(value: Column) -> Column:
    """Whether all dot-separated numbers are at most 255, leading zeros aside."""
    return ~F.rlike(value, F.lit(r"(?<![0-9])0*(?:[1-9][0-9]{3}|25[6-9]|2[6-9][0-9]|[3-9][0-9]{2})"))


@dataclass(frozen=True)
class PersonalDataRule:
    """A kind of personal data.

    ``score`` is how sure a valid match is by itself; one of the ``context``
    words shortly before it adds 0.4.
    """

    kind: str
    pattern: str
    valid: object
    score: float
    context: tuple[str, ...] = field(default=())


#: Found by form and checksum alone.
BASE_RULES = (
    PersonalDataRule(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++\.[A-Za-z0-9-]"
        r"[A-Za-z0-9.-]*?(?=\z|[^A-Za-z0-9.-]|\.(?:\z|[^A-Za-z0-9-]))",
        lambda value: F.lit(True), 0.9, ("mail", "contact", "write"),
    ),
    PersonalDataRule(
        "ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _small_parts, 0.6, ("ip", "host", "server"),
    ),
    PersonalDataRule(
        "card", r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}(?![\x20-]?[0-9])",
        luhn_valid, 0.6, ("card", "visa", "credit", "payment"),
    ),
    PersonalDataRule(
        "phone", r"\+[0-9][\x20().0-9-]+[0-9]", _digit_count(10, 15), 0.6, ("phone", "tel", "call", "mobile", "fax"),
    ),
)

#: Added by checksum or context: account numbers, and numbers that only context makes personal.
MORE_RULES = (
    PersonalDataRule(
        "iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        mod97_valid, 0.8, ("iban", "account", "bank"),
    ),
    PersonalDataRule(
        "ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        lambda value: F.lit(True), 0.2, ("ssn", "social security"),
    ),
)


def find_personal_data(texts: DataFrame, rules: tuple[PersonalDataRule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """Add ``found``: an array of ``kind, rank, start, end, value, score`` for each row.

    ``rank`` is the rule's place in ``rules``. A null or empty text has no
    spans. Matches of one rule do not overlap; a match that fails its check is
    dropped and not searched again. Input columns named ``found`` or
    ``_found_<n>`` are replaced.
    """
    kept = [c for c in texts.columns if c != "found"]
    matched = texts.withColumns({
        f"_found_{k}": F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(rule.pattern), F.lit(0))
        for k, rule in enumerate(rules)
    })

    def spans(k: int, rule: PersonalDataRule) -> Column:
        near = "(?i)(?:" + "|".join(rule.context) + ")"
        scored = F.transform(
            F.filter(match_spans(F.col("text"), F.col(f"_found_{k}"), rule.pattern), lambda s: rule.valid(s["value"])),
            lambda s: F.struct(
                F.lit(rule.kind).alias("kind"), F.lit(k).alias("rank"), s["start"].alias("start"),
                s["end"].alias("end"), s["value"].alias("value"),
                (F.lit(rule.score) + F.when(F.rlike(F.right(s["before"], F.lit(CONTEXT)), F.lit(near)), 0.4)
                 .otherwise(0.0)).alias("score"),
            ),
        )
        return F.filter(scored, lambda s: s["score"] >= LEAST_SCORE)

    found = F.concat(*[spans(k, rule) for k, rule in enumerate(rules)])
    return matched.select(*kept, found.alias("found"))
