"""Secrets in texts, searched through an inverted index of trigrams.

Every match of a pattern such as ``(secret|token)=...`` contains the trigrams of
``secret`` or those of ``token``. From each rule's regular expression such a
Boolean query is derived. Postings say which documents contain which of the
queried trigrams; intersecting them leaves few documents in which the rule is
tried at all. Rules without mandatory trigrams are tried on every text.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _constants as tokens
from re import _parser as regex_tree

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chemledger.llm.spans import match_spans
from chemledger.llm.staging import small_side, staged


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: what ``group`` captures must have ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2, least=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", least=18),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

#: Published forms of keys of widespread services.
MORE_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    SecretRule("repository_token", r"ghp_[A-Za-z0-9]{36,}"),
    SecretRule("maps_key", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}"),
)


def trigram_query(pattern: str) -> list[frozenset[str]] | None:
    """Alternatives of which a match satisfies one, each a set of trigrams it contains.

    The index is over lower-cased texts, so the trigrams are lower case. None if
    some match need not contain any trigram.
    """
    # Each alternative: literal runs that are over, and the run that goes on.
    def walk(tree, so_far: list[tuple[tuple[str, ...], str]]) -> list[tuple[tuple[str, ...], str]]:
        for kind, value in tree:
            if kind is tokens.LITERAL:
                so_far = [(done, run + chr(value).lower()) for done, run in so_far]
            elif kind is tokens.SUBPATTERN:
                so_far = walk(value[-1], so_far)
            elif kind is tokens.BRANCH:
                so_far = [found for branch in value[1] for found in walk(branch, so_far)]
            elif kind is tokens.MAX_REPEAT and value[0] > 0:
                so_far = [((*done, run), "") for done, run in walk(value[2], so_far)]
            else:
                so_far = [((*done, run), "") for done, run in so_far]
        return so_far

    runs = [(*done, run) for done, run in walk(regex_tree.parse(pattern), [((), "")])]
    query = [frozenset(r[i : i + 3] for r in alternative for i in range(len(r) - 2)) for alternative in runs]
    return query if all(query) else None


def trigram_postings(texts: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index: a row ``trigram, doc_id`` for each of these trigrams in a text."""
    lowered = texts.select("doc_id", F.lower("text").alias("_lower"))
    held = F.array_compact(F.array(*[F.when(F.contains("_lower", F.lit(t)), F.lit(t)) for t in trigrams]))
    return lowered.select("doc_id", F.explode(held).alias("trigram"))


def candidates(texts: DataFrame, rules: tuple[SecretRule, ...]) -> DataFrame:
    """Per document id the numbers of the indexed rules whose trigrams it contains."""
    wanted = [
        (k, alternative, trigram, len(needed))
        for k, rule in enumerate(rules)
        for alternative, needed in enumerate(trigram_query(rule.pattern) or [])
        for trigram in sorted(needed)
    ]
    queries = texts.sparkSession.createDataFrame(wanted, "rule int, alternative int, trigram string, needed int")
    postings = trigram_postings(texts, sorted({w[2] for w in wanted}))
    return (
        postings.join(F.broadcast(queries), "trigram")
        .groupBy("doc_id", "rule", "alternative", "needed").agg(F.count_distinct("trigram").alias("_held"))
        .where("_held = needed")
        .groupBy("doc_id").agg(F.collect_set("rule").alias("_rules"))
    )


def find_secrets(texts: DataFrame, rules: tuple[SecretRule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """Add ``found``: an array of ``kind, rank, start, end, value`` for each row.

    ``rank`` is the rule's place in ``rules``. A null or empty text has no
    spans. Rows that share a ``doc_id``, or have none, share their candidates,
    which are verified on each row's own text. Input columns named ``found`` are
    replaced.
    """
    kept = [c for c in texts.columns if c != "found"]
    indexed = {k for k, rule in enumerate(rules) if trigram_query(rule.pattern)}
    flagged = staged(candidates(texts, rules), "secret-candidates").withColumnRenamed("doc_id", "_doc_id")
    tried = texts.join(small_side(flagged), F.col("doc_id").eqNullSafe(F.col("_doc_id")), "left")

    def matches(k: int, rule: SecretRule, group: int) -> Column:
        every = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(rule.pattern), F.lit(group))
        return F.when(F.array_contains("_rules", k), every) if k in indexed else every

    nothing = F.array().cast("array<string>")
    matched = tried.withColumns({
        f"_{part}_{k}": F.coalesce(matches(k, rule, group), nothing)
        for k, rule in enumerate(rules)
        for part, group in (("match", 0), ("secret", rule.group))
    })

    def spans(k: int, rule: SecretRule) -> Column:
        placed = F.arrays_zip(
            match_spans(F.col("text"), F.col(f"_match_{k}"), rule.pattern).alias("span"),
            F.col(f"_secret_{k}").alias("secret"),
        )
        return F.transform(
            F.filter(placed, lambda m: F.length(m["secret"]) >= rule.least),
            lambda m: F.struct(
                F.lit(rule.kind).alias("kind"), F.lit(k).alias("rank"), m["span"]["start"].alias("start"),
                m["span"]["end"].alias("end"), m["secret"].alias("value"),
            ),
        )

    return matched.select(*kept, F.concat(*[spans(k, rule) for k, rule in enumerate(rules)]).alias("found"))
