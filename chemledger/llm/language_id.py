"""Language identification with multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Buckets that n-grams of 1 to 3 characters are hashed into.
BUCKETS = 1 << 15
#: Characters handled at a time; a bound on memory, not on what is read.
_PIECE = 1 << 20
_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], dtype=np.uint32)

UNDETERMINED = "und"

#: Numbers, codes and punctuation, which belong to no language.
_WORDLESS = re.compile(r"(?:(?<![A-Za-z0-9])[A-Za-z]*+[0-9][A-Za-z0-9]*+|[\s!-/:-@\[-`{-~]++)++")


def ngram_counts(text: str) -> np.ndarray:
    """How often each bucket is hit by the n-grams of the whole lower-cased text."""
    counts = np.zeros(BUCKETS, dtype=np.int64)
    # Two characters of overlap, so no n-gram is lost between pieces.
    text = f" {text.lower()} "
    for at in range(0, len(text), _PIECE):
        codes = np.frombuffer(text[at : at + _PIECE + 2].encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        fresh = min(_PIECE, len(text) - at)
        key = np.zeros(len(codes), dtype=np.uint32)
        for n in range(3):
            key = key[: len(codes) - n] + codes[n:] * _MULTIPLIERS[n]
            mixed = (key ^ (key >> np.uint32(15))) * np.uint32(0x2C1B3C6D + 2 * n)
            counts += np.bincount((mixed >> np.uint32(17))[:fresh], minlength=BUCKETS)
    return counts


def _partial_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sum the counts of one task before they are shuffled."""
    sums: dict[tuple[str, int], np.ndarray] = {}
    for batch in batches:
        for text, *key in zip(batch["text"], batch["lang"], batch["half"], strict=True):
            sums[tuple(key)] = sums.get(tuple(key), 0) + ngram_counts(text)
    for (lang, half), counts in sums.items():
        hit = np.flatnonzero(counts)
        yield pd.DataFrame({"lang": lang, "half": half, "bucket": hit, "n": counts[hit]})


def _log_prob(counts: np.ndarray, smoothing: float) -> np.ndarray:
    smoothed = counts + smoothing
    return np.log(smoothed / smoothed.sum(axis=-1, keepdims=True))


class LanguageModel:
    """Log probabilities of every bucket in every learned language.

    ``counts`` holds the n-grams of two halves of the texts, by language and
    bucket. What each half is worth to a model of the other tells how well new
    texts of a language fit.
    """

    def __init__(self, languages: list[str], counts: np.ndarray, smoothing: float = 0.5):
        self.languages = languages
        self.log_prob = _log_prob(counts.sum(axis=0), smoothing).T
        crossed, total = _log_prob(counts[::-1], smoothing), np.maximum(1, counts.sum(axis=(0, 2)))
        mean = (counts * crossed).sum(axis=(0, 2)) / total
        self.spread = np.sqrt(np.maximum(0, (counts * crossed**2).sum(axis=(0, 2)) / total - mean**2))
        # Half-way from the language to n-grams drawn at random; no floor for a language seen in one half only.
        floor = mean - np.maximum(0, mean + np.log(BUCKETS)) / 2
        self.floor = np.where((counts.sum(axis=2) > 0).all(axis=0), floor, -np.inf)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability, all languages being as likely before.

        The evidence is the mean log ratio per n-gram times the square root of
        their number, since neighbouring n-grams are far from independent.
        """
        if text is None or not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        counts = ngram_counts(text)
        hit = np.flatnonzero(counts)
        evidence = counts[hit] @ self.log_prob[hit] / np.sqrt(counts[hit].sum())
        best = int(evidence.argmax())
        return self.languages[best], float(1 / np.exp(evidence - evidence[best]).sum())

    def tell(self, text: str | None) -> str:
        """The likeliest language of the words, or ``und`` if they are far from all that was learned.

        They must be worth more to the language, per n-gram, than its floor less
        three standard errors, so little text is hardly ever rejected.
        """
        if text is None or not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED
        counts = ngram_counts(_WORDLESS.sub(" ", text).strip() or text)
        hit = np.flatnonzero(counts)
        total = counts[hit].sum()
        worth = counts[hit] @ self.log_prob[hit] / total
        best = int(worth.argmax())
        # Each character is in three n-grams, so a third of them count as independent.
        error = self.spread[best] / np.sqrt(total / 3)
        return self.languages[best] if worth[best] >= self.floor[best] - 3 * error else UNDETERMINED


def train_language_model(labelled: DataFrame, sample_rows: int = 50_000) -> LanguageModel:
    """Learn from ``text`` and ``lang``, leaving out rows where either is null.

    About ``sample_rows`` rows are used, chosen by a hash of the text, so more
    data does not make training dearer; of each language some 1,000 at least, or
    all, so none is missed for being rare. Without rows, every text is
    undetermined. The counts of all buckets (two rows of 32,768 numbers per
    language) come to the driver.
    """
    usable = labelled.select("text", "lang").where("text is not null and lang is not null")
    sizes = labelled.where("lang is not null").groupBy("lang").agg(F.count("*").alias("_rows"))
    rows = dict(sizes.collect())
    if (total := sum(rows.values())) > sample_rows:
        share = F.lit(sample_rows / total)
        if rare := {lang: 1000 / n for lang, n in rows.items() if n * sample_rows / total < 1000}:
            shares = F.create_map(*[F.lit(x) for pair in rare.items() for x in pair])
            share = F.coalesce(shares[F.col("lang")], share)
        usable = usable.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < (share * 1e6).cast("long"))
    found = (
        usable.withColumn("half", F.pmod(F.xxhash64("text", F.lit(1)), F.lit(2)).cast("int"))
        .mapInPandas(_partial_counts, "lang string, half int, bucket int, n long")
        .groupBy("lang", "half", "bucket").agg(F.sum("n").alias("n")).toPandas()
    )
    languages = sorted(found["lang"].unique())
    counts = np.zeros((2, len(languages), BUCKETS))
    if len(found):
        counts[found["half"], np.searchsorted(languages, found["lang"]), found["bucket"]] = found["n"]
    return LanguageModel(languages, counts)


def predict_language(model: LanguageModel, text: Column) -> Column:
    """Struct of ``lang_pred`` and ``score`` (0 to 1) for every text.

    Texts that are null or have no letter are ``und`` with score 0.
    """
    # Languages times buckets numbers, whatever the size of the corpus.
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "score"])

    return predict(text)


def tell_language(model: LanguageModel, text: Column) -> Column:
    """The language of every text, ``und`` where it has no letter or is like no language learned."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def tell(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.tell(t) for t in texts], dtype=object)

    # Else Spark repeats the call, in workers of its own, for a filter on the result.
    return tell.asNondeterministic()(text)
