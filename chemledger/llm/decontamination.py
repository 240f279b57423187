"""Benchmark items inside documents, found by a prefix-filtered set join.

A window of an item occurs in a document only if all its words do, so it is
enough to look for its rarest word: ordered by rarity over all documents, that
is the whole prefix a join for full containment needs. Where the word stands
fixes where the window would have to begin, which bounds it by the document's
length. What is left is compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chemledger.llm.spans import let
from chemledger.llm.staging import numbered, small_side, staged

#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
#: Upper-case letters are only met where words are counted without lowering them.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """The words of a text with A-Z in lower case; null has none."""
    # lower() is faster, but also changes letters beyond ASCII where there are any.
    plain = F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.array_remove(F.split(F.coalesce(plain, F.lit("")), BETWEEN_WORDS), "")


def item_windows(items: DataFrame, window: int) -> DataFrame:
    """``window, size, items``: each distinct window with the ids of its items.

    An item of fewer words is one window, one without words has none.
    """
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("_words") - window + 1))
    return (
        items.select(F.col("item_id").cast("string").alias("item_id"), words_of(F.col("text")).alias("_words"))
        .where(F.size("_words") > 0)
        .select("item_id", F.explode(F.transform(starts, lambda s: F.slice("_words", s, window))).alias("window"))
        .groupBy("window").agg(F.collect_set("item_id").alias("items"))
        .withColumn("size", F.size("window"))
    )


def rarest_words(windows: DataFrame, documents: DataFrame) -> DataFrame:
    """Add ``word`` and ``offset``: each window's rarest word over all documents."""
    parts = windows.select("window", F.posexplode("window").alias("offset", "word"))
    vocabulary = small_side(staged(parts.select("word").distinct(), "benchmark-words"))
    counts = (
        documents.select(F.explode(words_of(F.col("text"))).alias("word"))
        .join(vocabulary, "word").groupBy("word").agg(F.count("*").alias("_n"))
    )
    rarest = (
        parts.join(counts, "word", "left")
        .groupBy("window")
        .agg(F.min(F.struct(F.coalesce("_n", F.lit(0)).alias("_n"), "word", "offset")).alias("_first"))
        .select("window", "_first.word", "_first.offset")
    )
    return windows.join(rarest, "window")


def find_contamination(documents: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Add ``n_words``, ``n_hit`` and ``hit_items`` to each document.

    ``n_hit`` counts the words inside any occurrence of a window of ``window``
    consecutive item words; ``hit_items`` lists the ids, as sorted strings, of
    the items with such a window. Items without an id hit words but are not
    listed. Rows are told apart by their number, so ids may repeat or be null.
    Without items nothing is hit.
    """
    kept = [c for c in documents.columns if c not in ("n_words", "n_hit", "hit_items")]
    windows = staged(rarest_words(staged(item_windows(items, window), "benchmark-windows"), documents), "benchmark-prefixes")
    rows = numbered(documents)
    spots = rows.select("_row", words_of(F.col("text")).alias("_words")).select(
        "_row", F.size("_words").alias("_length"), F.posexplode("_words").alias("_at", "word")
    )
    begin = F.col("_at") - F.col("offset")
    candidates = staged(
        spots.join(small_side(windows), "word")
        .where((begin >= 0) & (begin + F.col("size") <= F.col("_length")))
        .select("_row", F.struct(begin.alias("begin"), "window", "items").alias("_spot")),
        "benchmark-candidates",
    )
    per_document = candidates.groupBy("_row").agg(F.collect_set("_spot").alias("_spots"))
    if candidates.count() <= 200_000:
        per_document = F.broadcast(per_document)
    occurring = let(words_of(F.col("text")), lambda words: F.filter(
        "_spots", lambda s: F.slice(words, s["begin"] + 1, F.size(s["window"])) == s["window"]
    ))
    nothing = F.array().cast(per_document.schema["_spots"].dataType)
    checked = rows.join(per_document, "_row", "left").withColumn(
        "_true", F.when(F.col("_spots").isNotNull(), occurring).otherwise(nothing)
    )
    inside = F.flatten(F.transform(
        "_true", lambda s: F.sequence(s["begin"], s["begin"] + F.size(s["window"]) - 1)
    ))
    return checked.select(
        *kept,
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"),
        F.size(F.array_distinct(inside)).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.transform("_true", lambda s: s["items"])))).alias("hit_items"),
    )
