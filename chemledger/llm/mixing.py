"""Mixing sources to target weights with a low-discrepancy schedule.

Each source has a target in words. A schedule of equal blocks of words says
which source is read next: the van der Corput point of slot ``k`` (``k`` with
its bits reversed) is looked up in the cumulative weights of the sources. Over
a power of two these points hit every position exactly once, so a source gets
exactly the slots of its target, spread evenly over the whole mix. The slots of
a source are numbered in schedule order and joined with the blocks of its
shuffled documents; the last block is cut at the target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chemledger.llm.staging import running_total, shuffled_order, staged

#: Runs of characters other than space, tab, line feed, vertical tab, form feed, return.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text):
    """Words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """Target words per source: ``source, source_no, source_size, target``.

    ``sizes`` has a row per source with its ``source_size``. Sources in code
    point order, null last, take the weights in turn and divide ``share`` times
    all words. No target exceeds ``most`` times the source; what is cut off goes
    to the others by weight. The windows run over one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    limit = F.col("source_size") * F.lit(float(most))
    by_reach = Window.orderBy("_reach", "source_no")
    earlier = by_reach.rowsBetween(Window.unboundedPreceding, -1)
    here_on = by_reach.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return (
        sizes.withColumn("source_no", F.row_number().over(by_name).cast("long"))
        .withColumn("_weight", F.get(cycle, ((F.col("source_no") - 1) % len(weights)).cast("int")))
        .withColumn("_reach", limit / F.col("_weight"))
        # Sources that reach their limit first are filled first; the level at which
        # the rest share what is left is the largest of these quotients.
        .withColumn(
            "_level",
            (
                F.sum("source_size").over(everything) * F.lit(float(share))
                - F.coalesce(F.sum(limit).over(earlier), F.lit(0.0))
            )
            / F.sum("_weight").over(here_on),
        )
        .withColumn("_level", F.max("_level").over(everything))
        .select(
            "source", "source_no", "source_size",
            F.when(F.col("_reach") <= F.col("_level"), limit)
            .otherwise(F.col("_level") * F.col("_weight")).alias("target"),
        )
    )


def slot_schedule(targets: DataFrame, block_words: int) -> DataFrame:
    """The order of blocks: ``slot, source_no, block`` (the source's block read there)."""
    spark = targets.sparkSession
    slots = F.ceil(F.floor("target") / F.lit(block_words)).cast("long")
    before = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)
    shares = targets.withColumn("_slots", slots).select(
        "source_no", "_slots", F.coalesce(F.sum("_slots").over(before), F.lit(0)).alias("_first")
    )
    total = shares.agg(F.sum("_slots")).first()[0] or 0
    bits = max(1, (total - 1).bit_length())
    # Cumulative weights cut into at most 4096 strips, so the lookup is an equality join.
    strip = max(0, bits - 12)
    last = F.col("_first") + F.col("_slots") - 1
    strips = shares.where("_slots > 0").withColumn(
        "_strip", F.explode(F.sequence(F.shiftright("_first", strip), F.shiftright(last, strip)))
    )
    reversed_bits = F.conv(F.reverse(F.lpad(F.bin("slot"), bits, "0")), 2, 10).cast("long")
    drawn = (
        spark.range(2**bits).withColumnRenamed("id", "slot")
        .withColumn("_point", reversed_bits)
        .withColumn("_strip", F.shiftright("_point", strip))
        .join(strips, "_strip")
        .where((F.col("_point") >= F.col("_first")) & (F.col("_point") <= last))
        .select("slot", "source_no")
    )
    spread = F.col("slot") * F.lit(2 ** (62 - bits))
    return running_total(drawn, "source_no", spread, F.lit(1), "block")


def mixing_rows(documents: DataFrame) -> DataFrame:
    """The input of :func:`mix_sources` for documents that have a row number ``row``.

    Documents without an id are placed by their row number.
    """
    key = F.when(F.col("doc_id").isNull(), F.col("row")).otherwise(F.xxhash64("doc_id"))
    return documents.select(
        "row", "doc_id", key.alias("key"), "source", word_count(F.col("text")).alias("size")
    )


def mix_sources(
    rows: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    most: int = 2,
    block_words: int = 4096,
    seed: int = 29,
) -> tuple[DataFrame, DataFrame]:
    """Schedule the words of ``rows``: ``row`` unique, ``key``, ``source``, ``size`` in words.

    ``key`` and the seed alone fix a row's place in its source's shuffled order,
    so the same documents give the same mix however their files are read.

    Returns the rows with ``source_no, source_size, target`` and ``start`` (the
    row's first word in its source's shuffled order), and the mix itself: one
    line per piece of a row inside a block, ``slot, source_no, row, first_word,
    n_words, repeat``. A source whose target exceeds its size is read again
    from the start (``repeat`` 1 and so on). Rows without words are never
    scheduled; an empty table gives an empty mix. ``rows`` must be staged.
    """
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = staged(source_targets(sizes, weights, share, most), "mix-targets")
    known = targets.withColumnRenamed("source", "_source")
    placed = staged(
        running_total(
            rows.join(known, F.col("source").eqNullSafe(F.col("_source"))).drop("_source"),
            "source_no", shuffled_order(F.col("key"), seed), F.col("size"), "start",
        ),
        "mix-layout",
    )
    end_of_mix = F.floor("target")
    passes = F.sequence(F.lit(0), F.lit(most - 1))
    read = (
        placed.where("size > 0")
        .withColumn("repeat", F.explode(passes))
        .withColumn("_from", F.col("start") + F.col("repeat") * F.col("source_size"))
        .withColumn("_to", F.least(F.col("_from") + F.col("size"), end_of_mix))
        .where("_from < _to")
        .withColumn("block", F.explode(F.sequence(
            F.floor(F.col("_from") / block_words), F.floor((F.col("_to") - 1) / block_words)
        )))
    )
    piece_from = F.greatest(F.col("_from"), F.col("block") * block_words)
    piece_to = F.least(F.col("_to"), (F.col("block") + 1) * block_words)
    mix = read.join(slot_schedule(targets, block_words), ["source_no", "block"]).select(
        "slot", "source_no", "row", (piece_from - F.col("_from")).alias("first_word"),
        (piece_to - piece_from).alias("n_words"), "repeat",
    )
    return placed, mix


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """Documents as often as the mix reads their first word: 0, 1 or more times.

    Only whole documents are returned, so a source may miss its target by less
    than the length of one document. Documents without words have no place in a
    mix and go.
    """
    kept = staged(documents.withColumn("_row", F.monotonically_increasing_id()), "mix-documents")
    numbered = kept.select(F.col("_row").alias("row"), "doc_id", "source", "text")
    _, mix = mix_sources(staged(mixing_rows(numbered), "mix-sizes"), **options)
    copies = mix.where("first_word = 0").select(F.col("row").alias("_row"), "repeat")
    return kept.join(copies, "_row").select(*documents.columns)
