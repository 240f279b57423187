"""Uniform shuffle of rows into shards of exact size.

A communication matrix says how many rows each input partition sends to each
shard. It is drawn row by row from the multivariate hypergeometric
distribution, which is how many rows a uniformly random permutation would send.
Every partition permutes its own rows and deals them out by its row of the
matrix; every shard then permutes what it received. The result is distributed
as one global shuffle, while no task ever sees more than a part of the rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chemledger.llm.staging import running_total, shuffled_order, staged


def shard_capacities(rows: int, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Shard sizes at most one apart; chance decides which shards hold one more."""
    sizes = np.full(shards, rows // shards, dtype=np.int64)
    sizes[rng.permutation(shards)[: rows % shards]] += 1
    return sizes


def hypergeometric(good: int, bad: int, drawn: int, rng: np.random.Generator) -> int:
    """How many of ``drawn`` items taken from ``good`` and ``bad`` ones are good.

    Probabilities follow from the ratios of neighbouring ones, starting at the
    most likely number, and one random number picks from their sum. They are
    followed for twelve standard deviations and 40 more to each side; beyond
    that they vanish in double precision. Any number of items will do.
    """
    items = good + bad
    mode = (drawn + 1) * (good + 1) // (items + 2)
    spread = (drawn * (good / max(1, items)) * (bad / max(1, items)) * ((items - drawn) / max(1, items - 1))) ** 0.5
    reach = int(12 * spread) + 40
    least, most = max(0, drawn - bad, mode - reach), min(drawn, good, mode + reach)
    k = np.arange(least, most, dtype=np.float64)
    ratio = (good - k) * (drawn - k) / ((k + 1) * (bad - drawn + k + 1))
    down, up = 1 / ratio[: mode - least], ratio[mode - least :]
    chances = np.cumsum(np.concatenate([np.cumprod(down[::-1])[::-1], [1.0], np.cumprod(up)]))
    return least + min(int(np.searchsorted(chances, rng.random() * chances[-1], side="right")), most - least)


def communication_matrix(counts: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each partition sends to each shard; rows sum to ``counts``."""
    rng = np.random.default_rng(seed)
    room = shard_capacities(sum(counts), shards, rng)
    matrix = np.zeros((len(counts), shards), dtype=np.int64)
    for part, rows in enumerate(counts):
        left = int(room.sum())
        for shard in range(shards):
            left -= int(room[shard])
            matrix[part, shard] = hypergeometric(int(room[shard]), left, rows, rng)
            rows -= int(matrix[part, shard])
        room -= matrix[part]
    return matrix


def shard_rows(rows: DataFrame, shards: int = 8, seed: int = 17) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (its place there, from 0, gapless).

    Every input row appears once, repeated rows and rows of nulls included, and
    its values have no bearing on where it goes. An empty table gives an empty
    table. Input columns named ``shard`` or ``slot`` are replaced.
    """
    spark = rows.sparkSession
    kept = staged(
        rows.drop("shard", "slot")
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id()),
        "shard-rows",
    )
    # One count per partition comes to the driver, never a row.
    counts = sorted((r["_part"], r["count"]) for r in kept.groupBy("_part").count().collect())
    matrix = communication_matrix([n for _, n in counts], shards, seed)
    ends = spark.createDataFrame(
        [(part, line) for (part, _), line in zip(counts, np.cumsum(matrix, axis=1).tolist(), strict=True)],
        "_part int, _ends array<long>",
    )
    local = Window.partitionBy("_part").orderBy(shuffled_order(F.col("_row"), seed), "_row")
    sent = staged(
        kept.select("_part", "_row")
        .withColumn("_place", F.row_number().over(local))
        .join(ends, "_part")
        .select("_row", F.size(F.filter("_ends", lambda end: end < F.col("_place"))).alias("shard")),
        "shard-exchange",
    )
    placed = running_total(sent, "shard", shuffled_order(F.col("_row"), seed + 1), F.lit(1), "slot")
    return kept.join(placed, "_row").drop("_part", "_row")
