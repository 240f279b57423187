"""Nearest vectors by inner product along shifted space-filling curves.

1. Several Hilbert curves order all vectors, each by another projection and
   shift. Vectors that stand in one window of a curve are compared, and the best
   of all curves are merged. That finds most neighbours where vectors form
   clusters, and gives every query a score its last neighbour has at least.
2. One more pass makes the result exact. Along the first curve the vectors lie in
   blocks with a centre and a radius, which bound every inner product with a
   member. A query visits only blocks whose bound reaches its score. Vectors
   spread evenly over a sphere of many dimensions rule out no block; each query
   then meets all vectors, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chemledger.llm.staging import staged

#: Projected dimensions of a curve and bits of each; their product fits a long.
DIMENSIONS, BITS = 8, 7
#: Consecutive vectors of a curve that are compared with each other.
WINDOW_ROWS = 4_096
#: Rows of a block at least; a larger table has larger blocks, so their centres stay few.
BLOCK_ROWS, MOST_BLOCKS = 16_384, 20_000
#: Queries that meet a block in one task.
QUERIES_PER_TASK = 100_000

FOUND = "query_id long, vec_id long, score double"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place along the Hilbert curve of each row of ``cells``, integers below ``2**bits``."""
    axes = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        bit, below = 1 << level, (1 << level) - 1
        for axis in axes:
            upper = (axis & bit) > 0
            # Reflect the sub-cube where the bit is set, else swap its axis with the first.
            swapped = np.where(upper, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(upper, below, swapped)
            axis ^= swapped
    for one, other in zip(axes[:-1], axes[1:], strict=True):
        other ^= one
    parity = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        parity ^= np.where((axes[-1] >> level) & 1 > 0, (1 << level) - 1, 0)
    keys = np.zeros_like(parity)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = (keys << 1) | (((axis ^ parity) >> level) & 1)
    return keys


def curve_keys(vectors: np.ndarray, curve: int) -> np.ndarray:
    """Keys of the vectors' directions on one of the curves."""
    length = vectors.shape[1]
    draw = np.random.default_rng([curve, length])
    axes = min(DIMENSIONS, length)
    projection = np.linalg.qr(draw.normal(size=(length, length)))[0][:, :axes] if length <= 1024 else (
        draw.normal(size=(length, axes)) / np.sqrt(length)
    )
    # Directions first, by their largest component, so that no square overflows.
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    spread = scaled @ projection / np.linalg.norm(scaled, axis=1, keepdims=True) * np.sqrt(length)
    placed = (np.clip(spread / 8 + 0.5, 0, 1) + draw.random(axes)) / 2
    return hilbert_keys((placed * (2**BITS - 1)).astype(np.int64), BITS)


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def _keyed(curves: int):
    """Repeat every vector once per curve, with its key there."""
    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, rows in batch.groupby(batch["embedding"].map(len)):
                vectors = _matrix(rows["embedding"])
                for curve in range(curves):
                    yield rows.assign(curve=curve, length=length, key=curve_keys(vectors, curve))

    return keyed


def _along_curves(vectors: DataFrame, curves: int) -> DataFrame:
    """All vectors in the order of each curve, dealt evenly over tasks however many are equal."""
    kind = vectors.schema["embedding"].dataType.simpleString()
    keyed = vectors.mapInPandas(
        _keyed(curves), f"vec_id long, embedding {kind}, asked boolean, curve int, length int, key long"
    )
    order = ["curve", "length", "key", "vec_id"]
    return keyed.repartitionByRange(*order).sortWithinPartitions(*order)


def _runs(batches: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    """Cut a sorted stream into runs of ``size`` consecutive rows of one curve and length."""
    held = pd.DataFrame()
    for batch in batches:
        held = pd.concat([held, batch], ignore_index=True) if len(held) else batch
        *whole, last = [part for _, part in held.groupby(["curve", "length"], sort=False)] or [held]
        for part in whole:
            yield from (part[at : at + size] for at in range(0, len(part), size))
        full = len(last) // size * size
        yield from (last[at : at + size] for at in range(0, full, size))
        held = last[full:]
    if len(held):
        yield held


def best_pairs(
    query_ids: np.ndarray, queries: np.ndarray, floors: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> pd.DataFrame:
    """Each query's ``k`` best vectors, its own id apart, whose score is no lower than its floor.

    Equal scores go to the smaller id. A matrix product finds the candidates;
    their scores are then summed in one fixed order, so equal vectors score alike.
    """
    found = []
    sizes = np.linalg.norm(vectors, axis=1).max(initial=0)
    for at in range(0, len(queries), 256):
        part = slice(at, at + 256)
        rough = queries[part] @ vectors.T
        rough[query_ids[part, None] == ids] = -np.inf
        least = np.partition(rough, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(rough), -np.inf)
        slack = 1e-12 * sizes * np.linalg.norm(queries[part], axis=1)
        near = (rough >= (np.maximum(least, floors[part]) - slack)[:, None]) & (rough > -np.inf)
        for row in np.flatnonzero(near.any(axis=1)):
            places = np.flatnonzero(near[row])
            scores = (vectors[places] * queries[at + row]).sum(axis=1)
            first = np.lexsort((ids[places], -scores))[:k]
            found.append((np.full(len(first), query_ids[at + row]), ids[places[first]], scores[first]))
    columns = [np.concatenate(part) for part in zip(*found, strict=True)] or [[], [], []]
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))


def _window_best(k: int):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for window in _runs(batches, WINDOW_ROWS):
            asked = window["asked"].to_numpy(dtype=bool)
            if asked.any():
                ids, vectors = window["vec_id"].to_numpy(), _matrix(window["embedding"])
                yield best_pairs(ids[asked], vectors[asked], np.full(asked.sum(), -np.inf), ids, vectors, k)

    return search


def _packed(size: int):
    """One row per block: its vectors end to end, and the ball that holds them."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for run in _runs(batches, size):
            vectors = _matrix(run["embedding"])
            centre = vectors.mean(axis=0)
            yield pd.DataFrame({
                "ids": [run["vec_id"].to_numpy()], "flat": [vectors.ravel()], "centre": [centre],
                "radius": [np.linalg.norm(vectors - centre, axis=1).max()],
            })

    return pack


def _visits(balls: pd.DataFrame, tasks: int):
    """Send every query to the blocks that may hold a vector as near as its floor."""
    by_length = [
        (length, part["block"].to_numpy(), _matrix(part["centre"]), part["radius"].to_numpy())
        for length, part in balls.groupby(balls["centre"].map(len))
    ]

    def visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lengths = batch["embedding"].map(len)
            for length, blocks, centres, radii in by_length:
                asked = batch[lengths == length]
                for at in range(0, len(asked), 256):
                    part = asked[at : at + 256]
                    queries = _matrix(part["embedding"])
                    reach = np.linalg.norm(queries, axis=1)[:, None]
                    most = queries @ centres.T + reach * radii * (1 + 1e-9) + 1e-12 * reach
                    row, block = np.nonzero(most >= part["floor"].to_numpy()[:, None])
                    yield part.iloc[row].assign(block=blocks[block], task=part["query_id"].to_numpy()[row] % tasks)

    return visits


def _block_best(k: int):
    def search(asked: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or block.empty:
            return best_pairs(*[np.empty((0, 1))] * 5, k)
        ids = block["ids"].iloc[0]
        vectors = np.asarray(block["flat"].iloc[0]).reshape(len(ids), -1)
        return best_pairs(
            asked["query_id"].to_numpy(), _matrix(asked["embedding"]), asked["floor"].to_numpy(), ids, vectors, k
        )

    return search


def _top(found: DataFrame, k: int) -> DataFrame:
    """Rank the distinct vectors found for each query and keep ``k``."""
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return best.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)


def usable_vectors(vectors: DataFrame, asked: Column) -> DataFrame:
    """``vec_id, embedding, asked`` without rows that have no id or no direction."""
    value = F.col("embedding")
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.coalesce(asked, F.lit(False)).alias("asked")
    ).where(
        F.col("vec_id").isNotNull() & value.isNotNull()
        & F.forall(value, number) & F.exists(value, lambda x: x != 0)
    )


def nearest_neighbours(vectors: DataFrame, asked: Column, k: int = 20, curves: int = 4) -> DataFrame:
    """The ``k`` vectors of largest inner product with each vector that ``asked`` selects.

    Takes ``vec_id`` and ``embedding`` (an array of numbers) and returns
    ``query_id, rank, vec_id, score``, nearest first, ties to the smaller id. All
    vectors but those of the query's own id are candidates; fewer than ``k``
    candidates are all returned. Rows without an id, and vectors that are null,
    zero or hold a null or non-finite number, take no part. Vectors of different
    lengths are never neighbours. Rows that repeat an id count once, with their
    best score. An empty table gives no rows.
    """
    usable = usable_vectors(vectors, asked)
    near = staged(_along_curves(usable, curves).mapInPandas(_window_best(k), FOUND), "window-neighbours")
    floors = _top(near, k).groupBy("query_id").agg(F.count("*").alias("_n"), F.min("score").alias("floor"))
    queries = staged(
        usable.where("asked").select(F.col("vec_id").alias("query_id"), "embedding").join(floors, "query_id", "left")
        .withColumn("floor", F.when(F.col("_n") == k, F.col("floor")).otherwise(float("-inf"))).drop("_n"),
        "neighbour-floors",
    )

    size = max(BLOCK_ROWS, usable.count() // MOST_BLOCKS + 1)
    blocks = staged(
        _along_curves(usable, 1)
        .mapInPandas(_packed(size), "ids array<long>, flat array<double>, centre array<double>, radius double")
        .withColumn("block", F.monotonically_increasing_id()),
        "vector-blocks",
    )
    # One centre and radius per block: MOST_BLOCKS of them and one more per task.
    balls = blocks.select("block", "centre", "radius").toPandas()
    tasks = queries.count() // QUERIES_PER_TASK + 1
    kind = queries.schema["embedding"].dataType.simpleString()
    visits = queries.mapInPandas(
        _visits(balls, tasks), f"query_id long, embedding {kind}, floor double, block long, task long"
    )
    every_task = F.transform(F.sequence(F.lit(0), F.lit(tasks - 1)), lambda n: n.cast("long"))
    members = blocks.select("block", "ids", "flat", F.explode(every_task).alias("task"))
    checked = (
        visits.groupBy("block", "task").cogroup(members.groupBy("block", "task")).applyInPandas(_block_best(k), FOUND)
    )
    return _top(near.unionByName(checked), k).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
