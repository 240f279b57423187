"""Near-duplicate documents by MinHash.

1. Every document's shingles are hashed by many universal hash functions; the
   minima are its signature. Signatures are cut into bands, and documents with
   an equal band share a bucket. Documents with the same shingles form one class
   and take part once.
2. In each bucket the most central document is compared with all others on the
   full shingle sets, which gives a star of links instead of all pairs.
3. Connected components of these links are found by alternating large-star and
   small-star steps.
4. A document outside the component of its bucket's centre may still have a
   partner there. Only shingles it shares with another component can count for
   that, which bounds how large an overlap it can reach; the few documents that
   could reach the threshold are compared with all bucket members of fitting
   size. So no link between documents that share a bucket is lost.

With 24 bands of 4 minima, two documents at a similarity of 0.8 share no bucket
with a probability of 3 in a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chemledger.llm.components import connected_components
from chemledger.llm.staging import small_side, staged
from chemledger.llm.word_hashes import shingle_set

BANDS, ROWS = 24, 4
#: Cells in which shared shingles are counted to bound an overlap.
CELLS = 64
#: Shingles whose hashes are held at a time; a bound on memory, not on what is read.
_PIECE = 1 << 14


def _hash_family(count: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Multipliers and offsets of universal hash functions from 64 to 32 bits."""
    rng = np.random.default_rng(seed)
    draw = lambda: rng.integers(0, 2**64, size=(count, 1), dtype=np.uint64)
    return draw() | np.uint64(1), draw()


_MULTIPLIERS, _OFFSETS = _hash_family(BANDS * ROWS)


def signature(shingles: np.ndarray) -> np.ndarray:
    """Minimum of each hash function over a non-empty set of 64-bit shingles."""
    lowest = np.full(len(_MULTIPLIERS), np.iinfo(np.uint32).max, dtype=np.uint64)
    for at in range(0, len(shingles), _PIECE):
        hashed = (shingles[at : at + _PIECE] * _MULTIPLIERS + _OFFSETS) >> np.uint64(32)
        lowest = np.minimum(lowest, hashed.min(axis=1))
    return lowest


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One 64-bit key per band."""
    rows = signature(shingles).reshape(BANDS, ROWS)
    mix = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], dtype=np.uint64)
    keys = (rows + np.uint64(1)) * mix
    return (keys ^ (keys >> np.uint64(29))).sum(axis=1, dtype=np.uint64).view(np.int64)


def _profiles(shingle_words: int):
    def profiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"], batch["text"], strict=True):
                shingles = shingle_set(text, shingle_words)
                if len(shingles):
                    # Equal sets have equal sums of two unrelated functions of their members.
                    prints = [int((shingles * m ^ (shingles >> np.uint64(31))).sum(dtype=np.uint64).view(np.int64))
                              for m in _MULTIPLIERS[:2, 0]]
                    rows.append((doc, len(shingles), *prints, band_keys(shingles)))
                else:
                    rows.append((doc, 0, 0, 0, None))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "print_a", "print_b", "bands"])

    return profiles


def _sets(shingle_words: int):
    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({
                "node": batch["node"],
                "shingles": [shingle_set(text, shingle_words).view(np.int64) for text in batch["text"]],
            })

    return sets


def _similar(pairs: DataFrame, sets: DataFrame, least_percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets are similar enough."""
    left, right = (sets.select(F.col("node").alias(n), F.col("shingles").alias(f"_{n}")) for n in "ab")
    joined = pairs.join(left, "a").join(right, "b").select(
        "a", "b", F.size("_a").alias("_na"), F.size("_b").alias("_nb"),
        F.size(F.array_intersect("_a", "_b")).alias("_both"),
    )
    return joined.where(100 * F.col("_both") >= least_percent * (F.col("_na") + F.col("_nb") - F.col("_both"))).select("a", "b")


def find_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, least_percent: int = 80
) -> DataFrame:
    """Group documents linked by a Jaccard similarity of ``least_percent`` or more.

    Words are runs of anything but ASCII white space, with A-Z in lower case; a
    document's set holds its distinct runs of ``shingle_words`` words, or the
    whole sequence if it is shorter. Returns a row per input row: ``doc_id,
    n_shingles, component_id`` (the smallest ``doc_id`` reachable through links,
    its own included) and ``kept`` (whether that is its own). Documents without
    words are linked with nothing, and so are those without an id, which are
    kept. Rows that repeat an id count as one document with the texts of all.
    """
    profiles = staged(
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
        .mapInPandas(_profiles(shingle_words), "doc_id long, n_shingles long, print_a long, print_b long, bands array<long>"),
        "shingle-profiles",
    )
    linked = profiles.where("doc_id is not null and n_shingles > 0")
    equal = ["n_shingles", "print_a", "print_b"]
    classes = staged(linked.groupBy(*equal).agg(F.min("doc_id").alias("node")), "shingle-classes")
    nodes = linked.join(classes, equal).where("doc_id = node").dropDuplicates(equal)

    # Buckets of two or more, and for each document how many it meets in all its buckets.
    banded = nodes.select("node", "n_shingles", F.posexplode("bands").alias("band", "key"))
    sizes = banded.groupBy("band", "key").agg(F.count("*").alias("met")).where("met > 1")
    shared = staged(banded.join(sizes, ["band", "key"]), "shared-buckets")
    central = staged(shared.groupBy("node").agg(F.sum("met").alias("met")), "bucket-members")
    centres = (
        shared.drop("met").join(central, "node")
        .groupBy("band", "key").agg(F.max(F.struct("met", (-F.col("node")).alias("_first"))).alias("_top"))
        .select("band", "key", (-F.col("_top._first")).alias("centre"))
    )
    members = staged(shared.select("band", "key", "node", "n_shingles").join(centres, ["band", "key"]), "centred-buckets")
    texts = documents.select(F.col("doc_id").cast("long").alias("node"), "text").where("text is not null")
    sets = staged(
        texts.join(small_side(central.select("node")), "node")
        .mapInPandas(_sets(shingle_words), "node long, shingles array<long>"),
        "shingle-sets",
    )
    star = members.where("node != centre").select(F.col("centre").alias("a"), F.col("node").alias("b")).distinct()
    links = staged(_similar(star, sets, least_percent), "star-links")
    rest = _remaining_pairs(members, sets, connected_components(links), least_percent)
    links = links.unionByName(_similar(rest, sets, least_percent))
    components = connected_components(staged(links, "near-links"))

    grouped = (
        linked.select("doc_id", *equal).distinct().join(classes, equal)
        .join(components, "node", "left")
        .groupBy("doc_id").agg(F.min(F.coalesce("component", "node")).alias("component_id"))
    )
    component = F.coalesce("component_id", "doc_id")
    return profiles.select("doc_id", "n_shingles").join(grouped, "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")
    )


def _remaining_pairs(members: DataFrame, sets: DataFrame, components: DataFrame, least_percent: int) -> DataFrame:
    """Pairs of one bucket in different components that could still be similar enough.

    For sets of x and y shingles the overlap must be at least p(x + y), with p =
    s / (1 + s) for a similarity of s. A set with u shingles that also occur in
    another component overlaps none there by more than u, so y <= u / p - x.
    Counted apart in 64 cells by their hash, the shingles of a pair overlap by no
    more than the sum of the smaller counts, which rules out most other pairs.
    """
    share = least_percent / (100 + least_percent)
    placed = members.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    centre_of = components.select(F.col("node").alias("centre"), F.col("component").alias("_centre"))
    placed = staged(
        placed.join(centre_of, "centre", "left")
        .withColumn("outside", F.col("component") != F.coalesce("_centre", "centre"))
        .select("band", "key", "node", "n_shingles", "component", "outside"),
        "bucket-components",
    )
    # Only buckets that still hold more than one component matter from here on.
    open_buckets = placed.where("outside").select("band", "key").distinct()
    placed = staged(placed.join(open_buckets, ["band", "key"]), "open-buckets")
    each = placed.select("node", "component").distinct()
    spread = sets.join(each, "node").select("node", "component", F.explode("shingles").alias("shingle"))
    across = (
        spread.groupBy("shingle").agg(F.min("component").alias("_low"), F.max("component").alias("_high"))
        .where("_low < _high").select("shingle")
    )
    cell = F.pmod("shingle", F.lit(CELLS))
    reach = spread.join(across, "shingle").groupBy("node").agg(
        F.count("*").alias("_common"), F.array(*[F.count_if(cell == k) for k in range(CELLS)]).alias("cells")
    )
    sized = staged(
        placed.join(reach, "node")
        .withColumn("most", F.floor(F.col("_common") / share + 1e-6) - F.col("n_shingles"))
        .where(F.col("most") >= F.ceil(F.col("n_shingles") * (least_percent / 100) - 1e-6)),
        "reachable-members",
    )
    one, other = sized.where("outside").alias("one"), sized.alias("other")
    overlap = F.aggregate(
        F.zip_with("one.cells", "other.cells", lambda x, y: F.least(x, y)), F.lit(0).cast("long"), lambda total, n: total + n
    )
    fits = (
        (F.col("one.band") == F.col("other.band")) & (F.col("one.key") == F.col("other.key"))
        & (F.col("one.component") != F.col("other.component"))
        & (F.col("other.n_shingles") <= F.col("one.most")) & (F.col("one.n_shingles") <= F.col("other.most"))
        & (overlap >= share * (F.col("one.n_shingles") + F.col("other.n_shingles")) - 1e-6)
    )
    return one.join(other, fits).select(
        F.least("one.node", "other.node").alias("a"), F.greatest("one.node", "other.node").alias("b")
    ).distinct()
