"""The best documents for many queries at once, ranked by weighted terms.

All queries are scored together. Terms that several queries have in common are
mined first: pairs that stand next to each other in several queries, ordered by
how widely used their terms are, are joined into a shared set, then sets with
sets, until no pair is shared. For a block of documents the score of each shared
set is summed once, from its two parts, and every query adds up the sets it is
made of. A task keeps only the best documents of each query.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from chemledger.llm.decontamination import words_of
from chemledger.llm.staging import small_text_batches, staged

#: Query terms handled in one pass over the documents, about; more queries take more passes.
TERMS_PER_PASS = 50_000
#: Partial scores held at a time: sets of terms times documents of a block.
_CELLS = 1 << 22

#: Bytes of a text to bytes of its terms: letters, digits and all beyond ASCII stay, A-Z in lower case.
_TERM_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


class QueryPlan:
    """How to score all queries from the scores of their terms, shared sets first.

    Nodes 0 to ``len(terms) - 1`` are single terms. Each of ``levels`` adds nodes
    that join two earlier ones; ``parts`` holds the nodes each query is the sum of.
    """

    def __init__(self, queries: list[list[str]]):
        used = Counter(term for terms in queries for term in terms)
        self.terms = sorted(used, key=lambda term: (-used[term], term))
        place = {term: k for k, term in enumerate(self.terms)}
        self.parts = [sorted(place[term] for term in terms) for terms in queries]
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.nodes = len(self.terms)
        while joined := self._shared_pairs():
            self.levels.append(tuple(np.array(side) for side in zip(*joined, strict=True)))
            number = {pair: self.nodes + k for k, pair in enumerate(joined)}
            self.nodes += len(joined)
            self.parts = [self._rewritten(part, number) for part in self.parts]

    def _shared_pairs(self) -> list[tuple[int, int]]:
        """Neighbouring nodes that more than one query holds, none in two pairs."""
        pairs = Counter(pair for part in self.parts for pair in zip(part, part[1:]))
        taken, chosen = set(), []
        for pair, count in sorted(pairs.items(), key=lambda found: (-found[1], found[0])):
            if count > 1 and taken.isdisjoint(pair):
                taken.update(pair)
                chosen.append(pair)
        return chosen

    @staticmethod
    def _rewritten(part: list[int], number: dict[tuple[int, int], int]) -> list[int]:
        new, at = [], 0
        while at < len(part):
            joined = number.get(tuple(part[at : at + 2]))
            new.append(part[at] if joined is None else joined)
            at += 1 if joined is None else 2
        return new

    def scores(self, term_scores: np.ndarray) -> np.ndarray:
        """Scores of all queries (rows) for documents (columns) from those of the terms."""
        sums = np.empty((self.nodes, term_scores.shape[1]), dtype=np.int64)
        sums[: len(self.terms)] = term_scores
        at = len(self.terms)
        for left, right in self.levels:
            sums[at : at + len(left)] = sums[left] + sums[right]
            at += len(left)
        return np.stack([sums[part].sum(axis=0) for part in self.parts])


def _term_counts(terms: list[str]):
    """Count the words of a text and how often each of ``terms`` is among them."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place = {term.encode("utf-8", "surrogatepass"): k for k, term in enumerate(terms)}
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"], batch["text"], strict=True):
                words = text.encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split()
                known = np.fromiter((place.get(word, -1) for word in words), dtype=np.int64, count=len(words))
                found, times = np.unique(known[known >= 0], return_counts=True)
                rows.append((doc, len(words), found, times))
            yield pd.DataFrame(rows, columns=["doc_id", "n", "terms", "times"])

    return count


def _best_documents(plan: QueryPlan, weights: np.ndarray, n_documents: int, n_terms: int, k: int):
    """Score documents in blocks and keep the ``k`` best of each query and task."""
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: list[list[tuple[int, int]]] = [[] for _ in plan.parts]
        least = np.zeros(len(best), dtype=np.int64)
        size = max(1, _CELLS // plan.nodes)
        for batch in batches:
            for at in range(0, len(batch), size):
                block = batch[at : at + size]
                ids, lengths = block["doc_id"].to_numpy(), block["n"].to_numpy()
                column = np.repeat(np.arange(len(block)), block["terms"].map(len))
                row, times = (np.concatenate(block[name].to_numpy()).astype(np.int64) for name in ("terms", "times"))
                damping = 10 + 90 * lengths * n_documents // n_terms
                table = np.zeros((len(plan.terms), len(block)), dtype=np.int64)
                table[row, column] = weights[row] * (1_000_000_000 * times // (1000 * times + 8 * damping[column]))
                scores = plan.scores(table)
                # Equal to the last one kept may still win by its smaller id.
                for query, document in zip(*np.nonzero((scores > 0) & (scores >= least[:, None])), strict=True):
                    heap, entry = best[query], (int(scores[query, document]), -int(ids[document]))
                    if len(heap) < k:
                        heapq.heappush(heap, entry)
                    elif entry > heap[0]:
                        heapq.heapreplace(heap, entry)
                    if len(heap) == k:
                        least[query] = heap[0][0]
        rows = [(query, -doc, score) for query, heap in enumerate(best) for score, doc in heap]
        yield pd.DataFrame(rows, columns=["query", "doc_id", "score"])

    return search


def rank_documents(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that score highest for each item: ``item_id, rank, doc_id, score``.

    Terms are runs of ASCII letters and digits and of all characters beyond
    ASCII, with A-Z in lower case. The score sums, over the item's distinct
    terms, the rarity of the term times a share that grows with its occurrences
    and shrinks with the document's length, all in whole numbers; equal scores go
    to the smaller ``doc_id``. Documents without any of the terms never appear.

    Null texts have no terms. Items that share an id, or have none, count as one
    with the terms of all. Documents without an id count in the statistics only;
    those that repeat one are scored row by row. An empty table gives no rows.
    """
    small_text_batches(documents.sparkSession)
    terms = staged(
        items.select("item_id", F.explode(words_of(F.col("text"))).alias("term"))
        .groupBy("item_id").agg(F.collect_set("term").alias("terms")),
        "item-terms",
    )
    passes = (terms.agg(F.sum(F.size("terms"))).first()[0] or 0) // TERMS_PER_PASS + 1
    found = [
        _one_pass(documents, queries, items.schema["item_id"].dataType.simpleString(), k)
        for number in range(passes)
        # About TERMS_PER_PASS terms come to the driver at a time, or those of one longer item.
        if (queries := terms.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).collect())
    ]
    if not found:
        return terms.select("item_id", F.lit(0).alias("rank"), *[F.lit(0).cast("long").alias(c) for c in ("doc_id", "score")])
    first = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(first))
    return ranked.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def _one_pass(documents: DataFrame, queries: list[Row], id_type: str, k: int) -> DataFrame:
    """Count the queries' terms in every document, then score all documents."""
    plan = QueryPlan([row["terms"] for row in queries])
    counts = staged(
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("text is not null")
        .mapInPandas(_term_counts(plan.terms), "doc_id long, n long, terms array<int>, times array<long>")
        .where("n > 0"),
        "document-terms",
    )
    total = counts.agg(F.count("*").alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    holding = np.zeros(len(plan.terms), dtype=np.int64)
    # One number per term of this pass.
    for row in counts.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holding[row["term"]] = row["count"]
    weights = np.floor(1000 * np.log((2 * total.documents + 2) / (2 * holding + 1))).astype(np.int64)
    named = documents.sparkSession.createDataFrame([(n, row["item_id"]) for n, row in enumerate(queries)], f"query int, item_id {id_type}")
    return (
        counts.where("doc_id is not null and size(terms) > 0")
        .mapInPandas(_best_documents(plan, weights, total.documents, total.terms, k), "query int, doc_id long, score long")
        .join(F.broadcast(named), "query").select("item_id", "doc_id", "score")
    )
