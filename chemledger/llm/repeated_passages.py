"""Repeated passages, found by a depth-limited radix sort of suffixes.

Two suffixes need only be ordered through the first ``LENGTH`` bytes: those that
are still equal there are exactly the repeated windows. The sort takes the most
significant digit first and drops what is alone after it.

The first digit of a window is its anchor, the 24-byte gram with the smallest
hash inside it, so equal windows have equal anchors at equal offsets, and about
one position in forty has to be sorted instead of all. Suffixes whose anchor
occurs once are done. For the others the windows around the anchor are ordered
by their bytes, eight at a time, and leave as soon as they are alone. What is
left after the last bytes is equal; the earliest place of each window stays.

An anchor that occurs very often, such as part of a line that many documents
share, would make that sort large for one task. Its windows are dealt out by
128 bits of their own hashes instead, and the earliest place of each is a minimum.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chemledger.llm.exact_duplicates import text_digest
from chemledger.llm.staging import small_side, staged

#: Bytes of a window, and of the gram that is its first digit.
LENGTH, GRAM = 100, 24
#: Occurrences up to which the windows around an anchor are sorted in one task,
#: which then holds some 10 MB of text around them.
OFTEN = 50_000
#: Windows sorted at a time.
_WINDOWS = 800_000
#: Bytes handled at a time; a bound on memory, not on what is read.
_PIECE = 1 << 20
_BYTES = np.random.default_rng(11).integers(0, 2**64, size=(2, 256), dtype=np.uint64)
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def rolling_hashes(data: np.ndarray, width: int, which: int = 0) -> np.ndarray:
    """Hashes of all substrings of ``width`` bytes, built up from powers of two.

    ``which`` (0 or 1) chooses between two independent hashes.
    """
    base = _BASES[which]
    part, size, done, covered = _BYTES[which][data], 1, None, 0
    while True:
        if width & size:
            if done is None:
                done = part
            else:
                count = len(data) - covered - size + 1
                done = done[:count] * np.uint64(pow(base, size, 2**64)) + part[covered : covered + count]
            covered += size
        if covered == width:
            break
        part = part[:-size] * np.uint64(pow(base, size, 2**64)) + part[size:]
        size *= 2
    done = (done ^ (done >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return done ^ (done >> np.uint64(29))


def _sliding(choose, values: np.ndarray, width: int) -> np.ndarray:
    """``choose`` (minimum or maximum) over each run of ``width`` values."""
    size = 1
    while size * 2 <= width:
        values, size = choose(values[:-size], values[size:]), size * 2
    rest = width - size
    return choose(values[: len(values) - rest], values[rest:]) if rest else values


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the grams that are smallest in some window."""
    places, grams = [], []
    width = LENGTH - GRAM + 1
    for at in range(0, len(data) - LENGTH + 1, _PIECE):
        hashed = rolling_hashes(data[at : at + _PIECE + LENGTH - 1], GRAM)
        lowest = np.pad(_sliding(np.minimum, hashed, width), width - 1)
        chosen = np.flatnonzero(_sliding(np.maximum, lowest, width) == hashed)
        places.append(chosen + at)
        grams.append(hashed[chosen])
    if not places:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64)
    places, first = np.unique(np.concatenate(places), return_index=True)
    return places, np.concatenate(grams)[first]


def _bytes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)


def _gathered(columns: list[str], rows: Iterator[tuple]) -> Iterator[pd.DataFrame]:
    """Join the columns of many documents into frames of some 50,000 rows."""
    held, count = [], 0
    for row in rows:
        held.append(row)
        count += len(row[0])
        if count >= 50_000:
            yield pd.DataFrame(dict(zip(columns, map(np.concatenate, zip(*held, strict=True)), strict=True)))
            held, count = [], 0
    if count:
        yield pd.DataFrame(dict(zip(columns, map(np.concatenate, zip(*held, strict=True)), strict=True)))


def _first_digits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def digits():
        for batch in batches:
            for doc, text in zip(batch["doc_no"], batch["text"], strict=True):
                places, grams = anchors(_bytes(text))
                yield grams.view(np.int64), np.full(len(places), doc), places

    yield from _gathered(["gram", "doc_no", "place"], digits())


def _surroundings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The bytes of all windows around each repeated anchor."""
    def pieces():
        for batch in batches:
            for doc, text, places in zip(batch["doc_no"], batch["text"], batch["places"], strict=True):
                raw = text.encode("utf-8", "surrogatepass")
                places = np.unique(places)
                begin = np.maximum(0, places + GRAM - LENGTH)
                grams = np.frombuffer(raw, dtype=np.uint8)[places[:, None] + np.arange(GRAM)]
                around = np.empty(len(places), dtype=object)
                around[:] = [raw[b : p + LENGTH] for b, p in zip(begin.tolist(), places.tolist(), strict=True)]
                yield rolling_hashes(grams.ravel(), GRAM)[::GRAM].view(np.int64), np.full(len(places), doc), places, around

    yield from _gathered(["gram", "doc_no", "place", "around"], pieces())


def later_copies(data: np.ndarray, starts: np.ndarray, bucket: np.ndarray) -> np.ndarray:
    """Which windows of ``data`` equal one further up in their bucket, as places in ``starts``.

    ``bucket`` ascends. Windows are ordered within their bucket by eight bytes
    after the other; each pass splits buckets and drops windows that are alone.
    A bucket whose next bytes are all the same needs no sorting.
    """
    digit = data.astype(np.uint64)
    for size in (1, 2, 4):
        digit = (digit[:-size] << np.uint64(8 * size)) | digit[size:]
    left = np.arange(len(starts))
    for depth in (*range(0, LENGTH - 8, 8), LENGTH - 8):
        value = digit[starts[left] + depth]
        differs = (bucket[1:] == bucket[:-1]) & (value[1:] != value[:-1])
        if differs.any():
            mixed = np.flatnonzero(np.isin(bucket, np.unique(bucket[1:][differs])))
            ordered = mixed[np.lexsort((value[mixed], bucket[mixed]))]
            left[mixed], value[mixed] = left[ordered], value[ordered]
        leads = np.ones(len(left) + 1, dtype=bool)
        leads[1:-1] = (bucket[1:] != bucket[:-1]) | (value[1:] != value[:-1])
        together = ~(leads[:-1] & leads[1:])
        left, bucket = left[together], np.cumsum(leads[:-1])[together]
        if not len(left):
            return left
    # The sort is stable, so the first of each bucket is the one furthest up.
    return left[1:][bucket[1:] == bucket[:-1]]


def _whole_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows ordered by gram in frames that never end within one."""
    held = []
    for batch in batches:
        if not len(batch):
            continue
        gram = batch["gram"].to_numpy()
        last = int(np.searchsorted(gram, gram[-1]))
        if last or (held and held[0]["gram"].iloc[0] != gram[-1]):
            yield pd.concat([*held, batch[:last]])
            held = []
        held.append(batch[last:])
    if held:
        yield pd.concat(held)


def _repeated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Runs of windows that occur earlier; rows come ordered by gram, document and place."""
    for rows in _whole_grams(batches):
        doc, place, gram = (rows[c].to_numpy() for c in ("doc_no", "place", "gram"))
        number = np.cumsum(np.append(0, gram[1:] != gram[:-1]))
        sizes = rows["around"].str.len().to_numpy()
        data = np.frombuffer(b"".join(rows["around"]), dtype=np.uint8)
        before = np.minimum(place, LENGTH - GRAM)
        anchor = np.cumsum(sizes) - sizes + before
        after = sizes - before
        # Equal windows hold their anchor at the same offset, so each offset is sorted for itself.
        step = max(1, _WINDOWS // len(rows))
        for most in range(LENGTH - GRAM, -1, -step):
            offset = np.arange(most, max(-1, most - step), -1)[:, None]
            fits = np.flatnonzero((offset <= before) & (LENGTH - offset <= after))
            bucket = (np.arange(len(offset))[:, None] * len(rows) + number).ravel()[fits]
            again = fits[later_copies(data, (anchor - offset).ravel()[fits], bucket)]
            hit = np.zeros((len(rows), len(offset) + 2), dtype=np.int8)
            hit[again % len(rows), again // len(rows) + 1] = 1
            turns = np.diff(hit, axis=1)
            (row, head), tail = np.nonzero(turns == 1), np.nonzero(turns == -1)[1]
            first = place[row] - most
            yield pd.DataFrame({"doc_no": doc[row], "begin": first + head, "end": first + tail - 1 + LENGTH})


def _frequent_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Hashes and starts of the windows whose smallest gram is one of the given ones."""
    def windows():
        for batch in batches:
            for doc, text, grams in zip(batch["doc_no"], batch["text"], batch["grams"], strict=True):
                data = _bytes(text)
                for at in range(0, len(data) - LENGTH + 1, _PIECE):
                    piece = data[at : at + _PIECE + LENGTH - 1]
                    lowest = _sliding(np.minimum, rolling_hashes(piece, GRAM), LENGTH - GRAM + 1)
                    chosen = np.flatnonzero(np.isin(lowest.view(np.int64), grams))
                    high, low = (rolling_hashes(piece, LENGTH, k)[chosen].view(np.int64) for k in (0, 1))
                    yield high, low, np.full(len(chosen), doc), chosen + at

    yield from _gathered(["high", "low", "doc_no", "begin"], windows())


def _runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Join the windows of a document that start one after another."""
    def runs():
        for batch in batches:
            for doc, begins in zip(batch["doc_no"], batch["begins"], strict=True):
                begins = np.sort(begins)
                breaks = np.flatnonzero(np.diff(begins) != 1)
                head, tail = begins[np.append(0, breaks + 1)], begins[np.append(breaks, len(begins) - 1)]
                yield np.full(len(head), doc), head, tail + LENGTH

    yield from _gathered(["doc_no", "begin", "end"], runs())


def _repeats_of_frequent(sources: DataFrame, digits: DataFrame, frequent: DataFrame) -> DataFrame:
    """Runs of windows that occur earlier, for anchors too frequent for one task."""
    grams = digits.join(frequent, "gram").groupBy("doc_no").agg(F.collect_set("gram").alias("grams"))
    windows = staged(
        sources.join(grams, "doc_no").mapInPandas(_frequent_windows, "high long, low long, doc_no long, begin long"),
        "frequent-windows",
    )
    place = F.struct("doc_no", "begin")
    earliest = windows.groupBy("high", "low").agg(F.min(place).alias("_first"), F.count("*").alias("_n")).where("_n > 1")
    again = windows.join(small_side(staged(earliest.drop("_n"), "earliest-windows")), ["high", "low"]).where(
        place != F.col("_first")
    )
    return again.groupBy("doc_no").agg(F.collect_list("begin").alias("begins")).mapInPandas(
        _runs, "doc_no long, begin long, end long"
    )


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Remove the covered bytes of each text."""
    for batch in batches:
        rows = []
        for doc, text, stays, begins, ends in batch[["doc_id", "text", "stays", "begins", "ends"]].itertuples(index=False):
            raw = text.encode("utf-8", "surrogatepass")
            if not stays and len(raw) >= LENGTH:
                begins, ends = [0], [len(raw)]
            kept, at, spans, removed = [], 0, 0, 0
            open_end = -1
            for begin, end in sorted(zip(begins, ends, strict=True)) if begins is not None else []:
                if begin > open_end:
                    spans += 1
                    kept.append(raw[at:begin])
                removed += max(0, end - max(begin, open_end))
                open_end = at = max(open_end, end)
            kept.append(raw[at:])
            rows.append((doc, len(raw), removed, spans, b"".join(kept)))
        yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_passages(documents: DataFrame, often: int = OFTEN) -> DataFrame:
    """Cut every 100-byte passage that also starts earlier out of the texts.

    Earlier means in a document with a smaller ``doc_id`` or further up in the
    same one; documents without an id come last. Returns ``doc_id, n_bytes,
    n_removed, n_spans`` and ``kept``, the remaining bytes, per input row. A null
    text is empty. Rows that repeat both id and text count as one document.
    ``often`` changes how the work is dealt out, not the result.
    """
    texts = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
        text_digest().alias("digest"),
    )
    # Of equal texts only the first can be the earliest place of anything.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("_no_id"), "doc_id")).alias("_first")
    distinct = staged(texts.groupBy("digest").agg(first), "distinct-texts")
    numbered = staged(
        distinct.orderBy("_first", "digest").select(
            "digest", F.col("_first.doc_id").alias("_id"), F.monotonically_increasing_id().alias("doc_no")
        ),
        "numbered-texts",
    )
    placed = texts.join(small_side(numbered), "digest").withColumn("stays", F.col("doc_id").eqNullSafe(F.col("_id")))
    sources = placed.where("stays").select("doc_no", "text")
    digits = staged(sources.mapInPandas(_first_digits, "gram long, doc_no long, place long"), "suffix-digits")
    shared = staged(digits.groupBy("gram").agg(F.count("*").alias("_n")).where("_n > 1"), "shared-digits")
    frequent = shared.where(F.col("_n") > often).select("gram")
    places = digits.join(shared.where(F.col("_n") <= often).select("gram"), "gram").groupBy("doc_no").agg(F.collect_list("place").alias("places"))
    around = sources.join(places, "doc_no").mapInPandas(
        _surroundings, "gram long, doc_no long, place long, around binary"
    )
    runs = staged(
        around.repartition("gram").sortWithinPartitions("gram", "doc_no", "place")
        .mapInPandas(_repeated, "doc_no long, begin long, end long"),
        "repeated-windows",
    )
    if not frequent.isEmpty():
        runs = runs.unionByName(staged(_repeats_of_frequent(sources, digits, small_side(frequent)), "frequent-runs"))
    covered = runs.groupBy("doc_no").agg(
        F.collect_list(F.struct("begin", "end")).alias("_runs")
    ).select("doc_no", F.col("_runs.begin").alias("begins"), F.col("_runs.end").alias("ends"))
    return placed.join(covered, "doc_no", "left").select("doc_id", "text", "stays", "begins", "ends").mapInPandas(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
