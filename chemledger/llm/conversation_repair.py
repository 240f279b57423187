"""Repair the turns of conversations at the least cost.

A repaired conversation is empty, or an optional system turn followed by pairs of
a user's and an assistant's turn. The cheapest edits are a shortest path through
a graph of turns and roles. Each path has one whole number as its weight: the high
digits hold the cost, the digits below it the edits' letters in order, padded with
zeros at the end. The smallest number is therefore the cheapest path and, among
equals, the one whose letters come first in the alphabet.

A long conversation is cut into blocks. For each pair of roles before and after a
block the best edits are found on their own; choosing among them needs only their
costs and order, so no task ever holds a whole conversation.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chemledger.llm.staging import small_text_batches, staged

#: Turns of one conversation that are searched together.
BLOCK_TURNS = 4_096

WHITE_SPACE = " \t\n\x0b\f\r"
DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
#: Added to a turn that stays although it breaks off.
TRUNCATED_COST = 3

# What the last turn kept so far is: none, a system's, a user's or an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Which turn may be made or put next, and where a turn of each role leads if it may stay.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
STAY = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
#: Turns to add where a conversation would end after each of them.
ENDING = {START: "", SYSTEM: INSERT * 2, USER: INSERT, ASSISTANT: ""}

# A turn is a letter: s, u, a or x for its role, in upper case if it breaks off, or - if it must go.
_DIGIT = 3


def _before(letter: str, cost: int, weight: int | None, digits: int) -> int | None:
    """Weight of a path with one more edit in front; the other letters move down a digit."""
    if weight is None:
        return None
    total, letters = weight >> digits, weight & ((1 << digits) - 1)
    return (total + cost << digits) | (DELETE + INSERT + KEEP + REROLE).index(letter) + 1 << digits - _DIGIT | letters >> _DIGIT


def _least(*weights: int | None) -> int | None:
    return min((w for w in weights if w is not None), default=None)


@lru_cache(maxsize=10_000)
def best_edits(turns: str) -> list[tuple[int, int, int, str]]:
    """``entry, exit, cost, edits`` of the cheapest way through a block, for all possible ends.

    No more than two turns are ever worth adding before another, so three digits
    a turn hold all letters.
    """
    digits = 3 * _DIGIT * len(turns)
    found = []
    for end in NEXT:
        after: list[int | None] = [0 if state == end else None for state in NEXT]
        for turn in reversed(turns):
            extra = TRUNCATED_COST if turn.isupper() else 0
            here = []
            for state in NEXT:
                stays = STAY.get(turn.lower(), {}).get(state)
                here.append(_least(
                    _before(DELETE, COSTS[DELETE], after[state], digits),
                    _before(KEEP, extra, after[stays], digits) if stays else None,
                    _before(REROLE, COSTS[REROLE] + extra, after[NEXT[state]], digits) if turn != "-" else None,
                ))
            one = [_before(INSERT, COSTS[INSERT], here[NEXT[state]], digits) for state in NEXT]
            two = [_before(INSERT, COSTS[INSERT], one[NEXT[state]], digits) for state in NEXT]
            after = [_least(*ways) for ways in zip(here, one, two, strict=True)]
        for entry, weight in enumerate(after):
            if weight is not None:
                letters = ((weight >> at) & 7 for at in range(digits - _DIGIT, -1, -_DIGIT))
                found.append((entry, end, weight >> digits, "".join("DIKR"[n - 1] for n in letters if n)))
    return found


def _search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """All ways through each block; ``place`` orders those of equal cost by their letters."""
    for batch in batches:
        rows = []
        for start, turns in zip(batch["start"], batch["turns"], strict=True):
            for place, (entry, end, cost, edits) in enumerate(sorted(best_edits(turns), key=lambda way: way[3])):
                rows.append((start, entry, end, cost, place, edits))
        yield pd.DataFrame(rows, columns=["start", "entry", "end", "cost", "place", "edits"])


def _choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pick one way through every block of a conversation, from its last block back."""
    for batch in batches:
        rows = []
        for blocks in batch["blocks"]:
            rest = {state: (len(turns) * COSTS[INSERT], None) for state, turns in ENDING.items()}
            steps = []
            for block in reversed(blocks):
                best: dict[int, tuple[int, int, int]] = {}
                for way in block["ways"]:
                    option = (way["cost"] + rest[way["end"]][0], way["place"], way["end"])
                    best[way["entry"]] = min(option, best.get(way["entry"], option))
                steps.append((block["start"], best))
                rest = best
            state, cost = START, rest[START][0]
            for start, best in reversed(steps):
                _, _, end = best[state]
                rows.append((start, state, end, cost, start == blocks[-1]["start"]))
                state, cost = end, 0
        yield pd.DataFrame(rows, columns=["start", "entry", "end", "total", "last"])


def _follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The turns that a block's edits leave: ``at`` of the turn (null if new), place and new role."""
    for batch in batches:
        rows = []
        for start, turns, state, edits in batch[["start", "turns", "entry", "edits"]].itertuples(index=False):
            at, added = start, 0
            for edit in edits:
                turn = turns[at - start].lower() if edit != INSERT and at - start < len(turns) else None
                if edit != DELETE:
                    state = STAY[turn][state] if edit == KEEP else NEXT[state]
                    role = None if edit == KEEP else ("user" if state == USER else "assistant")
                    # Eight places a turn: those added before it, itself, and those that end the conversation.
                    rows.append((start, at * 8 + (added if edit == INSERT else 7), None if edit == INSERT else at, role))
                at, added = (at, added + 1) if edit == INSERT else (at + 1, 0)
        frame = pd.DataFrame(rows, columns=["start", "place", "at", "new_role"])
        yield frame.astype({"at": "Int64"})


def order_turns(turns: DataFrame) -> DataFrame:
    """Number all turns: ``at`` grows by one from turn to turn of a conversation.

    Turns without a number come first; equal numbers are ordered by role and text.
    A conversation may stretch over many tasks; the numbers then leap between them.
    """
    order = ["conv_id", "turn", "role"]
    return staged(
        turns.select(*order, "text")
        # The first characters suffice to deal out turns in order of their texts.
        .repartitionByRange(*order, F.substring("text", 1, 50)).sortWithinPartitions(*order, "text")
        .withColumn("at", F.monotonically_increasing_id()),
        "ordered-turns",
    )


def find_faults(ordered: DataFrame) -> DataFrame:
    """``conv_id, turn, at, role, fault``: what is wrong with each turn first, if anything.

    ``blank`` has nothing but white space, ``duplicate`` repeats role and text of
    an earlier turn of the conversation, ``truncated`` does not end in ``.``,
    ``!`` or ``?``. ``role`` is its first letter.
    """
    solid = F.rtrim("text", F.lit(WHITE_SPACE))
    narrow = ordered.select(
        "conv_id", "turn", "at", F.substring("role", 1, 1).alias("role"),
        (F.coalesce(solid, F.lit("")) == "").alias("_blank"), (~F.right(solid, F.lit(1)).isin(".", "!", "?")).alias("_open"),
        F.sha2(F.to_json(F.struct("conv_id", "role", "text")).cast("binary"), 256).alias("_content"),
    )
    repeated = narrow.groupBy("_content").agg(F.min("at").alias("_first"), F.count("*").alias("_n")).where("_n > 1")
    fault = (
        F.when(F.col("_blank"), "blank").when(F.col("at") > F.col("_first"), "duplicate").when(F.col("_open"), "truncated")
    )
    return narrow.join(repeated, "_content", "left").select("conv_id", "turn", "at", "role", fault.alias("fault"))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair ``conv_id, turn, role, text``; returns the repaired turns and a report.

    A turn may be kept (free), given the role user or assistant (3) or deleted (4,
    a must for blank and duplicate turns), and an empty turn of either role may be
    added (3). Truncated turns that stay add 3. Roles count by their first letter,
    and a kept turn keeps its role as it is written.

    The repaired turns are ``conv_id, place, role, text``, ordered by ``place``. The
    report has a row per conversation: missing turn numbers (``gaps``), turns that
    are ``blank``, ``duplicate`` or ``truncated``, neighbours that may not follow
    each other (``illegal``), the ``cost`` and the edits' letters (``audit``).

    Turns without a ``conv_id`` form one conversation; a null role is none of the
    three and a null text is blank. Further columns are left out. An empty table
    gives no rows.
    """
    small_text_batches(turns.sparkSession)
    ordered = order_turns(turns)
    faults = staged(find_faults(ordered), "turn-faults")
    role = F.when(F.col("role").isin("s", "u", "a"), F.col("role")).otherwise("x")
    letter = (
        F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(role)).otherwise(role)
    )
    in_order = F.array_sort(F.collect_list(F.struct("at", letter.alias("letter"), role.alias("role"))))
    blocks = staged(
        faults.groupBy("conv_id", (F.col("at") - F.pmod("at", F.lit(BLOCK_TURNS))).alias("_block"))
        .agg(F.min("at").alias("start"), in_order.alias("_turns"))
        .select(
            "conv_id", "start", F.array_join(F.transform("_turns", lambda t: t["letter"]), "").alias("turns"),
            F.array_join(F.transform("_turns", lambda t: t["role"]), "").alias("roles"),
        ),
        "turn-blocks",
    )
    ways = staged(
        blocks.select("start", "turns").mapInPandas(
            _search, "start long, entry int, end int, cost long, place int, edits string"
        ),
        "block-edits",
    )
    options = ways.groupBy("start").agg(F.collect_list(F.struct("entry", "end", "cost", "place")).alias("ways"))
    chosen = (
        blocks.select("conv_id", "start").join(options, "start")
        .groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("start", "ways"))).alias("blocks"))
        .select("blocks").mapInPandas(_choose, "start long, entry int, end int, total long, last boolean")
    )
    ending = F.when(F.col("last"), F.element_at(F.create_map(*[F.lit(x) for pair in ENDING.items() for x in pair]), F.col("end")))
    edited = staged(
        blocks.join(chosen.join(ways, ["start", "entry", "end"]), "start")
        .withColumn("edits", F.concat("edits", F.coalesce(ending, F.lit("")))),
        "chosen-edits",
    )
    return _repaired(ordered, edited), _report(faults, edited)


def _repaired(ordered: DataFrame, edited: DataFrame) -> DataFrame:
    left = edited.select("start", "turns", "entry", "edits").mapInPandas(
        _follow, "start long, place long, at long, new_role string"
    )
    kept = ordered.join(left.where("at is not null"), "at").select(
        "conv_id", "place", F.coalesce("new_role", "role").alias("role"), "text"
    )
    added = edited.select("conv_id", "start").join(left.where("at is null"), "start")
    return kept.unionByName(added.select("conv_id", "place", F.col("new_role").alias("role"), F.lit("").alias("text")))


def _report(faults: DataFrame, edited: DataFrame) -> DataFrame:
    counts = faults.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")],
    )
    # Neighbours inside a block, and the last turn of a block with the first of the next.
    pairs = F.transform(F.sequence(F.lit(1), F.length("roles")), lambda n: F.substring(F.col("roles"), n, F.lit(2)))
    wrong = F.size(F.filter(pairs, lambda p: (F.length(p) == 2) & ~p.isin("su", "ua", "au")))
    parts = F.array_sort(F.collect_list(F.struct(
        "start", "edits", F.substring("roles", 1, 1).alias("first"), F.right("roles", F.lit(1)).alias("end")
    )))
    seams = F.zip_with(
        F.slice("_parts", F.lit(1), F.size("_parts") - 1), F.slice("_parts", F.lit(2), F.size("_parts")),
        lambda one, other: F.concat(one["end"], other["first"]),
    )
    whole = edited.groupBy("conv_id").agg(
        F.sum("total").alias("cost"), F.sum(wrong).alias("_inside"), parts.alias("_parts")
    ).select(
        F.col("conv_id").alias("_conv"), "cost",
        (F.col("_inside") + F.size(F.filter(seams, lambda p: ~p.isin("su", "ua", "au")))).cast("long").alias("illegal"),
        F.array_join(F.transform("_parts", lambda p: p["edits"]), "").alias("audit"),
    )
    return counts.join(whole, F.col("conv_id").eqNullSafe(F.col("_conv"))).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"
    )


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id, sha256`` over each conversation's ``role:text`` lines.

    Turns pass through in order, one at a time, so their number does not matter.
    """
    conv_type = repaired.schema["conv_id"].dataType

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, hashed = None, None
        for batch in batches:
            done = []
            for conv, line in zip(batch["conv_id"], batch["line"], strict=True):
                if hashed is None or conv != current:
                    if hashed is not None:
                        done.append((current, hashed.hexdigest()))
                    current, hashed = conv, sha256()
                else:
                    hashed.update(b"\n")
                hashed.update(line.encode("utf-8", "surrogatepass"))
            yield pd.DataFrame(done, columns=["conv_id", "sha256"])
        if hashed is not None:
            yield pd.DataFrame([(current, hashed.hexdigest())], columns=["conv_id", "sha256"])

    line = F.concat_ws(":", F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))
    lines = repaired.select(F.col("conv_id").cast("string").alias("conv_id"), "place", line.alias("line"))
    return (
        lines.repartition("conv_id").sortWithinPartitions("conv_id", "place")
        .mapInPandas(digest, "conv_id string, sha256 string")
        .select(F.col("conv_id").cast(conv_type).alias("conv_id"), "sha256")
    )
