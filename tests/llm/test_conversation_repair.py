import random
from functools import lru_cache

import pytest

from chemledger.llm import conversation_repair

ROLES = {"s": "system", "u": "user", "a": "assistant", "x": "tool"}


def repaired(spark, rows):
    """Audit, cost and repaired turns of each conversation; all turns are made up."""
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")
    left, report = conversation_repair.repair_conversations(turns)
    kept = {}
    for turn in left.orderBy("conv_id", "place").collect():
        kept.setdefault(turn.conv_id, []).append((turn.role, turn.text))
    return {r.conv_id: (r.audit, r.cost, kept.get(r.conv_id, [])) for r in report.collect()}, report


def by_search(turns):
    """The least cost and audit over all edits, tried one after another on plain tuples."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}

    @lru_cache(None)
    def ways(at, last, added):
        options = [(0, "")] if at == len(turns) and last in ("", "a") else []
        nearest = follows[last][-1]
        put = lambda cost, letter, rest: options.append((cost + rest[0], letter + rest[1])) if rest else None
        if added < 3:
            put(3, "I", ways(at, nearest, added + 1))
        if at < len(turns):
            put(4, "D", ways(at + 1, last, 0))
            turn = turns[at]
            if turn != "-":
                extra = 3 if turn.isupper() else 0
                put(3 + extra, "R", ways(at + 1, nearest, 0))
                if turn.lower() in follows[last]:
                    put(extra, "K", ways(at + 1, turn.lower(), 0))
        return min(options, default=None)

    return ways(0, "", 0)


@pytest.mark.parametrize("block_turns", [4096, 2])
def test_cheapest_repair(spark, monkeypatch, block_turns):
    monkeypatch.setattr(conversation_repair, "BLOCK_TURNS", block_turns)
    draw = random.Random(8)
    shapes = {k: "".join(draw.choices("suaxSUAX-uauaua", k=draw.randint(1, 9))) for k in range(150)}
    shapes[150] = "ua" * 40 + "s-" + "au" * 10
    rows = [
        (conv, k, ROLES.get(turn.lower(), "user"), "" if turn == "-" else f"text {k}" + ("" if turn.isupper() else "."), None)
        for conv, shape in shapes.items() for k, turn in enumerate(shape)
    ]
    found, _ = repaired(spark, rows)
    for conv, shape in shapes.items():
        audit, cost, left = found[conv]
        assert (cost, audit) == by_search(shape), shape
        initials = "".join(role[0] for role, _ in left).removeprefix("s")
        assert initials == "ua" * (len(initials) // 2)


def test_faults_and_odd_turns(spark):
    rows = [
        (1, 0, "user", "Hi.", "-"), (1, 4, "assistant", "Yes.", "-"), (1, None, "user", None, "-"),
        (1, 5, "user", "Hi.", "-"), (1, 6, "user", "And \n", "-"), (1, 6, "user", "And \n", "-"),
        (None, None, None, "x.", "-"), (None, None, None, "x.", "-"),
    ]
    found, report = repaired(spark, rows)
    counts = {r.conv_id: tuple(r)[1:6] for r in report.collect()}
    # Turns 1 to 3 are missing; the null text is blank; "Hi." and "And" come twice.
    assert counts == {1: (3, 1, 2, 1, 3), None: (0, 0, 1, 0, 1)}
    assert found[1][2] == [("user", "Hi."), ("assistant", "Yes.")]
    assert found[None] == ("DD", 8, [])


def test_no_turns(spark):
    assert repaired(spark, [])[0] == {}


def test_long_texts_pass_through(spark):
    long = "word " * 400_000 + "end."
    found, _ = repaired(spark, [(1, 0, "user", long, None), (1, 1, "assistant", long, None)])
    assert found[1] == ("KK", 0, [("user", long), ("assistant", long)])
