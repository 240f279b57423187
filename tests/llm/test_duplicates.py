"""Near duplicates, exact duplicates and repeated passages against brute force."""

import random

import numpy as np
import pandas as pd
from chemledger.llm import repeated_passages
from chemledger.llm.repeated_passages import LENGTH


def copies(seed, groups=6, size=12):
    """Made-up texts with copies that have more and more words replaced."""
    draw = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(3000)]
    texts = []
    for _ in range(groups):
        words = draw.choices(vocabulary, k=draw.randint(3, 160))
        for changes in range(size):
            altered = [draw.choice(vocabulary) if draw.random() < changes / 150 else w for w in words]
            texts.append(" ".join(altered[draw.randint(0, 3) :]))
    return [(k, t.upper() if k % 5 == 0 else t, None, "s", 1) for k, t in enumerate(draw.sample(texts, len(texts)))]


def shingles(text, width):
    words = (text or "").lower().split()
    return {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()


def test_windows_are_told_apart_by_their_bytes():
    """Every anchor gets the same hash here, and texts differ in single bytes."""
    draw = random.Random(6)
    first = bytes(draw.choices(b"ab", k=300))
    texts = [first, first[:150] + b"c" + first[151:], first[:199] + b"d" + first[200:], first[100:] + first[:100]]
    rows = [(0, doc, place, text[max(0, place + 24 - LENGTH) : place + LENGTH])
            for doc, text in enumerate(texts) for place in range(len(text) - 23)]
    frame = pd.DataFrame(rows, columns=["gram", "doc_no", "place", "around"])
    pieces = iter([frame[:7], frame[7:500], frame[500:500], frame[500:]])
    found = {(r.doc_no, at) for runs in repeated_passages._repeated(pieces)
             for r in runs.itertuples() for at in range(r.begin, r.end - LENGTH + 1)}
    seen, expected = set(), set()
    for doc, text in enumerate(texts):
        for at in range(len(text) - LENGTH + 1):
            window = text[at : at + LENGTH]
            expected |= {(doc, at)} if window in seen else set()
            seen.add(window)
    assert found == expected and len(expected) > 100
