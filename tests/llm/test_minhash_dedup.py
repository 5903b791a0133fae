from __future__ import annotations

from itertools import combinations

import numpy as np

from causerie.llm import minhash_dedup as module
from causerie.llm.minhash_dedup import most_differing_bits, minhash, odd_sketches, overlap_groups
from causerie.tables import read_table


def by_hand(rows, percent, shingle):
    """Every pair of texts compared shingle by shingle."""
    sets = {}
    for i, text in rows:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\x0b", " ").split()
        sets[i] = {tuple(words[k:k + shingle]) for k in range(max(1, len(words) - shingle + 1))} if words else set()
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(sets, 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= percent * len(sets[a] | sets[b]):
            low, high = sorted((top(a), top(b)))
            root[high] = low
    return {i: (len(s), top(i), top(i) == i) for i, s in sets.items()}


def edited(dice, words, edits):
    words = list(words)
    for at in dice.integers(0, len(words), edits):
        words[at] = f"new{dice.integers(10**6)}"
    return " ".join(words)


def test_equals_comparing_all_pairs(spark, monkeypatch):
    """Families of edited copies around the limit, in blocks that are smaller than a family."""
    monkeypatch.setattr(module, "BLOCK_SHINGLES", 700)
    monkeypatch.setattr(module, "BLOCK", 16)
    dice = np.random.default_rng(3)
    rows = [(5000, "One two"), (4000, "one  TWO"), (4001, "one two three"), (4002, "a b c d"), (4003, "b c d e")]
    for family in range(6):
        words = [f"w{dice.integers(50 * (family + 1))}" for _ in range(60 + 40 * family)]
        rows += [(int(dice.integers(10**9)), edited(dice, words, dice.integers(0, 9))) for _ in range(40)]
    found = {r.doc_id: tuple(r[1:]) for r in overlap_groups(spark.createDataFrame(rows, "doc_id long, text string"), 85, 3).collect()}
    assert found == by_hand(rows, 85, 3)


def test_sketches_tell_similar_sets(spark):
    """None of 2,000 pairs with 85% in common is told apart, and most with 40% are."""
    dice, limit = np.random.default_rng(1), most_differing_bits(85)
    for common, close in ((850, 1.0), (400, 0.05)):
        pool = dice.integers(0, 2**63, (2000, 1150), np.uint64)
        left, right = (odd_sketches(np.array([minhash(s) for s in part])) for part in (pool[:, :500 + common // 2], pool[:, 500 - common // 2:1000]))
        near = (np.bitwise_count(left ^ right).sum(1) <= limit).mean()
        assert near == 1 if close == 1 else near < close


def test_odd_documents(documents):
    long = " ".join(f"w{i * i}" for i in range(70_000))
    docs = documents((9, None), (3, " \t"), (4, ""), (5, "Two words"), (6, "two  WORDS"), (7, long), (8, long + " end"), (8, long + " end"), (None, "x"), (None, "two words"), extra=True)
    found = sorted(map(tuple, overlap_groups(docs, 80, 5).collect()), key=str)
    assert found == sorted([(9, 0, 9, True), (3, 0, 3, True), (4, 0, 4, True), (5, 1, 5, True), (6, 1, 5, False), (7, 69_996, 7, True), (8, 69_997, 7, False),
                            (8, 69_997, 7, False), (None, 1, None, True), (None, 1, 5, False)], key=str)
    assert overlap_groups(documents()).collect() == []


def test_all_documents(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    found = {r.doc_id: tuple(r[1:]) for r in overlap_groups(docs, 85, 3).collect()}
    assert found == by_hand([(r.doc_id, r.text) for r in docs.collect()], 85, 3)
