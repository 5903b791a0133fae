from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from causerie.llm import phrases as module
from causerie.llm.phrases import collocations
from causerie.tables import read_table


def by_hand(rows, least, longest=4, top=2000):
    """All phrases counted one by one."""
    uses, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            uses[lang].update(tuple(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, f in uses.items():
        frequent = {p: a for p, a in f.items() if a >= least}
        longer = Counter()
        for p, a in frequent.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    longer[p[i:i + k]] = max(longer[p[i:i + k]], a)
        scored = []
        for p, a in frequent.items():
            if len(p) > 1 and 100 * longer[p] < 80 * a:
                score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, rank, p.decode(), -a, left, right, n[lang], -s) for rank, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [50, 1 << 24])
def test_equals_counting_one_by_one(spark, monkeypatch, block):
    monkeypatch.setattr(module, "BLOCK_CHARS", block)
    dice = np.random.default_rng(4)
    marks = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\x0b", "\x01 ", " – "]
    rows = [(("en", "fr", None)[dice.integers(3)], "".join("aB à É bb new york city".split(" ")[int(w)] + marks[dice.integers(len(marks))] for w in dice.zipf(1.5, 40) % 7))
            for _ in range(120)] + [("en", None), ("fr", ""), ("xx", " ,."), ("en", "new new new new " * 3000)]
    found = collocations(spark.createDataFrame(rows, "lang string, text string").repartition(3), least=5)
    assert sorted(map(tuple, found.collect())) == by_hand(rows, 5)


def test_pairs_travel_packed():
    """Pairs of neighbours are sent in a few bytes each, and what arrives is their sum over all blocks."""
    dice = np.random.default_rng(7)
    ids, sent, uses = np.arange(50_000) * 3 + (5 << 43), [], Counter()
    for block in range(3):
        codes = (dice.zipf(1.3, 300_000) % len(ids)).astype(np.int32)
        joined, pairs = module.neighbours(codes, ids, 64)
        named = list(zip(pairs["left"].to_pylist(), pairs["right"].to_pylist(), strict=True))
        assert [named[n] for n in joined[:100]] == list(zip(ids[codes[:100]], ids[codes[1:101]], strict=True))
        uses.update(zip(ids[codes[:-1]].tolist(), ids[codes[1:]].tolist(), strict=True))
        sent.append(module.pack_pairs(block, pairs))
        moved = sum(len(pa.compress(part.as_buffer(), "lz4_raw")) for name in ("left", "right", "uses") for part in sent[-1][name])
        assert moved < 7 * len(named)
    rows = pa.Table.from_batches(sent)
    found = [r for share in range(64) for r in module.frequent_pairs(rows.filter(pc.equal(rows["share"], share)), 30).to_pylist()]
    assert {(r["left"], r["right"]): r["a"] for r in found if r["id"] is not None} == {pair: a for pair, a in uses.items() if a >= 30}


def test_odd_tables(documents):
    assert collocations(documents()).collect() == []
    assert collocations(documents((1, None), (None, "a b"), extra=True), least=30).collect() == []


def test_counts_beyond_64_bits(spark, monkeypatch):
    """Products of large counts stay exact."""
    huge = 9_000_000_000_000_000_000
    found = spark.createDataFrame([("en", ["a"], huge), ("en", ["b"], huge), ("en", ["a", "b"], huge - 10**13)], "lang string, words array<string>, a long")
    monkeypatch.setattr(module, "phrases", lambda *_: (found, spark.createDataFrame([("en", huge)], "lang string, n long")))
    assert [r.score for r in collocations(found).collect()] == [2_000_000 * (huge - 10**13) // (2 * huge)]


def test_all_documents(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    found = collocations(docs, least=30).collect()
    assert sorted(map(tuple, found)) == by_hand([(r.lang, r.text) for r in docs.collect()], 30)
