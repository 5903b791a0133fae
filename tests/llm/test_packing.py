from __future__ import annotations

import random
from collections import Counter, defaultdict

from causerie.llm.packing import Packer, pack_documents


def text(number, size):
    return " ".join(f"d{number}w{i}" for i in range(size)) + " \n"


def test_whole_texts_without_conflicts(documents):
    rows = [(i, text(i % 90, 1 + i * 7 % 260), f"s{i % 3}") for i in range(120)] + [(500, None), (501, " "), (502, "copy", None), (503, "copy", None)]
    docs = documents(*rows, extra=True)
    packed = pack_documents(docs, capacity=100, per_source=2).collect()
    source, parts = {i: s[0] if s else "web" for i, _, *s in rows}, defaultdict(list)
    assert len({r.sequence_id for r in packed}) == len(packed)
    for r in packed:
        assert r.words == sum(p.words for p in r.pieces) <= 100 and r.doc_ids == [p.doc_id for p in r.pieces]
        assert max(Counter(source[i] for i in r.doc_ids).values()) <= 2
        assert len({p.text for p in r.pieces}) == len(r.pieces)
        for p in r.pieces:
            assert len(p.text.split()) == p.words
            parts[p.doc_id].append((p.start, p.text))
    assert {i: "".join(t for _, t in sorted(p)) for i, p in parts.items()} == {i: t for i, t, *_ in rows if t and t.strip()}


def test_takes_the_tightest_sequence_without_a_conflict():
    packer = Packer(capacity=10, per_source=1, max_open=9)
    for words, source, cluster in ((7, 1, 1), (6, 2, 2), (6, 4, 4)):
        assert list(packer.put({"words": words}, source, cluster)) == []
    assert packer.open == [(3, 0), (4, 1), (4, 2)]
    list(packer.put({"words": 3}, 1, 8))  # fits the first best, but its source is there already
    assert packer.open == [(1, 1), (3, 0), (4, 2)]
    list(packer.put({"words": 2}, 8, 1))  # now the cluster is in the way
    assert packer.open == [(1, 1), (2, 2), (3, 0)]


def test_few_open_sequences_lose_nothing_and_empty_tables_give_none(documents):
    docs = documents(*((i, text(i, 60)) for i in range(20)))
    assert sum(len(r.pieces) for r in pack_documents(docs, capacity=100, max_open=1).collect()) == 20
    assert pack_documents(documents()).collect() == []


def test_no_sequence_is_finished_while_documents_may_still_fit():
    packer = Packer(capacity=10, per_source=2, max_open=3)
    full = [s for i in range(3000) for s in packer.put({"words": 6, "id": i}, 1, 1)]  # copies of one text
    assert not full and len(packer.open) == 3000
    full = [s for i in range(3000) for s in packer.put({"words": 4, "id": -i}, 2, 2 << i % 99)]
    assert len(full) == 3000 and packer.open == []
    assert sorted(p["id"] for s in full for p in s.pieces) == sorted([*range(3000), *(-i for i in range(3000))])


def test_equals_a_search_through_all_open_sequences():
    dice, packer, plain = random.Random(4), Packer(capacity=50, per_source=2, max_open=5), []
    for i in range(2000):
        words, source, cluster = dice.randint(1, 50), dice.choice("aaabc"), dice.choice([0, 0, *range(40)])
        fits = [(50 - sum(p[0] for p in s), n) for n, s in enumerate(plain) if sum(p[0] for p in s) + words <= 50
                and sum(p[1] == source for p in s) < 2 and all(p[2] != cluster for p in s)]
        if not fits:
            plain.append([])
        plain[min(fits)[1] if fits else -1].append((words, source, cluster))
        list(packer.put({"words": words}, 1 << "abc".index(source), 1 << cluster))
    rooms = [(50 - sum(p[0] for p in s), n) for n, s in enumerate(plain)]
    assert packer.open == sorted(r for r in rooms if r[0])
