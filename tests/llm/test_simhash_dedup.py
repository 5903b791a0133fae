from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest

from causerie.llm.components import components
from causerie.llm.golay import error_table
from causerie.llm.simhash_dedup import close_links, fingerprint_keys, keep_one_per_group, near_copy_groups


def roots_by_hand(nodes, links):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


@pytest.mark.parametrize("segments", [4, 5, 6])
def test_values_within_three_bits_share_a_key(segments):
    """All ways to place three differing bits, around random values; one of each pair goes by its nearest codeword."""
    table, dice = error_table(), np.random.default_rng(segments)
    masks = np.array([sum(1 << b for b in bits) for bits in combinations(range(64), 3)], np.uint64).view(np.int64)
    for value in dice.integers(-2**63, 2**63 - 1, 2):
        own, void = fingerprint_keys(np.array([value]), segments, table)
        other, other_void = fingerprint_keys(value ^ masks, segments, table)
        held = np.isin(other, own[~void]) & ~other_void
        assert held.any(1).all()


def test_links_join_the_same_values_as_brute_force(spark):
    dice = np.random.default_rng(6)
    values = dice.integers(-2**63, 2**63 - 1, 60)
    for _ in range(4):
        some = values[:80]
        values = np.unique(np.append(values, some ^ (1 << dice.integers(0, 63, len(some))) ^ (1 << dice.integers(0, 63, len(some)))))
    near = [(int(a), int(b)) for a, b in combinations(values, 2) if np.bitwise_count(np.uint64((int(a) ^ int(b)) % 2**64)) <= 3]
    expected = roots_by_hand(values.tolist(), near)
    links = close_links(spark.createDataFrame([(int(v),) for v in values], "fingerprint long"), 3, block=8)
    found = {r.node: r.root for r in components(links).collect()}
    assert {v: found.get(v, v) for v in values.tolist()} == expected


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(30)] + [(7, 7), (None, 3)]
    found = {r.node: r.root for r in components(spark.createDataFrame(chain, "node long, other long")).collect()}
    assert found == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(30)}


def test_odd_documents(documents):
    long = " ".join(f"w{i * i}" for i in range(70_000))
    docs = documents((9, None), (3, " \t"), (4, ""), (5, "Two words"), (6, "two  WORDS"), (7, long), (8, long + " end"), (8, long + " end"), extra=True)
    found = {r.doc_id: (r.component_id, r.fingerprint) for r in near_copy_groups(docs).collect()}
    assert {i: c for i, (c, _) in found.items()} == {9: 3, 3: 3, 4: 3, 5: 5, 6: 5, 7: 7, 8: 7}
    assert found[9][1] == 0
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [3, 5, 7]
    assert near_copy_groups(documents()).collect() == []
