from __future__ import annotations

import pytest

from causerie.llm.mixing import mixed_documents, plan_mix


def words(n):
    return " ".join(f"w{i}" for i in range(n))


def expected_targets(sizes, weights, share, limit):
    """Share by weight, stop at the limit, share the rest again."""
    target, free, left = [0.0] * len(sizes), set(range(len(sizes))), share * sum(sizes)
    while free and left > 1e-9:
        rate = left / sum(weights[i] for i in free)
        full = {i for i in free if target[i] + rate * weights[i] >= limit * sizes[i]}
        for i in free:
            step = min(rate * weights[i], limit * sizes[i] - target[i])
            target[i] += step
            left -= step
        if not full:
            break
        free -= full
    return target


def test_targets_and_takes(documents):
    sizes = {"B": [400, 600], "a": [30, 20, 50], "é": [10] * 20, None: [100, 300]}
    rows = [(i * 100 + j, words(n), source) for i, (source, ns) in enumerate(sizes.items()) for j, n in enumerate(ns)]
    plan = plan_mix(documents(*rows, (990, None, "a"), (991, " \n", None), extra=True)).collect()
    assert len(plan) == len(rows) + 2
    targets = expected_targets([sum(ns) for ns in sizes.values()], [3, 1, 2, 3], 1.5, 2)
    for (source, ns), target in zip(sizes.items(), targets, strict=True):
        own = [r for r in plan if r.source == source]
        assert {r.source_size for r in own} == {sum(ns)}
        assert own[0].target == pytest.approx(target)
        assert abs(sum(r.taken for r in own) - target) <= 0.5
    assert all(r.taken <= 2 * r.size and r.taken == sum(p.words for p in r.parts) for r in plan)
    assert all(0 <= p.position <= 1 for r in plan for p in r.parts)


def test_positions_follow_the_schedule(documents):
    """The first source rises from half its mean weight, so half its words come after the middle: time 0.618."""
    plan = plan_mix(documents(*((i, words(10), "s") for i in range(200))), share=1.0).collect()
    middle = sorted(p.position for r in plan for p in r.parts)[100]
    assert middle == pytest.approx((-0.5 + 1.25**0.5), abs=0.01)


def test_mix_repeats_cuts_and_sorts(documents):
    docs = documents((1, " a  b\tc\n", "x"), (2, "d e f", "x"), (3, None, "x"), (4, "", "y"))
    texts = [r.text for r in mixed_documents(docs).collect()]
    assert sum(len(t.split()) for t in texts) == 9 and {t for t in texts} >= {" a  b\tc\n", "d e f"}
    assert mixed_documents(docs).columns == docs.columns


def test_repeated_ids_null_ids_and_empty_tables(documents):
    docs = documents((1, "a b", "x"), (1, "a b", "x"), (None, "c d", "x"))
    assert plan_mix(docs).count() == 3
    assert mixed_documents(docs).count() >= 3
    assert plan_mix(documents()).collect() == [] == mixed_documents(documents()).collect()
    assert plan_mix(documents((1, None))).first().taken == 0


def test_an_empty_row_does_not_take_others_of_its_id_along(documents):
    docs = documents((1, "a b c", "x"), (1, "", "x"), (None, "d e f", "x"), (None, None, "x"), (2, "g", "x"))
    texts = {r.text for r in mixed_documents(docs).collect()}
    assert {"a b c", "d e f", "g"} <= texts
