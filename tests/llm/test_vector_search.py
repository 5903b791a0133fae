from __future__ import annotations

import numpy as np

from causerie.llm.vector_search import top_products


def brute(rows, queries, k):
    found = set()
    for own, query in queries:
        scores = sorted((-sum(int(a * b) for a, b in zip(query, v, strict=False)), i) for i, v in rows if i != own)
        found |= {(own, rank + 1, i, -score) for rank, (score, i) in enumerate(scores[:k])}
    return found


def table(spark, rows):
    return spark.createDataFrame(rows, "id long, vector array<double>").selectExpr("*", "'mine' AS score")


def test_equals_brute_force_over_many_groups(spark):
    dice = np.random.default_rng(8)
    centres = dice.integers(-200, 200, (12, 6))
    rows = [(i, (centres[i % 12] + dice.integers(-9, 9, 6)).astype(float).tolist()) for i in range(1500)]
    rows += [(2000 + i, rows[0][1]) for i in range(300)]  # one vector many times
    queries = rows[::50]
    found = top_products(table(spark, rows), table(spark, queries), k=5, group=400, block=10)
    assert {tuple(r) for r in found.collect()} == brute(rows, queries, 5)


def test_odd_vectors(spark):
    rows = [(1, [1.0, 2.0]), (2, [3.0]), (3, None), (4, [1.0, None]), (5, [float("nan"), 1.0]), (6, [float("inf"), 1.0]), (7, [0.0, 0.0]), (8, [])]
    found = top_products(table(spark, rows), table(spark, rows[:3]), k=5)
    assert sorted(map(tuple, found.collect())) == [(1, 1, 2, 3), (1, 2, 7, 0), (1, 3, 8, 0), (2, 1, 1, 3), (2, 2, 7, 0), (2, 3, 8, 0)]
    assert top_products(table(spark, []), table(spark, []), k=5).collect() == []
    assert top_products(table(spark, rows[:1]), table(spark, rows[:1]), k=5).collect() == []
