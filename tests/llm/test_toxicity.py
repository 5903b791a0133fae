"""The insults and texts below are made up for the test."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from causerie.llm.toxicity import fit_ordinal, fit_severity, score_toxicity, without_toxic


def corpus():
    dice = random.Random(3)
    plain = [f"plain{i}" for i in range(200)]
    for i in range(400):
        words = dice.choices(plain, k=30)
        if i % 5 == 0:
            words[3:3] = dice.choices(["nitwit", "blockhead", "dunce"], k=1 + i % 4)
        yield i, " ".join(words), int(i % 5 == 0)


def test_finds_toxic_texts_it_has_not_seen(spark, documents):
    rows = list(corpus())
    docs = documents(*((i, text) for i, text, _ in rows), (1000, None), (1001, ""), extra=True)
    grades = spark.createDataFrame([(i, toxic) for i, _, toxic in rows if i < 300] + [(5000, None), (None, 1)], "doc_id long, grade int")
    model = fit_severity(docs, grades)
    scored = {r.doc_id: r for r in score_toxicity(docs, model).collect()}
    assert len(scored) == 402
    assert all(scored[i].toxic == bool(toxic) for i, _, toxic in rows)
    assert not scored[1000].toxic and not scored[1001].toxic
    assert all(0 <= r.severity <= 2 and r.grade in (0, 1, 2) for r in scored.values())
    kept = without_toxic(docs, model)
    assert kept.columns == docs.columns and kept.count() == 402 - sum(toxic for *_, toxic in rows)


def test_nothing_to_learn_from_means_nothing_is_toxic(spark, documents):
    none = spark.createDataFrame([], "doc_id long, grade int")
    docs = documents((1, "some words"), (2, None))
    assert score_toxicity(docs, fit_severity(docs, none)).where(F.col("toxic")).count() == 0
    assert score_toxicity(documents(), fit_severity(documents(), none)).collect() == []


def test_ordinal_weights_order_the_grades():
    dice = np.random.default_rng(5)
    rows, columns = np.nonzero(dice.random((600, 6)) < 0.4)
    sums = np.bincount(rows, np.array([0, 0, 1, 1, 2, 2])[columns], 600)
    grades = np.digitize(sums, [2, 4])
    weights, thresholds = fit_ordinal(rows, columns, grades, 6)
    assert weights[:2].max() < weights[2:4].min() and weights[2:4].max() < weights[4:].min()
    assert thresholds[0] < thresholds[1]
    said = np.digitize(np.bincount(rows, weights[columns], 600), thresholds)
    assert (said == grades).mean() > 0.98
