"""The texts below are made up for the test."""

from __future__ import annotations

import random

import numpy as np

from causerie.llm.quality import MEASURES, fit_additive, measure, score_quality


def text(good, dice):
    words = ["".join(dice.choices("abcdefghij", k=dice.randint(2, 9))) for _ in range(40)]
    return " ".join(words) + "." if good else " ".join(word.upper() + "!!" for word in words)


def test_scores_held_out_texts(spark, documents):
    dice = random.Random(2)
    rows = [(i, text(i % 4 > 0, dice)) for i in range(400)]
    docs = documents(*rows, (900, None), (901, ""), (902, "w " * 100_000), extra=True)
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(300)] + [(7, None)], "doc_id long, quality int")
    scored = {r.doc_id: r.score for r in score_quality(docs, labels).collect()}
    assert len(scored) == 403 and all(0 <= s <= 1 for s in scored.values())
    assert all((scored[i] > 0.5) == (i % 4 > 0) for i in range(300, 400))


def test_without_labels_or_rows(spark, documents):
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.score for r in score_quality(documents((1, "a"), (1, "a")), none).collect()] == [0.5, 0.5]
    assert score_quality(documents(), none).collect() == []


def test_pairs_learn_what_single_measures_cannot():
    values = np.random.default_rng(4).random((3000, 3))
    good = ((values[:, 0] > 0.5) ^ (values[:, 1] > 0.5)).astype(float)
    assert ((fit_additive(values, good, pairs=1).score(values) > 0.5) == good).mean() > 0.95
    assert ((fit_additive(values, good, pairs=0).score(values) > 0.5) == good).mean() < 0.7


def test_measures_of_a_text():
    found = dict(zip(MEASURES, measure(b"THE THE | a1."), strict=True))
    assert (found["upper_share"], found["repeat_share"], found["bare_symbol_share"]) == (0.6, 0.25, 0.25)
