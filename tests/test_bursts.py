"""Bursts against every possible labelling of the months, and over the whole log."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from itertools import groupby, product

import pytest

from causerie.plans.bursts import run_word_bursts, word_bursts
from causerie.plans.common import TOKENS_CTE
from tests.conftest import duck


def price(uses, words, share):
    return -((uses * math.log(share) if uses else 0) + ((words - uses) * math.log(1 - share) if words > uses else 0))


def runs(labels, months, series, gain):
    for on, places in groupby(range(len(labels)), key=lambda i: labels[i]):
        places = list(places)
        if on:
            yield months[places[0]], months[places[-1]], sum(series[i] for i in places), sum(gain[i] for i in places)


def by_hand(counts, choose):
    words, totals = defaultdict(dict), defaultdict(int)
    for word, month, n in counts:
        words[word][month] = n
        totals[month] += n
    months, found = sorted(totals), {}
    for word, uses in words.items():
        p = sum(uses.values()) / sum(totals.values())
        series = [uses.get(m, 0) for m in months]
        calm, burst = ([price(r, totals[m], s) for r, m in zip(series, months, strict=True)] for s in (p, 2 * p / (1 + p)))
        for first, last, n, gain in runs(choose(calm, burst), months, series, [a - b for a, b in zip(calm, burst, strict=True)]):
            found[word, first] = (last, n, pytest.approx(gain, abs=1e-6))
    return found


def every_labelling(calm, burst):
    enter = math.log(len(calm))
    return min(product((0, 1), repeat=len(calm)), key=lambda x: (
        round(sum(burst[i] + enter * (i == 0 or not x[i - 1]) if on else calm[i] for i, on in enumerate(x)), 9), sum(x)))


def cheapest_path(calm, burst):
    enter, ways = math.log(len(calm)), [(0.0, 0, ()), (math.inf, 0, ())]
    for c, b in zip(calm, burst, strict=True):
        quiet, busy = min(ways), min((ways[0][0] + enter, *ways[0][1:]), ways[1])
        ways = [(quiet[0] + c, quiet[1], (*quiet[2], 0)), (busy[0] + b, busy[1] + 1, (*busy[2], 1))]
    return min(ways)[2]


def as_dict(df):
    return {(r.word, r.first_month): (r.last_month, r["count"], r.strength) for r in df.collect()}


def test_least_cost_of_all_labellings(spark):
    dice = random.Random(2)
    counts = [(word, f"2024-0{m}", dice.choice([1, 2, 3, 30, 60])) for word in "abcdefgh" for m in range(1, 9) if dice.random() < 0.8]
    found = as_dict(word_bursts(spark.createDataFrame(counts, "word STRING, month STRING, count BIGINT")))
    assert found and found == by_hand(counts, every_labelling)
    assert word_bursts(spark.createDataFrame([], "word STRING, month STRING, count BIGINT")).collect() == []
    assert word_bursts(spark.createDataFrame([("a", "2024-01", 9)], "word STRING, month STRING, count BIGINT")).collect() == []


def test_whole_log(spark, sf001):
    counts = duck(sf001).execute(f"WITH {TOKENS_CTE} SELECT word, month, count(*) FROM kept WHERE month IS NOT NULL GROUP BY ALL").fetchall()
    assert as_dict(run_word_bursts(spark, sf001)) == by_hand(counts, cheapest_path)
