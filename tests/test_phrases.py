"""Frequent phrases against a search through all runs of words."""

from __future__ import annotations

import random
from collections import defaultdict

from causerie.plans.phrases import frequent_phrases


def test_phrases_of_any_length(spark):
    dice = random.Random(3)
    saying = "one swallow does not make a summer nor one fine day"
    rows = [(str(dice.randrange(6)), " ".join(dice.choices("abc", k=dice.randrange(7)))) for _ in range(60)]
    rows += [(str(i), f"{'x ' * i}{saying.upper()}, {i}") for i in range(4)] + [("0", "a a a a"), (None, saying), ("5", None), ("5", "")]
    users, uses = defaultdict(set), defaultdict(int)
    for user, text in rows:
        words = (text or "").replace(",", "").lower().split()
        for start in range(len(words)) if user else ():
            for end in range(start + 2, len(words) + 1):
                phrase = " ".join(words[start:end])
                users[phrase].add(user)
                uses[phrase] += 1
    expected = {(p, len(p.split()), len(u), uses[p]) for p, u in users.items() if len(u) >= 4}
    found = [tuple(r) for r in frequent_phrases(spark.createDataFrame(rows, "user_id STRING, message STRING"), 4).collect()]
    assert (saying, 11, 4, 4) in expected and len(found) == len(expected) and set(found) == expected


def test_no_phrases(spark):
    assert frequent_phrases(spark.createDataFrame([], "user_id STRING, message STRING")).isEmpty()


def test_user_spread_over_blocks_counts_once(spark):
    """A user who writes more than a block holds is one user still."""
    rows = [("bot", "good day all")] * 40 + [("a", "good day"), ("b", "Good day"), ("b", "day all")]  # made up for this test
    found = frequent_phrases(spark.createDataFrame(rows, "user_id STRING, message STRING").repartition(3), 2, block_chars=60)
    assert sorted(map(tuple, found.collect())) == [("day all", 2, 2, 41), ("good day", 2, 3, 42)]
