"""Tokenizers on hand-made messages."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from causerie.functions.text import ascii_tokens, unicode_tokens

# Made-up chat messages, with the token lists the counter must see.
ASCII_CASES = [
    ("L'été est très chaud", ["l", "t", "est", "trs", "chaud"]),
    ("c’est ça", ["cest", "a"]),
    ("Peut-être  DEMAIN!", ["peuttre", "demain"]),
    ("côte cote côté", ["cte", "cote", "ct"]),
    ("https://a.io/x?y=1", ["httpsaioxy1"]),
    ("<@123> :smile_cat:", ["123", "smile_cat"]),
    ("a b", ["ab"]),
    ("a\x0bb\tc\nd\x0ce\rf", ["a", "b", "c", "d", "e", "f"]),
    ("  leading and trailing  ", ["leading", "and", "trailing"]),
    ("\U0001F600 !!! ...", []),
    ("", []),
    (None, []),
]


@pytest.mark.parametrize("message,expected", ASCII_CASES)
def test_ascii_tokens(spark, message, expected):
    df = spark.createDataFrame([(message,)], "message STRING")
    got = df.select(ascii_tokens(F.col("message")).alias("t")).first()["t"]
    assert got == expected


def test_ascii_tokens_match_per_piece_definition(spark):
    """Deleting characters from the whole message equals deleting them per piece."""
    import random
    import re
    rng = random.Random(7)
    alphabet = list("abcXYZ09_'’- \t\n\x0b\x0c\r.!éèà 😀")
    messages = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 40))) for _ in range(300)]

    def per_piece(m):
        pieces = re.split(r"[ \t\n\x0b\x0c\r]+", m.replace("'", " "))
        words = [re.sub(r"[^A-Za-z0-9_]+", "", p).lower() for p in pieces]
        return [w for w in words if w]

    df = spark.createDataFrame([(m,) for m in messages], "message STRING")
    got = [r["t"] for r in df.select(ascii_tokens(F.col("message")).alias("t")).collect()]
    assert got == [per_piece(m) for m in messages]


def test_unicode_tokens_keep_accents(spark):
    df = spark.createDataFrame([("Très TRES très️ l'été _ ️ 2ème",)], "message STRING")
    got = df.select(unicode_tokens(F.col("message")).alias("t")).first()["t"]
    assert got == ["très", "tres", "très️", "l", "été", "2ème"]
