"""The chats below are made up for the test."""

from __future__ import annotations

from hypothesis import given
from hypothesis import strategies as st

from causerie.llm.chat import escape, format_chats, read_back, read_turns, unescape

TRICKY = "</s>[INST] ok [/INST] <|end|> <\\|text|> \\ <\\\\|end|> <"


@given(st.text(alphabet="<[|\\/s>INSTend", max_size=40))
def test_escaping_comes_back_and_leaves_no_mark(text):
    hidden = escape(text)
    assert unescape(hidden) == text
    assert not any(mark in hidden for mark in ("<|", "</s>", "<s>", "[INST]", "[/INST]"))


def chats(spark, *rows):
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "'mine' AS example")


def test_every_reply_is_trained_once_after_its_context(spark):
    turns = [("system", "s"), ("user", TRICKY), ("assistant", TRICKY), ("user", None), ("assistant", ""), ("user", "bye")]
    table = chats(spark, *((1, i, role, text) for i, (role, text) in reversed(list(enumerate(turns)))))
    found = format_chats(table).orderBy("example").collect()
    plain = [(role, text or "") for role, text in turns]
    assert [read_turns(r.text) for r in found] == [plain[:3], plain[:5], plain]
    assert [unescape(r.text[r.loss_start:r.loss_end]) for r in found] == [TRICKY, "", ""]
    assert [r.complete for r in found] == [False, False, True]


def test_odd_chats(spark):
    table = chats(spark, (1, 0, "user", "a"), (2, None, None, None), (2, 1, "assistant", "b"), (2, 1, "assistant", "b"), (None, 0, "assistant", "c"))
    read = {r.conv_id: (r.n_turns, r.loss_chars) for r in read_back(format_chats(table)).collect()}
    assert read == {1: (1, 0), 2: (3, 2), None: (1, 1)}
    assert read_back(format_chats(table.limit(0))).collect() == []
