"""Chats formatted as prefix-target examples.

Every assistant turn becomes an example of its own: all turns before it are context, and only its
text is trained on.  Turns after the last reply go into a closing example that trains nothing, so
that the formatted data holds the whole chat.

A turn is written as ``<|role|>ROLE<|text|>TEXT<|end|>``.  Texts that hold such marks, or the marks
of other common templates, get a backslash inside each; reading takes it out again, so every text
comes back as it was.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLE, TEXT, END = "<|role|>", "<|text|>", "<|end|>"
CONTROL = r"(?=\||/?s>|/?INST\]|/?SYS>)"
PLAIN, ESCAPED = re.compile(r"([<\[])(\\*)" + CONTROL), re.compile(r"([<\[])\\(\\*)" + CONTROL)
TURN = re.compile(r"<\|role\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)
BATCH_CHARS = 1 << 23


def escape(text: str) -> str:
    return PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2", text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The ``(role, text)`` of every turn of a formatted example."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


def examples(turns: list[dict]) -> Iterator[tuple[str, int, int, bool]]:
    """``(formatted, loss_start, loss_end, complete)`` for each reply, and for what follows the last."""
    prefix = ""
    for i, turn in enumerate(turns):
        head, text = ROLE + escape(turn["role"] or "") + TEXT, escape(turn["text"] or "")
        start = len(prefix) + len(head)
        prefix += head + text + END
        last, reply = i == len(turns) - 1, turn["role"] == "assistant"
        if reply or last:
            yield prefix, start, start + len(text) if reply else start, last


def format_chats(chats: DataFrame) -> DataFrame:
    """``(conv_id, example, text, loss_start, loss_end, complete)`` from ``chats(conv_id, turn, role, text)``.

    ``example`` counts from 0 within a chat, the loss covers the characters from ``loss_start`` up to
    ``loss_end``, and ``complete`` marks the example with all turns.  Turns are sorted by number, equal
    numbers by role and text; a null number comes first, null roles and texts are empty.  Rows with
    a null ``conv_id`` form one chat, repeated rows are repeated turns.  Other columns are not read.
    One example holds a whole chat, so a chat has to fit in a task.
    """

    def rows(found: list[tuple]) -> pa.RecordBatch:
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.bool_()]
        return pa.RecordBatch.from_arrays([pa.array([row[i] for row in found], kind) for i, kind in enumerate(types)],
                                          ["conv_id", "example", "text", "loss_start", "loss_end", "complete"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        for batch in batches:
            for conv_id, turns in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                for number, example in enumerate(examples(turns.as_py())):
                    found.append((conv_id, number, *example))
                    held += len(example[0])
                    if held > BATCH_CHARS:
                        yield rows(found)
                        found, held = [], 0
        yield rows(found)

    turns = chats.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    return turns.mapInArrow(run, "conv_id long, example long, text string, loss_start long, loss_end long, complete boolean")


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of each chat and of its trained text, taken from the output of :func:`format_chats`.

    ``turns_sha256`` covers role, line break, text and line break of every turn; ``loss_sha256`` and
    ``loss_chars`` the texts under the loss, one after the other.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            conv_id, example, texts, starts, ends, complete = batch.columns
            trained, listed, count = [], [], []
            for text, start, end, whole in zip(texts.to_pylist(), starts.to_pylist(), ends.to_pylist(), complete.to_pylist(), strict=True):
                turns = read_turns(text) if whole else []
                trained.append(unescape(text[start:end]))
                listed.append("".join(f"{role}\n{said}\n" for role, said in turns) if whole else None)
                count.append(len(turns))
            size = pc.utf8_length(texts).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([conv_id, example, pa.array(trained, pa.string()), pa.array(listed, pa.string()), pa.array(count, pa.int64()), size],
                                             ["conv_id", "example", "trained", "listed", "turns", "size"])

    read = formatted.mapInArrow(run, "conv_id long, example long, trained string, listed string, turns long, size long")
    chats = read.withColumn("listed", F.sha2("listed", 256)).groupBy("conv_id").agg(
        F.max("turns").alias("n_turns"), F.max("listed").alias("turns_sha256"), F.sum("size").alias("formatted_chars"),
        F.array_join(F.sort_array(F.collect_list(F.struct("example", "trained")))["trained"], "").alias("loss"))
    return chats.select("conv_id", "n_turns", "turns_sha256", F.length("loss").cast("long").alias("loss_chars"),
                        F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
