"""Conversations and answers reported from the stream, against plain Python over made-up records."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from causerie.operators.asof import as_of
from causerie.sources.log import LOG_SCHEMA, decode_log, read_log_stream
from causerie.streaming import settled
from causerie.streaming.conversations import ended_conversations, mention_replies, start_conversations, start_mention_replies
from causerie.streaming.counters import await_all

START = dt.datetime(2024, 1, 1)
MINUTE = dt.timedelta(minutes=1)


def made_up_log(seed, size=160):
    """Records of two log partitions, of which the second lags behind; some late, some without a date."""
    dice = random.Random(seed)
    records, clock = [], [START, START]
    for offset in range(size):
        part = 0 if dice.random() < 0.6 else 1
        clock[part] += dice.choice([0, 1, 4, 9, 30, 31]) * MINUTE
        time = clock[part] - dice.choice([0, 0, 0, 5, 10, 11, 200]) * MINUTE
        text = "".join(f"<@{dice.randint(1, 4)}> " for _ in range(dice.choice([0, 0, 1, 2, 3])))
        records.append({"offset": offset, "part": part, "time": None if dice.random() < 0.05 else time, "user": dice.choice(["1", "2", "3", None]),
                        "channel": dice.choice(["a", "b", None]), "text": text})
    return records


def timely(records):
    newest, kept = {}, []
    for r in records:
        if r["time"] is not None:
            before = newest.get(r["part"], r["time"])
            if before - r["time"] <= 10 * MINUTE:
                kept.append(r)
            newest[r["part"]] = max(before, r["time"])
    return kept, min(newest.values())


def run(spark, folder, records, cuts, start):
    """Bring the records in the given cuts, and stop and resume the job after each."""
    for a, b in zip([0, *cuts], [*cuts, len(records)], strict=True):
        rows = [(r["offset"], r["part"], "t", START, json.dumps({k: v for k, v in (
            ("Date", r["time"] and str(r["time"])), ("Channel", r["channel"]), ("ServerID", "s"), ("UserID", r["user"]), ("Message", r["text"])) if v is not None}).encode())
            for r in records[a:b]]
        spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/log")
        await_all([start(read_log_stream(spark, f"{folder}/log"), f"{folder}/job", [0, 1])])


@pytest.mark.parametrize("seed, cuts", [(1, []), (1, [20, 90, 91]), (2, [70])])
def test_conversations_are_reported_once_they_have_ended(spark, tmp_folder, seed, cuts):
    records = made_up_log(seed)
    kept, reached = timely(records)
    expected, channels = [], defaultdict(list)
    for r in sorted(kept, key=lambda r: r["time"]):
        talks = channels[r["channel"]]
        if talks and r["time"] - talks[-1][-1]["time"] <= 30 * MINUTE:
            talks[-1].append(r)
        else:
            talks.append([r])
    for channel, talks in channels.items():
        expected += [(channel, t[0]["time"], t[-1]["time"], len(t), len({r["user"] for r in t} - {None})) for t in talks if t[-1]["time"] + 40 * MINUTE < reached]
    run(spark, tmp_folder, records, cuts, start_conversations)
    found = ended_conversations(spark, f"{tmp_folder}/job").selectExpr("channel", "started_at", "ended_at", "messages", "users").collect()
    assert expected and sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_each_record_is_decoded_once(spark, tmp_folder, monkeypatch):
    decoded = spark.sparkContext.accumulator(0)
    seen = F.udf(lambda offset: decoded.add(1) or offset, "bigint").asNondeterministic()
    monkeypatch.setattr(settled, "decode_log", lambda *args, **named: decode_log(*args, **named).withColumn("log_offset", seen("log_offset")))
    run(spark, tmp_folder, made_up_log(1), [], start_conversations)
    assert decoded.value == 160


@pytest.mark.parametrize("seed, cuts", [(3, []), (3, [50, 51, 120])])
def test_the_first_answer_to_each_mention(spark, tmp_folder, seed, cuts):
    records = made_up_log(seed)
    kept, _ = timely(records)
    expected = []
    for m in kept:
        for who in {w.strip("<@> ") for w in m["text"].split()} - {m["user"]}:
            later = [r for r in kept if m["user"] and m["channel"] and r["user"] == who and r["channel"] == m["channel"] and m["time"] < r["time"] <= m["time"] + dt.timedelta(days=7)]
            if later:
                r = min(later, key=lambda r: (r["time"], r["offset"]))
                expected.append((m["offset"], m["user"], who, m["time"], r["offset"], r["time"], (r["time"] - m["time"]).seconds))
    run(spark, tmp_folder, records, cuts, start_mention_replies)
    assert expected and sorted(map(tuple, mention_replies(spark, f"{tmp_folder}/job").collect())) == sorted(expected)


def test_as_of_over_many_chunks(spark):
    dice = random.Random(5)
    facts = [(dice.choice("ab"), dice.randrange(100), dice.randrange(9)) for _ in range(60)] + [(None, 1, 1)]
    rows = [(dice.choice(["a", "b", "c", None]), dice.randrange(100), i) for i in range(200)] + [("a", None, 999)]
    for or_equal in (True, False):
        found = as_of(spark.createDataFrame(rows, "k STRING, t BIGINT, id INT"), spark.createDataFrame(facts, "k STRING, t BIGINT, v INT"), ["k"], "t", "fact", or_equal, 7).collect()
        assert {(r.k, r.t, r.id): r.fact and tuple(r.fact) for r in found} == {
            (k, t, i): max(((u, v) for o, u, v in facts if k is not None and o == k and t is not None and (u < t or or_equal and u == t)), default=None) for k, t, i in rows}
