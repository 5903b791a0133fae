"""Counts without resends, whatever the order in which two log partitions are read."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter

import pytest

from causerie.sources.log import LOG_SCHEMA, read_log_stream
from causerie.streaming.counters import await_all
from causerie.streaming.resends import counts_without_resends, start_counts_without_resends

START = dt.datetime(2024, 1, 1)


@pytest.mark.parametrize("cuts", [[], [30, 31, 90]])
def test_earlier_records_may_be_read_later(spark, tmp_folder, cuts):
    # Made-up records; the second partition is read far behind the first.
    dice, clock, records = random.Random(8), [0, 0], []
    for offset in range(120):
        part = int(offset > 20 and dice.random() < 0.6)
        clock[part] += dice.choice([0, 1, 5, 10, 11])
        user = dice.choice("123")
        value = dice.choice([json.dumps({"UserID": user, "Message": f"le mot{user}", "Date": "2024-01-01"}).encode()] * 9 + [None, b"{"])
        records.append((offset, part, "t", START + dt.timedelta(minutes=clock[part]), value))
    last, users, words, months = {}, Counter(), Counter(), Counter()
    for _, _, _, time, value in sorted(records, key=lambda r: (r[3], r[0])):
        if value is None or value not in last or time - last[value] > dt.timedelta(minutes=10):
            user = json.loads(value)["UserID"] if value and value != b"{" else None
            users[user] += 1
            months["2024-01" if user else None] += 1
            words.update([f"mot{user}"] if user else [])
        last[value] = time
    stop = spark.createDataFrame([("le",)], "word STRING")
    for a, b in zip([0, *cuts], [*cuts, len(records)], strict=True):
        spark.createDataFrame(records[a:b], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_folder}/log")
        await_all([start_counts_without_resends(read_log_stream(spark, f"{tmp_folder}/log"), f"{tmp_folder}/job", [0, 1], stop)])
    found = {(r.metric, r.group_key): r["count"] for r in counts_without_resends(spark, f"{tmp_folder}/job").collect()}
    assert sum(users.values()) < len(records)
    assert found == {(m, k): n for m, c in (("word", words), ("month", months), ("user", users)) for k, n in c.items()}
    assert "value" not in spark.read.parquet(f"{tmp_folder}/job/marked/even").columns  # whole messages are not shuffled to find resends
