"""Streaming counters end to end: three micro-batches, late and broken records,
a restart from the checkpoints and a redelivered batch."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from causerie.plans import activity, reports, words
from causerie.plans.common import kept_token_rows
from causerie.sources.log import decode_log, read_log_stream
from causerie.sources.members import members_latest
from causerie.streaming import counters

STOP = "a and de des en et is l la le les of que the to un une".split()

# Made-up chat messages in three deliveries; the last holds a record four
# years late, an unparseable date, an empty message and broken JSON.
BATCHES = [
    ['{"Date":"2023-11-05 10:00:00","UserID":"101","Message":"L\'été est très chaud"}',
     '{"Date":"2024-01-10 09:00:00","UserID":"101","Message":"Spark, SPARK et kafka!"}'],
    ['{"Date":"2024-01-31 23:59:59","UserID":"102","Message":"spark chaud"}',
     '{"Date":"2024-03-01 00:00:00","UserID":"101","Message":"!!!"}',
     '{"Date":"","UserID":"102","Message":"le"}'],
    ['{"Date":"2020-06-15 12:00:00","UserID":"101","Message":"kafka spark"}',
     '{"Date":"31/01/2024","UserID":"103","Message":"le chaud"}',
     '{"Date":"2024-03-02 08:00:00","UserID":"102","Message":""}',
     '{bad'],
]

MEMBERS = [("101", "alpha", "Alpha One", "2022-01-01 00:00:00", "admin, editor"),
           ("102", "beta", None, "2022-02-01 00:00:00", None),
           ("102", "beta", None, "2023-02-01 00:00:00", None),
           ("104", "delta", None, "2022-03-01 00:00:00", None)]


def _log_rows(batches):
    offset, rows = 0, []
    for b in batches:
        part = []
        for payload in b:
            part.append((offset, 0, "chat-messages", datetime.datetime(2024, 7, 1), payload.encode()))
            offset += 1
        rows.append(part)
    return rows


def _stage(spark, folder, parts):
    schema = "log_offset BIGINT, log_partition INT, topic STRING, log_time TIMESTAMP, value BINARY"
    for part in parts:
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(folder)


def _table(df, key="group_key"):
    return sorted(((r[key] if r[key] is not None else "<null>"), r["count"]) for r in df.collect())


def test_stream_equals_batch_with_restart(spark, tmp_folder):
    parts = _log_rows(BATCHES)
    stop = spark.createDataFrame([(w,) for w in STOP], "word STRING")
    folder = f"{tmp_folder}/log"
    layout = counters.CounterLayout(f"{tmp_folder}/tables", f"{tmp_folder}/checkpoints")
    _stage(spark, folder, parts[:2])
    counters.run_counters(spark, read_log_stream(spark, folder, max_per_trigger=1), stop, layout,
                          timeout_seconds=600, compact_every=1)
    _stage(spark, folder, parts[2:])
    counters.run_counters(spark, read_log_stream(spark, folder, max_per_trigger=1), stop, layout,
                          timeout_seconds=600, compact_every=1)

    word = _table(counters.stored_counts(spark, layout, "word"))
    month = _table(counters.stored_counts(spark, layout, "month"))
    user = _table(counters.stored_counts(spark, layout, "user"))
    assert word == sorted([("spark", 4), ("chaud", 3), ("kafka", 2), ("est", 1), ("t", 1), ("trs", 1)])
    assert month == sorted([("<null>", 3), ("2020-06", 1), ("2023-11", 1), ("2024-01", 2), ("2024-03", 2)])
    assert user == sorted([("101", 4), ("102", 3), ("103", 1), ("<null>", 1)])

    # The same records as one batch table give the same counts.
    flat = [r for p in parts for r in p]
    log = spark.createDataFrame(flat, "log_offset BIGINT, log_partition INT, topic STRING, "
                                      "log_time TIMESTAMP, value BINARY")
    msgs = decode_log(log)
    assert _table(words.word_counts(kept_token_rows(msgs, stop, [])), "word") == word
    assert _table(activity.monthly_counts(msgs), "month") == month
    assert _table(activity.user_counts(msgs), "user_id") == user

    # Delivering the last micro-batch again changes nothing.
    for metric in counters.METRICS:
        table = layout.table(spark, metric)
        last = table.stored_rows().agg(F.max("batch_id")).first()[0]
        own = table.stored_rows().where(F.col("commit") == f"b{last:020d}")
        rows = own.select("group_key", "count").collect()
        table.apply_batch(spark.createDataFrame(rows, "group_key STRING, count BIGINT"), last)
    assert _table(counters.stored_counts(spark, layout, "user")) == user
    assert _table(counters.stored_counts(spark, layout, "word")) == word

    # Several micro-batches ran, and update mode emitted running totals.
    updates = counters.batch_updates(spark, layout, ("word",)).where(F.col("group_key") == "spark")
    assert sorted(r["count"] for r in updates.collect()) == [2, 3, 4]

    # The report over the stored tables.
    members = spark.createDataFrame(MEMBERS, "member_id STRING, member_name STRING, nickname STRING, "
                                             "joined_at STRING, roles STRING")
    users = counters.stored_counts(spark, layout, "user").withColumnRenamed("group_key", "user_id")
    top = reports.top_users(reports.user_display_names(users, members_latest(members)), 3).collect()
    assert [(r.display_name, r["count"]) for r in top] == [("Alpha One", 4), ("beta", 3), ("103", 1)]
    monthly = counters.stored_counts(spark, layout, "month").withColumnRenamed("group_key", "month")
    assert [r.year for r in reports.available_years(monthly).collect()] == ["2020", "2023", "2024"]
    series = reports.yearly_series(monthly).collect()
    assert [r["count"] for r in series] == [2, 0, 2] + [0] * 9
    assert {r.year for r in series} == {"2024"}


def test_report_views_and_fetch(spark, tmp_folder):
    import pytest

    from causerie.operators.keyed_table import KeyedCountTable
    from causerie.streaming.live_report import fetch_report, register_report_views
    layout = counters.CounterLayout(f"{tmp_folder}/tables", f"{tmp_folder}/tables")
    KeyedCountTable(spark, layout.table_path("word")).apply_batch(
        spark.createDataFrame([("spark", 3), ("kafka", 1)], "group_key STRING, count BIGINT"), 0)
    members = spark.createDataFrame(MEMBERS, "member_id STRING, member_name STRING, nickname STRING, "
                                             "joined_at STRING, roles STRING")
    assert "word_counts" in register_report_views(spark, layout, members)
    top = spark.sql("SELECT word, count FROM word_counts ORDER BY count DESC LIMIT 10")
    assert fetch_report(top)["word"].tolist() == ["spark", "kafka"]
    assert spark.sql("SELECT count(*) FROM members").first()[0] == 3


def test_any_split_and_order_gives_the_batch_counts(spark, tmp_folder):
    import random
    flat = [r for p in _log_rows(BATCHES) for r in p]
    rng = random.Random(21)
    rng.shuffle(flat)
    parts = [flat[i::5] for i in range(5)]
    stop = spark.createDataFrame([(w,) for w in STOP], "word STRING")
    folder = f"{tmp_folder}/log"
    layout = counters.CounterLayout(f"{tmp_folder}/tables", f"{tmp_folder}/checkpoints")
    _stage(spark, folder, parts)
    counters.run_counters(spark, read_log_stream(spark, folder, max_per_trigger=2), stop, layout,
                          timeout_seconds=600, compact_every=2)
    log = spark.createDataFrame(flat, "log_offset BIGINT, log_partition INT, topic STRING, "
                                      "log_time TIMESTAMP, value BINARY")
    msgs = decode_log(log)
    assert _table(counters.stored_counts(spark, layout, "word")) == \
        _table(words.word_counts(kept_token_rows(msgs, stop, [])), "word")
    assert _table(counters.stored_counts(spark, layout, "month")) == _table(activity.monthly_counts(msgs), "month")
    assert _table(counters.stored_counts(spark, layout, "user")) == _table(activity.user_counts(msgs), "user_id")
    assert counters.batch_updates(spark, layout, ("user",)).select("batch_id").distinct().count() == 3


def test_one_failing_query_stops_the_others(spark, tmp_folder):
    import pytest

    def broken_sink(batch, batch_id):
        raise ValueError("sink failure made up for the test")

    rate = spark.readStream.format("rate").option("rowsPerSecond", 5).load()
    healthy = (rate.writeStream.format("noop").trigger(processingTime="1 second")
               .option("checkpointLocation", f"{tmp_folder}/cp-healthy").start())
    failing = (rate.writeStream.foreachBatch(broken_sink).trigger(processingTime="1 second")
               .option("checkpointLocation", f"{tmp_folder}/cp-failing").start())
    with pytest.raises(RuntimeError):
        counters.await_all([healthy, failing], timeout_seconds=120)
    assert not healthy.isActive and not failing.isActive


def test_late_monitor_stream_equals_batch(spark, tmp_folder):
    import datetime as dt
    import random

    from causerie.plans.quality import late_records
    from causerie.streaming.late_monitor import start_late_monitor
    rng = random.Random(8)
    base = dt.datetime(2024, 1, 1)
    rows, offset = [], 0
    parts = []
    for b in range(3):
        part = []
        for _ in range(40):
            partition = rng.randint(0, 2)
            when = base + dt.timedelta(minutes=offset * 3 - rng.choice([0, 0, 0, 5, 30, 600]))
            # Made-up log records; a few carry an unusable date.
            date = when.strftime("%Y-%m-%d %H:%M:%S") if rng.random() > 0.05 else "31/01/2024"
            payload = f'{{"Date":"{date}","UserID":"u{partition}","Message":"m"}}'.encode()
            part.append((offset, partition, "chat-messages", dt.datetime(2024, 7, 1), payload))
            offset += 1
        parts.append(part)
        rows += part
    folder = f"{tmp_folder}/log"
    _stage(spark, folder, parts)
    q = start_late_monitor(read_log_stream(spark, folder, max_per_trigger=1), f"{tmp_folder}/late",
                           f"{tmp_folder}/cp")
    q.awaitTermination(300)
    assert q.exception() is None
    got = sorted(tuple(r) for r in spark.read.parquet(f"{tmp_folder}/late").drop("batch").collect())
    log = spark.createDataFrame(rows, "log_offset BIGINT, log_partition INT, topic STRING, "
                                      "log_time TIMESTAMP, value BINARY")
    expected = sorted(tuple(r) for r in late_records(
        decode_log(log, keep=("log_offset", "log_partition"))).collect())
    assert got == expected and len(expected) > 0
