"""Retention, conversations, mentions, history and repair over made-up records."""

from __future__ import annotations

import json

import numpy as np
import pytest

from causerie.plans import archive, community, history, sinks
from causerie.sources.archive import parse_archive_records
from causerie.sources.log import decode_log


def log_of(spark, *payloads):
    rows = [(i, p.encode() if isinstance(p, str) else json.dumps(p).encode()) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "log_offset BIGINT, value BINARY")


def said(user, time, message="", channel="a", server="1"):
    record = {"Date": time, "Channel": channel, "ServerID": server, "UserID": user, "Message": message}
    return {k: v for k, v in record.items() if v is not None}


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_retention_counts_each_user_once_a_month(spark):
    messages = decode_log(log_of(
        spark, said("u", "2023-12-31"), said("u", "2024-02-01"), said("u", "2024-02-02"), said("v", "2024-02-03"),
        said("v", "2023-12-01"), said("w", "2024-02-29"), said("w", "never"), said(None, "2020-01-01")))
    assert rows(community.user_retention(messages)) == [("2023-12", 0, 2, 2), ("2023-12", 2, 2, 2), ("2024-02", 0, 1, 1)]


def test_conversations_end_after_more_than_the_gap(spark):
    messages = decode_log(log_of(
        spark, said("u", "2024-01-01 10:00:00"), said("v", "2024-01-01 11:00:00"),
        said("u", "2024-01-01 10:30:00"),  # late, and exactly the gap away from both: joins them
        said(None, "2024-01-01 11:30:01"), said("u", "2024-01-01 10:10:00", channel=None),
        said("u", "2024-01-01 10:15:00", channel=None), said("u", "")))
    talks = community.channel_conversations(messages).selectExpr(
        "server_id", "channel", "date_format(started_at, 'HH:mm:ss')", "date_format(ended_at, 'HH:mm:ss')", "messages", "users")
    assert rows(talks) == [("1", "a", "10:00:00", "11:00:00", 3, 2), ("1", "a", "11:30:01", "11:30:01", 1, 0),
                           ("1", None, "10:10:00", "10:15:00", 2, 1)]


def test_influence_solves_its_equations(spark):
    mentions = {("1", "2"): 2, ("1", "3"): 1, ("2", "3"): 1, ("3", "1"): 1, ("3", "4"): 3}
    texts = [said(a, "2024-01-01", f"hé <@{b}>! " * n) for (a, b), n in mentions.items()]
    noise = [said("1", "2024-01-01", "<@1> <@> <@x2> @2"), said(None, "2024-01-01", "<@2>"), said("9", "2024-01-01", "moi")]
    members = spark.createDataFrame([("2", "handle", None), ("3", "handle", "nick")], "member_id STRING, member_name STRING, nickname STRING")
    got = {r["user_id"]: r for r in community.mention_influence(decode_log(log_of(spark, *texts, *noise)), members).collect()}

    users = ["1", "2", "3", "4"]
    flow = np.zeros((4, 4))
    for (a, b), n in mentions.items():
        flow[users.index(b), users.index(a)] = n
    flow[:, 3] = 1  # the fourth mentions nobody
    expected = np.linalg.solve(np.eye(4) - 0.85 * flow / flow.sum(axis=0), np.full(4, 0.15 / 4))
    assert sorted(got) == users
    assert [got[u]["influence"] for u in users] == pytest.approx(expected, abs=1e-9)
    assert [(got[u]["display_name"], got[u]["mentions_received"], got[u]["mentioned_by"]) for u in users] == [
        ("1", 1, 1), ("handle", 2, 1), ("nick", 2, 2), ("4", 3, 1)]


def test_no_mentions_give_no_influence(spark):
    members = spark.createDataFrame([], "member_id STRING, member_name STRING, nickname STRING")
    assert community.mention_influence(decode_log(log_of(spark, said("1", "2024-01-01", "rien"))), members).collect() == []


def test_history_holds_each_message_once(spark):
    fields = ["date", "channel", "server_id", "server_name", "user_id", "message", "attachments"]
    schema = ", ".join(f"{f} STRING" for f in fields)
    archived = spark.createDataFrame([("2024-01-01", "a", "1", "s", "u", "salut", ""), ("", "", "", "", "", "", "")], schema)
    logged = spark.createDataFrame([("2024-01-01", "a", "1", "s", "u", "salut", None), ("2024-01-01", "a", "1", "s", "u", "salut", ""),
                                    ("2024-01-01", "a", "1", "s", "u", "Salut", None)], schema)
    got = history.message_history(archived, logged).selectExpr("message", "attachments", "event_time IS NOT NULL", "archive_records", "log_records")
    assert rows(got) == [("Salut", None, True, 0, 1), ("salut", None, True, 1, 2), (None, None, False, 1, 0)]


def test_repair_mends_key_case_and_day_first_dates(spark):
    log = log_of(
        spark,
        {"date": "2024-01-01", "USERID": 7, "userid": "8", "message": "a"},       # the first of several keys counts
        {"Date": "31/12/2023 23:30", "UserID": None, "userid": "8"},              # the exact key counts, though empty
        {"Date": "31/02/2023 10:00", "UserID": "1"}, {"Date": "", "date": "2024-01-01"}, {"Other": 1},
        {"Date": "2024-01-01", "userid": "8"}, "{broken")                         # sound, and beyond repair
    records = decode_log(log, with_outcome=True, fields=tuple(history.FIELDS))
    mended = decode_log(history.repair_records(records)).selectExpr(
        "log_offset", "date_format(event_time, 'yyyy-MM-dd HH:mm')", "user_id", "message")
    assert rows(mended) == [(0, "2024-01-01 00:00", "7", "a"), (1, "2023-12-31 23:30", None, None)]


def test_every_record_is_mended_or_quarantined(spark, sf001, tmp_folder):
    mended = history.run_quarantine_repair(spark, sf001, tmp_folder)
    left = spark.read.parquet(f"{tmp_folder}/quarantine")
    faulty = decode_log(spark.read.parquet(f"{sf001}/message_log.parquet"), with_outcome=True).where("outcome != 'ok'")
    offsets = [r[0] for df in (mended, left) for r in df.select("log_offset").collect()]
    assert mended.count() > 0 and mended.where("event_time IS NULL").isEmpty()
    assert sorted(offsets) == sorted(r[0] for r in faulty.select("log_offset").collect())


def test_merge_history_counts_new_and_changed_keys(spark):
    deliveries = spark.createDataFrame(
        [("w", "word_counts", 0, 0, "a", 2), ("w", "word_counts", 0, 0, None, 1), ("w", "word_counts", 1, 0, "a", 5),
         ("w", "word_counts", 1, 1, "a", 5), ("w", "word_counts", 3, 1, "b", 1), ("w", "word_counts", 3, 1, None, 1),
         ("u", "user_counts", 0, 0, "a", 2), ("u", "user_counts", 1, 0, "a", 5)],
        "checkpoint STRING, query_name STRING, batch_id BIGINT, attempt INT, group_key STRING, count BIGINT")
    got = sinks.merge_history(deliveries).drop("query_name")
    assert rows(got) == [("u", 0, 1, 0, 1, 2), ("u", 1, 0, 1, 1, 7),
                         ("w", 0, 2, 0, 2, 3), ("w", 1, 0, 1, 2, 6), ("w", 3, 1, 1, 3, 7)]


def test_archive_to_report_resumes_with_a_grown_archive(spark, tmp_folder):
    def parsed(*records):
        lines = ["Date,Channel,ServerID,ServerName,UserID,Message,Attachments", *records]
        return parse_archive_records(spark.createDataFrame([("f.csv", i, r) for i, r in enumerate(lines)],
                                                           "file_name STRING, record_no BIGINT, raw_record STRING"))
    members = spark.createDataFrame([("u", "Ursule", None, "2020-01-01 00:00:00", None)],
                                    "member_id STRING, member_name STRING, nickname STRING, joined_at STRING, roles STRING")
    first = ["2024-03-01,a,1,s,u,le chat dort,", "only,three,fields"]
    archive.archive_to_report(parsed(*first), members, tmp_folder)
    for _ in range(2):  # the second call finds nothing new
        report = archive.archive_to_report(parsed(*first, "2024-03-02,a,1,s,,chat,"), members, tmp_folder).where("count > 0")
        assert rows(report) == [("series", 3, "2024-03", 2), ("users", 1, "", 1), ("users", 2, "Ursule", 1),
                                ("words", 1, "chat", 2), ("words", 2, "dort", 1)]
    assert spark.read.parquet(f"{tmp_folder}/rejects").count() == 1


def test_archive_report_equals_the_report_of_the_backfill(spark, sf001):
    from causerie.plans.reports import dashboard_snapshot
    from causerie.sources.members import members_latest
    counts = archive.run_archive_backfill_counts(spark, sf001)
    words, users, months = (counts.where(counts.metric == m).withColumnRenamed("group_key", key).drop("metric")
                            for m, key in (("word", "word"), ("user", "user_id"), ("month", "month")))
    members = members_latest(spark.read.parquet(f"{sf001}/guild_members.parquet"))
    assert rows(archive.run_archive_to_report(spark, sf001)) == rows(dashboard_snapshot(words, users, months, members))
