"""Queries over six made-up records, with results worked out by hand."""

from __future__ import annotations

import json

import pytest

from causerie.plans import activity, quality, reports, words
from causerie.sources.log import decode_log

# date, server, server name, channel, user, message, attachments
RECORDS = [
    ("2024-01-01 10:00:00", "1", "old", "a", "u1", "Le chat dort", ""),
    ("2024-01-31 23:59:59", "1", "new", "a", "u2", "chat chat!", "http://x"),
    ("2024-02-01", "1", "new", "b", "u1", "l'eau", None),
    ("31/01/2024", "2", None, "a", "u1", "", "http://y"),
    ("2024-01-01 10:00:00", "1", "old", "a", "u1", "Le chat dort", ""),
    ("2024-02-05T01:00:00+02:00", "2", "two", None, None, "dort", ""),
]
KEYS = ["Date", "ServerID", "ServerName", "Channel", "UserID", "Message", "Attachments"]


@pytest.fixture(scope="module")
def log(spark):
    rows = [(i, 0, json.dumps({k: v for k, v in zip(KEYS, r, strict=True) if v is not None}).encode()) for i, r in enumerate(RECORDS)]
    return spark.createDataFrame(rows, "log_offset BIGINT, log_partition INT, value BINARY")


@pytest.fixture(scope="module")
def messages(log):
    return decode_log(log, keep=("log_offset", "log_partition"))


@pytest.fixture(scope="module")
def stop(spark):
    return spark.createDataFrame([("le",), ("l",)], "word STRING")


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def expect(*found):
    return sorted(found, key=str)


def test_activity(messages):
    assert rows(activity.server_monthly_counts(messages), "server_id", "month", "server_name", "count") == expect(
        ("1", "2024-01", "old", 3), ("1", "2024-02", "new", 1), ("2", None, None, 1), ("2", "2024-02", "two", 1))
    assert rows(activity.monthly_active_users(messages), "month", "active_users", "messages") == expect(
        ("2024-01", 2, 3), ("2024-02", 1, 1), (None, 1, 1))
    assert rows(activity.channel_counts(messages), "server_id", "channel", "count") == expect(
        ("1", "a", 3), ("1", "b", 1), ("2", "a", 1), ("2", None, 1))
    assert rows(activity.monthly_attachments(messages), "month", "messages", "with_attachments") == expect(
        ("2024-01", 3, 1), ("2024-02", 2, 0), (None, 1, 1))
    # Mondays 10 h twice, Wednesday 23 h, Thursday 0 h, and Sunday 23 h by UTC.
    assert rows(activity.hourly_activity(messages), "weekday", "hour", "count") == expect((1, 10, 2), (3, 23, 1), (4, 0, 1), (7, 23, 1))
    spans = activity.user_activity_span(messages).selectExpr(
        "user_id", "date_format(first_seen, 'MM-dd HH')", "date_format(last_seen, 'MM-dd HH')", "active_months", "messages")
    assert rows(spans, "*") == expect(("u1", "01-01 10", "02-01 00", 2, 4), ("u2", "01-31 23", "01-31 23", 1, 1))


def test_words(messages, stop):
    assert rows(words.word_first_month(messages, stop), "word", "first_month") == expect(
        ("chat", "2024-01"), ("dort", "2024-01"), ("eau", "2024-02"))
    assert rows(words.user_word_totals(messages, stop), "user_id", "messages", "tokens", "distinct_words") == expect(
        ("u1", 4, 5, 3), ("u2", 1, 2, 1), (None, 1, 1, 1))


def test_quality_and_members(spark, log, messages, stop):
    assert rows(quality.duplicate_values(log), "copies", "first_offset", "last_offset") == [(2, 0, 4)]
    summary = quality.corpus_summary(messages, stop).first().asDict()
    # The fifth record is a month behind the third.
    assert summary == {"messages": 6, "counted_tokens": 8, "distinct_words": 3, "distinct_users": 2, "distinct_months": 2, "late_records": 1}
    members = spark.createDataFrame([("u1", "n", None, "2020-01-01 00:00:00", None), ("u3", "m", None, "2020-01-01 00:00:00", None)],
                                    "member_id STRING, member_name STRING, nickname STRING, joined_at STRING, roles STRING")
    assert rows(reports.unmatched_users(activity.user_counts(messages), members), "user_id", "count") == [("u2", 1)]
