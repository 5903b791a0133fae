"""JSON decoding, date parsing and decode outcomes."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from causerie.functions.dates import month_key, parse_event_time
from causerie.sources.log import MESSAGE_COLUMNS, decode_log

UTC = datetime.timezone.utc


def _decode(spark, payloads):
    rows = [(i, None if p is None else p.encode("utf-8")) for i, p in enumerate(payloads)]
    log = spark.createDataFrame(rows, "log_offset BIGINT, value BINARY")
    return decode_log(log, with_outcome=True).orderBy("log_offset").collect()


def test_date_forms_and_months(spark):
    texts = ["2023-01-31 23:30:00", "2023-01-31", "2023-01-31T23:30:00.123-02:00",
             "2023-01-31T23:30:00Z", "31/01/2023 10:00", "", "2023-02-30 10:00:00", None,
             "2023-01-31T23:30:00+0200", " 2023-01-31"]
    df = spark.createDataFrame([(t,) for t in texts], "d STRING")
    rows = df.select(parse_event_time(F.col("d")).alias("ts")).select(
        "ts", month_key(F.col("ts")).alias("m"), month_key(F.col("ts"), "Europe/Paris").alias("p")).collect()
    months = [(r["m"], r["p"]) for r in rows]
    assert months == [("2023-01", "2023-02"), ("2023-01", "2023-01"), ("2023-02", "2023-02"),
                      ("2023-01", "2023-02"), (None, None), (None, None), (None, None),
                      (None, None), (None, None), (None, None)]


def test_month_key_ignores_session_zone(spark):
    df = spark.createDataFrame([("2023-01-31 23:30:00",)], "d STRING")
    expr = month_key(parse_event_time(F.col("d")))
    before = df.select(expr).first()[0]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = df.select(expr).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after == "2023-01"


def test_payload_cases(spark):
    # Made-up payloads, including deliberately broken JSON.
    rows = _decode(spark, [
        '{"Date":"2023-01-31 23:30:00","UserID":"101","Message":"x"}',
        '{"UserID":12,"x":1}',
        '{"userid":"u"}',
        '{bad',
        None,
        '{"Date":"31/01/2023 10:00","UserID":"103"}',
        '[1, 2]',
        '{"UserID":1085883378231673055}',
    ])
    assert [r["outcome"] for r in rows] == ["ok", "bad_date", "no_known_key", "bad_json",
                                            "null_payload", "bad_date", "bad_json", "bad_date"]
    assert rows[0]["event_time"] is not None and rows[0]["user_id"] == "101"
    assert rows[1]["user_id"] == "12"
    assert all(rows[i][c] is None for i in (2, 3, 4, 6)
               for c in ("event_time", "channel", "server_id", "server_name", "user_id", "message"))
    assert rows[5]["user_id"] == "103" and rows[5]["event_time"] is None
    assert rows[7]["user_id"] == "1085883378231673055"
    assert rows[4]["payload"] is None and rows[3]["payload"] == "{bad"


def test_only_one_complete_object_is_a_message(spark):
    # Made-up payloads that lenient parsers read as an object.
    rows = _decode(spark, [
        "{'UserID':'1'}", '{"UserID":"2"} trailing', '{"UserID":"3"}{"UserID":"4"}', '{"UserID":NaN}',
        '{"UserID":"5"},{"UserID":"6"}', '{"UserID":"7"},{}]', '{"UserID":"8"},{}] [{}', '[{"UserID":"9"}]', "null", "", '"x"'])
    assert {r["outcome"] for r in rows} == {"bad_json"}
    assert all(r[name] is None for r in rows for name in MESSAGE_COLUMNS)


def test_named_fields_are_parsed_once(spark):
    log = spark.createDataFrame([(0, b'{"UserID":"1","Message":"m"}')], "log_offset BIGINT, value BINARY")
    messages = decode_log(log, fields=("message", "user_id"))
    assert [tuple(r) for r in messages.collect()] == [(0, "m", "1")]
    plan = messages._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 1 and "ServerID" not in plan


def test_hour_and_weekday_in_utc(spark):
    from causerie.functions.dates import utc_hour, utc_weekday
    df = spark.createDataFrame([("2024-01-07 23:30:00",), ("2024-01-08T00:30:00+02:00",), ("1969-12-31 23:00:00",)],
                               "d STRING")
    ts = parse_event_time(F.col("d"))
    got = [(r.w, r.h) for r in df.select(utc_weekday(ts).alias("w"), utc_hour(ts).alias("h")).collect()]
    assert got == [(7, 23), (7, 22), (3, 23)]


def test_numbers_keep_their_digits_and_marks_cannot_be_imitated(spark):
    # Made-up payloads.
    rows = _decode(spark, ['{"UserID": 1.10}', '{"UserID":1e5,"Message":"\\"UserID\\":7.5"}', '{"UserID":"1.50"}', '{"UserID":-12.0E+3}',
                           '{"UserID":"11"},{"_end":"1"}]', '{"UserID":123456789012345678901234567890}'])
    assert [r["user_id"] for r in rows] == ["1.10", "1e5", "1.50", "-12.0E+3", None, "123456789012345678901234567890"]
    assert rows[4]["outcome"] == "bad_json"


def test_a_filter_does_not_parse_payloads_again(spark):
    log = spark.createDataFrame([(0, b"{}")], "log_offset BIGINT, value BINARY").repartition(1)
    for condition in ("event_time IS NOT NULL", "outcome != 'ok'"):
        plan = decode_log(log, with_outcome=True).where(condition)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("from_json(") == 1
