"""Property tests: CSV records and tokenizer against plain-Python versions."""

from __future__ import annotations

import csv
import io
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from causerie.functions.text import ascii_tokens
from causerie.sources.archive import FIELDS, field_count, parse_archive_records

# Generated (made-up) field values mixing commas, quotes, line breaks and accents.
FIELD_TEXT = st.text(alphabet=st.sampled_from(list('ab ,"\n\té\'')), max_size=12)


def _encode(value: str) -> str:
    if any(c in value for c in ',"\n') or value == "":
        return '"' + value.replace('"', '""') + '"'
    return value


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(FIELD_TEXT, min_size=1, max_size=9), min_size=1, max_size=25))
def test_records_parse_like_python_csv(spark, rows):
    records = [",".join(_encode(v) for v in row) for row in rows]
    data = [("f", 0, "header")] + [("f", i + 1, r) for i, r in enumerate(records)]
    df = spark.createDataFrame(data, "file_name STRING, record_no BIGINT, raw_record STRING")
    parsed = parse_archive_records(df).where(~F.col("is_header")).orderBy("record_no")
    got = parsed.select("field_count", *FIELDS).collect()
    for row, record, out in zip(rows, records, got):
        expected = next(csv.reader(io.StringIO(record, newline="")))
        assert expected == row
        assert out.field_count == len(row)
        if len(row) == 7:
            assert [out[f] for f in FIELDS] == row


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet=st.sampled_from(list("aZ9_'’- \t\n\x0b\x0c\r.é😀")), max_size=30),
                min_size=1, max_size=30))
def test_tokens_like_python(spark, messages):
    def tokens(m):
        pieces = re.split(r"[ \t\n\x0b\x0c\r]+", m.replace("'", " "))
        return [w for w in (re.sub(r"[^A-Za-z0-9_]+", "", p).lower() for p in pieces) if w]

    df = spark.createDataFrame([(i, m) for i, m in enumerate(messages)], "i INT, message STRING")
    got = [r.t for r in df.orderBy("i").select(ascii_tokens(F.col("message")).alias("t")).collect()]
    assert got == [tokens(m) for m in messages]


def test_field_count_of_quoted_commas_and_breaks(spark):
    df = spark.createDataFrame([('a,"b,\nc",d',), ('"",,',), ('x',)], "r STRING")
    assert [r[0] for r in df.select(field_count(F.col("r"))).collect()] == [3, 3, 1]


def test_month_keys_in_zones_like_python(spark):
    import datetime
    import random
    from zoneinfo import ZoneInfo

    from causerie.functions.dates import month_key, utc_hour, utc_weekday
    rng = random.Random(17)
    seconds = [rng.randint(-10**8, 2 * 10**9) for _ in range(300)]
    # Instants right around month ends and daylight-saving changes.
    seconds += [1698541200 + d for d in (-1, 0, 1)] + [1711846800 + d for d in (-1, 0, 1)]
    seconds += [1675209599, 1675209600, 1675205999]
    zones = ["UTC", "Europe/Paris", "America/New_York", "Asia/Kolkata"]
    df = spark.createDataFrame([(s,) for s in seconds], "s BIGINT").select(
        "s", F.timestamp_seconds("s").alias("ts"))
    cols = [month_key(F.col("ts"), z).alias(z) for z in zones]
    rows = df.select("s", *cols, utc_hour(F.col("ts")).alias("h"), utc_weekday(F.col("ts")).alias("w")).collect()
    for r in rows:
        instant = datetime.datetime.fromtimestamp(r.s, tz=datetime.timezone.utc)
        for z in zones:
            assert r[z] == instant.astimezone(ZoneInfo(z)).strftime("%Y-%m"), (r.s, z)
        assert (r.h, r.w) == (instant.hour, instant.isoweekday())
