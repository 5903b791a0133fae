"""The exported archive: its records, and the way back through the archive reader."""

from __future__ import annotations

import csv
import io
import json
from collections import Counter

from causerie.plans.export import LOG_TO_ARCHIVE_SQL, log_to_archive, run_log_to_archive
from causerie.sources.archive import FIELDS, archive_messages, parse_archive_records, read_archive_records
from causerie.sources.log import LOG_SCHEMA
from tests.conftest import duck, normalize


def test_records_equal_sql(spark, sf001):
    assert normalize(run_log_to_archive(spark, sf001).collect()) == normalize(duck(sf001).execute(LOG_TO_ARCHIVE_SQL).fetchall())


def test_files_give_every_message_back(spark, tmp_folder):
    # Made-up messages with everything that CSV has to quote.
    texts = ['a,b', 'say "hi"', '"', 'two\nlines', 'with\r\nreturn', 'lone\rreturn', ' spaces ', '', None, '#', '\\', 'a\\"b', 'a', 'a']
    payloads = [json.dumps({"Date": date, "UserID": "7", "Message": text}) for text in texts for date in ("2024-03-01", "soon", None)] + ["{", "{}", None]
    rows = [(i, 0, "t", None, p and p.encode()) for i, p in enumerate(payloads)]
    found = log_to_archive(spark.createDataFrame(rows, LOG_SCHEMA), f"{tmp_folder}/out").collect()
    expected = Counter((date or "", "", "", "", "7", text or "", "") for text in texts for date in ("2024-03-01", "soon", None))
    assert Counter(tuple(next(csv.reader(io.StringIO(r.raw_record, newline="")))) for r in found) == expected
    assert {r.month for r in found} == {"2024-03", None}
    again = archive_messages(parse_archive_records(read_archive_records(spark, f"{tmp_folder}/out/archive"))).select(*FIELDS)
    assert Counter(map(tuple, again.collect())) == expected
    assert sorted(r.outcome for r in spark.read.parquet(f"{tmp_folder}/out/left_out").collect()) == ["bad_json", "no_known_key", "null_payload"]
