"""CSV archive: field counts, parsing, file splitting and publishing."""

from __future__ import annotations

import csv
import io
import json
import os

from pyspark.sql import functions as F

from causerie.sources.archive import (FIELDS, archive_messages, archive_rejects, field_count,
                                      parse_archive_records, read_archive_records)
from causerie.streaming.publish import assign_send_batches, encode_archive_messages

# A made-up archive file: four valid records (one spans two lines), a 3-field
# and an 8-field reject, and an empty line.
ARCHIVE = [
    "Date,Channel,ServerID,ServerName,UserID,Message,Attachments",
    "2024-01-10 09:00:00,general,1,demo,101,bonjour,",
    '2024-01-10 09:01:00,general,1,demo,102,"un, deux",photo.png',
    '2024-01-10 09:02:00,general,1,demo,101,"ligne un\nligne deux",',
    '2024-01-10 09:03:00,general,1,demo,103,"il dit ""oui""", b ',
    "2024-01-10 09:04:00,general,1",
    "",
    "2024-01-10 09:05:00,general,1,demo,101,un,deux,trois",
]


def _records(spark, file_name="export-000-0000.csv"):
    rows = [(file_name, i, r) for i, r in enumerate(ARCHIVE)]
    return spark.createDataFrame(rows, "file_name STRING, record_no BIGINT, raw_record STRING")


def _python_fields(record: str) -> list[str]:
    parsed = list(csv.reader(io.StringIO(record, newline=""), quotechar='"', doublequote=True))
    return parsed[0] if parsed and parsed[0] else [""]


def test_field_counts_match_python_csv(spark):
    df = _records(spark)
    got = [r[0] for r in df.orderBy("record_no").select(field_count(F.col("raw_record"))).collect()]
    assert got == [len(_python_fields(r)) for r in ARCHIVE]


def test_valid_and_rejected_records(spark):
    parsed = parse_archive_records(_records(spark))
    valid = [tuple(r) for r in archive_messages(parsed, keep=("record_no",)).orderBy("record_no").collect()]
    expected = [(i, *_python_fields(r)) for i, r in enumerate(ARCHIVE)
                if i > 0 and len(_python_fields(r)) == 7]
    assert valid == expected
    assert valid[0][-1] == "" and valid[2][6] == "ligne un\nligne deux" and valid[3][7] == " b "
    rejects = sorted(tuple(r) for r in archive_rejects(parsed).collect())
    assert rejects == sorted([("export-000-0000.csv", "2024-01-10 09:04:00,general,1", 3),
                              ("export-000-0000.csv", "", 1),
                              ("export-000-0000.csv", ARCHIVE[7], 8)])


def test_read_archive_files_round_trip(spark, tmp_folder):
    texts = {"export-000-0000.csv": "\n".join(ARCHIVE) + "\n",
             "export-000-0001.csv": "\n".join(ARCHIVE[:3])}
    for name, text in texts.items():
        with open(os.path.join(tmp_folder, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    got = sorted(tuple(r) for r in read_archive_records(spark, tmp_folder).collect())
    expected = sorted([("export-000-0000.csv", i, r) for i, r in enumerate(ARCHIVE)]
                      + [("export-000-0001.csv", i, r) for i, r in enumerate(ARCHIVE[:3])])
    assert got == expected


def test_send_batches_and_json(spark):
    rows = [("f1", i, *[f"{c}{i}" for c in FIELDS]) for i in range(250)] + \
           [("f2", i, *["" for _ in FIELDS]) for i in range(3)]
    df = spark.createDataFrame(rows, "file_name STRING, record_no BIGINT, "
                               + ", ".join(f"{f} STRING" for f in FIELDS))
    enc = encode_archive_messages(assign_send_batches(df, 100)).collect()
    batches = {}
    for r in enc:
        batches.setdefault((r.file_name, r.send_batch), 0)
        batches[(r.file_name, r.send_batch)] += 1
    assert batches == {("f1", 0): 100, ("f1", 1): 100, ("f1", 2): 50, ("f2", 0): 3}
    empty = [json.loads(r.value) for r in enc if r.file_name == "f2"][0]
    assert empty == {k: "" for k in ["Date", "Channel", "ServerID", "ServerName", "UserID",
                                     "Message", "Attachments"]}


def test_large_file_read_in_many_splits(spark, tmp_folder):
    """A file cut into many small splits is still rebuilt record by record."""
    import random
    rng = random.Random(5)
    records = ["Date,Channel,ServerID,ServerName,UserID,Message,Attachments"]
    for i in range(300):
        kind = rng.random()
        if kind < 0.2:
            msg = '"multi\nline ""quoted""\n, text"'
        elif kind < 0.3:
            msg = '"a, b"'
        else:
            msg = f"message {i}"
        records.append(f"2024-01-10 09:00:00,general,1,demo,{i},{msg},")
        if rng.random() < 0.05:
            records.append("")
    with open(os.path.join(tmp_folder, "big.csv"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(records) + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        df = read_archive_records(spark, tmp_folder)
        got = sorted((r.record_no, r.raw_record) for r in df.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got == list(enumerate(records))


def test_send_batch_positions_with_small_chunks(spark):
    rows = [("f1", i * 3, *["x"] * 7) for i in range(250)] + [("f2", i, *["y"] * 7) for i in range(5)]
    df = spark.createDataFrame(rows, "file_name STRING, record_no BIGINT, "
                               + ", ".join(f"{f} STRING" for f in FIELDS))
    got = sorted((r.file_name, r.record_no, r.position, r.send_batch)
                 for r in assign_send_batches(df, 100, chunk_size=7).collect())
    expected = sorted([("f1", i * 3, i, i // 100) for i in range(250)] + [("f2", i, i, 0) for i in range(5)])
    assert got == expected
