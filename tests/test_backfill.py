"""Archive backfill: exact counts over stops, new and grown files, and other batch sizes."""

from __future__ import annotations

from pyspark.sql import functions as F

from causerie.sources.archive import archive_messages, parse_archive_records
from causerie.streaming.backfill import backfill_counts, backfill_table, message_counts, uncounted_batches
from causerie.streaming.publish import assign_send_batches
from tests.test_archive import ARCHIVE


def _messages(spark, files=range(3), grown=0):
    rows = [(f"export-00{f}-0000.csv", i, r) for f in files for i, r in enumerate(ARCHIVE + ARCHIVE[1:1 + grown])]
    records = spark.createDataFrame(rows, "file_name STRING, record_no BIGINT, raw_record STRING")
    return archive_messages(parse_archive_records(records), keep=("file_name", "record_no"))


def _table(df):
    return sorted((r.metric, r.group_key, r["count"]) for r in df.collect())


def test_batch_size_does_not_change_counts(spark, tmp_folder):
    stop = spark.createDataFrame([("un",), ("deux",)], "word STRING")
    results = [_table(backfill_counts(spark, _messages(spark), stop, f"{tmp_folder}/b{size}", size))
               for size in (1, 2, 100)]
    assert results[0] == results[1] == results[2]
    users = {k: c for m, k, c in results[0] if m == "user"}
    assert users == {"101": 6, "102": 3, "103": 3}
    assert ("month", "2024-01", 12) in results[0]


def test_micro_batches_are_bounded_and_a_commit_reads_its_own(spark, tmp_folder):
    stop = spark.createDataFrame([], "word STRING")
    path, valid = f"{tmp_folder}/bounded", _messages(spark).count()
    backfill_counts(spark, _messages(spark), stop, path, batch_size=3, commit_batches=2)
    sizes = [r["count"] for r in backfill_table(spark, path).stored_rows().where("metric = 'file'").collect()]
    assert max(sizes) == 3 and sum(sizes) == valid
    batches = uncounted_batches(_messages(spark), spark.createDataFrame([], "file_name STRING, done BIGINT"), 5, 3, 2)
    per_commit = batches.groupBy("commit_no").agg(F.count_distinct("batch_id").alias("n"), F.min("batch_id").alias("low")).orderBy("commit_no").collect()
    assert [(r.commit_no, r.low) for r in per_commit] == [(i, 5 + 2 * i) for i in range(len(per_commit))] and {r.n for r in per_commit[:-1]} == {2}


def test_resume_counts_every_record_once(spark, tmp_folder):
    """Stop after one batch of two records per file; a first file appears, all files grow, batches change size."""
    stop = spark.createDataFrame([], "word STRING")
    path = f"{tmp_folder}/resumed"
    first = assign_send_batches(_messages(spark, range(1, 3))).where(F.col("position") < 2)
    backfill_table(spark, path).apply_batch(message_counts(first, stop), 1)
    for messages, size in ((_messages(spark, range(1, 3)), 1), (_messages(spark), 3), (_messages(spark, grown=6), 2), (_messages(spark, grown=6), 100)):
        resumed = _table(backfill_counts(spark, messages, stop, path, size))
        assert resumed == _table(backfill_counts(spark, messages, stop, f"{tmp_folder}/full-{messages.count()}-{size}"))
