"""Jobs over the CSV message archive: ingest, rejects, publish, backfill, report.

The archive is given as records (``file_name``, ``record_id``,
``raw_record``): one row per CSV record, a file's records in ``record_id``
order.  :func:`causerie.sources.archive.read_archive_records` produces the
same shape from CSV files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from causerie import tables
from causerie.session import scratch_dir
from causerie.sources.archive import (FIELDS, archive_messages, archive_rejects, parse_archive_records,
                                      write_archive)
from causerie.sources.log import read_log_stream
from causerie.sources.stopwords import french_stop_words
from causerie.streaming.backfill import BATCH_SIZE, backfill_counts
from causerie.streaming.counters import CounterLayout, run_counters
from causerie.streaming.live_report import snapshot_from_tables
from causerie.streaming.publish import assign_send_batches, encode_archive_messages, publish


def archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = tables.read_table(spark, data_dir, tables.ARCHIVE_ROWS)
    return rows.select("file_name", F.col("record_id").alias("record_no"), "raw_record")


def parsed_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_archive_records(archive_records(spark, data_dir))


def run_archive_ingest(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Parse the archive, write valid messages and rejects to their tables,
    and return the valid messages read back from their table."""
    root = out or scratch_dir(spark, "archive")
    write_archive(parsed_archive(spark, data_dir), f"{root}/messages", f"{root}/rejects")
    return spark.read.parquet(f"{root}/messages").select(*FIELDS)


def run_archive_rejects(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write rejected records to a quarantine table and return it."""
    path = out or scratch_dir(spark, "archive-rejects")
    archive_rejects(parsed_archive(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def run_archive_publish(spark: SparkSession, data_dir: str, destination: str | None = None,
                        batch_size: int = 100) -> DataFrame:
    """Publish valid records as JSON messages in send batches; return the log.
    Rejected records are reported in their own table, ``<destination>-rejects``."""
    dest = destination or f"{scratch_dir(spark, 'published')}/log"
    parsed = parsed_archive(spark, data_dir)
    archive_rejects(parsed).write.mode("overwrite").parquet(f"{dest.rstrip('/')}-rejects")
    messages = archive_messages(parsed, keep=("file_name", "record_no"))
    publish(encode_archive_messages(assign_send_batches(messages, batch_size)), dest)
    return (spark.read.parquet(dest)
            .select("file_name", "send_batch", F.col("value").cast("string").alias("value")))


def run_archive_backfill_counts(spark: SparkSession, data_dir: str, out: str | None = None,
                                batch_size: int = BATCH_SIZE) -> DataFrame:
    """Backfill the three count tables from the archive; rejected records are
    reported in their own table (``<out>/rejects``) and skipped."""
    root = out or scratch_dir(spark, "backfill")
    parsed = parsed_archive(spark, data_dir)
    archive_rejects(parsed).write.mode("overwrite").parquet(f"{root}/rejects")
    messages = archive_messages(parsed, keep=("file_name", "record_no"))
    stop = tables.read_table(spark, data_dir, tables.STOP_WORDS)
    return backfill_counts(spark, messages, stop, f"{root}/counts", batch_size)


def archive_to_report(parsed: DataFrame, members: DataFrame, root: str, stop_words: DataFrame | None = None,
                      files_per_batch: int = 1000) -> DataFrame:
    """From the archive to the report: publish, count the log as a stream, report from the stored tables.

    Everything is kept below ``root`` (``rejects``, ``log``, ``tables``,
    ``checkpoints``).  A run that stopped anywhere is resumed by calling this
    again with the same ``root``: only records that the log lacks are
    published, and the counters go on from their checkpoints.  Without a stop
    list, French stop words are left out.
    """
    spark = parsed.sparkSession
    archive_rejects(parsed).write.mode("overwrite").parquet(f"{root}/rejects")
    messages = archive_messages(parsed, keep=("file_name", "record_no"))
    publish(encode_archive_messages(assign_send_batches(messages)), f"{root}/log")
    layout = CounterLayout(f"{root}/tables", f"{root}/checkpoints")
    stop = french_stop_words(spark) if stop_words is None else stop_words
    run_counters(spark, read_log_stream(spark, f"{root}/log", max_per_trigger=files_per_batch), stop, layout)
    return snapshot_from_tables(spark, layout, members)


def run_archive_to_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    return archive_to_report(parsed_archive(spark, data_dir), tables.read_table(spark, data_dir, tables.GUILD_MEMBERS),
                             out or scratch_dir(spark, "archive-report"), tables.read_table(spark, data_dir, tables.STOP_WORDS))
