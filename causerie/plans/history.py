"""One history of all messages, and repair of records that the log could not place.

The archive and the log are separate exports of the same community and hold
many messages more than once.  :func:`message_history` brings both together,
each message once, with the number of records behind it.

:func:`repair_records` mends two known faults of log records: keys in the
wrong case, and dates written as ``dd/MM/yyyy HH:mm``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from causerie import tables
from causerie.functions import codec
from causerie.functions.dates import parse_event_time
from causerie.plans.archive import parsed_archive
from causerie.plans.common import decoded_log
from causerie.plans.quality import quarantine
from causerie.session import scratch_dir
from causerie.sources.archive import FIELDS, archive_messages
from causerie.sources.log import BAD_DATE, NO_KNOWN_KEY, OK, decode_log


def message_history(archived: DataFrame, logged: DataFrame) -> DataFrame:
    """The seven texts of each message, ``event_time, archive_records, log_records``.

    Both inputs have the columns ``date, channel, server_id, server_name,
    user_id, message, attachments`` as text.  Messages are the same when all
    seven agree exactly; an empty text counts as missing and becomes NULL.
    """
    def texts(records: DataFrame, archive: int) -> DataFrame:
        return records.select(*[F.nullif(F.col(f), F.lit("")).alias(f) for f in FIELDS],
                              F.lit(archive).cast("bigint").alias("_archive"), F.lit(1 - archive).cast("bigint").alias("_log"))

    held = texts(archived, 1).unionByName(texts(logged, 0)).groupBy(*FIELDS).agg(
        F.sum("_archive").alias("archive_records"), F.sum("_log").alias("log_records"))
    return held.select(*FIELDS, parse_event_time(F.col("date")).alias("event_time"), "archive_records", "log_records")


DAY_FIRST = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}:\d{2})$"


def _value_in_any_case(key: str, exact: Column) -> Column:
    """The value of ``key``, or of the first key that differs from it only in case."""
    same = F.filter("_entries", lambda e: F.lower(e["key"]) == key.lower())
    return F.when(F.exists(same, lambda e: e["key"] == key), exact).otherwise(F.get(same, F.lit(0))["value"])


def repair_records(with_outcome: DataFrame) -> DataFrame:
    """``log_offset`` and ``value``, the mended message, of every record that now has an event time.

    ``with_outcome`` are decoded records with ``date``, the message fields,
    ``outcome`` and ``payload``.  A key in its exact case wins over others.
    """
    faulty = with_outcome.where(F.col("outcome").isin(NO_KNOWN_KEY, BAD_DATE))
    entries = F.map_entries(F.from_json("payload", "map<string,string>", codec.STRICT))
    named = faulty.select("log_offset", *FIELDS, entries.alias("_entries")).select(
        "log_offset", *[_value_in_any_case(key, F.col(f)).alias(f) for key, f in zip(codec.WIRE_KEYS, FIELDS, strict=True)])
    dated = named.withColumn("date", F.regexp_replace("date", DAY_FIRST, "$3-$2-$1 $4:00"))
    return dated.where(parse_event_time(F.col("date")).isNotNull()).select(
        "log_offset", codec.encode_message(*[F.col(f) for f in FIELDS]).cast("binary").alias("value"))


# -- runs over a data folder -------------------------------------------------

def run_message_history(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the history table (to ``out``, or a fresh scratch folder) and read it back."""
    path = out or scratch_dir(spark, "history")
    logged = decoded_log(spark, data_dir, with_outcome=True, fields=tuple(FIELDS)).where(F.col("outcome").isin(OK, BAD_DATE))
    message_history(archive_messages(parsed_archive(spark, data_dir)), logged).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def run_quarantine_repair(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write mended records to ``<out>/replay``, a log that the counters can
    read, and all others to ``<out>/quarantine``; return the mended messages."""
    root = out or scratch_dir(spark, "repair")
    log = tables.read_table(spark, data_dir, tables.MESSAGE_LOG)
    about = log.drop("value").columns
    found = f"{scratch_dir(spark, 'faulty')}/records"  # stored, so that the log is decoded once
    decode_log(log, keep=tuple(about), with_outcome=True, fields=tuple(FIELDS)).where(F.col("outcome") != OK).write.parquet(found)
    faulty = spark.read.parquet(found)
    faulty.select(*about).join(repair_records(faulty), "log_offset").write.mode("overwrite").parquet(f"{root}/replay")
    replay = spark.read.parquet(f"{root}/replay")
    (quarantine(faulty).join(replay.select("log_offset"), "log_offset", "left_anti")
     .write.mode("overwrite").parquet(f"{root}/quarantine"))
    return decode_log(replay)
