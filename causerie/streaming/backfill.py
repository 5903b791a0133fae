"""Backfill the three count tables from the CSV archive in bounded micro-batches.

A micro-batch holds up to ``batch_size`` valid records of one archive file, in
file order.  Its words (stop words removed), UTC months and users are counted on
their own and added to a keyed table under the micro-batch's id, together with
how many records of the file it has counted, so counts and progress cannot part.

Records that are not counted yet are numbered once for each run, and stored by commit.  A
commit takes many micro-batches at a time and reads only their records, so
its cost does not depend on the size of the archive.  A run starts after the
records already counted: a stop, a new file, a file that has grown or another
batch size never loses a record or counts one twice.  Files may only grow at their end.

Archive values are strings: an empty user id is the group of the empty
string (not NULL) and an empty message gives no tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from causerie.functions.dates import month_key, parse_event_time
from causerie.functions.text import tokens
from causerie.operators.keyed_table import ADD, KeyedCountTable
from causerie.session import scratch_dir
from causerie.streaming.publish import assign_send_batches

BATCH_SIZE = 100
COMMIT_BATCHES = 10_000
COMPACT_EVERY = 50
# Rows under this metric count the records taken from each file.
PROGRESS = "file"


def message_counts(messages: DataFrame, stop_words: DataFrame, *by: str) -> DataFrame:
    """``by, metric, group_key, count`` of words, months, users and files, in one pass.

    Every message emits its keys as ``(metric, group_key)`` pairs in one array
    that is exploded once; stop words are removed from the word pairs by an
    anti join and a single aggregation counts all metrics.
    """
    def pair(metric, key):
        return F.struct(F.lit(metric).alias("metric"), key.alias("group_key"))

    month = month_key(parse_event_time(F.col("date")))
    pairs = F.concat(F.array(pair("user", F.col("user_id")), pair("month", month), pair(PROGRESS, F.col("file_name"))),
                     F.transform(tokens(F.col("message")), lambda w: pair("word", w)))
    keyed = messages.select(*by, F.inline(pairs))
    stop = stop_words.select(F.col("word").alias("_stop")).where(F.col("_stop").isNotNull())
    kept = keyed.join(stop, (keyed["group_key"] == stop["_stop"]) & (keyed["metric"] == F.lit("word")), "left_anti")
    return kept.groupBy(*by, "metric", "group_key").agg(F.count(F.lit(1)).alias("count"))


def backfill_table(spark: SparkSession, path: str) -> KeyedCountTable:
    return KeyedCountTable(spark, path, key=("metric", "group_key"), mode=ADD)


def uncounted_batches(messages: DataFrame, counted: DataFrame, first_id: int, batch_size: int, commit_batches: int) -> DataFrame:
    """Records that ``counted(file_name, done)`` lacks, with the ``batch_id`` and ``commit_no`` that each belongs to."""
    waiting = (assign_send_batches(messages, batch_size).join(counted, "file_name", "left")
               .withColumn("_place", F.col("position") - F.coalesce("done", F.lit(0))).where("_place >= 0"))
    batch = F.floor(F.col("_place") / batch_size)
    by_name = Window.orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    files = waiting.groupBy("file_name").agg((F.max(batch) + 1).alias("_batches")).select(
        "file_name", F.coalesce(F.sum("_batches").over(by_name), F.lit(0)).alias("_before"))
    number = F.col("_before") + batch
    return waiting.join(files, "file_name").select(
        *messages.columns, (number + first_id).alias("batch_id"), F.floor(number / commit_batches).alias("commit_no"))


def backfill_counts(spark: SparkSession, messages: DataFrame, stop_words: DataFrame, path: str,
                    batch_size: int = BATCH_SIZE, commit_batches: int = COMMIT_BATCHES) -> DataFrame:
    """Count every record of ``messages`` not yet counted and return the tables.

    ``messages`` are valid archive records (``file_name, record_no`` and the
    seven fields).  Returns ``metric, group_key, count``.
    """
    table = backfill_table(spark, path)
    first_id = (table.recent_rows().agg(F.max("batch_id")).first()[0] or 0) + 1
    counted = table.snapshot().where(F.col("metric") == PROGRESS).select(F.col("group_key").alias("file_name"), F.col("count").alias("done"))
    folder = f"{scratch_dir(spark, 'backfill-input')}/messages"
    waiting = uncounted_batches(messages, counted, first_id, batch_size, commit_batches)
    waiting.write.partitionBy("commit_no").parquet(folder)
    records = spark.read.schema(waiting.schema).parquet(folder)
    last_id = records.agg(F.max("batch_id")).first()[0] or 0
    for number, start in enumerate(range(first_id, last_id + 1, commit_batches)):
        end = min(start + commit_batches - 1, last_id)
        table.apply_batches(message_counts(records.where(F.col("commit_no") == number), stop_words, "batch_id"), end)
        if number % COMPACT_EVERY == COMPACT_EVERY - 1:
            table.compact(end)
    return table.snapshot().where(F.col("metric") != PROGRESS).select("metric", "group_key", "count")
