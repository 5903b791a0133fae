"""Running counts from the log stream that leave out resent records.

A record is a resend if another one with the same bytes was appended shortly before it, in any log
partition.  Partitions are read at different speeds, so the earlier of two equal records may be read
later.  The counts are therefore changes that add up: a record counts 1 when it is first read, and if an
earlier equal one turns up, the later one is taken back.

For each record of the last minutes, a digest and whether it counts are kept from one micro-batch to the
next.  They are forgotten once every partition has been read far enough that no equal record can follow in time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from causerie.functions.dates import month_key
from causerie.functions.text import tokens
from causerie.operators.keyed_table import ADD, KeyedCountTable
from causerie.operators.ordered import prefix_aggregate
from causerie.plans.common import TOKENS_CTE
from causerie.sources.log import decode_log
from causerie.sources.stopwords import remove_stop_words
from causerie.streaming.counters import COMPACT_EVERY, METRICS
from causerie.streaming.settled import BatchState

RESEND_SECONDS = 600
RECENT = "digest BINARY, at BIGINT, log_offset BIGINT, log_partition INT, counted BOOLEAN"


def _table(spark: SparkSession, folder: str, metric: str) -> KeyedCountTable:
    return KeyedCountTable(spark, f"{folder.rstrip('/')}/tables/{metric}_counts", key="group_key", mode=ADD)


def mark_resends(records: DataFrame, window: int) -> DataFrame:
    """Add ``resend`` to ``records(digest, at, log_offset, log_partition)``; ``at`` and ``window`` are in microseconds.

    A record without a digest is never a resend.  Records that are equal over and over are ordered window by window.
    """
    before = prefix_aggregate(records.where("digest IS NOT NULL"), ["digest"], ["at", "log_offset", "log_partition"], "at", "_earlier", how="max", chunk_size=window)
    marked = before.withColumn("resend", F.coalesce(F.col("at") - F.col("_earlier") <= window, F.lit(False))).drop("_earlier")
    return marked.unionByName(records.where("digest IS NULL").withColumn("resend", F.lit(False)))


def _digest() -> Column:
    """The first 128 bits of the value's SHA-256."""
    return F.unhex(F.substring(F.sha2("value", 256), 1, 32))


def _taken_back(batch: DataFrame, marked: DataFrame) -> DataFrame:
    """``value, change``: what the resends that were not known before take back from the counts of their value."""
    taken_back = marked.where("resend AND coalesce(counted, true)").groupBy("digest").agg((-F.count(F.lit(1))).alias("change"))
    # Only a new record can make an older one a resend, so the batch holds the value of each.
    values = batch.select(_digest().alias("digest"), "value").join(taken_back, "digest")
    return values.groupBy("digest").agg(F.any_value("value").alias("value"), F.any_value("change").alias("change")).drop("digest")


def start_counts_without_resends(log_stream: DataFrame, folder: str, partitions: list[int], stop_words: DataFrame,
                                 resend_seconds: int = RESEND_SECONDS) -> StreamingQuery:
    """Count everything available now; ``folder`` keeps count tables, state and checkpoint.

    ``partitions`` are the log partitions to expect; nothing is forgotten before each of them has been
    read.  Within a partition, records must arrive in the order of their log time.
    """
    window = resend_seconds * 1_000_000

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        state = BatchState(spark, folder, batch_id)
        arrived = batch.select(_digest().alias("digest"), F.unix_micros("log_time").alias("at"), "log_offset", "log_partition",
                               F.lit(None).cast("boolean").alias("counted"))
        marked = state.leave("marked", mark_resends(state.before("recent", RECENT).unionByName(arrived), window))

        read = marked.where("counted IS NULL").select("log_partition", "at").unionByName(state.before("newest", "log_partition INT, at BIGINT"))
        newest = state.leave("newest", read.groupBy("log_partition").agg(F.max("at").alias("at")))
        reached = {row.log_partition: row.at for row in newest.collect()}  # one row for each log partition
        kept = marked.where("digest IS NOT NULL").withColumn("counted", ~F.col("resend")).select("digest", "at", "log_offset", "log_partition", "counted")
        if reached and set(partitions) <= set(reached):
            kept = kept.where(F.col("at") >= min(reached.values()) - window)
        state.leave("recent", kept)

        # Every record counts 1 at first, so that only the values of resends have to be looked up.
        changes = batch.select("value", F.lit(1).cast("bigint").alias("change")).unionByName(state.leave("taken_back", _taken_back(batch, marked)))
        decoded = decode_log(changes, keep=("change",), fields=("event_time", "user_id", "message"))
        keys = {"word": remove_stop_words(decoded.select("change", F.explode(tokens(F.col("message"))).alias("word")), stop_words).withColumnRenamed("word", "group_key"),
                "month": decoded.select("change", month_key(F.col("event_time")).alias("group_key")),
                "user": decoded.select("change", F.col("user_id").alias("group_key"))}
        for metric, rows in keys.items():
            table = _table(spark, folder, metric)
            table.apply_batch(rows.groupBy("group_key").agg(F.sum("change").alias("count")), batch_id)
            if batch_id and batch_id % COMPACT_EVERY == 0:
                table.compact(batch_id)

    return (log_stream.writeStream.foreachBatch(sink).option("checkpointLocation", f"{folder.rstrip('/')}/checkpoint")
            .trigger(availableNow=True).start())


def counts_without_resends(spark: SparkSession, folder: str) -> DataFrame:
    """``metric, group_key, count`` of the stored tables."""
    parts = [_table(spark, folder, metric).snapshot().select(F.lit(metric).alias("metric"), "group_key", "count") for metric in METRICS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).where("count != 0")


# The same result in SQL (DuckDB dialect).
COUNTS_WITHOUT_RESENDS_SQL = f"""WITH {TOKENS_CTE},
firsts AS (
  SELECT log_offset FROM message_log
  QUALIFY value IS NULL OR coalesce(log_time - lag(log_time) OVER (PARTITION BY value ORDER BY log_time, log_offset) > INTERVAL 10 MINUTE, true)
)
SELECT 'word' AS metric, word AS group_key, count(*) AS count FROM kept SEMI JOIN firsts USING (log_offset) GROUP BY word
UNION ALL SELECT 'month', month, count(*) FROM messages SEMI JOIN firsts USING (log_offset) GROUP BY month
UNION ALL SELECT 'user', user_id, count(*) FROM messages SEMI JOIN firsts USING (log_offset) GROUP BY user_id"""
