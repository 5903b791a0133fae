"""The running counters: words, months and users over the message log stream.

Three streaming queries read the same log, each with its own checkpoint and
its own keyed table (:class:`causerie.operators.keyed_table.KeyedCountTable`):

* words  -- tokens minus stop words, a stateful ``groupBy(word).count()`` in
  update mode: each micro-batch emits the all-time total of every word it
  touched, and the sink *replaces* those keys;
* months -- a stateful ``groupBy(month).count()`` in update mode, replaced the
  same way; a record years late still counts in its own month;
* users  -- no streaming state: each micro-batch is counted on its own and
  *added* to the stored table under its batch id, so a total is never added
  to a total and a batch is applied once.

All three decode permissively, so a record counts however broken it is, and
watermark the event time by ten minutes.  The watermark evicts nothing here,
because no key is the event time: counts are all-time.

Every sink write is keyed by the micro-batch id, so a batch replayed after a
restart changes nothing, and the checkpoints let each query resume where it
stopped.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from causerie.functions.dates import month_key
from causerie.functions.text import tokens
from causerie.operators.keyed_table import ADD, REPLACE, KeyedCountTable
from causerie.session import scratch_dir
from causerie.sources.log import decode_log
from causerie.sources.stopwords import remove_stop_words

WATERMARK_DELAY = "10 minutes"
METRICS = ("word", "month", "user")
MODES = {"word": REPLACE, "month": REPLACE, "user": ADD}


@dataclass
class CounterLayout:
    """Where a counter keeps its table and its checkpoint."""
    tables_root: str
    checkpoints_root: str

    def table_path(self, metric: str) -> str:
        return f"{self.tables_root.rstrip('/')}/{metric}_counts"

    def checkpoint_path(self, metric: str) -> str:
        return f"{self.checkpoints_root.rstrip('/')}/{metric}_counts"

    def table(self, spark: SparkSession, metric: str) -> KeyedCountTable:
        return KeyedCountTable(spark, self.table_path(metric), key="group_key", mode=MODES[metric])


def _decoded(log_stream: DataFrame, *fields: str) -> DataFrame:
    return decode_log(log_stream, keep=(), fields=("event_time", *fields)).withWatermark("event_time", WATERMARK_DELAY)


def word_totals(log_stream: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Streaming running totals per kept word (``group_key, count``)."""
    t = _decoded(log_stream, "message").select(F.explode(tokens(F.col("message"))).alias("word"))
    kept = remove_stop_words(t, stop_words)
    return kept.groupBy(F.col("word").alias("group_key")).agg(F.count(F.lit(1)).alias("count"))


def month_totals(log_stream: DataFrame) -> DataFrame:
    """Streaming running totals per UTC month (``group_key, count``)."""
    m = _decoded(log_stream).select(month_key(F.col("event_time")).alias("group_key"))
    return m.groupBy("group_key").agg(F.count(F.lit(1)).alias("count"))


def user_rows(log_stream: DataFrame) -> DataFrame:
    """One row per record with its ``group_key`` = user id (no aggregation)."""
    return _decoded(log_stream, "user_id").select(F.col("user_id").alias("group_key"))


COMPACT_EVERY = 50


def _replace_sink(table: KeyedCountTable, compact_every: int):
    def sink(batch: DataFrame, batch_id: int) -> None:
        table.apply_batch(batch, batch_id)
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            table.compact(batch_id)
    return sink


def _add_sink(table: KeyedCountTable, compact_every: int):
    def sink(batch: DataFrame, batch_id: int) -> None:
        per_batch = batch.groupBy("group_key").agg(F.count(F.lit(1)).alias("count"))
        table.apply_batch(per_batch, batch_id)
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            table.compact(batch_id)
    return sink


def start_counters(spark: SparkSession, log_stream: DataFrame, stop_words: DataFrame,
                   layout: CounterLayout, metrics: tuple[str, ...] = METRICS,
                   available_now: bool = True, processing_time: str | None = None,
                   name_prefix: str = "", compact_every: int = COMPACT_EVERY) -> list[StreamingQuery]:
    """Start one streaming query per metric over ``log_stream``.

    Every ``compact_every`` micro-batches a sink folds its table into a
    compact commit, so reading the table does not slow down as batches pile up.
    """
    queries = []
    for metric in metrics:
        table = layout.table(spark, metric)
        if metric == "word":
            df, mode, sink = word_totals(log_stream, stop_words), "update", _replace_sink(table, compact_every)
        elif metric == "month":
            df, mode, sink = month_totals(log_stream), "update", _replace_sink(table, compact_every)
        elif metric == "user":
            df, mode, sink = user_rows(log_stream), "append", _add_sink(table, compact_every)
        else:
            raise ValueError(f"unknown metric {metric!r}")
        writer = (df.writeStream.outputMode(mode).foreachBatch(sink)
                  .option("checkpointLocation", layout.checkpoint_path(metric))
                  .queryName(f"{name_prefix}{metric}_counts"))
        if processing_time:
            writer = writer.trigger(processingTime=processing_time)
        elif available_now:
            writer = writer.trigger(availableNow=True)
        queries.append(writer.start())
    return queries


def await_all(queries: list[StreamingQuery], poll_seconds: float = 0.2,
              timeout_seconds: float | None = None) -> None:
    """Wait until every query ends; stop all of them as soon as one fails."""
    deadline = None if timeout_seconds is None else time.monotonic() + timeout_seconds
    try:
        while any(q.isActive for q in queries):
            for q in queries:
                if q.exception() is not None:
                    raise RuntimeError(f"streaming query {q.name} failed") from q.exception()
            if deadline is not None and time.monotonic() > deadline:
                raise TimeoutError("streaming queries did not finish in time")
            time.sleep(poll_seconds)
        for q in queries:
            if q.exception() is not None:
                raise RuntimeError(f"streaming query {q.name} failed") from q.exception()
    except BaseException:
        for q in queries:
            q.stop()
        raise


def run_counters(spark: SparkSession, log_stream: DataFrame, stop_words: DataFrame,
                 layout: CounterLayout, metrics: tuple[str, ...] = METRICS,
                 timeout_seconds: float | None = None, compact_every: int = COMPACT_EVERY) -> None:
    """Run the counters over everything available now, then return."""
    await_all(start_counters(spark, log_stream, stop_words, layout, metrics, compact_every=compact_every),
              timeout_seconds=timeout_seconds)


def store_batch_counts(spark: SparkSession, messages: DataFrame, stop_words: DataFrame,
                       layout: CounterLayout, batch_id: int = 0) -> None:
    """Count decoded messages in batch and store them in the three tables.

    The batch counterpart of the counters: word and month totals are applied
    as running totals, user counts as one batch's counts, all under
    ``batch_id``.
    """
    from causerie.plans.activity import rollup_counts, user_monthly_counts
    from causerie.plans.common import kept_token_rows
    from causerie.plans.words import word_counts
    words = word_counts(kept_token_rows(messages, stop_words, [])).withColumnRenamed("word", "group_key")
    layout.table(spark, "word").apply_batch(words, batch_id)
    # Months and users both roll up one small (user, month) aggregate, stored
    # so that the log is decoded once for the two tables.
    path = f"{scratch_dir(spark, 'user-months')}/counts"
    user_monthly_counts(messages).write.parquet(path)
    pairs = spark.read.parquet(path)
    layout.table(spark, "month").apply_batch(
        rollup_counts(pairs, "month").withColumnRenamed("month", "group_key"), batch_id)
    layout.table(spark, "user").apply_batch(
        rollup_counts(pairs, "user_id").withColumnRenamed("user_id", "group_key"), batch_id)


def stored_counts(spark: SparkSession, layout: CounterLayout, metric: str) -> DataFrame:
    """The stored table of one counter: ``group_key, count``."""
    return layout.table(spark, metric).snapshot()


def all_stored_counts(spark: SparkSession, layout: CounterLayout,
                      metrics: tuple[str, ...] = METRICS) -> DataFrame:
    """``metric, group_key, count`` over the stored tables."""
    parts = [stored_counts(spark, layout, m).select(F.lit(m).alias("metric"), "group_key", "count")
             for m in metrics]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def batch_updates(spark: SparkSession, layout: CounterLayout,
                  metrics: tuple[str, ...] = METRICS) -> DataFrame:
    """What each micro-batch handed to each sink: ``metric, batch_id, group_key, count``.

    For words and months these are the touched keys with their new running
    totals; for users, the batch's own counts.
    """
    parts = [layout.table(spark, m).stored_rows().where(~F.col("commit").startswith("c"))
             .select(F.lit(m).alias("metric"), "batch_id", "group_key", "count") for m in metrics]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- Equivalent SQL (DuckDB): the stored tables equal the batch counts -------

def _all_counts_sql() -> str:
    from causerie.plans.common import TOKENS_CTE
    return f"""WITH {TOKENS_CTE}
SELECT 'word' AS metric, word AS group_key, count FROM word_counts
UNION ALL SELECT 'month', month, count(*) FROM messages GROUP BY month
UNION ALL SELECT 'user', user_id, count(*) FROM messages GROUP BY user_id"""


ALL_COUNTS_SQL = _all_counts_sql()
