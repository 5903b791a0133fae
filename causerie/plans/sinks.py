"""Merging delivered sink batches into keyed count tables.

``sink_batches`` holds what streaming count queries handed to their sinks:
one row per key per delivery, with the checkpoint (which owns one table),
the batch id and the attempt (1 for a redelivery after a restart).  Word and
month queries deliver running totals, merged by *replacing*; the user query
delivers per-batch counts, merged by *adding*, each batch id once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from causerie import tables
from causerie.operators.keyed_table import ADD, REPLACE, KeyedCountTable
from causerie.session import scratch_dir

REPLACE_QUERIES = ("word_counts", "monthly_counts")
ADD_QUERIES = ("user_counts",)


def merge_deliveries(spark: SparkSession, deliveries: DataFrame, path: str, mode: str) -> DataFrame:
    """Apply deliveries (``checkpoint, batch_id, attempt, group_key, count``)
    to one keyed table per checkpoint; return ``checkpoint, group_key, count``."""
    table = KeyedCountTable(spark, path, key="group_key", mode=mode, table_cols=("checkpoint",))
    table.apply_deliveries(deliveries.select("checkpoint", "batch_id", "attempt", "group_key", "count"))
    return table.snapshot().select("checkpoint", "group_key", "count")


def _deliveries(spark: SparkSession, data_dir: str, queries: tuple[str, ...]) -> DataFrame:
    rows = tables.read_table(spark, data_dir, tables.SINK_BATCHES)
    return rows.where(F.col("query_name").isin(*queries))


def merge_history(deliveries: DataFrame) -> DataFrame:
    """What each merged batch did to its checkpoint's table.

    ``checkpoint, batch_id, query_name, inserted_keys, updated_keys,
    table_keys, table_total``; the last two are the table's keys and summed
    counts after the merge.  Every key's change is taken from its own previous
    batch, so no version of a table is ever built; the running sums go over
    one row per batch.
    """
    batch = ["checkpoint", "batch_id"]
    first = deliveries.groupBy(*batch).agg(F.min("attempt").alias("attempt"))
    merged = deliveries.join(first, [*batch, "attempt"])
    before = F.lag("count").over(Window.partitionBy("checkpoint", "group_key").orderBy("batch_id"))
    replaced = F.when(F.col("query_name").isin(*REPLACE_QUERIES), F.col("_before"))
    changes = merged.withColumn("_before", before).groupBy(*batch, "query_name").agg(
        F.count(F.when(F.col("_before").isNull(), 1)).alias("inserted_keys"),
        F.count("_before").alias("updated_keys"),
        F.sum(F.col("count") - F.coalesce(replaced, F.lit(0))).alias("_change"))
    so_far = Window.partitionBy("checkpoint").orderBy("batch_id")
    return changes.select(*batch, "query_name", "inserted_keys", "updated_keys",
                          F.sum("inserted_keys").over(so_far).alias("table_keys"),
                          F.sum("_change").over(so_far).alias("table_total"))


def run_sink_merge_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_history(tables.read_table(spark, data_dir, tables.SINK_BATCHES))


def run_sink_replace_merge(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    path = out or scratch_dir(spark, "replace-merge")
    return merge_deliveries(spark, _deliveries(spark, data_dir, REPLACE_QUERIES), path, REPLACE)


def run_sink_additive_merge(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    path = out or scratch_dir(spark, "additive-merge")
    return merge_deliveries(spark, _deliveries(spark, data_dir, ADD_QUERIES), path, ADD)


# -- Equivalent SQL (DuckDB), compared with the jobs above in the tests ------

SINK_REPLACE_MERGE_SQL = """
SELECT checkpoint, group_key, arg_max(count, batch_id) AS count
FROM sink_batches WHERE query_name IN ('word_counts', 'monthly_counts')
GROUP BY checkpoint, group_key"""

SINK_ADDITIVE_MERGE_SQL = """
SELECT checkpoint, group_key, CAST(sum(count) AS BIGINT) AS count
FROM (SELECT DISTINCT checkpoint, batch_id, group_key, count FROM sink_batches
      WHERE query_name = 'user_counts')
GROUP BY checkpoint, group_key"""

SINK_MERGE_HISTORY_SQL = """
WITH merged AS (SELECT DISTINCT checkpoint, query_name, batch_id, group_key, count FROM sink_batches),
versions AS (SELECT DISTINCT checkpoint, query_name, batch_id FROM merged),
stored AS (
  SELECT v.checkpoint, v.query_name, v.batch_id, m.group_key, min(m.batch_id) AS first_batch, max(m.batch_id) AS last_batch,
         CASE WHEN v.query_name = 'user_counts' THEN sum(m.count) ELSE arg_max(m.count, m.batch_id) END AS count
  FROM versions v JOIN merged m ON m.checkpoint = v.checkpoint AND m.batch_id <= v.batch_id
  GROUP BY v.checkpoint, v.query_name, v.batch_id, m.group_key
)
SELECT checkpoint, batch_id, query_name, count(*) FILTER (first_batch = batch_id) AS inserted_keys,
       count(*) FILTER (last_batch = batch_id AND first_batch < batch_id) AS updated_keys,
       count(*) AS table_keys, CAST(sum(count) AS BIGINT) AS table_total
FROM stored GROUP BY checkpoint, batch_id, query_name"""
