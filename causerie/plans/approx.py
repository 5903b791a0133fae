"""Approximate answers for very large logs: heavy hitters and distinct counts.

Each query states its error bound; the estimates come from mergeable
summaries and sketches, so the shuffle volume does not grow with the number
of distinct words or users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from causerie.operators.summaries import approx_distinct
from causerie.operators.topk import top_k
from causerie.plans.activity import with_month
from causerie.plans.common import decoded_log, kept_token_rows, stop_words

TRACKED_ITEMS = 8192


def approx_top(values: DataFrame, column: str, k: int, tracked: int = TRACKED_ITEMS) -> DataFrame:
    """``rank, <column>, estimate``: the k values with the largest estimates.

    Spark's frequent-items sketch keeps up to ``tracked`` values and combines
    before the shuffle; an estimate is off by at most 3.5/tracked of all
    values.  More than k values are asked for, so that equal estimates rank
    by value.
    """
    found = values.where(F.col(column).isNotNull()).agg(
        F.expr(f"approx_top_k(`{column}`, {min(tracked // 2, 10 * k + 100)}, {tracked})").alias("found"))
    estimates = found.select(F.inline("found")).select(F.col("item").alias(column), F.col("count").alias("estimate"))
    return top_k(estimates, k, [F.col("estimate").desc(), F.col(column).asc()]).select("rank", column, "estimate")


def approx_distinct_users_by_month(messages: DataFrame, lg_config_k: int = 14) -> DataFrame:
    m = with_month(messages).where(F.col("user_id").isNotNull())
    return m.groupBy("month").agg(approx_distinct("user_id", lg_config_k).cast("bigint").alias("estimate"))


def approx_distinct_words(kept_tokens: DataFrame, lg_config_k: int = 16) -> DataFrame:
    return kept_tokens.agg(F.coalesce(approx_distinct("word", lg_config_k), F.lit(0))
                           .cast("bigint").alias("estimate"))


def run_approx_top_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    kept = kept_token_rows(decoded_log(spark, data_dir, keep=(), fields=("message",)), stop_words(spark, data_dir), [])
    return approx_top(kept, "word", k)


def run_approx_top_users(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return approx_top(decoded_log(spark, data_dir, keep=(), fields=("user_id",)), "user_id", k)


def run_approx_distinct_users_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_users_by_month(decoded_log(spark, data_dir, keep=(), fields=("event_time", "user_id")))


def run_approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = kept_token_rows(decoded_log(spark, data_dir, keep=(), fields=("message",)), stop_words(spark, data_dir), [])
    return approx_distinct_words(kept)
