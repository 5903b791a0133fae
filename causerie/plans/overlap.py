"""Users that servers have in common, from stored summaries of who writes where."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from causerie.plans.common import DECODED_LOG_CTE, decoded_log
from causerie.session import scratch_dir

LOG_SKETCH_SIZE = 14  # 16,384 hashes a server: counts are off by less than 1% in two of three cases, and hardly ever by 4%


def server_users(messages: DataFrame) -> DataFrame:
    """``server_id, users``: a set sketch of the users who have written on each server, at most 128 KB large."""
    written = messages.where("server_id IS NOT NULL AND user_id IS NOT NULL")
    # Sketches skip empty text, and an empty id is a user like any other.
    return written.groupBy("server_id").agg(F.theta_sketch_agg(F.concat(F.lit("u"), "user_id"), LOG_SKETCH_SIZE).alias("users"))


def merged_users(summaries: DataFrame) -> DataFrame:
    """One sketch per server of ``summaries`` made from several logs; users in more than one of them count once."""
    return summaries.groupBy("server_id").agg(F.theta_union_agg("users", LOG_SKETCH_SIZE).alias("users"))


def shared_users(summaries: DataFrame) -> DataFrame:
    """``server_a, server_b, shared_users, all_users`` for each two servers, also those that share nobody.

    The result has a row for each pair, so the summaries, one row per server, meet in pairs; messages and users do not.
    """
    a = summaries.select(F.col("server_id").alias("server_a"), F.col("users").alias("_a"))
    b = summaries.select(F.col("server_id").alias("server_b"), F.col("users").alias("_b"))
    return a.join(b, F.col("server_a") < F.col("server_b")).select(
        "server_a", "server_b", F.theta_sketch_estimate(F.theta_intersection("_a", "_b")).alias("shared_users"),
        F.theta_sketch_estimate(F.theta_union("_a", "_b", LOG_SKETCH_SIZE)).alias("all_users"))


def run_server_shared_users(spark: SparkSession, data_dir: str, summaries: str | None = None) -> DataFrame:
    """Add the log's summaries to those in the folder ``summaries`` (a fresh one if not given) and compare the servers."""
    path = summaries or scratch_dir(spark, "server-users")
    server_users(decoded_log(spark, data_dir, fields=("server_id", "user_id"))).write.mode("append").parquet(path)
    return shared_users(merged_users(spark.read.parquet(path)))


# The exact numbers in SQL (DuckDB dialect).
SHARED_USERS_SQL = f"""WITH {DECODED_LOG_CTE},
written AS (SELECT DISTINCT server_id, user_id FROM decoded WHERE server_id IS NOT NULL AND user_id IS NOT NULL),
sizes AS (SELECT server_id, count(*) AS n FROM written GROUP BY server_id),
common AS (SELECT a.server_id AS server_a, b.server_id AS server_b, count(*) AS n
           FROM written a JOIN written b ON a.user_id = b.user_id AND a.server_id < b.server_id GROUP BY ALL)
SELECT a.server_id AS server_a, b.server_id AS server_b, coalesce(c.n, 0) AS shared_users, a.n + b.n - coalesce(c.n, 0) AS all_users
FROM sizes a JOIN sizes b ON a.server_id < b.server_id LEFT JOIN common c ON c.server_a = a.server_id AND c.server_b = b.server_id"""
