"""Message counts by month, user, server and their combinations.

All of them count log records, including resent and undecodable ones: a
record whose payload cannot be read still counts, under NULL keys.  Months are
``yyyy-MM`` in UTC unless a zone is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from causerie.functions.dates import month_key, utc_hour, utc_weekday
from causerie.operators.counting import count_by, distinct_count_by
from causerie.plans.common import DECODED_LOG_CTE, decoded_log


def with_month(messages: DataFrame, zone: str = "UTC") -> DataFrame:
    return messages.withColumn("month", month_key(F.col("event_time"), zone))


def monthly_counts(messages: DataFrame, zone: str = "UTC") -> DataFrame:
    """``month, count``; NULL event times form one NULL month."""
    return count_by(with_month(messages, zone).select("month"), "month")


def user_counts(messages: DataFrame) -> DataFrame:
    """``user_id, count``; NULL users form one group."""
    return count_by(messages.select("user_id"), "user_id")


def user_monthly_counts(messages: DataFrame) -> DataFrame:
    return count_by(with_month(messages).select("user_id", "month"), "user_id", "month")


def rollup_counts(user_month: DataFrame, key: str) -> DataFrame:
    """``key, count`` summed from ``user_monthly_counts``.

    Reports that need counts by user *and* by month derive both from one
    (user, month) aggregate, so the log is decoded and shuffled once and both
    roll-ups reuse that exchange.
    """
    return user_month.groupBy(key).agg(F.sum("count").cast("bigint").alias("count"))


def user_server_counts(messages: DataFrame) -> DataFrame:
    return count_by(messages.select("user_id", "server_id"), "user_id", "server_id")


def channel_counts(messages: DataFrame) -> DataFrame:
    """``server_id, channel, count``: where the traffic is, NULL as its own group."""
    return count_by(messages.select("server_id", "channel"), "server_id", "channel")


def hourly_activity(messages: DataFrame) -> DataFrame:
    """``weekday, hour, count``: when the community writes (UTC, ISO weekday).

    Records without a usable date cannot be placed and are left out.
    """
    dated = messages.where(F.col("event_time").isNotNull())
    return count_by(dated.select(utc_weekday(F.col("event_time")).alias("weekday"),
                                 utc_hour(F.col("event_time")).alias("hour")), "weekday", "hour")


def monthly_attachments(messages: DataFrame) -> DataFrame:
    """``month, messages, with_attachments``: how many messages carry a file."""
    m = with_month(messages).select(
        "month", (F.col("attachments").isNotNull() & (F.col("attachments") != "")).cast("int").alias("_att"))
    return m.groupBy("month").agg(F.count(F.lit(1)).alias("messages"),
                                  F.sum("_att").cast("bigint").alias("with_attachments"))


def server_monthly_counts(messages: DataFrame) -> DataFrame:
    """``server_id, month, server_name, count``; the name is that of the group's
    record with the greatest log offset (NULL when that record has none)."""
    names = with_month(messages).groupBy("server_id", "month", "server_name").agg(
        F.max("log_offset").alias("_last"), F.count(F.lit(1)).alias("_count"))
    return (names.groupBy("server_id", "month")
            .agg(F.max(F.struct("_last", "server_name")).alias("_newest"), F.sum("_count").alias("count"))
            .select("server_id", "month", F.col("_newest.server_name").alias("server_name"), "count"))


def monthly_active_users(messages: DataFrame) -> DataFrame:
    """``month, active_users, messages`` over records with a user."""
    m = with_month(messages).where(F.col("user_id").isNotNull()).select("month", "user_id")
    return distinct_count_by(m, ["month"], "user_id", "active_users", rows_name="messages")


def user_activity_span(messages: DataFrame) -> DataFrame:
    """``user_id, first_seen, last_seen, active_months, messages``.

    Aggregates by (user, month) first, so the distinct month count needs no
    separate pass.
    """
    m = with_month(messages).where(F.col("user_id").isNotNull())
    per_month = m.groupBy("user_id", "month").agg(
        F.min("event_time").alias("_first"), F.max("event_time").alias("_last"),
        F.count(F.lit(1)).alias("_rows"))
    return per_month.groupBy("user_id").agg(
        F.min("_first").alias("first_seen"), F.max("_last").alias("last_seen"),
        F.count("month").alias("active_months"), F.sum("_rows").alias("messages"))


def run_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_counts(decoded_log(spark, data_dir, fields=("event_time",)))


def run_monthly_counts_in_zone(spark: SparkSession, data_dir: str,
                               zone: str = "Europe/Paris") -> DataFrame:
    return monthly_counts(decoded_log(spark, data_dir, fields=("event_time",)), zone)


def run_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_counts(decoded_log(spark, data_dir, fields=("user_id",)))


def run_user_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_monthly_counts(decoded_log(spark, data_dir, fields=("event_time", "user_id")))


def run_user_server_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_server_counts(decoded_log(spark, data_dir, fields=("user_id", "server_id")))


def run_channel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel_counts(decoded_log(spark, data_dir, fields=("server_id", "channel")))


def run_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_activity(decoded_log(spark, data_dir, fields=("event_time",)))


def run_monthly_attachments(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_attachments(decoded_log(spark, data_dir, fields=("event_time", "attachments")))


def run_server_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return server_monthly_counts(decoded_log(spark, data_dir, fields=("event_time", "server_id", "server_name")))


def run_monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_active_users(decoded_log(spark, data_dir, fields=("event_time", "user_id")))


def run_user_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_activity_span(decoded_log(spark, data_dir, fields=("event_time", "user_id")))


# -- Equivalent SQL (DuckDB), compared with the jobs above in the tests ------

MONTHLY_COUNTS_SQL = f"""WITH {DECODED_LOG_CTE}
SELECT month, count(*) AS count FROM messages GROUP BY month"""

# Months as seen in Europe/Paris (the default zone of the zoned count).
MONTHLY_COUNTS_PARIS_SQL = f"""WITH {DECODED_LOG_CTE}
SELECT strftime(timezone('Europe/Paris', timezone('UTC', event_time)), '%Y-%m') AS month,
       count(*) AS count
FROM messages GROUP BY 1"""

USER_COUNTS_SQL = f"""WITH {DECODED_LOG_CTE}
SELECT user_id, count(*) AS count FROM messages GROUP BY user_id"""

USER_MONTHLY_COUNTS_SQL = f"""WITH {DECODED_LOG_CTE}
SELECT user_id, month, count(*) AS count FROM messages GROUP BY user_id, month"""

USER_SERVER_COUNTS_SQL = f"""WITH {DECODED_LOG_CTE}
SELECT user_id, server_id, count(*) AS count FROM messages GROUP BY user_id, server_id"""

CHANNEL_COUNTS_SQL = f"""WITH {DECODED_LOG_CTE}
SELECT server_id, channel, count(*) AS count FROM messages GROUP BY server_id, channel"""

HOURLY_ACTIVITY_SQL = f"""WITH {DECODED_LOG_CTE}
SELECT CAST(isodow(event_time) AS INTEGER) AS weekday, CAST(hour(event_time) AS INTEGER) AS hour,
       count(*) AS count
FROM messages WHERE event_time IS NOT NULL GROUP BY 1, 2"""

MONTHLY_ATTACHMENTS_SQL = f"""WITH {DECODED_LOG_CTE}
SELECT month, count(*) AS messages,
       CAST(sum(CASE WHEN attachments IS NOT NULL AND attachments <> '' THEN 1 ELSE 0 END) AS BIGINT)
         AS with_attachments
FROM messages GROUP BY month"""

SERVER_MONTHLY_COUNTS_SQL = f"""WITH {DECODED_LOG_CTE}
SELECT server_id, month, (list(server_name ORDER BY log_offset DESC))[1] AS server_name,
       count(*) AS count
FROM messages GROUP BY server_id, month"""

MONTHLY_ACTIVE_USERS_SQL = f"""WITH {DECODED_LOG_CTE}
SELECT month, count(DISTINCT user_id) AS active_users, count(*) AS messages
FROM messages WHERE user_id IS NOT NULL GROUP BY month"""

USER_ACTIVITY_SPAN_SQL = f"""WITH {DECODED_LOG_CTE}
SELECT user_id, min(event_time) AS first_seen, max(event_time) AS last_seen,
       count(DISTINCT month) AS active_months, count(*) AS messages
FROM messages WHERE user_id IS NOT NULL GROUP BY user_id"""
