"""Who wrote a message, as they were called at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from causerie.functions.dates import parse_event_time
from causerie.operators.asof import as_of
from causerie.plans.common import DECODED_LOG_CTE, decoded_log, members
from causerie.plans.reports import display_name
from causerie.sources.members import members_by_join

JOIN_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def message_authors(messages: DataFrame, member_rows: DataFrame) -> DataFrame:
    """``log_offset, user_id, event_time, display_name, nickname, roles, joined_at`` of every message with a user.

    A user who leaves and joins again has several member rows.  The one that
    counts is the latest that the user had joined by when the message was written, so a
    later join never renames an old message.  Messages from before the first join, without a time, or
    by users who were never members have no member row and show the user id.
    """
    joined = F.when(F.col("joined_at").rlike(JOIN_TIME), F.unix_micros(parse_event_time(F.col("joined_at"))))
    known = members_by_join(member_rows).withColumn("at", joined).where(F.col("at").isNotNull())
    written = messages.where(F.col("user_id").isNotNull()).select("log_offset", "user_id", "event_time", F.unix_micros("event_time").alias("at"))
    found = as_of(written, known.withColumnRenamed("member_id", "user_id"), ["user_id"], "at", "member")
    return found.select("log_offset", "user_id", "event_time",
                        display_name(F.col("member.nickname"), F.col("member.member_name"), F.col("user_id")).alias("display_name"),
                        "member.nickname", "member.roles", "member.joined_at")


def run_message_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    return message_authors(decoded_log(spark, data_dir, fields=("event_time", "user_id")), members(spark, data_dir))


# The same result in SQL (DuckDB dialect).
MESSAGE_AUTHORS_SQL = f"""WITH {DECODED_LOG_CTE},
joins AS (
  SELECT *, try_strptime(joined_at, '%Y-%m-%d %H:%M:%S') AS known_from FROM guild_members
  WHERE regexp_full_match(joined_at, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
  QUALIFY row_number() OVER (PARTITION BY member_id, joined_at ORDER BY member_name, nickname NULLS LAST, roles NULLS LAST) = 1
)
SELECT log_offset, user_id, event_time, coalesce(nickname, member_name, user_id) AS display_name, nickname, roles, joined_at
FROM decoded ASOF LEFT JOIN joins ON user_id = member_id AND event_time >= known_from WHERE user_id IS NOT NULL"""
