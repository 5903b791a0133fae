"""Conversations reported as they end, and answers to mentions, while the log is read.

Both take the log in settled time ranges (:mod:`causerie.streaming.settled`), so what they report
never has to be taken back.  Their state holds open conversations and mentions without an answer only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from causerie.operators.asof import as_of
from causerie.plans.community import SILENCE_SECONDS, conversation_slots, conversations, mentioned_ids, with_start
from causerie.plans.quality import LATE_CTE
from causerie.streaming.settled import BatchState, after_last_batch, start_settled

ANSWER_DAYS = 7
DAY_MICROS = 86_400_000_000
SLOT_SCHEMA = "server_id STRING, channel STRING, slot BIGINT, user_id STRING, first BIGINT, last BIGINT, messages BIGINT"
MENTION_SCHEMA = "log_offset BIGINT, user_id STRING, mentioned_id STRING, mentioned_at TIMESTAMP, server_id STRING, channel STRING"


def start_conversations(log_stream: DataFrame, folder: str, partitions: list[int], gap_seconds: int = SILENCE_SECONDS) -> StreamingQuery:
    """Report each conversation to ``folder`` once its channel has been silent for more than ``gap_seconds``.

    An open conversation is kept as one row for each of its users.  See :func:`ended_conversations` for the result.
    """
    gap = gap_seconds * 1_000_000

    def step(settled: DataFrame, horizon: int | None, state: BatchState) -> None:
        slots = state.before("open", SLOT_SCHEMA).unionByName(conversation_slots(settled, gap).select("server_id", "channel", "slot", "user_id", "first", "last", "messages"))
        marked = state.leave("talks", with_start(slots, gap))
        over = F.col("ended") + gap < F.lit(horizon).cast("bigint")
        state.report("ended", conversations(marked).where(over))
        still = marked.where(~F.coalesce(over, F.lit(False)))
        state.leave("open", still.groupBy("server_id", "channel", "started", "ended", "user_id").agg(F.min("slot").alias("slot"), F.sum("messages").alias("messages"))
                    .select("server_id", "channel", "slot", "user_id", F.col("started").alias("first"), F.col("ended").alias("last"), "messages"))

    return start_settled(log_stream, step, folder, partitions, ("server_id", "channel", "user_id"))


def ended_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """``server_id, channel, started_at, ended_at, messages, users`` of every conversation reported so far."""
    return spark.read.parquet(f"{folder.rstrip('/')}/ended").select(
        "server_id", "channel", F.timestamp_micros("started").alias("started_at"), F.timestamp_micros("ended").alias("ended_at"), "messages", "users")


def mentions(records: DataFrame) -> DataFrame:
    """Who mentions whom in a channel: once for each record and mentioned user, oneself left out."""
    named = records.where("user_id IS NOT NULL AND server_id IS NOT NULL AND channel IS NOT NULL")
    return (named.select("log_offset", "user_id", F.explode(F.array_distinct(mentioned_ids())).alias("mentioned_id"),
                         F.col("event_time").alias("mentioned_at"), "server_id", "channel").where("mentioned_id != user_id"))


def first_answers(asked: DataFrame, records: DataFrame) -> DataFrame:
    """``asked`` mentions with ``answer``, the first later record that the mentioned user writes in the channel."""
    key = ["server_id", "channel", "mentioned_id"]
    answers = records.select("server_id", "channel", F.col("user_id").alias("mentioned_id"), (-F.unix_micros("event_time")).alias("back"),
                             (-F.col("log_offset")).alias("offset"))
    return as_of(asked.withColumn("back", -F.unix_micros("mentioned_at")), answers, key, "back", "answer", or_equal=False).drop("back")


def _in_time(answer_days: int) -> Column:
    return -F.col("answer.back") - F.unix_micros("mentioned_at") <= answer_days * DAY_MICROS


def start_mention_replies(log_stream: DataFrame, folder: str, partitions: list[int], answer_days: int = ANSWER_DAYS) -> StreamingQuery:
    """Report each mention once its answer has settled; a mention without one is forgotten after ``answer_days``."""

    def step(settled: DataFrame, horizon: int | None, state: BatchState) -> None:
        asked = state.before("unanswered", MENTION_SCHEMA).unionByName(mentions(settled))
        found = state.leave("asked", first_answers(asked, settled))
        state.report("answered", found.where(_in_time(answer_days)))
        waits = F.unix_micros("mentioned_at") + answer_days * DAY_MICROS >= F.lit(horizon).cast("bigint")
        state.leave("unanswered", found.where(F.col("answer").isNull() & F.coalesce(waits, F.lit(True))).drop("answer"))

    return start_settled(log_stream, step, folder, partitions, ("server_id", "channel", "user_id", "message"))


def mention_replies(spark: SparkSession, folder: str, answer_days: int = ANSWER_DAYS) -> DataFrame:
    """``log_offset, user_id, mentioned_id, mentioned_at, answer_offset, answered_at, wait_seconds`` so far.

    Answers among the records that have not settled yet are included; they may still change.
    """
    state = after_last_batch(spark, folder)
    settled = spark.read.parquet(f"{state.folder}/answered").drop("batch")
    recent = state.before("unsettled", "log_offset BIGINT, event_time TIMESTAMP, server_id STRING, channel STRING, user_id STRING, message STRING")
    asked = state.before("unanswered", MENTION_SCHEMA).unionByName(mentions(recent))
    found = settled.unionByName(first_answers(asked, recent).where(_in_time(answer_days)))
    answered = -F.col("answer.back")
    return found.select("log_offset", "user_id", "mentioned_id", "mentioned_at", (-F.col("answer.offset")).alias("answer_offset"),
                        F.timestamp_micros(answered).alias("answered_at"),
                        F.expr("(-answer.back - unix_micros(mentioned_at)) div 1000000").alias("wait_seconds"))


# -- Equivalent SQL (DuckDB): what both have reported once the whole log is read --

TIMELY_CTE = LATE_CTE + """,
timely AS (SELECT * FROM decoded WHERE event_time IS NOT NULL AND log_offset NOT IN (SELECT log_offset FROM late))"""

ENDED_CONVERSATIONS_SQL = f"""WITH {TIMELY_CTE},
gaps AS (
  SELECT *, event_time - lag(event_time) OVER (PARTITION BY server_id, channel ORDER BY event_time) AS silence FROM timely
),
numbered AS (
  SELECT *, count(*) FILTER (silence IS NULL OR silence > INTERVAL 30 MINUTE)
            OVER (PARTITION BY server_id, channel ORDER BY event_time) AS talk
  FROM gaps
),
newest AS (SELECT max(event_time) AS reached FROM decoded WHERE event_time IS NOT NULL GROUP BY log_partition)
SELECT server_id, channel, min(event_time) AS started_at, max(event_time) AS ended_at,
       count(*) AS messages, count(DISTINCT user_id) AS users
FROM numbered GROUP BY server_id, channel, talk
HAVING max(event_time) + INTERVAL 40 MINUTE < (SELECT min(reached) FROM newest)"""

MENTION_REPLIES_SQL = f"""WITH {TIMELY_CTE},
mentions AS (
  SELECT log_offset, user_id, event_time, server_id, channel, unnest(list_distinct(regexp_extract_all(message, '<@([0-9]+)>', 1))) AS mentioned_id
  FROM timely WHERE user_id IS NOT NULL
)
SELECT m.log_offset, m.user_id, mentioned_id, m.event_time AS mentioned_at, r.log_offset AS answer_offset, r.event_time AS answered_at,
       CAST(floor((epoch_us(r.event_time) - epoch_us(m.event_time)) / 1000000) AS BIGINT) AS wait_seconds
FROM mentions m JOIN timely r ON r.user_id = mentioned_id AND r.server_id = m.server_id AND r.channel = m.channel
     AND r.event_time > m.event_time AND r.event_time <= m.event_time + INTERVAL 7 DAY
WHERE mentioned_id <> m.user_id
QUALIFY row_number() OVER (PARTITION BY m.log_offset, mentioned_id ORDER BY r.event_time, r.log_offset) = 1"""
