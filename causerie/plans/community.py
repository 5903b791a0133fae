"""How the community lives: who stays, which conversations take place, who is talked to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from causerie.functions.dates import local_day
from causerie.operators.counting import count_by
from causerie.plans.common import DECODED_LOG_CTE, decoded_log, members
from causerie.plans.reports import attach_display_name
from causerie.session import scratch_dir
from causerie.sources.members import members_latest

SILENCE_SECONDS = 30 * 60
DAMPING = 0.85
TOLERANCE = 1e-10


def user_retention(messages: DataFrame) -> DataFrame:
    """``cohort_month, months_since, cohort_users, active_users``.

    A user belongs to the UTC month of their earliest message.  Each user is
    reduced to the set of months in which they wrote, which the calendar
    bounds, so one shuffle of (user, months) serves the whole report.
    """
    day = local_day(F.col("event_time"))
    written = (messages.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
               .select("user_id", (F.year(day) * 12 + F.month(day) - 1).alias("_month"))
               .groupBy("user_id").agg(F.collect_set("_month").alias("_months")))
    active = written.select(F.array_min("_months").alias("_cohort"), F.explode("_months").alias("_month"))
    counts = count_by(active.select("_cohort", (F.col("_month") - F.col("_cohort")).alias("months_since")),
                      "_cohort", "months_since", name="active_users")
    everyone = F.max(F.when(F.col("months_since") == 0, F.col("active_users"))).over(Window.partitionBy("_cohort"))
    label = F.date_format(F.make_date(F.floor(F.col("_cohort") / 12).cast("int"), F.col("_cohort") % 12 + 1, F.lit(1)), "yyyy-MM")
    return counts.select(label.alias("cohort_month"), "months_since", everyone.alias("cohort_users"), "active_users")


def conversation_slots(messages: DataFrame, gap: int) -> DataFrame:
    """Messages of each user in each slot of ``gap`` microseconds of a channel: their number, ``first`` and ``last`` time."""
    micros = F.unix_micros("event_time")
    return (messages.where(F.col("event_time").isNotNull())
            .groupBy("server_id", "channel", F.floor(micros / F.lit(gap)).alias("slot"), "user_id")
            .agg(F.min(micros).alias("first"), F.max(micros).alias("last"), F.count(F.lit(1)).alias("messages")))


def with_start(in_slots: DataFrame, gap: int) -> DataFrame:
    """``in_slots`` with the ``started`` and ``ended`` time of the conversation that each slot belongs to."""
    channel = ["server_id", "channel"]
    slots = in_slots.groupBy(*channel, "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    by_time = Window.partitionBy(*channel).orderBy("slot")
    before = F.lag("last").over(by_time)
    opening = slots.withColumn("_opens", F.when(before.isNull() | (F.col("first") - before > gap), F.col("first")))
    placed = opening.withColumn("started", F.last("_opens", ignorenulls=True).over(by_time))
    talk = placed.withColumn("ended", F.max("last").over(Window.partitionBy(*channel, "started")))
    where = talk.select(F.col("server_id").alias("_server"), F.col("channel").alias("_channel"), F.col("slot").alias("_slot"), "started", "ended")
    return in_slots.join(where, F.col("server_id").eqNullSafe(F.col("_server")) & F.col("channel").eqNullSafe(F.col("_channel"))
                         & (F.col("slot") == F.col("_slot"))).drop("_server", "_channel", "_slot")


def conversations(marked: DataFrame) -> DataFrame:
    """``server_id, channel, started, ended, messages, users`` of slots that :func:`with_start` has marked."""
    talk = ["server_id", "channel", "started", "ended"]
    by_user = marked.groupBy(*talk, "user_id").agg(F.sum("messages").alias("messages"))
    return by_user.groupBy(*talk).agg(F.sum("messages").alias("messages"), F.count("user_id").alias("users"))


def channel_conversations(messages: DataFrame, gap_seconds: int = SILENCE_SECONDS) -> DataFrame:
    """``server_id, channel, started_at, ended_at, messages, users``.

    A conversation ends when a channel is silent for more than
    ``gap_seconds``.  Messages in one slot of that length always belong
    together, so a channel is first reduced to its slots (and the users in
    them); only slots, whose number the calendar bounds, are put in order.
    """
    gap = gap_seconds * 1_000_000
    path = f"{scratch_dir(messages.sparkSession, 'conversation-slots')}/slots"
    conversation_slots(messages, gap).write.parquet(path)
    return conversations(with_start(messages.sparkSession.read.parquet(path), gap)).select(
        "server_id", "channel", F.timestamp_micros("started").alias("started_at"), F.timestamp_micros("ended").alias("ended_at"),
        "messages", "users")


def mentioned_ids() -> Column:
    """The ids in a message's mentions, ``<@digits>``."""
    return F.regexp_extract_all("message", F.lit("<@([0-9]+)>"), F.lit(1))


def mention_links(messages: DataFrame) -> DataFrame:
    """``author, mentioned, mentions``: how often each user mentions another, as ``<@digits>``."""
    named = messages.where(F.col("user_id").isNotNull()).select(F.col("user_id").alias("author"), F.explode(mentioned_ids()).alias("mentioned"))
    return count_by(named.where(F.col("author") != F.col("mentioned")), "author", "mentioned", name="mentions")


def mention_influence(messages: DataFrame, latest_members: DataFrame, damping: float = DAMPING,
                      tolerance: float = TOLERANCE) -> DataFrame:
    """``user_id, display_name, mentions_received, mentioned_by, influence``.

    Influence flows from each user to those they mention, in proportion to
    the mentions; users who mention nobody pass theirs to everybody.  Each
    round of the iteration is one join and one grouping of the link table.
    A round's result is stored, so a lost executor costs one round at most.
    It ends when the remaining error, summed over all users, is below
    ``tolerance``.
    """
    spark = messages.sparkSession
    folder = scratch_dir(spark, "mentions")
    mention_links(messages).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")

    made = links.groupBy("author").agg(F.sum("mentions").alias("_made"))
    links.join(made, "author").select("author", "mentioned", (F.col("mentions") / F.col("_made")).alias("share")).write.parquet(f"{folder}/shares")
    shares = spark.read.parquet(f"{folder}/shares")

    sides = links.select(F.col("author").alias("user_id"), F.lit(0).cast("bigint").alias("_in"), F.lit(0).alias("_by"), F.lit(1).alias("_out")).unionByName(
        links.select(F.col("mentioned").alias("user_id"), F.col("mentions").alias("_in"), F.lit(1).alias("_by"), F.lit(0).alias("_out")))
    users = sides.groupBy("user_id").agg(F.sum("_in").alias("mentions_received"), F.sum("_by").alias("mentioned_by"),
                                         (F.max("_out") == 0).alias("silent"))
    users.write.parquet(f"{folder}/users")
    users = spark.read.parquet(f"{folder}/users")
    n = users.count()

    state = users.withColumn("influence", F.lit(1.0 / max(n, 1)))
    kept = F.sum(F.when(F.col("silent"), F.col("influence")).otherwise(0.0))
    unshared = state.agg(kept).first()[0] or 0.0
    error, step = float(n > 0), 0
    while error > tolerance:
        received = (state.select(F.col("user_id").alias("author"), "influence").join(shares, "author")
                    .groupBy(F.col("mentioned").alias("user_id")).agg(F.sum(F.col("influence") * F.col("share")).alias("_received")))
        base = (1 - damping + damping * unshared) / n
        following = state.withColumnRenamed("influence", "_before").join(received, "user_id", "left").select(
            *users.columns, "_before", (F.lit(base) + damping * F.coalesce("_received", F.lit(0.0))).alias("influence"))
        following.write.parquet(f"{folder}/step-{step}")
        following = spark.read.parquet(f"{folder}/step-{step}")
        change, unshared = following.agg(F.sum(F.abs(F.col("influence") - F.col("_before"))), kept).first()
        error, step = change * damping / (1 - damping), step + 1
        state = following.drop("_before")
    return attach_display_name(state, latest_members).select(
        "user_id", "display_name", "mentions_received", "mentioned_by", "influence")


# -- runs over a data folder -------------------------------------------------

def run_user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_retention(decoded_log(spark, data_dir, fields=("event_time", "user_id")))


def run_channel_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel_conversations(decoded_log(spark, data_dir, fields=("event_time", "server_id", "channel", "user_id")))


def run_mention_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    return mention_influence(decoded_log(spark, data_dir, fields=("user_id", "message")), members_latest(members(spark, data_dir)))


# -- Equivalent SQL (DuckDB), compared with the jobs above in the tests ------

USER_RETENTION_SQL = f"""WITH {DECODED_LOG_CTE},
written AS (SELECT DISTINCT user_id, date_trunc('month', event_time) AS m FROM messages
            WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
cohorts AS (SELECT user_id, min(m) AS c FROM written GROUP BY user_id),
sizes AS (SELECT c, count(*) AS cohort_users FROM cohorts GROUP BY c)
SELECT strftime(c, '%Y-%m') AS cohort_month, CAST(date_diff('month', c, m) AS INTEGER) AS months_since,
       any_value(cohort_users) AS cohort_users, count(*) AS active_users
FROM written JOIN cohorts USING (user_id) JOIN sizes USING (c) GROUP BY c, m"""

CHANNEL_CONVERSATIONS_SQL = f"""WITH {DECODED_LOG_CTE},
gaps AS (
  SELECT *, event_time - lag(event_time) OVER (PARTITION BY server_id, channel ORDER BY event_time) AS silence
  FROM messages WHERE event_time IS NOT NULL
),
numbered AS (
  SELECT *, count(*) FILTER (silence IS NULL OR silence > INTERVAL 30 MINUTE)
            OVER (PARTITION BY server_id, channel ORDER BY event_time) AS talk
  FROM gaps
)
SELECT server_id, channel, min(event_time) AS started_at, max(event_time) AS ended_at,
       count(*) AS messages, count(DISTINCT user_id) AS users
FROM numbered GROUP BY server_id, channel, talk"""
