"""Data quality of the log: decode outcomes, quarantine, resends, lateness, invariants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from causerie import tables
from causerie.operators.counting import count_by, one_row
from causerie.operators.ordered import DEFAULT_CHUNK, max_before
from causerie.plans import activity, words
from causerie.plans.common import DECODED_LOG_CTE, TOKENS_CTE, decoded_log, kept_token_rows, stop_words
from causerie.sources.log import OK

WATERMARK_DELAY_SECONDS = 600


def decode_quality(with_outcome: DataFrame) -> DataFrame:
    """``outcome, records`` for every outcome that occurs."""
    return count_by(with_outcome.select("outcome"), "outcome", name="records")


def quarantine(with_outcome: DataFrame) -> DataFrame:
    """``log_offset, outcome, payload`` of every record that is not fully decodable.

    A side output: the counting jobs still count these records.
    """
    return with_outcome.where(F.col("outcome") != OK).select("log_offset", "outcome", "payload")


def write_quarantine(with_outcome: DataFrame, path: str) -> None:
    quarantine(with_outcome).write.mode("overwrite").parquet(path)


def duplicate_values(log: DataFrame) -> DataFrame:
    """``payload, copies, first_offset, last_offset`` of values held two or more times.

    Payloads can be long, so they are not shuffled wholesale: a first
    aggregation over a 64-bit hash and the length finds candidate groups,
    only records whose (hash, length) occurs twice or more are kept (a
    semi join), and the exact byte-for-byte grouping runs on those alone.
    """
    keyed = (log.where(F.col("value").isNotNull())
             .select("log_offset", "value", F.xxhash64("value").alias("_h"),
                     F.octet_length("value").alias("_n")))
    candidates = (keyed.groupBy("_h", "_n").agg(F.count(F.lit(1)).alias("_c"))
                  .where(F.col("_c") >= 2).select("_h", "_n"))
    repeated = keyed.join(candidates, ["_h", "_n"], "left_semi")
    groups = repeated.groupBy("value").agg(F.count(F.lit(1)).alias("copies"),
                                           F.min("log_offset").alias("first_offset"),
                                           F.max("log_offset").alias("last_offset"))
    return groups.where(F.col("copies") >= 2).select(
        F.col("value").cast("string").alias("payload"), "copies", "first_offset", "last_offset")


def late_records(messages: DataFrame, delay_seconds: int = WATERMARK_DELAY_SECONDS,
                 chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Records whose event time is more than ``delay_seconds`` behind the
    greatest event time of earlier records of the same log partition.

    Columns ``log_offset, event_time, max_before, lateness_seconds``.
    """
    dated = messages.where(F.col("event_time").isNotNull()).select(
        "log_offset", "log_partition", "event_time")
    return late_rows(max_before(dated, "log_partition", "log_offset", "event_time", chunk_size=chunk_size), delay_seconds)


def late_rows(with_max: DataFrame, delay_seconds: int) -> DataFrame:
    """Rows more than ``delay_seconds`` behind their ``max_before``, with how late they are."""
    gap = F.unix_micros(F.col("max_before")) - F.unix_micros(F.col("event_time"))
    return (with_max.where(gap > F.lit(delay_seconds * 1_000_000))
            .select("log_offset", "event_time", "max_before",
                    F.floor(gap / F.lit(1_000_000)).cast("bigint").alias("lateness_seconds")))


def count_invariants(log_rows: DataFrame, monthly: DataFrame, users: DataFrame) -> DataFrame:
    """One row checking that both count tables sum to the number of records."""
    n = log_rows.agg(F.count(F.lit(1)).alias("messages"))
    mt = monthly.agg(F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("month_total"),
                     F.count(F.when(F.col("month").isNull(), 1)).alias("null_month_rows"))
    ut = users.agg(F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("user_total"),
                   F.count(F.when(F.col("user_id").isNull(), 1)).alias("null_user_rows"))
    row = one_row(n, mt, ut)
    consistent = ((F.col("month_total") == F.col("messages")) & (F.col("user_total") == F.col("messages"))
                  & (F.col("null_month_rows") <= 1) & (F.col("null_user_rows") <= 1))
    return row.select("messages", "month_total", "user_total", "null_month_rows", "null_user_rows",
                      consistent.alias("consistent"))


def corpus_summary(messages: DataFrame, stop: DataFrame,
                   delay_seconds: int = WATERMARK_DELAY_SECONDS) -> DataFrame:
    """One row: messages, counted tokens, vocabulary, users, months, late records.

    Message, user and month figures come from one pass, words and lateness
    from one more each.
    """
    pairs = activity.user_monthly_counts(messages)
    per_msg = pairs.agg(F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("messages"),
                        F.count_distinct("user_id").alias("distinct_users"),
                        F.count_distinct("month").alias("distinct_months"))
    vocab = words.word_counts(kept_token_rows(messages, stop, [])).agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("counted_tokens"),
        F.count(F.lit(1)).alias("distinct_words"))
    late = late_records(messages, delay_seconds).agg(F.count(F.lit(1)).alias("late_records"))
    return one_row(per_msg, vocab, late).select(
        "messages", "counted_tokens", "distinct_words", "distinct_users", "distinct_months",
        "late_records")


# -- runs over a data folder -------------------------------------------------

def run_log_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    return decoded_log(spark, data_dir)


def run_decode_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_quality(decoded_log(spark, data_dir, with_outcome=True))


def run_log_quarantine(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the quarantine table (to ``out``, or a fresh scratch folder) and read it back."""
    from causerie.session import scratch_dir
    path = out or scratch_dir(spark, "quarantine")
    write_quarantine(decoded_log(spark, data_dir, with_outcome=True), path)
    return spark.read.parquet(path)


def run_log_duplicate_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_values(tables.read_table(spark, data_dir, tables.MESSAGE_LOG))


def run_stream_late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_records(decoded_log(spark, data_dir, keep=("log_offset", "log_partition"), fields=("event_time",)))


def run_count_invariants(spark: SparkSession, data_dir: str) -> DataFrame:
    log = tables.read_table(spark, data_dir, tables.MESSAGE_LOG)
    pairs = activity.user_monthly_counts(decoded_log(spark, data_dir, fields=("event_time", "user_id")))
    return count_invariants(log, activity.rollup_counts(pairs, "month"),
                            activity.rollup_counts(pairs, "user_id"))


def run_corpus_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus_summary(decoded_log(spark, data_dir, keep=("log_offset", "log_partition"),
                                      fields=("event_time", "user_id", "message")),
                          stop_words(spark, data_dir))


# -- Equivalent SQL (DuckDB), compared with the jobs above in the tests ------

LOG_DECODE_SQL = f"""WITH {DECODED_LOG_CTE}
SELECT log_offset, event_time, channel, server_id, server_name, user_id, message, attachments
FROM decoded"""

OUTCOMES_CTE = DECODED_LOG_CTE + """,
outcomes AS (
  SELECT log_offset, payload,
    CASE WHEN value IS NULL THEN 'null_payload'
         WHEN j IS NULL THEN 'bad_json'
         WHEN NOT list_has_any(json_keys(j), ['Date', 'Channel', 'ServerID', 'ServerName',
                                              'UserID', 'Message', 'Attachments']) THEN 'no_known_key'
         WHEN event_time IS NULL THEN 'bad_date'
         ELSE 'ok' END AS outcome
  FROM decoded
)"""

DECODE_QUALITY_SQL = f"WITH {OUTCOMES_CTE} SELECT outcome, count(*) AS records FROM outcomes GROUP BY outcome"

LOG_QUARANTINE_SQL = f"WITH {OUTCOMES_CTE} SELECT log_offset, outcome, payload FROM outcomes WHERE outcome <> 'ok'"

LOG_DUPLICATE_VALUES_SQL = """SELECT decode(value) AS payload, count(*) AS copies,
       min(log_offset) AS first_offset, max(log_offset) AS last_offset
FROM message_log WHERE value IS NOT NULL GROUP BY value HAVING count(*) >= 2"""

LATE_CTE = DECODED_LOG_CTE + """,
ordered AS (
  SELECT log_offset, event_time,
         max(event_time) OVER (PARTITION BY log_partition ORDER BY log_offset
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
  FROM decoded WHERE event_time IS NOT NULL
),
late AS (
  SELECT log_offset, event_time, max_before,
         CAST(floor((epoch_us(max_before) - epoch_us(event_time)) / 1000000) AS BIGINT) AS lateness_seconds
  FROM ordered WHERE epoch_us(max_before) - epoch_us(event_time) > 600000000
)"""

STREAM_LATE_RECORDS_SQL = f"WITH {LATE_CTE} SELECT * FROM late"

COUNT_INVARIANTS_SQL = f"""WITH {DECODED_LOG_CTE},
monthly AS (SELECT month, count(*) AS count FROM messages GROUP BY month),
users AS (SELECT user_id, count(*) AS count FROM messages GROUP BY user_id),
t AS (SELECT (SELECT count(*) FROM message_log) AS messages,
             (SELECT sum(count) FROM monthly) AS month_total,
             (SELECT sum(count) FROM users) AS user_total,
             (SELECT count(*) FROM monthly WHERE month IS NULL) AS null_month_rows,
             (SELECT count(*) FROM users WHERE user_id IS NULL) AS null_user_rows)
SELECT messages, CAST(month_total AS BIGINT) AS month_total, CAST(user_total AS BIGINT) AS user_total,
       null_month_rows, null_user_rows,
       month_total = messages AND user_total = messages AND null_month_rows <= 1
         AND null_user_rows <= 1 AS consistent
FROM t"""

CORPUS_SUMMARY_SQL = f"""WITH {TOKENS_CTE},
ordered AS (
  SELECT log_offset, event_time,
         max(event_time) OVER (PARTITION BY log_partition ORDER BY log_offset
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
  FROM decoded WHERE event_time IS NOT NULL
)
SELECT (SELECT count(*) FROM message_log) AS messages,
       (SELECT count(*) FROM kept) AS counted_tokens,
       (SELECT count(*) FROM word_counts) AS distinct_words,
       (SELECT count(DISTINCT user_id) FROM messages) AS distinct_users,
       (SELECT count(DISTINCT month) FROM messages) AS distinct_months,
       (SELECT count(*) FROM ordered
        WHERE epoch_us(max_before) - epoch_us(event_time) > 600000000) AS late_records"""
