"""Word queries: tokens, stop-word filtering, word counts and rankings.

Tokens are produced with ``explode`` over a JVM-side token array (see
:mod:`causerie.functions.text`); counts aggregate on the map side, and the
per-group rankings use the partial window limit of
:func:`causerie.operators.topk.top_k_per_group`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from causerie.functions.dates import month_key, year_key
from causerie.operators.counting import count_by
from causerie.operators.topk import top_k, top_k_per_group
from causerie.plans.common import (DECODED_LOG_CTE, TOKENS_CTE, decoded_log, kept_token_rows,
                                   stop_words, token_rows)
from causerie.sources.stopwords import stop_word_set, unmatchable_stop_words

def rank_order() -> list:
    """Count descending, then word ascending (byte order)."""
    return [F.col("count").desc(), F.col("word").asc()]


def word_counts(kept_tokens: DataFrame) -> DataFrame:
    """``word, count``: occurrences of each kept word."""
    return count_by(kept_tokens.select("word"), "word")


def top_words(counts: DataFrame, k: int = 10) -> DataFrame:
    """``rank, word, count``: the k most used words, ties by word."""
    return top_k(counts, k, rank_order()).select("rank", "word", "count")


def top_words_per(kept_tokens: DataFrame, group: str, k: int) -> DataFrame:
    """``group, rank, word, count``: the k most used words of each non-NULL group."""
    counts = count_by(kept_tokens.where(F.col(group).isNotNull()).select(group, "word"), group, "word")
    return top_k_per_group(counts, [group], k, rank_order()).select(group, "rank", "word", "count")


def stopword_hits(all_tokens: DataFrame, stop: DataFrame) -> DataFrame:
    """``word, hits``: tokens each distinct stop entry removes (0 if none).

    Tokens are first cut down to stop-word matches with an inner join against
    the (small) list, counted, and only then joined back to the list.
    """
    entries = stop_word_set(stop)
    hits = count_by(all_tokens.select("word").join(entries, "word"), "word", name="hits")
    return (entries.join(hits, "word", "left")
            .select("word", F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits")))


def monthly_word_counts(messages: DataFrame, stop: DataFrame) -> DataFrame:
    m = messages.withColumn("month", month_key(F.col("event_time")))
    return count_by(kept_token_rows(m, stop, ["month"]), "month", "word")


def word_first_month(messages: DataFrame, stop: DataFrame) -> DataFrame:
    """``word, first_month, first_time, count`` over dated occurrences.

    The UTC month only grows with time, so the first month is the month of
    the first occurrence and one aggregation suffices.
    """
    dated = messages.where(F.col("event_time").isNotNull())
    t = kept_token_rows(dated, stop, ["event_time"])
    first = t.groupBy("word").agg(F.min("event_time").alias("first_time"),
                                  F.count(F.lit(1)).alias("count"))
    return first.select("word", month_key(F.col("first_time")).alias("first_month"),
                        "first_time", "count")


def user_word_totals(messages: DataFrame, stop: DataFrame) -> DataFrame:
    """``user_id, messages, tokens, distinct_words``; NULL user is one row."""
    msgs = count_by(messages.select("user_id"), "user_id", name="messages")
    per_word = count_by(kept_token_rows(messages, stop, ["user_id"]), "user_id", "word")
    per_user = per_word.groupBy("user_id").agg(F.sum("count").alias("tokens"),
                                               F.count(F.lit(1)).alias("distinct_words"))
    joined = msgs.join(per_user, msgs["user_id"].eqNullSafe(per_user["user_id"]), "left")
    return joined.select(msgs["user_id"], "messages",
                         F.coalesce("tokens", F.lit(0)).cast("bigint").alias("tokens"),
                         F.coalesce("distinct_words", F.lit(0)).cast("bigint").alias("distinct_words"))


# -- runs over a data folder -------------------------------------------------

def run_tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    return token_rows(decoded_log(spark, data_dir, fields=("message",)), ["log_offset"])


def run_stopword_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return kept_token_rows(decoded_log(spark, data_dir, fields=("message",)), stop_words(spark, data_dir), ["log_offset"])


def run_stopwords_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return stop_word_set(stop_words(spark, data_dir))


def run_unmatchable_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    return unmatchable_stop_words(stop_words(spark, data_dir))


def run_stopword_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    all_tokens = token_rows(decoded_log(spark, data_dir, fields=("message",)), [])
    return stopword_hits(all_tokens, stop_words(spark, data_dir))


def kept_words(spark: SparkSession, data_dir: str, unicode: bool = False) -> DataFrame:
    return kept_token_rows(decoded_log(spark, data_dir, fields=("message",)), stop_words(spark, data_dir), [], unicode)


def run_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_counts(kept_words(spark, data_dir))


def run_word_counts_unicode(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_counts(kept_words(spark, data_dir, unicode=True))


def run_top_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return top_words(run_word_counts(spark, data_dir), k)


def run_top_words_per_month(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    m = decoded_log(spark, data_dir)
    m = m.withColumn("month", month_key(F.col("event_time")))
    return top_words_per(kept_token_rows(m, stop_words(spark, data_dir), ["month"]), "month", k)


def run_top_words_per_year(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    m = decoded_log(spark, data_dir)
    m = m.withColumn("year", year_key(F.col("event_time")))
    return top_words_per(kept_token_rows(m, stop_words(spark, data_dir), ["year"]), "year", k)


def run_top_words_per_server(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    m = decoded_log(spark, data_dir)
    return top_words_per(kept_token_rows(m, stop_words(spark, data_dir), ["server_id"]), "server_id", k)


def run_top_words_per_user(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    m = decoded_log(spark, data_dir)
    return top_words_per(kept_token_rows(m, stop_words(spark, data_dir), ["user_id"]), "user_id", k)


def run_monthly_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_word_counts(decoded_log(spark, data_dir, fields=("event_time", "message")), stop_words(spark, data_dir))


def run_word_first_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_first_month(decoded_log(spark, data_dir, fields=("event_time", "message")), stop_words(spark, data_dir))


def run_user_word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_word_totals(decoded_log(spark, data_dir, fields=("user_id", "message")), stop_words(spark, data_dir))


# -- Equivalent SQL (DuckDB), compared with the jobs above in the tests ------

TOKENIZE_SQL = f"WITH {TOKENS_CTE} SELECT log_offset, word FROM all_tokens"

STOPWORD_FILTER_SQL = f"WITH {TOKENS_CTE} SELECT log_offset, word FROM kept"

STOPWORDS_LOAD_SQL = "SELECT DISTINCT word FROM stop_words WHERE word IS NOT NULL"

UNMATCHABLE_STOPWORDS_SQL = """SELECT DISTINCT word FROM stop_words
WHERE word IS NOT NULL AND NOT regexp_full_match(word, '[a-z0-9_]+')"""

STOPWORD_HITS_SQL = f"""WITH {TOKENS_CTE}
SELECT s.word, count(t.word) AS hits
FROM (SELECT DISTINCT word FROM stop_words WHERE word IS NOT NULL) s
LEFT JOIN all_tokens t ON t.word = s.word
GROUP BY s.word"""

WORD_COUNTS_SQL = f"WITH {TOKENS_CTE} SELECT word, count FROM word_counts"

TOP_WORDS_SQL = f"""WITH {TOKENS_CTE}
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM word_counts ORDER BY count DESC, word LIMIT 10"""


def _top_per_sql(group: str, group_expr: str, k: int) -> str:
    return f"""WITH {TOKENS_CTE},
per AS (SELECT {group_expr} AS {group}, word, count(*) AS count FROM kept
        WHERE {group_expr} IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY {group} ORDER BY count DESC, word)
                          AS INTEGER) AS rank FROM per)
SELECT {group}, rank, word, count FROM ranked WHERE rank <= {k}"""


TOP_WORDS_PER_MONTH_SQL = _top_per_sql("month", "month", 10)
TOP_WORDS_PER_YEAR_SQL = _top_per_sql("year", "CAST(year(event_time) AS INTEGER)", 10)
TOP_WORDS_PER_SERVER_SQL = _top_per_sql("server_id", "server_id", 10)
TOP_WORDS_PER_USER_SQL = _top_per_sql("user_id", "user_id", 5)

MONTHLY_WORD_COUNTS_SQL = f"""WITH {TOKENS_CTE}
SELECT month, word, count(*) AS count FROM kept GROUP BY month, word"""

WORD_FIRST_MONTH_SQL = f"""WITH {TOKENS_CTE}
SELECT word, min(month) AS first_month, min(event_time) AS first_time, count(*) AS count
FROM kept WHERE event_time IS NOT NULL GROUP BY word"""

USER_WORD_TOTALS_SQL = f"""WITH {TOKENS_CTE},
u AS (SELECT user_id, count(*) AS messages FROM messages GROUP BY user_id),
t AS (SELECT user_id, count(*) AS tokens, count(DISTINCT word) AS distinct_words
      FROM kept GROUP BY user_id)
SELECT u.user_id, u.messages, coalesce(t.tokens, 0) AS tokens,
       coalesce(t.distinct_words, 0) AS distinct_words
FROM u LEFT JOIN t ON u.user_id IS NOT DISTINCT FROM t.user_id"""

# Tokens that keep letters, marks and numbers of any script.
WORD_COUNTS_UNICODE_SQL = f"""WITH {DECODED_LOG_CTE},
pieces AS (
  SELECT unnest(regexp_split_to_array(replace(message, chr(39), ' '), '[ \\t\\n\\x0B\\f\\r]+')) AS piece
  FROM messages WHERE message IS NOT NULL
),
tokens AS (
  SELECT lower(regexp_replace(piece, '[^\\p{{L}}\\p{{M}}\\p{{N}}_]+', '', 'g')) AS word FROM pieces
)
SELECT word, count(*) AS count FROM tokens
WHERE regexp_matches(word, '[\\p{{L}}\\p{{N}}]')
  AND word NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL)
GROUP BY word"""
