"""Inputs shared by the query modules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from causerie import tables
from causerie.functions.text import tokens
from causerie.sources.log import MESSAGE_COLUMNS, decode_log
from causerie.sources.stopwords import remove_stop_words


def decoded_log(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ("log_offset",),
                with_outcome: bool = False, fields: tuple[str, ...] = tuple(MESSAGE_COLUMNS)) -> DataFrame:
    """Typed messages of the data folder's ``message_log``, with the given fields."""
    log = tables.read_table(spark, data_dir, tables.MESSAGE_LOG)
    return decode_log(log, keep, with_outcome, fields)


def stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, tables.STOP_WORDS)


def members(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, tables.GUILD_MEMBERS)


def token_rows(messages: DataFrame, keep: list[str], unicode: bool = False) -> DataFrame:
    """One row per token occurrence: ``keep`` columns + ``word``."""
    return messages.select(*keep, F.explode(tokens(F.col("message"), unicode)).alias("word"))


def kept_token_rows(messages: DataFrame, stop: DataFrame, keep: list[str],
                    unicode: bool = False) -> DataFrame:
    """Token occurrences that are not stop words."""
    return remove_stop_words(token_rows(messages, keep, unicode), stop)


# -- Equivalent SQL (DuckDB) -------------------------------------------------
# The queries below state the same results in plain SQL over the tables
# registered as views under their own names; the tests compare them with the
# Spark jobs.  They share these common table expressions.

# Typed messages of message_log, with the decode outcome and the payload text.
DECODED_LOG_CTE = r"""
log_text AS (
  SELECT log_offset, log_partition, value, decode(value) AS payload FROM message_log
),
log_json AS (
  SELECT *, CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
                 THEN payload::JSON END AS j
  FROM log_text
),
log_fields AS (
  SELECT log_offset, log_partition, value, payload, j,
         j->>'Date' AS date_text, j->>'Channel' AS channel, j->>'ServerID' AS server_id,
         j->>'ServerName' AS server_name, j->>'UserID' AS user_id, j->>'Message' AS message,
         j->>'Attachments' AS attachments
  FROM log_json
),
decoded AS (
  SELECT *,
    CASE
      WHEN regexp_full_match(date_text, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
        THEN try_strptime(date_text, '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match(date_text, '\d{4}-\d{2}-\d{2}')
        THEN try_strptime(date_text, '%Y-%m-%d')
      WHEN regexp_full_match(date_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
        THEN timezone('UTC', try_cast(date_text AS TIMESTAMPTZ))
    END AS event_time
  FROM log_fields
),
messages AS (
  SELECT *, strftime(event_time, '%Y-%m') AS month FROM decoded
)"""

# Normalized ASCII tokens of every message, with the record's columns.
TOKENS_CTE = DECODED_LOG_CTE + r""",
pieces AS (
  SELECT log_offset, log_partition, event_time, month, user_id, server_id,
         unnest(regexp_split_to_array(replace(message, chr(39), ' '), '[ \t\n\x0B\f\r]+')) AS piece
  FROM messages WHERE message IS NOT NULL
),
tokens AS (
  SELECT * EXCLUDE (piece), lower(regexp_replace(piece, '[^A-Za-z0-9_]+', '', 'g')) AS word
  FROM pieces
),
all_tokens AS (SELECT * FROM tokens WHERE word <> ''),
kept AS (
  SELECT * FROM all_tokens
  WHERE word NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL)
),
word_counts AS (SELECT word, count(*) AS count FROM kept GROUP BY word)"""
