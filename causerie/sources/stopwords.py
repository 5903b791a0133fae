"""The stop-word list: one entry per line, taken exactly as written.

Entries are not trimmed, case-folded or stripped of accents, so an entry such
as ``Les`` or ``très`` never equals an ASCII token.  Repeats collapse, NULL
entries are ignored.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from causerie.functions.text import ASCII_TOKEN


def read_stop_words_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 text file, one entry per line, as a ``word`` column."""
    return spark.read.text(path).select(F.col("value").alias("word"))


def french_stop_words(spark: SparkSession) -> DataFrame:
    """Spark's own French list, used when no list is given."""
    words = StopWordsRemover.loadDefaultStopWords("french")
    return spark.createDataFrame([(w,) for w in words], "word STRING")


def stop_word_set(stop_words: DataFrame, column: str = "word") -> DataFrame:
    """Distinct non-NULL entries, exactly as written (``word``)."""
    return (stop_words.select(F.col(column).alias("word"))
            .where(F.col("word").isNotNull()).distinct())


def remove_stop_words(tokens: DataFrame, stop_words: DataFrame, column: str = "word") -> DataFrame:
    """Drop rows of ``tokens`` whose ``column`` equals a stop-word entry.

    A left anti join: Spark broadcasts the list when its measured size is
    under the broadcast threshold and shuffles otherwise, and the same plan
    works for streaming token rows.  Repeated entries need no deduplication
    for an anti join.
    """
    stop = stop_words.select(F.col("word").alias("_stop")).where(F.col("_stop").isNotNull())
    return tokens.join(stop, tokens[column] == stop["_stop"], "left_anti")


def unmatchable_stop_words(stop_words: DataFrame) -> DataFrame:
    """Entries that can never equal an ASCII token: empty or holding any other character."""
    return stop_word_set(stop_words).where(~F.col("word").rlike(ASCII_TOKEN))
