"""Access to the tables of a data folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MESSAGE_LOG = "message_log"
ARCHIVE_ROWS = "archive_rows"
GUILD_MEMBERS = "guild_members"
STOP_WORDS = "stop_words"
SINK_BATCHES = "sink_batches"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))
