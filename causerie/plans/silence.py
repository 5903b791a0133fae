"""How long channels stay silent between two messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from causerie.functions.dates import month_key
from causerie.operators.asof import DAY
from causerie.operators.ordered import prefix_aggregate
from causerie.plans.common import DECODED_LOG_CTE, decoded_log
from causerie.session import scratch_dir

SKETCH_SIZE = 2000  # medians are off by less than 0.3% of the silences


def silences(messages: DataFrame) -> DataFrame:
    """``server_id, channel, month, seconds``: the time from each message of a channel to the next, in the month of the later one.

    A busy channel is put in order day by day, in many tasks.
    """
    placed = messages.where(F.col("event_time").isNotNull()).select(
        F.struct("server_id", "channel").alias("place"), F.unix_micros("event_time").alias("at"), "log_offset", month_key(F.col("event_time")).alias("month"))
    before = prefix_aggregate(placed, ["place"], ["at", "log_offset"], "at", "before", how="max", chunk_size=DAY)
    return before.where(F.col("before").isNotNull()).select("place.server_id", "place.channel", "month", ((F.col("at") - F.col("before")) / 1_000_000).alias("seconds"))


def monthly_silence(messages: DataFrame) -> DataFrame:
    """``server_id, channel, month, silences, sketch``: summaries that :func:`typical_silence` can put together."""
    return silences(messages).groupBy("server_id", "channel", "month").agg(
        F.count(F.lit(1)).alias("silences"), F.kll_sketch_agg_double("seconds", SKETCH_SIZE).alias("sketch"))


def typical_silence(summaries: DataFrame, *by: str) -> DataFrame:
    """``by, silences, median_seconds`` of monthly summaries, for months or anything longer."""
    merged = summaries.groupBy(*by).agg(F.sum("silences").alias("silences"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    return merged.select(*by, "silences", F.kll_sketch_get_quantile_double("sketch", F.lit(0.5)).alias("median_seconds"))


def run_channel_silence(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Store the monthly summaries (in ``out``, or a fresh scratch folder) and report each month's median."""
    path = out or scratch_dir(spark, "silence")
    monthly_silence(decoded_log(spark, data_dir, fields=("event_time", "server_id", "channel"))).write.mode("overwrite").parquet(path)
    return typical_silence(spark.read.parquet(path), "server_id", "channel", "month")


# Every silence, in SQL (DuckDB dialect).
SILENCES_SQL = f"""WITH {DECODED_LOG_CTE}
SELECT server_id, channel, strftime(event_time, '%Y-%m') AS month,
       (epoch_us(event_time) - epoch_us(lag(event_time) OVER (PARTITION BY server_id, channel ORDER BY event_time, log_offset))) / 1e6 AS seconds
FROM decoded WHERE event_time IS NOT NULL
QUALIFY seconds IS NOT NULL"""
