"""Periods in which a word is used far more than usual."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from causerie.plans.common import decoded_log, stop_words
from causerie.plans.words import monthly_word_counts
from causerie.session import scratch_dir


def _cost(uses: Column, words: Column, share: Column) -> Column:
    """Minus the log likelihood of ``uses`` among all ``words`` of a month, if each is this word with probability ``share``."""
    rest = words - uses
    return -(F.when(uses > 0, uses * F.ln(share)).otherwise(0.0) + F.when(rest > 0, rest * F.ln(1 - share)).otherwise(0.0))


def _cheapest_labels(costs: Column, entry: float) -> Column:
    """A text with 1 for each month of a burst and 0 for the others, of the least total cost and then the fewest bursts.

    Goes through the months with the cheapest way to end calm and the cheapest to end in a burst.
    """
    def way(cost: Column, bursts: Column, labels: Column) -> Column:
        return F.struct(cost.alias("cost"), bursts.alias("bursts"), labels.alias("labels"))

    def after(*ways: Column) -> Column:
        return F.array_min(F.array(*ways))

    def step(held: Column, month: Column) -> Column:
        calm = after(held["calm"], held["burst"])
        burst = after(way(held["calm"]["cost"] + entry, held["calm"]["bursts"], held["calm"]["labels"]), held["burst"])
        return F.struct(way(calm["cost"] + month["calm"], calm["bursts"], F.concat(calm["labels"], F.lit("0"))).alias("calm"),
                        way(burst["cost"] + month["burst"], burst["bursts"] + 1, F.concat(burst["labels"], F.lit("1"))).alias("burst"))

    start = F.struct(way(F.lit(0.0), F.lit(0), F.lit("")).alias("calm"), way(F.lit(math.inf), F.lit(0), F.lit("")).alias("burst"))
    return F.aggregate(costs, start, step, lambda held: after(held["calm"], held["burst"])["labels"])


def word_bursts(counts: DataFrame) -> DataFrame:
    """``word, first_month, last_month, count, strength`` from ``counts(word, month, count)``.

    In a burst, a word is expected about twice as often as over all months.
    Each month is calm or part of a burst, whichever explains the word's uses best; to enter a burst costs the logarithm
    of the number of months.  ``strength`` is how much better the burst explains them than calm months would.
    """
    months = counts.groupBy("month").agg(F.sum("count").alias("words")).orderBy("month").collect()  # the calendar bounds them
    if not months:
        return counts.select("word", F.col("month").alias("first_month"), F.col("month").alias("last_month"), "count", F.lit(0.0).alias("strength"))
    entry, names = math.log(len(months)), F.array(*(F.lit(m.month) for m in months))
    totals = F.array(*(F.lit(m.words) for m in months))
    by_word = counts.groupBy("word").agg(F.sum("count").alias("all"), F.map_from_entries(F.collect_list(F.struct("month", "count"))).alias("by_month"))
    # A use speaks for a burst by ln 2 at most, so rarer words have none.
    candidates = by_word.where(F.col("all") * math.log(2) > entry)
    share = F.col("all") / F.lit(float(sum(m.words for m in months)))
    dense = candidates.select("word", share.alias("share"), F.transform(names, lambda m: F.coalesce(F.try_element_at("by_month", m), F.lit(0))).alias("uses"))
    costs = F.zip_with("uses", totals, lambda uses, words: F.struct(
        _cost(uses, words, F.col("share")).alias("calm"), _cost(uses, words, 2 * F.col("share") / (1 + F.col("share"))).alias("burst")))
    priced = dense.select("word", "uses", costs.alias("costs"))
    labelled = priced.select("*", _cheapest_labels(F.col("costs"), entry).alias("labels")).where(F.col("labels").contains("1"))
    # Each run of ones, by its first place and length.
    place = F.sequence(F.lit(1), F.length("labels"))
    starts = F.filter(place, lambda i: (F.substring("labels", i, F.lit(1)) == "1") & ((i == 1) | (F.substring("labels", i - 1, F.lit(1)) == "0")))
    runs = F.arrays_zip(starts.alias("start"), F.regexp_extract_all("labels", F.lit("(1+)"), F.lit(1)).alias("ones"))
    found = labelled.select("word", "uses", "costs", F.explode(runs).alias("run")).select(
        "word", "uses", "costs", F.col("run.start").alias("start"), F.length("run.ones").alias("size"))
    return found.select(
        "word", F.element_at(names, F.col("start")).alias("first_month"), F.element_at(names, F.col("start") + F.col("size") - 1).alias("last_month"),
        F.aggregate(F.slice("uses", F.col("start"), F.col("size")), F.lit(0).cast("bigint"), lambda n, uses: n + uses).alias("count"),
        F.aggregate(F.slice("costs", F.col("start"), F.col("size")), F.lit(0.0), lambda gain, cost: gain + cost["calm"] - cost["burst"]).alias("strength"))


def run_word_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the monthly word counts, which the job reads twice, and find the bursts in them."""
    messages = decoded_log(spark, data_dir, fields=("event_time", "message")).where(F.col("event_time").isNotNull())
    path = f"{scratch_dir(spark, 'monthly-words')}/counts"
    monthly_word_counts(messages, stop_words(spark, data_dir)).write.parquet(path)
    return word_bursts(spark.read.parquet(path))
