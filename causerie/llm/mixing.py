"""Sources mixed to target weights along a training schedule.

Every source has a weight schedule over training time (0 to 1), given by points between which the
weight runs straight.  Its integral says how much of the mix the source supplies, and its running
integral how much of that has been used at any time.  Turned around, the running integral gives
each word its time: a document's place in its source, as a share of the source's target, is the
share of the schedule's area that lies before it.  Sorting by that position gives the training
order.

Targets are limited to ``max_repeats`` times a source's words; what a source cannot supply is
shared among the others by weight until no source is above its limit.

All steps are DataFrame functions.  Running word counts are summed in chunks of each source, so
that a source with most of the corpus is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from causerie.llm.storage import checkpointed
from causerie.operators.ordered import prefix_aggregate
from causerie.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
CHUNK_BITS = 12


def source_targets(sizes: DataFrame, share: float, max_repeats: float) -> DataFrame:
    """Add ``target``, in words, to ``sizes(..., source_size, area)``, one row per source.

    The targets sum to ``share`` of all words, or to all that the limits allow.  With the sources
    sorted by when they reach their limit, the common rate is the greatest over all ways to cut
    the list into limited and free ones.
    """
    limit, size = F.col("source_size") * F.lit(float(max_repeats)), F.col("source_size")
    everything = Window.partitionBy()
    free = Window.orderBy(limit / F.col("area"), "source_rank").rowsBetween(0, Window.unboundedFollowing)
    limited = Window.orderBy(limit / F.col("area"), "source_rank").rowsBetween(Window.unboundedPreceding, -1)
    rates = (sizes.withColumn("_total", F.sum(size).over(everything) * F.lit(float(share))).where("area > 0")
             .withColumn("_wanted", F.col("_total") - F.coalesce(F.sum(limit).over(limited), F.lit(0.0)))
             .withColumn("_rate", F.col("_wanted") / F.sum("area").over(free))
             .withColumn("_rate", F.max("_rate").over(everything)))
    found = rates.select("source_rank", F.least(limit, F.col("_rate") * F.col("area")).alias("target"))
    return sizes.join(found, "source_rank", "left").withColumn("target", F.coalesce("target", F.lit(0.0)))


def schedule_curves(schedules: DataFrame) -> DataFrame:
    """``(source_rank, area, pieces)``: each schedule's integral and its straight pieces with the area before them."""
    points = schedules.select("source_rank", F.inline("schedule"))
    order = Window.partitionBy("source_rank").orderBy("at", "weight")
    pieces = (points.withColumn("width", F.lead("at").over(order) - F.col("at")).withColumn("last", F.lead("weight").over(order))
              .where("width > 0").withColumn("piece", F.expr("width * (weight + last) / 2"))
              .withColumn("before", F.sum("piece").over(order) - F.col("piece")))
    return pieces.groupBy("source_rank").agg(
        F.sum("piece").alias("area"), F.sort_array(F.collect_list(F.struct("before", "at", "width", "weight", "last"))).alias("pieces"))


def time_at(share: Column, area: Column, pieces: Column) -> Column:
    """The time at which ``share`` (0 to 1) of a schedule's area has passed."""
    done = share * area
    piece = F.element_at(F.filter(pieces, lambda x: x["before"] <= done), -1)
    rest, bend = done - piece["before"], (piece["last"] - piece["weight"]) / piece["width"]
    pace = piece["weight"] + F.sqrt(F.greatest(piece["weight"] * piece["weight"] + 2 * rest * bend, F.lit(0.0)))
    return piece["at"] + F.least(F.coalesce(F.try_divide(2 * rest, pace), F.lit(0.0)), piece["width"])


def alternating_schedules(sources: DataFrame) -> DataFrame:
    """The production schedules for ``sources(source_rank)``: mean weights 3, 1, 2, repeating.

    Sources of even rank start at half their mean weight and end at one and a half times it, the
    others run the other way, so that the mix shifts while each source keeps its total.
    """
    mean = F.element_at(F.array(F.lit(3.0), F.lit(1.0), F.lit(2.0)), (F.col("source_rank") % 3 + 1).cast("int"))
    start = F.when(F.col("source_rank") % 2 == 0, 0.5).otherwise(1.5)
    points = [F.struct(F.lit(at).alias("at"), weight.alias("weight")) for at, weight in ((0.0, mean * start), (1.0, mean * (2 - start)))]
    return sources.select("source_rank", F.array(*points).alias("schedule"))


def plan_mix(docs: DataFrame, schedules: Callable[[DataFrame], DataFrame] = alternating_schedules, share: float = 1.5,
             max_repeats: float = 2.0, id_column: str = "doc_id", source_column: str = "source", text_column: str = "text") -> DataFrame:
    """``(doc_id, digest, source, size, source_size, target, taken, parts)`` of every row of ``docs``.

    ``schedules`` maps the sources, ranked from 0 by code point with null last, to
    ``(source_rank, schedule)``.  A source's documents are read in a fixed shuffled order, again
    from the start where its target exceeds its words, and the last one is cut so that the source
    meets its target to the word.  ``parts`` has the training position and the number of words of
    each time a document is taken; it is empty for documents that the mix leaves out, among them
    all without a word.  A null text has no words.  Rows that repeat an id are taken in turn like
    any others; ``digest``, a hash of the text, tells them apart.  An empty table gives no rows.
    """
    sized = checkpointed(docs.select(
        F.col(id_column).alias("doc_id"), F.hash(text_column).alias("digest"), F.col(source_column).alias("source"),
        F.coalesce(F.regexp_count(F.col(text_column), F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn(
        "source_rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    curves = schedule_curves(schedules(sources.select("source_rank")))
    targets = source_targets(sources.join(curves, "source_rank", "left"), share, max_repeats)
    rows = (sized.alias("d").join(targets.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")))
            .select("d.*", "source_rank", "source_size", "target", "area", "pieces")
            .withColumn("shuffled", F.xxhash64("doc_id")).withColumn("chunk", F.shiftright("shuffled", 64 - CHUNK_BITS)))
    placed = prefix_aggregate(rows, ["source_rank"], ["shuffled", "doc_id", "size"], "size", "before", chunk="chunk")
    words = F.round("target").cast("long")

    def part(turn: Column) -> Column:
        start = turn * F.col("source_size") + F.col("before")
        taken = F.greatest(F.least(words - start, F.col("size")), F.lit(0)).cast("long")
        return F.struct(time_at(start / words, F.col("area"), F.col("pieces")).alias("position"), taken.alias("words"))

    turns = F.sequence(F.lit(0), F.greatest(F.coalesce(F.ceil(F.try_divide(words, F.col("source_size"))), F.lit(1)) - 1, F.lit(0)))
    parts = F.when(F.col("size") * words > 0, F.filter(F.transform(turns, part), lambda x: x["words"] > 0))
    return placed.select("doc_id", "digest", "source", "size", "source_size", "target", parts.alias("parts")).select(
        "doc_id", "digest", "source", "size", "source_size", "target",
        F.coalesce(F.aggregate("parts", F.lit(0).cast("long"), lambda total, x: total + x["words"]), F.lit(0)).alias("taken"),
        F.coalesce("parts", F.array().cast("array<struct<position: double, words: bigint>>")).alias("parts"))


def mixed_documents(docs: DataFrame, **options: object) -> DataFrame:
    """The mix itself: the rows of ``docs`` as often as they are taken, sorted by training position.

    Columns stay as they are; where only a document's first words are taken, its text ends after
    them.  Rows that share both ``doc_id`` and text share one plan.
    """
    plan = plan_mix(docs, **options).groupBy("doc_id", "digest").agg(F.max("parts").alias("parts"), F.max("size").alias("size"))
    same = F.col("d.doc_id").eqNullSafe(F.col("p.doc_id")) & (F.hash("d.text") == F.col("p.digest"))
    taken = (docs.alias("d").join(plan.alias("p"), same)
             .select("d.*", F.col("p.size").alias("_mix_size"), F.explode("p.parts").alias("_mix_part"))
             .orderBy("_mix_part.position", "doc_id"))
    pieces = F.split("text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    cut = F.array_join(F.slice(pieces, 1, F.col("_mix_part.words").cast("int")), "")
    return taken.withColumn("text", F.when(F.col("_mix_part.words") < F.col("_mix_size"), cut).otherwise(F.col("text"))).select(docs.columns)


def run_mix_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often and when the mix takes each document, in training order; those left out come last."""
    plan = plan_mix(read_table(spark, data_dir, "documents"))
    position = F.element_at("parts.position", 1)
    return (plan.withColumn("position", F.when(F.size("parts") > 0, position))
            .select("doc_id", "size", "source_size", "target", "taken", "position", "source", "parts")
            .orderBy(F.col("position").asc_nulls_last(), "doc_id"))
