"""Sentences and lines that repeat anywhere in the corpus, removed where they come later.

A text is cut into units at line breaks and after sentence ends, so that a passage pasted into
running text is recognised by the sentences it holds.  A unit with too few words to count by itself
is compared together with its neighbours: in the shortest run of units from it, and in the shortest
run up to it, that have enough words.  So a short sentence on its own stays, and a repeated passage
goes as a whole, however short its sentences are.

Runs are compared by a 128-bit digest of their words in lower case.  Digests are grouped over all
documents; the earliest occurrence stays, ranked by document id and then by place, and every other
is removed.  Removed spans keep the offsets they have in the original text.

Grouping takes one row per run and adds up before it shuffles; a sentence that a third of all
documents share never gathers in one place.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from causerie.tables import read_table

MIN_WORDS = 8
BREAK = re.compile(r"(?<=[.!?])\s+|\s*\n\s*")


def runs(text: str, min_words: int) -> Iterator[tuple[int, int, int, int, int | None]]:
    """``(start, end, high, low, free)`` of each unit, or run of short ones, of ``min_words`` words or more.

    ``high`` and ``low`` are the digest's halves.  Where the text has the same run further up,
    ``free`` is the offset of the first unit after that.
    """
    words, places, first, last, start = [], [], [], [], 0
    ends = [match.span() for match in BREAK.finditer(text)]
    for end, following in [*ends, (len(text), len(text))]:
        if unit := text[start:end].lower().split():
            places.append((start, end, following))
            first.append(len(words))
            words += unit
            last.append(len(words))
        start = following
    # A unit with enough words is its own shortest run both ways.
    onward = ((i, bisect_left(last, word + min_words)) for i, word in enumerate(first))
    back = ((bisect_right(first, word - min_words) - 1, i) for i, word in enumerate(last))
    seen = {}
    for i, j in sorted({(i, j) for i, j in (*onward, *back) if i >= 0 and j < len(places)}):
        digest = xxhash.xxh3_128_intdigest(" ".join(words[first[i]:last[j]]).encode())
        yield places[i][0], places[j][1], (digest >> 64) - (1 << 63), (digest & (1 << 64) - 1) - (1 << 63), seen.get(digest)
        seen.setdefault(digest, places[j][2])


def _all_runs(docs: DataFrame, min_words: int) -> DataFrame:
    names = ["doc_id", "start", "end", "high", "low", "free"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                if found := list(runs(text.as_py() or "", min_words)):
                    columns = [pa.array(column, pa.int64()) for column in zip(*found, strict=True)]
                    yield pa.RecordBatch.from_arrays([pa.repeat(doc_id, len(found)), *columns], names)

    return docs.mapInArrow(run, "doc_id long, start long, end long, high long, low long, free long")


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, start, end, first_id)`` of everything to remove; ``first_id`` has its first occurrence.

    Offsets count characters from 0, ``end`` excluded; spans of a document do not overlap.  Null and
    empty texts have no units.  Rows that share an id are one document: a unit that only they share
    stays.  Rows with a null id are left alone.  Other columns are not read.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text")).where("doc_id IS NOT NULL")
    found = _all_runs(texts, min_words)
    first = (found.groupBy("high", "low").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("times"))
             .where("times > 1").drop("times"))
    later = found.join(first, ["high", "low"]).where("free IS NOT NULL OR doc_id != first_id")
    # A run that overlaps its own first occurrence loses only what lies behind that.
    start = F.when(F.col("doc_id") == F.col("first_id"), F.greatest("start", "free")).otherwise(F.col("start"))
    before = Window.partitionBy("doc_id").orderBy("start", "end", "first_id").rowsBetween(Window.unboundedPreceding, -1)
    return (later.withColumn("start", start).withColumn("start", F.greatest("start", F.max("end").over(before)))
            .where("start < end").select("doc_id", "start", "end", "first_id"))


def remove_passages(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``docs`` with the ``(doc_id, start, end)`` of ``spans`` cut out of ``text``; all rows and columns stay."""
    cuts = spans.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("cuts"))
    joined = docs.alias("d").join(cuts.alias("c"), "doc_id", "left")
    starts = F.concat(F.array(F.lit(0).cast("long")), F.col("c.cuts.end"))
    ends = F.concat(F.col("c.cuts.start"), F.array(F.length("d.text").cast("long")))
    pieces = F.zip_with(starts, ends, lambda a, b: F.substring(F.col("d.text"), (a + 1).cast("int"), (b - a).cast("int")))
    text = F.when(F.col("c.cuts").isNull(), F.col("d.text")).otherwise(F.array_join(pieces, ""))
    return joined.select(*(text.alias(c) if c == "text" else F.col(f"d.`{c}`") for c in docs.columns))


def run_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All sentences, lines and runs of short ones, of eight words or more, that an earlier place already has."""
    return repeated_passages(read_table(spark, data_dir, "documents"))
