"""Repeated runs of lines, found by winnowing and deleted where they come later.

Long lines are cut at sentence ends, so that a passage pasted into running text is found as well;
"line" means such a piece below.  A window starts at every line and takes 1, 2, 4, 8 or more lines,
the fewest that hold ``min_chars`` characters.  Doubling ends where lines of one character would
do even if every other line were blank.  A repeat is found if it fills a window, so three lines that
hold ``min_chars`` are not enough where it takes four to be a window.  Of a window's lines the one with the smallest hash is selected.  Two places that share a
window select the same line there, so a selected line that the corpus holds once rules out every
repeat around it.  Where selected lines do recur, their positions are joined and the match is
extended both ways: each window around such a line is compared with the windows of all other
places, and every window but the earliest is deleted.  Overlapping windows add up to the whole
repeated passage.

Windows are compared through their earliest place, never place by place, so a passage that
thousands of documents share costs one row for each of them.  A document's windows are stored once and stay
in place until it is known which of its selected lines recur; only windows around those are
dealt out, by their whole text.  All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from causerie.storage import bucketed
from causerie.tables import read_table

MIN_CHARS = 100
GROUPS = 1024  # of line hashes, for a first look at which lines of a document recur
# Both cut at the same places; the second leaves each line its line break or space.
BREAK, AFTER_BREAK = r"\n|(?<=[.!?]) ", r"(?<=\n)|(?<=[.!?] )"
DOC = ["doc_id", "digest"]


def _windows(docs: DataFrame, min_chars: int) -> DataFrame:
    """``(row, doc_id, digest, windows)``: each document's windows ``(start, size, selected, at, key)``.

    ``selected`` is the smallest line hash of the window's ``size`` lines and ``at`` its line number.
    ``key`` comes from other hashes of the lines, so that both together identify the window's text.
    """
    lines = docs.where(F.length("text") >= min_chars).select(*DOC, F.split("text", BREAK).alias("lines"))
    hashed = lines.select(*DOC, F.transform("lines", lambda line, i: F.struct(
        F.xxhash64(line).alias("hash"), (-i).alias("back"), F.xxhash64(F.lit(1), line).alias("other"), F.length(line).alias("chars"))).alias("lines"))

    sizes = [1 << n for n in range(max(4, (2 * min_chars - 1).bit_length()) + 1)]

    def held(start: Column, size: int) -> Column:
        return F.aggregate(F.slice("lines", start + 1, size), F.lit(0), lambda chars, line: chars + line["chars"]) >= min_chars

    def sized(start: Column) -> Column:
        return F.struct(start.alias("start"), F.coalesce(*(F.when(held(start, n), n) for n in sizes)).alias("size"))

    def window(place: Column) -> Column:
        part = F.slice("lines", place["start"] + 1, place["size"])
        least = F.array_min(part)
        return F.struct(place["start"].alias("start"), F.size(part).alias("size"), least["hash"].alias("selected"), (-least["back"]).alias("at"),
                        F.xxhash64(F.transform(part, lambda line: line["other"])).alias("key"))

    starts = F.transform(F.sequence(F.lit(0), F.size("lines") - 1), sized)
    placed = hashed.select(*DOC, "lines", F.filter(starts, lambda place: place["size"].isNotNull()).alias("places"))
    return placed.select(F.xxhash64(*DOC).alias("row"), *DOC, F.transform("places", window).alias("windows"))


def repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, digest, removed)``: for each document with later repeats, the sorted numbers (from 0) of their lines.

    A run of lines repeats if a window of it also stands earlier: in a document with a smaller id,
    or further up in the same one.  A null text has no lines, and null ids come first.  ``digest``, a hash of the
    text, tells apart rows that share an id; rows with the same id and text count as one document.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), F.hash(text_column).alias("digest"), F.col(text_column).alias("text"))
    by_doc = bucketed(_windows(texts, min_chars), "line_windows", "row")
    places = by_doc.select("row", F.explode("windows").alias("w")).select("w.selected", F.xxhash64("row", "w.at").alias("place"))
    recurring = places.groupBy("selected").agg((F.min("place") != F.max("place")).alias("recurs")).where("recurs").select("selected")
    lines = by_doc.select("row", F.explode(F.array_distinct(F.transform("windows", lambda w: w["selected"]))).alias("selected"))
    group = F.pmod("selected", F.lit(GROUPS)).cast("int")
    around = lines.join(recurring, "selected", "left_semi").groupBy("row").agg(F.collect_set(group).alias("groups"))
    near = F.filter("windows", lambda w: F.array_contains("groups", F.pmod(w["selected"], F.lit(GROUPS)).cast("int")))
    matched = by_doc.join(around, "row").select(*DOC, F.explode(near).alias("w")).select(
        F.struct("w.selected", "w.key").alias("window"), F.struct(*DOC, "w.start").alias("at"), "w.size")
    first = matched.groupBy("window").agg(F.min("at").alias("first"), F.max("at").alias("last")).where("first != last").drop("last")
    same_doc = F.struct("at.doc_id", "at.digest").eqNullSafe(F.struct("first.doc_id", "first.digest"))
    start = F.when(same_doc, F.greatest(F.col("at.start"), F.col("first.start") + F.col("size"))).otherwise(F.col("at.start"))
    later = matched.join(first, "window").where("at > first").select("at.doc_id", "at.digest", start.alias("start"), (F.col("at.start") + F.col("size")).alias("end"))
    runs = later.where("start < end").groupBy(*DOC).agg(F.collect_list(F.struct("start", "end")).alias("runs"))
    numbers = F.flatten(F.transform("runs", lambda run: F.sequence(run["start"], run["end"] - 1)))
    return runs.select(*DOC, F.array_sort(F.array_distinct(numbers)).alias("removed"))


def without_lines(lines: Column, removed: Column) -> Column:
    """The text of ``lines`` without those numbered in the sorted array ``removed``; what stays is unchanged."""
    ends = F.concat(removed, F.array(F.size(lines)))

    def kept(end: Column, i: Column) -> Column:
        start = F.when(i == 0, 0).otherwise(F.get(removed, i - 1) + 1)
        return F.slice(lines, start + 1, end - start)

    return F.array_join(F.flatten(F.transform(ends, kept)), "")


def dedup_lines(docs: DataFrame, min_chars: int = MIN_CHARS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` without later repeats of ``min_chars`` characters or more; every row stays, also one left without text.

    The other columns keep their values.  Texts without such repeats, null ones included, do not
    change.  ``removed_lines`` is added, an array of line numbers, empty where nothing was removed;
    it replaces a column of that name.
    """
    columns = [c for c in docs.columns if c != "removed_lines"]
    removed = F.col("r.removed")
    same = F.col(f"d.{id_column}").eqNullSafe(F.col("r.doc_id")) & (F.hash(f"d.{text_column}") == F.col("r.digest"))
    joined = docs.alias("d").join(repeated_lines(docs, min_chars, id_column, text_column).alias("r"), same, "left")
    # Cut once per text, as a column of its own: within the expression below it would be cut for every removed line.
    cut = F.when(removed.isNotNull(), F.split(F.col(f"d.{text_column}"), AFTER_BREAK))
    parts = joined.select(F.struct(*(F.col(f"d.`{c}`") for c in columns)).alias("row"), removed.alias("removed"), cut.alias("lines"))
    text = F.when(F.col("removed").isNull(), F.col("row")[text_column]).otherwise(without_lines(F.col("lines"), F.col("removed")))
    return parts.select(*(text.alias(c) if c == text_column else F.col("row")[c].alias(c) for c in columns),
                        F.coalesce("removed", F.array().cast("array<int>")).alias("removed_lines"))


def run_dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without later repeats of 100 characters or more."""
    return dedup_lines(read_table(spark, data_dir, "documents")).select("doc_id", "text", "removed_lines")
