"""Phrases whose words belong together, mined from all texts of a language.

Every occurrence of a phrase is a row of a relation, sorted by piece of text and position.  Rows of
neighbouring positions are merge-joined into occurrences of phrases one word longer; these are
grouped and counted over the corpus, and only occurrences of frequent phrases are kept before the
next word is added.  Whatever is frequent consists of frequent parts, so nothing is missed.

The relation is stored by blocks of some million characters.  A block's occurrences stay where they
are: what travels are the different phrases in it, with their numbers of uses, and back comes which
of them are frequent.  A phrase that fills the corpus travels once for each block.  Most pairs of
neighbours are rare and there are nearly as many as words, so they travel packed, in one row for each
block and share of all pairs, are summed share by share, and the answers come back packed too.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from causerie.llm.storage import checkpointed
from causerie.storage import bucketed, stored
from causerie.tables import read_table

BLOCK_CHARS = 1 << 24
# A block's number leaves room for the numbers of the phrases in it.
NUMBER_BITS = 30
BLOCKS_BITS = 13  # of a partition
# Pairs are dealt out into this many shares, and more in a corpus of more than this many words for each.
SHARES = 1 << 10
SHARE_WORDS = 1 << 21
ENDS = b".,;:!?\n\x0b\x0c\r"
FOLD = bytes.maketrans(ascii_uppercase.encode() + ENDS + b"\t", ascii_lowercase.encode() + b"\n" * len(ENDS) + b" ")

Batches = Iterable[pa.RecordBatch]


def word_occurrences(texts: list[str]) -> tuple[np.ndarray, pa.Array]:
    """Number of the word at each position, with -1 between pieces, and the words by number."""
    data = np.frombuffer("\n".join(texts).encode().translate(FOLD), np.uint8)
    ends_piece = data == ord("\n")
    between = ends_piece | (data == ord(" "))
    edges = np.diff(np.concatenate(([True], between, [True])).astype(np.int8))
    starts, stops = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
    offsets = np.append(0, np.cumsum(stops - starts)).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[~between])).dictionary_encode()
    piece = np.cumsum(ends_piece, dtype=np.int32)[starts]
    return np.insert(words.indices.to_numpy(), np.flatnonzero(np.diff(piece)) + 1, -1), words.dictionary


def neighbours(codes: np.ndarray, ids: np.ndarray, shares: int) -> tuple[np.ndarray, pa.Table]:
    """Each position merge-joined with the next one.

    Returns the number of the pair that starts at each position, or -1, and the different pairs by
    number: their ``share`` of all pairs, by which they ascend, the ids ``left`` and ``right``, and their ``uses``.
    """
    at = np.flatnonzero((codes[:-1] >= 0) & (codes[1:] >= 0))
    width = max(1, len(ids))
    pairs, found, uses = np.unique(codes[at].astype(np.int64) * width + codes[at + 1], return_inverse=True, return_counts=True)
    left, right = ids[pairs // width], ids[pairs % width]
    mixed = (left.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + right.astype(np.uint64)) * np.uint64(0xBF58476D1CE4E5B9)
    share = ((mixed >> np.uint64(32)) % np.uint64(shares)).astype(np.int32)
    order = np.argsort(share, kind="stable")
    number = np.empty(len(order), np.int32)
    number[order] = np.arange(len(order))
    joined = np.full(len(codes), -1, np.int32)
    joined[at] = number[found]
    return joined, pa.table({"share": share[order], "left": left[order], "right": right[order], "uses": uses[order]})


def packed(values: np.ndarray) -> bytes:
    """The lowest bytes of all ``values``, then the next ones: the upper bytes, nearly all alike, compress to almost nothing."""
    return values.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<i8").ravel()


def _one(values: np.ndarray | pa.Array) -> pa.Array:
    """A column of one row that holds all ``values``."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values))


def _word_blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
    block = TaskContext.get().partitionId() << BLOCKS_BITS

    def cut(held: dict[str, list[str]]) -> Iterator[pa.RecordBatch]:
        nonlocal block
        for lang, texts in held.items():
            codes, words = word_occurrences(texts)
            uses = np.bincount(codes[codes >= 0], minlength=len(words)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([lang]), _one(codes), _one(words), _one(uses)],
                                             ["block", "lang", "codes", "words", "uses"])
            block += 1

    held, size = defaultdict(list), 0
    for batch in batches:
        for lang, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            held[lang].append(text)
            size += len(text)
            if size >= BLOCK_CHARS:
                yield from cut(held)
                held, size = defaultdict(list), 0
    yield from cut(held)


def _runs(values: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """Where each run of equal ``values`` starts, and the runs."""
    starts = np.flatnonzero(np.diff(values, prepend=-1))
    return starts, [slice(*ends) for ends in pairwise([*starts.tolist(), len(values)])]


def pack_pairs(block: int, pairs: pa.Table) -> pa.RecordBatch:
    """A row for each share of a block's ``pairs``, with the number ``at`` of its first one."""
    share, left, right, uses = (column.to_numpy() for column in pairs.columns)
    starts, parts = _runs(share)
    return pa.RecordBatch.from_arrays(
        [pa.array(share[starts]), pa.array((block << NUMBER_BITS) + starts), pa.array([packed(np.diff(left[part], prepend=0)) for part in parts], pa.binary()),
         pa.array([packed(right[part]) for part in parts], pa.binary()), pa.array([packed(uses[part]) for part in parts], pa.binary())],
        ["share", "at", "left", "right", "uses"])


def frequent_pairs(rows: pa.Table, least: int) -> pa.Table:
    """The pairs of a share, packed in ``rows`` of all blocks, that have ``least`` uses.

    Returns a row for each pair, with its ``id``, and one for each block, with the ``numbers`` and ``ids`` of its frequent pairs.
    """
    lefts, rights, counts = ([unpacked(data) for data in rows[name].to_pylist()] for name in ("left", "right", "uses"))
    at = np.concatenate([first + np.arange(len(part)) for first, part in zip(rows["at"].to_pylist(), lefts, strict=True)])
    left, right, uses = np.concatenate([np.cumsum(part) for part in lefts]), np.concatenate(rights), np.concatenate(counts)
    order = np.lexsort((right, left))
    at, left, right, uses = at[order], left[order], right[order], uses[order]
    starts = np.flatnonzero(np.append(True, (left[1:] != left[:-1]) | (right[1:] != right[:-1])))
    group = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(at)))
    sums, ids = np.add.reduceat(uses, starts), np.minimum.reduceat(at, starts)
    held = np.flatnonzero(sums[group] >= least)
    held = held[np.argsort(at[held])]
    at, known = at[held], ids[group[held]]
    blocks, numbers = at >> NUMBER_BITS, at & ((1 << NUMBER_BITS) - 1)
    firsts, parts = _runs(blocks)
    answers = pa.table({"block": blocks[firsts], "numbers": pa.array([packed(numbers[part]) for part in parts], pa.binary()),
                        "ids": pa.array([packed(known[part]) for part in parts], pa.binary())})
    found = np.flatnonzero(sums >= least)
    pairs = pa.table({"id": ids[found], "left": left[starts[found]], "right": right[starts[found]], "a": sums[found]})
    return pa.concat_tables([answers, pairs], promote_options="default")


def _pairs(shares: int) -> Callable[[Batches], Iterator[pa.RecordBatch]]:
    """Different pairs of neighbouring phrases in each block."""

    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, codes, ids in zip(*batch.columns, strict=True):
                yield pack_pairs(block.as_py(), neighbours(codes.values.to_numpy(), ids.values.to_numpy(), shares)[1])

    return run


def _kept(shares: int | None) -> Callable[[Batches], Iterator[pa.RecordBatch]]:
    """The occurrences of frequent phrases: of the block's own ones, or of pairs of neighbours, if dealt out into ``shares``."""

    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, codes, parts, frequent in zip(*batch.columns, strict=True):
                numbers, ids = (np.concatenate([unpacked(data) for data in part.to_pylist()]) if shares else part.to_numpy()
                                for part in frequent.values.flatten())
                order = np.argsort(ids)
                numbers, ids = numbers[order], ids[order]
                found = codes.values.to_numpy()
                if shares:
                    found = neighbours(found, parts.values.to_numpy(), shares)[0]
                renumber = np.full(max(found.max(initial=0), numbers.max(initial=0)) + 2, -1, np.int32)  # the last one is for -1
                renumber[numbers] = np.arange(len(numbers))
                found = renumber[found]
                held = found >= 0
                yield pa.RecordBatch.from_arrays([pa.array([block.as_py()]), _one(found[held | np.append(False, held[:-1])]), _one(ids)],
                                                 ["block", "codes", "ids"])

    return run


def _frequent(counts: DataFrame, keys: list[str], least: int) -> DataFrame:
    """The rows ``(at, id)`` of ``counts(at, uses)`` whose ``keys`` have ``least`` uses.

    ``at`` is a block and the phrase's number in it, and ``id`` the first of them, by which the phrase
    is known.  Only that row holds the keys and the sum ``a`` of all uses.
    """
    same = Window.partitionBy(*keys)
    summed = counts.withColumns({"a": F.sum("uses").over(same), "id": F.min("at").over(same)}).where(F.col("a") >= least)
    return stored(summed.select("at", "id", *(F.when(F.col("at") == F.col("id"), F.col(c)).alias(c) for c in [*keys, "a"])), "frequent_phrases")


def phrases(docs: DataFrame, least: int = 30, longest: int = 4) -> tuple[DataFrame, DataFrame]:
    """Frequent phrases ``(lang, words, a)`` and the number of words ``(lang, n)`` of every language.

    ``words`` is an array of up to ``longest`` words that stand next to each other in a piece of
    text at least ``least`` times, ``a`` times in all.
    """
    rows = docs.select(F.coalesce("lang", F.lit("und")), F.coalesce("text", F.lit("")))
    occurrences = bucketed(rows.mapInArrow(_word_blocks, "block long, lang string, codes array<int>, words array<string>, uses array<long>"), "words", "block")
    totals = checkpointed(occurrences.groupBy("lang").agg(F.sum(F.aggregate("uses", F.lit(0).cast("long"), lambda n, uses: n + uses)).alias("n")))
    shares = max(SHARES, (totals.agg(F.sum("n")).first()[0] or 0) // SHARE_WORDS)
    counts = (occurrences.select("block", "lang", F.posexplode(F.arrays_zip("words", "uses")).alias("number", "word"))
              .select(F.shiftleft("block", NUMBER_BITS).bitwiseOR(F.col("number")).alias("at"), "lang", "word.words", "word.uses"))
    frequent = _frequent(counts, ["lang", "words"], least)
    last = checkpointed(frequent.where("id = at").select("id", "lang", F.array("words").alias("words"), "a"))
    found = last
    number = F.col("at").bitwiseAND((1 << NUMBER_BITS) - 1).cast("int").alias("number")
    answers = frequent.select(F.shiftright("at", NUMBER_BITS).alias("block"), F.struct(number, "id").alias("frequent"))
    for length in range(2, longest + 1):
        known = answers.groupBy("block").agg(F.collect_list("frequent").alias("frequent"))
        parts = F.col("ids") if length > 2 else F.lit(None).cast("array<long>")
        occurrences = bucketed(occurrences.join(known, "block").select("block", "codes", parts.alias("parts"), "frequent")
                             .mapInArrow(_kept(shares if length > 2 else None), "block long, codes array<int>, ids array<long>"), "occurrences", "block")
        pairs = occurrences.mapInArrow(_pairs(shares), "share int, at long, left binary, right binary, uses binary")
        summed = pairs.groupBy("share").applyInArrow(
            lambda rows: frequent_pairs(rows, least), "block long, numbers binary, ids binary, id long, left long, right long, a long")
        frequent = stored(summed, "frequent_phrases")
        answers = frequent.where("block IS NOT NULL").select("block", F.struct("numbers", "ids").alias("frequent"))
        right = last.select(F.col("id").alias("right"), F.element_at("words", -1).alias("word"))
        last = checkpointed(frequent.where("id IS NOT NULL").select("id", "left", "right", "a")
                            .join(last.select(F.col("id").alias("left"), "lang", "words"), "left").join(right, "right")
                            .select("id", "lang", F.array_append("words", F.col("word")).alias("words"), "a"))
        found = found.unionByName(last)
    return found.drop("id"), totals


def _exact(count: str) -> Column:
    return F.col(count).cast("decimal(20,0)")


def collocations(docs: DataFrame, least: int = 30, longest: int = 4, absorbed_percent: int = 80, top: int = 2000) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the ``top`` phrases of each language, two to ``longest`` words long.

    A phrase is scored by its weakest cut: twice its uses ``a`` over the uses ``l`` and ``r`` of the parts
    before and after the cut, in millionths.  ``n`` is the number of words of the language.  A
    phrase is left out if a longer frequent one has ``absorbed_percent`` of its uses or more.

    Words are split at blanks and tabs, and pieces end at ``. , ; : ! ?`` and line breaks; A-Z are lower-cased.
    A null text is empty and a null ``lang`` is ``und``.  Rows count as often as they occur.  Ids are not
    read, nor are other columns.  An empty table gives no rows.
    """
    found, totals = phrases(docs, least, longest)
    candidates = found.where(F.size("words") > 1)

    cuts = candidates.select("lang", "words", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    left, right = (found.select("lang", F.col("words").alias(part), F.col("a").alias(uses)) for part, uses in (("before", "l"), ("after", "r")))
    parts = (cuts.withColumns({"before": F.slice("words", 1, F.col("k")), "after": F.slice("words", F.col("k") + 1, F.size("words"))})
             .join(left, ["lang", "before"]).join(right, ["lang", "after"])
             .withColumns({"twice": _exact("a") * 2_000_000, "both": _exact("l") + _exact("r")}))
    weakest = F.min(F.struct(F.expr("twice div both").alias("score"), "k", "l", "r")).alias("cut")
    scored = parts.groupBy("lang", "words", "a").agg(weakest)

    size = F.size("words")
    spans = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda i: F.slice("words", i, n))))
    longer = (candidates.where(size > 2).select("lang", F.explode(spans).alias("words"), "a")
              .groupBy("lang", "words").agg(F.max("a").alias("longer")))
    absorbed = F.coalesce(_exact("longer") * 100 >= _exact("a") * absorbed_percent, F.lit(False))
    own = scored.join(longer, ["lang", "words"], "left").where(~absorbed).select(
        "lang", F.array_join("words", " ").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")
    best = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return (own.withColumn("rank", best.cast("long")).where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def run_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language over all documents."""
    return collocations(read_table(spark, data_dir, "documents"))
