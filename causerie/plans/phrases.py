"""Phrases of any length that many different users write.

Messages are dealt out by user and cut into blocks of some million characters, and stay there.  What
travels is one row for each different phrase in a block, with the users and uses it has there, and back
comes which of them are frequent.  As no user is in two blocks, the users of all blocks add up; only one
who wrote more than a block holds is spread over blocks of their own, which bear the user's id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from causerie.functions.text import tokens
from causerie.plans.common import decoded_log
from causerie.session import scratch_dir
from causerie.storage import bucketed, stored

MIN_USERS = 10
BLOCK_CHARS = 1 << 23
# A block's number leaves room for the numbers of the phrases in it.
NUMBER_BITS = 30
BLOCKS_BITS = 13  # of a partition

Batches = Iterable[pa.RecordBatch]


def texts_by_user(messages: DataFrame, block_chars: int) -> DataFrame:
    """``user_id, part, text``: the words of each message, next to the user's other ones.

    ``part`` is null, except for users who wrote more than a block holds.
    """
    texts = stored(messages.where("user_id IS NOT NULL").select("user_id", F.array_join(tokens(F.col("message")), " ").alias("text")), "texts")
    texts = texts.where(F.col("text").contains(" "))
    parts = F.ceil(F.sum(F.length("text")) / block_chars)
    large = F.broadcast(texts.groupBy("user_id").agg(parts.alias("parts")).where("parts > 1"))  # fewer than there are blocks
    part = F.pmod(F.monotonically_increasing_id(), "parts").alias("part")
    return texts.join(large, "user_id", "left").select("user_id", part, "text").repartition("user_id", "part").sortWithinPartitions("user_id", "part")


def _one(values: np.ndarray | pa.Array) -> pa.Array:
    """A column of one row that holds all ``values``."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values))


def _blocks(block_chars: int) -> Callable[[Batches], Iterator[pa.RecordBatch]]:
    """Blocks of whole users, or of one large user: the number of the word at each place, with -1 between messages, and its user's."""

    def block_of(number: int, owner: str | None, texts: list[str], users: list[int]) -> pa.RecordBatch:
        split = pc.split_pattern(pa.array(texts), " ")
        words, lengths = split.flatten().dictionary_encode(), pc.list_value_length(split).to_numpy()
        ends = np.cumsum(lengths)[:-1]
        codes = np.insert(words.indices.to_numpy(), ends, -1)
        places = np.insert(np.repeat(np.array(users, np.int32), lengths), ends, 0)
        return pa.RecordBatch.from_arrays([pa.array([number]), pa.array([owner], pa.string()), _one(codes), _one(places), _one(words.dictionary)],
                                          ["block", "owner", "codes", "users", "words"])

    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << BLOCKS_BITS
        texts, users, size, last, owner = [], [], 0, None, None
        for batch in batches:
            for user_id, part, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if (user_id, part) != last:
                    if texts and (size >= block_chars or owner is not None or part is not None):
                        yield block_of(block, owner, texts, users)
                        block, texts, users, size = block + 1, [], [], 0
                    last, owner = (user_id, part), None if part is None else user_id
                    user = users[-1] + 1 if users else 0
                texts.append(text)
                users.append(user)
                size += len(text)
        if texts:
            yield block_of(block, owner, texts, users)

    return run


def neighbours(codes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The number of the pair that each place forms with the next one, or -1, and the different pairs as ``left * width + right``."""
    at = np.flatnonzero((codes[:-1] >= 0) & (codes[1:] >= 0))
    pairs, found = np.unique(codes[at].astype(np.int64) * width + codes[at + 1], return_inverse=True)
    joined = np.full(len(codes), -1, np.int32)
    joined[at] = found
    return joined, pairs


def _counted(block: int, owner: pa.Scalar, codes: np.ndarray, users: np.ndarray, keys: dict[str, pa.Array]) -> pa.RecordBatch:
    """One row for each different phrase of a block: its ``keys``, users and uses."""
    held = codes >= 0
    codes, users = codes[held], users[held]
    width = int(users.max(initial=0)) + 1
    different = np.unique(codes.astype(np.int64) * width + users) // width
    rows = len(next(iter(keys.values())))
    columns = {"at": pa.array((block << NUMBER_BITS) + np.arange(rows)), "owner": pa.repeat(owner, rows), **keys,
               "users": pa.array(np.bincount(different, minlength=rows)), "uses": pa.array(np.bincount(codes, minlength=rows))}
    return pa.RecordBatch.from_pydict(columns)


def _words(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block, owner, codes, users, words in zip(*batch.columns, strict=True):
            yield _counted(block.as_py(), owner, codes.values.to_numpy(), users.values.to_numpy(), {"word": words.values})


def _pairs(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Phrases one word longer: wherever two frequent ones start at adjacent places."""
    for batch in batches:
        for block, owner, codes, users, ids in zip(*batch.columns, strict=True):
            names = ids.values.to_numpy()
            joined, pairs = neighbours(codes.values.to_numpy(), len(names))
            left, right = np.divmod(pairs, max(1, len(names)))
            yield _counted(block.as_py(), owner, joined, users.values.to_numpy(), {"left": pa.array(names[left]), "right": pa.array(names[right])})


def _kept(joined: bool) -> Callable[[Batches], Iterator[pa.RecordBatch]]:
    """The places of frequent phrases: of the block's own ones, or of those ``joined`` from neighbours."""

    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, owner, codes, users, width, frequent in zip(*batch.columns, strict=True):
                numbers, ids = (part.to_numpy() for part in frequent.values.flatten())
                found = codes.values.to_numpy()
                if joined:
                    found = neighbours(found, width.as_py())[0]
                renumber = np.full(max(found.max(initial=0), numbers.max(initial=0)) + 2, -1, np.int32)  # the last one is for -1
                renumber[numbers] = np.arange(len(numbers))
                found = renumber[found]
                held = found >= 0
                held |= np.append(False, held[:-1])
                yield pa.RecordBatch.from_arrays([pa.array([block.as_py()]), pa.array([owner.as_py()], pa.string()), _one(found[held]),
                                                  _one(users.values.to_numpy()[held]), _one(ids)], ["block", "owner", "codes", "users", "ids"])

    return run


def _frequent(counts: DataFrame, keys: list[str], min_users: int) -> DataFrame:
    """The rows ``(at, id)`` of ``counts`` whose ``keys`` have ``min_users`` users.

    ``at`` is a block and the phrase's number in it, and ``id`` the first of them, by which the phrase
    is known.  Only that row holds the keys and all users and uses.
    """
    same = Window.partitionBy(*keys)
    users = F.sum(F.when(F.col("owner").isNull(), F.col("users")).otherwise(0)).over(same) + F.size(F.collect_set("owner").over(same))
    summed = counts.select("at", *keys, F.min("at").over(same).alias("id"), users.alias("users"), F.sum("uses").over(same).alias("uses"))
    first = (F.when(F.col("at") == F.col("id"), F.col(c)).alias(c) for c in [*keys, "users", "uses"])
    return stored(summed.where(F.col("users") >= min_users).select("at", "id", *first), "frequent")


def frequent_phrases(messages: DataFrame, min_users: int = MIN_USERS, folder: str | None = None, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``phrase, words, users, uses`` of each run of two or more words that at least ``min_users`` users have written.

    Goes from one length to the next.  No part of a frequent phrase is rarer than the phrase, so
    an occurrence grows only where the two phrases it would join, one word shorter, are both frequent.
    Ends with the first length that has none.  Each length is stored (the phrases in ``folder``), so a lost
    executor costs one length at most.
    """
    spark = messages.sparkSession
    root = folder or scratch_dir(spark, "phrases")
    blocks = "block long, owner string, codes array<int>, users array<int>"
    counted = "at long, owner string, {}, users long, uses long"
    places = bucketed(texts_by_user(messages, block_chars).mapInArrow(_blocks(block_chars), f"{blocks}, words array<string>"), "places", "block")
    frequent = _frequent(places.mapInArrow(_words, counted.format("word string")), ["word"], min_users)
    known = frequent.where("id = at").select("id", F.col("word").alias("phrase"), F.col("word").alias("last"))
    for words in count(2):
        number = F.col("at").bitwiseAND((1 << NUMBER_BITS) - 1).cast("int").alias("number")
        kept = frequent.groupBy(F.shiftright("at", NUMBER_BITS).alias("block")).agg(F.collect_list(F.struct(number, "id")).alias("frequent"))
        width = F.size("ids") if words > 2 else F.lit(0)
        places = bucketed(places.join(kept, "block").select("block", "owner", "codes", "users", width.alias("width"), "frequent")
                          .mapInArrow(_kept(words > 2), f"{blocks}, ids array<long>"), "places", "block")
        frequent = _frequent(places.mapInArrow(_pairs, counted.format("left long, right long")), ["left", "right"], min_users)
        left, right = known.select(F.col("id").alias("left"), "phrase"), known.select(F.col("id").alias("right"), "last")
        path = f"{root}/phrases/words={words}"
        (frequent.where("id = at").join(left, "left").join(right, "right")
         .select("id", F.concat_ws(" ", "phrase", "last").alias("phrase"), "last", "users", "uses").write.parquet(path))
        known = spark.read.parquet(path)
        if known.isEmpty():
            break
    return spark.read.parquet(f"{root}/phrases").select("phrase", F.col("words").cast("int").alias("words"), "users", "uses")


def run_frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequent_phrases(decoded_log(spark, data_dir, fields=("user_id", "message")))
