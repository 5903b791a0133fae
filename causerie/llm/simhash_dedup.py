"""Near copies by SimHash fingerprints that differ in a few bits.

A document's fingerprint has 64 bits; a bit is set if it is set in over half the hashes of the
document's word shingles.  Fingerprints within ``max_distance`` bits (three at most) are linked,
and linked documents form groups.

Fingerprints that are close are brought together by keys.  The 64 bits are cut into segments.
Three differing bits leave all but three segments untouched, and of the others, one at most
differs in more than a bit.  So a key holds some segments as they are and one more as the index
of a nearby Golay codeword (:mod:`causerie.llm.golay`), which forgives one bit; the segments are
chosen such that any two close fingerprints share a key.  Every shared key is then verified by
counting bits.

Only distinct fingerprints are compared, so exact copies cost one comparison in all.  Large
key groups are cut into blocks that are compared two by two, and a block yields links that
span each cluster, never all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from causerie.llm.components import components
from causerie.llm.golay import codeword_keys, error_table
from causerie.llm.storage import checkpointed
from causerie.tables import read_table

SEGMENTS = 4
BLOCK = 4096
SHINGLE_CHUNK = 1 << 16


def fingerprint(text: bytes, shingle: int) -> int:
    """Fingerprint of UTF-8 ``text``: A-Z lower-cased, words split at ASCII white space."""
    words = text.lower().split()
    if not words:
        return 0
    total = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, total, SHINGLE_CHUNK):
        part = words[start:start + SHINGLE_CHUNK + shingle - 1]
        shingles = zip(*(part[i:] for i in range(shingle)), strict=False) if len(words) >= shingle else [words]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total).view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, fingerprint)`` of every row, the fingerprint as a signed long."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text or b"", shingle) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


def key_plan(segments: int) -> list[tuple[tuple[int, ...], int]]:
    """Segments held exactly and the segment hashed by codeword, for each kind of key."""
    plan = []
    for exact in combinations(range(segments), segments - 3):
        near = next(s % segments for s in range(exact[-1] + 1, exact[-1] + segments) if s % segments not in exact)
        plan.append((exact, near))
    return plan


def fingerprint_keys(values: np.ndarray, segments: int, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of each fingerprint (one row each) and which of them are void."""
    bounds = np.linspace(0, 64, segments + 1).astype(int)
    parts = [(values.view(np.uint64) >> np.uint64(a) & np.uint64((1 << int(b - a)) - 1)).astype(np.int64)
             for a, b in zip(bounds, bounds[1:], strict=False)]
    near = [codeword_keys(part, table) for part in parts]
    keys, void = [], []
    for kind, (exact, hashed) in enumerate(key_plan(segments)):
        held = np.full(len(values), kind, np.int64)
        for segment in exact:
            held = held << int(bounds[segment + 1] - bounds[segment]) | parts[segment]
        keys.append(held[:, None] << 12 | near[hashed] & 4095)
        void.append(near[hashed] < 0)
    return np.hstack(keys), np.hstack(void)


def spanning_links(values: np.ndarray, max_distance: int) -> tuple[list[int], list[int]]:
    """Links that join all values reachable from each other by steps of ``max_distance`` bits."""
    left, right, rest = [], [], values.view(np.uint64)  # a signed count would take absolute values
    while len(rest) > 1:
        frontier, rest = [rest[0]], rest[1:]
        while frontier and len(rest):
            here = frontier.pop()
            close = np.bitwise_count(rest ^ here) <= max_distance
            found, rest = rest[close], rest[~close]
            left += [int(here.view(np.int64))] * len(found)
            right += found.view(np.int64).tolist()
            frontier += list(found)
    return left, right


def close_links(distinct: DataFrame, max_distance: int, segments: int = SEGMENTS, block: int = BLOCK) -> DataFrame:
    """``(node, other)`` links that join all of ``distinct(fingerprint)`` within ``max_distance`` bits."""
    if not 0 <= max_distance <= 3 or not 4 <= segments <= 6:
        raise ValueError("max_distance must be 0 to 3, segments 4 to 6")

    def make_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = error_table()
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            keys, void = fingerprint_keys(values, segments, table)
            row, column = np.nonzero(~void)
            yield pa.RecordBatch.from_arrays([pa.array(keys[row, column]), pa.array(values[row])], ["key", "fingerprint"])

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = [], []
            for group in batch.column(0):
                more = spanning_links(group.values.to_numpy(zero_copy_only=False), max_distance)
                left += more[0]
                right += more[1]
            yield pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64())], ["node", "other"])

    keys = distinct.select("fingerprint").mapInArrow(make_keys, "key long, fingerprint long")
    shared = keys.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / block)
    own = F.pmod(F.xxhash64("fingerprint"), blocks)
    groups = (keys.join(shared, "key")
              .select("key", "fingerprint", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("met"))
              .groupBy("key", F.least("own", "met"), F.greatest("own", "met"))
              .agg(F.collect_list("fingerprint").alias("group")))
    return groups.select("group").mapInArrow(link, "node long, other long").distinct()


def near_copy_groups(docs: DataFrame, max_distance: int = 3, shingle: int = 3, segments: int = SEGMENTS,
                     id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` of every row of ``docs``.

    ``component_id`` is the smallest id that can be reached over linked fingerprints, the row's
    own included.  A null text counts as empty; texts without a word share fingerprint zero.  A
    text of fewer words than ``shingle`` is one shingle.  Rows with a null id get a component like
    any other, whose id is null only if no member has one.  Repeated rows stay repeated, and
    other columns are not read.  An empty table gives no rows.
    """
    marked = checkpointed(fingerprints(docs, shingle, id_column, text_column))
    distinct = checkpointed(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = components(close_links(distinct, max_distance, segments))
    placed = (distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")))
    first = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = placed.join(first, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, max_distance: int = 3, shingle: int = 3) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is the smallest of their group of near copies.

    Columns stay as they are.  Rows with a null ``doc_id`` are kept, since nothing tells them apart.
    """
    groups = near_copy_groups(docs.where("doc_id IS NOT NULL"), max_distance, shingle)
    later = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)


def run_simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies over all documents: fingerprints of three-word shingles, three bits apart at most."""
    groups = near_copy_groups(read_table(spark, data_dir, "documents"), max_distance=3, shingle=3)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
