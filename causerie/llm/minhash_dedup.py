"""Near copies by the overlap of their word shingles, found with MinHash bands and odd sketches.

A document is the set of its distinct word shingles.  Two documents are linked if the shingles they
share are ``percent`` of those that either has, and linked documents form groups.

1. Equal sets are joined first, so exact copies cost one comparison in all.
2. MinHash samples of each set make band keys; sets as similar as asked for share one but for two pairs in a billion.
3. All samples of a set are folded into an odd sketch: 512 bits, each flipped once for every sample
   that falls on it.  Equal samples cancel out in the XOR of two sketches, so the number of bits that are
   left tells how many samples differ, most precisely where few do.  Sets under a shared key whose sketches
   differ by too much are told apart here; the others gather in clusters.
4. Each cluster's full sets are brought together once, and links are confirmed by counting shared shingles.

Large key groups and clusters are cut into blocks that are compared two by two.  A block yields links
that span each group, never all of its pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from causerie.llm.components import components
from causerie.llm.storage import checkpointed
from causerie.tables import read_table

BANDS, BAND_SAMPLES = 42, 6
SAMPLES = BANDS * BAND_SAMPLES
SKETCH_BITS = 512
BLOCK = 4096  # sketches compared at once
BLOCK_SHINGLES = 1 << 20  # of full sets compared at once
CHUNK = 1024  # shingles sampled at once

_DICE = np.random.default_rng(13)
SCALE, SHIFT, SPREAD = (_DICE.integers(0, 1 << 32, SAMPLES, np.uint32) | np.uint32(1) for _ in range(3))
MIX = _DICE.integers(0, 1 << 63, (BANDS, BAND_SAMPLES), np.uint64) * np.uint64(2) + np.uint64(1)

Batches = Iterable[pa.RecordBatch]


def shingle_set(text: bytes, shingle: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles: A-Z lower-cased, words split at ASCII white space."""
    words = text.lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    length = min(shingle, len(words))
    mixed = np.zeros(len(words) - length + 1 if words else 0, np.uint64)
    for i in range(length):
        mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + len(mixed)]
    return np.unique(mixed)


def minhash(shingles: np.ndarray) -> np.ndarray:
    """The smallest of all ``shingles`` under each of the sampling functions."""
    short, least = (shingles >> np.uint64(32)).astype(np.uint32), np.full(SAMPLES, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(short), CHUNK):
        np.minimum(least, (short[start:start + CHUNK, None] * SCALE + SHIFT).min(0), out=least)
    return least


def band_keys(samples: np.ndarray) -> np.ndarray:
    """One key for each band and row of ``samples``."""
    return (samples.reshape(-1, BANDS, BAND_SAMPLES) * MIX).sum(2, dtype=np.uint64).view(np.int64)


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """A row of 512 bits for each row of ``samples``, as eight numbers: whether an odd number of samples falls on each bit."""
    bit = (samples * SPREAD >> np.uint32(32 - SKETCH_BITS.bit_length() + 1)).astype(np.int64)
    place = bit + np.arange(len(samples))[:, None] * SKETCH_BITS
    hits = np.bincount(place.ravel(), minlength=len(samples) * SKETCH_BITS).reshape(-1, SKETCH_BITS)
    return np.packbits((hits & 1).astype(bool), axis=1).view(np.uint64)


def most_differing_bits(percent: int, deviations: float = 6) -> int:
    """By how many bits the sketches of two sets of that similarity differ at most, within so many standard deviations."""
    bits, missed = SKETCH_BITS, SAMPLES * (1 - percent / 100)

    def odd(flips: float) -> float:
        return (1 - (1 - 2 / bits) ** flips) / 2

    flips = 2 * missed
    both = (1 - 2 * (1 - 2 / bits) ** flips + (1 - 4 / bits) ** flips) / 4
    spread = bits * odd(flips) * (1 - odd(flips)) + bits * (bits - 1) * (both - odd(flips) ** 2)
    slope = bits * (odd(flips + 2) - odd(flips))
    return ceil(bits * odd(flips) + deviations * sqrt(spread + slope**2 * missed * percent / 100))


def spanning(count: int, close: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that join all of ``count`` items; ``close(item, others)`` tells which others an item is linked with."""
    rest = np.arange(count)
    while len(rest) > 1:
        frontier, rest = [int(rest[0])], rest[1:]
        while frontier and len(rest):
            here = frontier.pop()
            linked = close(here, rest)
            found, rest = rest[linked].tolist(), rest[~linked]
            yield from ((here, other) for other in found)
            frontier += found


def shared_enough(starts: np.ndarray, shingles: np.ndarray, percent: int) -> Callable[[int, np.ndarray], np.ndarray]:
    """Compares full sets: set ``i`` holds ``shingles[starts[i]:starts[i + 1]]``."""
    codes, sizes = np.unique(shingles, return_inverse=True)[1], np.diff(starts)
    held = np.zeros(len(codes), bool)
    near = {"sets": np.arange(len(sizes)), "codes": codes}  # what is left of all, so that work shrinks with it

    def close(here: int, others: np.ndarray) -> np.ndarray:
        if len(others) < len(near["sets"]):
            left = np.isin(near["sets"], others, assume_unique=True)
            near["codes"], near["sets"] = near["codes"][np.repeat(left, sizes[near["sets"]])], others
        own = codes[starts[here]:starts[here + 1]]
        held[own] = True
        shared = np.add.reduceat(held[near["codes"]], np.cumsum(sizes[others]) - sizes[others], dtype=np.int64)
        held[own] = False
        return 100 * shared >= percent * (sizes[here] + sizes[others] - shared)

    return close


def _links(nodes: pa.Array, found: Iterator[tuple[int, int]]) -> pa.RecordBatch:
    ends = np.array(list(found), np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([nodes.take(pa.array(ends[:, 0])), nodes.take(pa.array(ends[:, 1]))], ["node", "other"])


def _marks(shingle: int) -> Callable[[Batches], Iterator[pa.RecordBatch]]:
    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, samples = [], [], np.empty((batch.num_rows, SAMPLES), np.uint32)
            for i, text in enumerate(batch.column(1).to_pylist()):
                shingles = shingle_set(text or b"", shingle)
                sizes.append(len(shingles))
                digests.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                samples[i] = minhash(shingles)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(list(band_keys(samples))),
                                              pa.array(list(odd_sketches(samples).view(np.int64)))], ["doc_id", "n_shingles", "digest", "keys", "sketch"])

    return run


def _in_blocks(rows: DataFrame, group: str, blocks: str, item: str) -> DataFrame:
    """``(members)``: the ``node`` and ``item`` of all rows of a group, or of each two of its ``blocks``."""
    own = F.pmod(F.xxhash64("node"), blocks)
    return (rows.select(group, "node", item, own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1)).alias("met"))
            .groupBy(group, F.least("own", "met"), F.greatest("own", "met")).agg(F.collect_list(F.struct("node", item)).alias("members")).select("members"))


def alike_clusters(distinct: DataFrame, percent: int, block: int = BLOCK) -> DataFrame:
    """``(node, root)`` of all ``distinct(node, keys, sketch)`` that share a key and have sketches close enough for a link."""
    limit = most_differing_bits(percent)

    def link(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members in batch.column(0):
                nodes, sketch = members.values.flatten()
                sketches = sketch.flatten().to_numpy().view(np.uint64).reshape(len(nodes), -1)
                yield _links(nodes, spanning(len(nodes), lambda here, others, s=sketches: np.bitwise_count(s[others] ^ s[here]).sum(1) <= limit))

    keys = distinct.select("node", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.ceil(F.count("*") / block).alias("blocks"), F.count("*").alias("size")).where("size > 1")
    met = keys.join(shared.drop("size"), "key").join(distinct.select("node", "sketch"), "node")
    return components(_in_blocks(met, "key", "blocks", "sketch").mapInArrow(link, "node long, other long").distinct())


def confirmed_links(sets: DataFrame, percent: int, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Links that join all of ``sets(root, node, shingles)`` of a cluster that overlap by ``percent``."""

    def link(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members in batch.column(0):
                nodes, shingles = members.values.flatten()
                starts = np.append(0, np.cumsum(shingles.value_lengths().to_numpy()))
                yield _links(nodes, spanning(len(nodes), shared_enough(starts, shingles.flatten().to_numpy(), percent)))

    sizes = sets.groupBy("root").agg(F.ceil(F.sum(F.size("shingles")) / block_shingles).alias("blocks"))
    return _in_blocks(sets.join(sizes, "root"), "root", "blocks", "shingles").mapInArrow(link, "node long, other long")


def overlap_groups(docs: DataFrame, percent: int = 80, shingle: int = 5, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` of every row of ``docs``.

    ``component_id`` is the smallest id that can be reached over links, the row's own included, and
    ``kept`` tells whether it is the row's own.  A text with fewer words than ``shingle`` is one
    shingle.  A text without a word, or null, has none and is linked with nothing.  Rows that share an id count as one
    document.  Rows with a null id are grouped with equal sets only; without such their component is null, and they are
    kept.  Repeated rows stay repeated.  Other columns are not read.  An empty table gives no rows.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("binary").alias("text"))
    marked = checkpointed(texts.mapInArrow(_marks(shingle), "doc_id long, n_shingles long, digest binary, keys array<long>, sketch array<long>"))
    first = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), F.col("doc_id").alias("node"), "keys", "sketch")).alias("first")
    distinct = checkpointed(marked.where("digest IS NOT NULL").groupBy("digest").agg(first).select("digest", "first.node", "first.keys", "first.sketch"))

    def cut(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text, shingle).view(np.int64) for text in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(sets, pa.list_(pa.int64()))], ["root", "node", "shingles"])

    clusters = alike_clusters(distinct.where("node IS NOT NULL"), percent)
    sets = checkpointed(texts.join(clusters.withColumnRenamed("node", "doc_id"), "doc_id").where("text IS NOT NULL").select("root", "doc_id", "text")
                        .mapInArrow(cut, "root long, node long, shingles array<long>").where(F.size("shingles") > 0))
    roots = components(confirmed_links(sets, percent))
    named = distinct.select("digest", "node").join(roots, "node", "left").select("digest", F.coalesce("root", "node").alias("component"))
    component = F.when(F.col("digest").isNull(), F.col("doc_id")).otherwise(F.col("component"))
    return (marked.select("doc_id", "n_shingles", "digest").join(named, "digest", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")))


def run_overlap_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies over all documents: 85% of three-word shingles shared."""
    return overlap_groups(read_table(spark, data_dir, "documents"), percent=85, shingle=3)
