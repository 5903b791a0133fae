"""Merkle manifest of a table of documents, with a proof for every row.

Each document is a leaf.  The leaves of a language stand in order of their ids and are hashed in
pairs, level by level, until one digest is left; the digests of the languages are hashed likewise
into the root.  A document's proof holds the digests that its own was hashed with on the way up,
so that anyone who knows the root can tell whether the document is unchanged.

The leaves are never sorted.  Each language has a bitmap of its ids, cut into buckets of which
only those in use exist, and merged from the partitions' own bitmaps.  A directory holds the number
of ids before each bucket.  Both together give an id's rank, which is its place among the leaves.
Places are gathered in slot arrays of 1,024, and each array is reduced by ten levels at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from causerie.llm.storage import checkpointed
from causerie.operators.ordered import prefix_aggregate

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
BUCKET_BITS = 15  # ids of a bitmap, as Spark's bitmap functions have it
LEVELS = 10  # that a slot array is reduced by
SLOTS = 1 << LEVELS
OUTPUT_ROWS = 1000


def leaf_digest(**fields: Column) -> Column:
    """SHA-256 of a document's fields, each with its length in bytes; ``fields`` replace columns of that name."""

    def measured(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*(measured(fields.get(name, F.col(name))) for name in FIELDS)), 256)


def ranked(rows: DataFrame) -> DataFrame:
    """``rows`` with ``rank``, the number of smaller ids (``doc_id``) in the same ``part``, and ``total``, the ids in it."""
    rows = rows.withColumns({"bucket": F.shiftright("doc_id", BUCKET_BITS), "place": F.col("doc_id").bitwiseAND((1 << BUCKET_BITS) - 1)})
    bitmaps = checkpointed(rows.groupBy("part", "bucket").agg(F.bitmap_construct_agg("place").alias("bits")))
    counts = bitmaps.select("part", "bucket", F.bitmap_count("bits").alias("ids"))
    directory = (prefix_aggregate(counts, ["part"], ["bucket"], "ids", "before").drop("ids")
                 .join(counts.groupBy("part").agg(F.sum("ids").alias("total")), "part"))
    whole_bytes = F.bitmap_count(F.expr("substring(bits, 1, CAST(place div 8 AS INT))"))
    last_byte = F.expr("bit_count(CAST(conv(hex(substring(bits, CAST(place div 8 AS INT) + 1, 1)), 16, 10) AS INT) & (shiftleft(1, CAST(place % 8 AS INT)) - 1))")
    return (rows.join(bitmaps.join(directory, ["part", "bucket"]), ["part", "bucket"])
            .withColumn("rank", F.col("before") + whole_bytes + last_byte).drop("bucket", "place", "bits", "before"))


def joined_digest(left: str, right: str) -> str:
    return sha256((left + right).encode()).hexdigest()


def levels_of(slots: list[int], digests: list[str], total: int) -> list[list[str]]:
    """The digests of a slot array, lowest level first; ``total`` digests stand beside each other in all arrays of the part."""
    held: dict[int, str] = {}
    for slot, digest in zip(slots, digests, strict=True):
        held[slot] = min(digest, held.get(slot, digest))
    levels = [[held[slot] for slot in range(len(held))]]
    for _ in range(LEVELS if total > SLOTS else (total - 1).bit_length()):
        below = levels[-1]
        levels.append([joined_digest(below[i], below[i + 1] if i + 1 < len(below) else "") for i in range(0, len(below), 2)])
    return levels


def siblings(levels: list[list[str]], slot: int) -> list[list[str]]:
    """On each level, what stands to the left and to the right of the slot's digest in its pair; "" for nothing."""
    path = []
    for level in levels[:-1]:
        other = slot ^ 1
        digest = level[other] if other < len(level) else ""
        path.append([digest, ""] if slot & 1 else ["", digest])
        slot >>= 1
    return path


def _arrays(batch: pa.RecordBatch) -> Iterator[tuple[dict, pa.StructArray]]:
    """The plain columns and the slots of each row."""
    plain = batch.drop_columns(["slots"]).to_pylist()
    for row, slots in zip(plain, batch.column("slots"), strict=True):
        yield row, slots.values


def _reduced(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for row, slots in _arrays(batch):
            top = levels_of(slots.field("slot").to_pylist(), slots.field("digest").to_pylist(), row["total"])[-1]
            rows.append({"part": row["part"], "total": -(-row["total"] // SLOTS), "rank": row["block"], "digest": top[0]})
        yield pa.RecordBatch.from_pylist(rows)


def _traced(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, slots in _arrays(batch):
            places = slots.field("slot").to_pylist()
            levels = levels_of(places, slots.field("digest").to_pylist(), row["total"])
            yield pa.RecordBatch.from_pylist([{"part": row["part"], "block": row["block"] * SLOTS + slot, "path": siblings(levels, slot) + row["path"]}
                                              for slot in places])


def reduced(nodes: DataFrame, *more: str) -> tuple[list[DataFrame], DataFrame]:
    """Slot arrays of all rounds, lowest first, and the one ``digest`` that is left of each part.

    ``nodes`` has ``part, total, rank, digest``, and ``more`` columns that the lowest slots keep.
    """
    rounds: list[DataFrame] = []
    while True:
        slot = F.struct((F.col("rank") % SLOTS).cast("int").alias("slot"), "digest", *([] if rounds else more))
        arrays = checkpointed(nodes.groupBy("part", "total", F.expr(f"rank div {SLOTS}").alias("block")).agg(F.collect_list(slot).alias("slots")))
        nodes = arrays.select("part", "total", "block", "slots").mapInArrow(_reduced, "part string, total long, rank long, digest string")
        rounds.append(arrays)
        if (arrays.agg(F.max("total")).first()[0] or 0) <= SLOTS:
            return rounds, checkpointed(nodes.select("part", "digest"))


def paths_down(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """``(part, block, path)`` for each digest below ``rounds``; ``above`` has the same columns for the tops of the parts."""
    for arrays in reversed(rounds):
        above = (arrays.join(above, ["part", "block"]).select("part", "total", "block", "slots", "path")
                 .mapInArrow(_traced, "part string, block long, path array<array<string>>"))
    return above


def _proven(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for every document of the slot arrays, as often as it occurs."""
    for batch in batches:
        for row, slots in _arrays(batch):
            places, leaves = slots.field("slot").to_pylist(), slots.field("digest").to_pylist()
            levels = levels_of(places, leaves, row["total"])
            proofs, folded = [], []
            for slot, leaf, claimed in zip(places, leaves, slots.field("claimed").to_pylist(), strict=True):
                path = siblings(levels, slot) + row["path"]
                digest = claimed or leaf
                for left, right in path:
                    digest = sha256((left + digest + right).encode()).hexdigest()
                folded.append(digest)
                proofs.append([left or right for left, right in path if left or right])
            found = pa.RecordBatch.from_arrays(
                [slots.field("doc_id"), slots.field("digest"), pa.array([row["subroot"]] * len(places), pa.string()),
                 pa.array(proofs, pa.list_(pa.string())), pa.array(folded, pa.string())], ["doc_id", "leaf", "subroot", "proof", "folded_root"])
            ends = np.cumsum(slots.field("copies").to_numpy(zero_copy_only=False))
            for start in range(0, int(ends[-1]), OUTPUT_ROWS):
                rows = np.arange(start, min(start + OUTPUT_ROWS, int(ends[-1])))
                yield found.take(pa.array(np.searchsorted(ends, rows, side="right")))


def manifest(docs: DataFrame, claimed: str | None = None) -> DataFrame:
    """``(doc_id, leaf, subroot, root, proof, folded_root, verified)`` of every row of ``docs``.

    ``leaf`` is the row's digest, ``subroot`` that of its language and ``root`` that of the whole
    table.  ``proof`` lists the digests met on the way from leaf to root.  ``folded_root`` is the root
    they lead to, and ``verified`` tells whether it is the true one.  The column ``claimed`` may
    hold a leaf digest from elsewhere, to be proven in place of the row's own; null stands for the own one.

    A null field differs from an empty one.  Equal rows share a leaf and are returned as often as they occur.
    Of different rows with the same language and id, the smallest digest is the leaf, and the others are not
    verified; they have to fit in one task.  Rows with a null id have no place in the order: they are no
    leaves, have null roots and no proof, and are not verified.  Columns other than the document's are not
    read.  An empty table gives no rows.
    """
    own = leaf_digest()
    # Nulls first, then by bytes.
    part = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))
    rows = checkpointed(docs.select(F.col("doc_id").cast("long").alias("doc_id"), part.alias("part"), own.alias("digest"),
                                    (F.col(claimed) if claimed else F.lit(None).cast("string")).alias("claimed")))
    entries = rows.where("doc_id IS NOT NULL").groupBy("part", "doc_id", "digest", "claimed").agg(F.count("*").alias("copies"))
    leaves, subroots = reduced(ranked(entries), "doc_id", "claimed", "copies")

    by_part = Window.orderBy("part")  # one row for each language
    parts = checkpointed(subroots.withColumns({"rank": F.row_number().over(by_part).cast("long") - 1, "total": F.count("*").over(Window.partitionBy())}))
    upper, top = reduced(parts.select(F.lit("").alias("part"), "total", "rank", "digest"))
    found = top.first()
    root = F.lit(found.digest if found else None).cast("string")
    start = top.select("part", F.lit(0).cast("long").alias("block"), F.array().cast("array<array<string>>").alias("path"))
    above = (paths_down(upper, start).select(F.col("block").alias("rank"), "path").join(parts, "rank")
             .select("part", F.lit(0).cast("long").alias("block"), "path"))
    placed = leaves[0].join(paths_down(leaves[1:], above), ["part", "block"]).join(parts.select("part", F.col("digest").alias("subroot")), "part")
    proven = placed.select("total", "slots", "path", "subroot").mapInArrow(
        _proven, "doc_id long, leaf string, subroot string, proof array<string>, folded_root string")
    unplaced = rows.where("doc_id IS NULL").select("doc_id", F.col("digest").alias("leaf"), F.lit(None).cast("string").alias("subroot"),
                                                   F.array().cast("array<string>").alias("proof"), F.lit(None).cast("string").alias("folded_root"))
    return proven.unionByName(unplaced).select(
        "doc_id", "leaf", "subroot", F.when(F.col("subroot").isNotNull(), root).alias("root"), "proof", "folded_root",
        F.coalesce(F.col("folded_root") == root, F.lit(False)).alias("verified"))
