"""Exact copies found by counting quotient filters and verified byte by byte.

Each partition counts its texts' 64-bit fingerprints in a counting quotient filter: the high bits
of a fingerprint, its quotient, pick a run, and the run holds the low bits, the remainders, in
order with their counts.  Filters of all partitions merge without loss, run by run, because both
are sorted.  Only fingerprints counted more than once are worth a closer look: the texts behind
them are compared as a whole.

A filter is cut into slices of neighbouring quotients, so that merging spreads over the cluster.
A text that fills a third of the corpus is one entry in each partition's filter.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from causerie.tables import read_table

QUOTIENT_BITS = 16
SLICE_BITS = 12
REMAINDER_BITS = 64 - QUOTIENT_BITS
CAPACITY = 1 << 20


def add_up(fingerprints: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct fingerprints in unsigned order and the sum of each one's counts."""
    order = np.argsort(fingerprints, kind="stable")
    fingerprints, counts = fingerprints[order], counts[order]
    first = np.flatnonzero(np.append(True, fingerprints[1:] != fingerprints[:-1])) if len(order) else order
    return fingerprints[first], np.add.reduceat(counts, first) if len(order) else counts


def to_slices(fingerprints: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """The filter of sorted distinct ``fingerprints``, one row per slice that holds any."""
    quotients = (fingerprints >> np.uint64(REMAINDER_BITS)).astype(np.int64)
    remainders = (fingerprints & np.uint64((1 << REMAINDER_BITS) - 1)).astype(np.int64)
    runs = np.bincount(quotients, minlength=1 << QUOTIENT_BITS).astype(np.int32).reshape(1 << SLICE_BITS, -1)
    used = np.flatnonzero(runs.any(1)).astype(np.int32)
    cuts = pa.array(np.append(0, np.cumsum(runs[used].sum(1))).astype(np.int32))
    width = pa.array(np.arange(0, len(used) + 1, dtype=np.int32) * runs.shape[1])
    lists = [pa.ListArray.from_arrays(*column) for column in (
        (width, pa.array(runs[used].ravel())), (cuts, pa.array(remainders)), (cuts, pa.array(counts)))]
    return pa.RecordBatch.from_arrays([pa.array(used), *lists], ["slice", "runs", "remainders", "counts"])


def read_slice(number: int, runs: np.ndarray, remainders: np.ndarray) -> np.ndarray:
    """The fingerprints that a slice holds."""
    quotients = np.repeat(np.arange(len(runs)) + number * len(runs), runs).astype(np.uint64)
    return quotients << np.uint64(REMAINDER_BITS) | remainders.astype(np.uint64)


def partition_filters(fingerprints: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Slices of each partition's filter; after ``capacity`` rows a partition starts another filter."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, rows = [], 0
        for batch in batches:
            found.append(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64))
            rows += batch.num_rows
            if rows >= capacity:
                yield to_slices(*add_up(np.concatenate(found), np.ones(rows, np.int64)))
                found, rows = [], 0
        if rows:
            yield to_slices(*add_up(np.concatenate(found), np.ones(rows, np.int64)))

    return fingerprints.mapInArrow(run, "slice int, runs array<int>, remainders array<long>, counts array<long>")


def merged_repeats(filters: DataFrame) -> DataFrame:
    """``(fingerprint, copies)`` of every fingerprint that the merged filters count more than once."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, parts in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                runs, remainders, counts = parts.values.flatten()
                held = [read_slice(number, r.values.to_numpy(), m.values.to_numpy())
                        for r, m in zip(runs, remainders, strict=True)]
                values, total = add_up(np.concatenate(held), counts.flatten().to_numpy())
                more = total > 1
                if more.any():
                    yield pa.RecordBatch.from_arrays([pa.array(values[more].view(np.int64)), pa.array(total[more])],
                                                     ["fingerprint", "copies"])

    slices = filters.groupBy("slice").agg(F.collect_list(F.struct("runs", "remainders", "counts")).alias("parts"))
    return slices.mapInArrow(run, "fingerprint long, copies long")


def exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)`` of every row of ``docs``.

    Rows with identical texts form a group, of which the largest id stays.  A null text counts as
    empty.  Rows that repeat both id and text count towards the group's size and share its
    decision; a row with a null id stays only if its group has no other.  Other columns are not
    read.  An empty table gives no rows.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    marked = texts.withColumn("fingerprint", F.xxhash64("text"))
    repeats = merged_repeats(partition_filters(marked.select("fingerprint")))
    verified = (marked.join(repeats, "fingerprint", "left_semi")
                .groupBy("text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
                .where("group_size > 1")
                .select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    rows = texts.select("doc_id", F.sha2("text", 256).alias("text_sha256")).join(verified, "text_sha256", "left")
    single = F.col("group_size").isNull()
    keep_id = F.when(single, F.col("doc_id")).otherwise(F.col("keep_id"))
    return rows.select("doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                       F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "text_sha256")


def run_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies over all documents, with the row that stays of each group."""
    return exact_copies(read_table(spark, data_dir, "documents"))


# The same result in SQL (DuckDB dialect).
EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
