"""Counting by key.

Every count here is a ``groupBy(...).count()``-style aggregation, which Spark
runs as a partial hash aggregation on each input partition followed by a
shuffle of one row per key and partition.  That map-side combine is what keeps
a hot key (a bot sending a tenth of all messages, a very common word) from
overloading one task: the hot key costs one row per partition in the shuffle.

Grouping is NULL-safe: all rows with a NULL key form exactly one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_by(df: DataFrame, *keys: str, name: str = "count") -> DataFrame:
    """One row per distinct key tuple with the number of rows (BIGINT)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def distinct_count_by(df: DataFrame, keys: list[str], distinct: str,
                      name: str, rows_name: str | None = None) -> DataFrame:
    """Exact distinct count of ``distinct`` per ``keys``, in two aggregations.

    Grouping first by ``keys + [distinct]`` and then by ``keys`` avoids the
    ``Expand`` that ``countDistinct`` next to other aggregates would plan, and
    both steps combine on the map side.
    """
    inner = df.groupBy(*keys, distinct).agg(F.count(F.lit(1)).alias("_rows"))
    aggs = [F.count(F.col(distinct)).alias(name)]
    if rows_name:
        aggs.append(F.sum("_rows").alias(rows_name))
    return inner.groupBy(*keys).agg(*aggs)


def one_row(*parts: DataFrame) -> DataFrame:
    """Combine single-row aggregates with distinct columns into one row.

    Each part is padded with typed NULLs to a common schema, the parts are
    unioned and a final ``max`` per column picks each part's value -- a
    join-free way to put independent totals side by side.
    """
    fields = [f for p in parts for f in p.schema.fields]
    padded = []
    for p in parts:
        own = set(p.columns)
        padded.append(p.select(*[F.col(f.name) if f.name in own
                                 else F.lit(None).cast(f.dataType).alias(f.name) for f in fields]))
    union = padded[0]
    for p in padded[1:]:
        union = union.unionByName(p)
    return union.agg(*[F.max(f.name).alias(f.name) for f in fields])
