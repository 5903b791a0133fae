"""Prefix aggregates over ordered data, split into bounded chunks.

Several jobs need, for every row, an aggregate over the rows before it in some
order within a group: the greatest event time of earlier records of a log
partition, the number of quote characters before a line of a CSV file, a
record's position among the valid records of its file.  A single window over a
whole group would sort all of that group's rows in one task, and one log
partition or one archive file can hold a large share of the data.

:func:`prefix_aggregate` cuts each group into chunks of consecutive rows (by a
given chunk column, or by ``order div chunk_size``):

1. one aggregation gives each chunk's total;
2. a window over the (few) chunk rows gives each chunk the total of all
   earlier chunks of its group;
3. a window partitioned by group *and* chunk gives each row the total of the
   earlier rows of its chunk;
4. the two are combined.

Step 3 never sorts more than one chunk in a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK = 1 << 20


def prefix_aggregate(df: DataFrame, group: list[str], order: list[str], value: str, out: str,
                     how: str = "sum", inclusive: bool = False, chunk: str | None = None,
                     chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Add ``out`` = sum or max of ``value`` over earlier rows of the same group.

    Rows are ordered by ``order``; ``inclusive`` also counts the row itself.
    Chunks come from the column ``chunk`` (whose values must follow the
    order), or else from the first order column divided by ``chunk_size``.
    An exclusive sum over no rows is 0, an exclusive max is NULL.
    """
    if how not in ("sum", "max"):
        raise ValueError("how must be 'sum' or 'max'")
    agg = F.sum if how == "sum" else F.max
    chunked = df.withColumn("_chunk", F.col(chunk) if chunk else F.floor(F.col(order[0]) / F.lit(chunk_size)))
    per_chunk = chunked.groupBy(*group, "_chunk").agg(agg(value).alias("_chunk_total"))
    earlier_chunks = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_chunk.select(*group, "_chunk", agg("_chunk_total").over(earlier_chunks).alias("_before"))
    end = 0 if inclusive else -1
    inside = Window.partitionBy(*group, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    rows = chunked.withColumn("_inside", agg(value).over(inside))
    joined = rows.join(prefix, [*group, "_chunk"], "left")
    if how == "sum":
        total: Column = F.coalesce(F.col("_before"), F.lit(0)) + F.coalesce(F.col("_inside"), F.lit(0))
    else:
        total = F.greatest("_before", "_inside")
    return joined.withColumn(out, total).drop("_chunk", "_before", "_inside")


def max_before(df: DataFrame, partition: str, order: str, value: str,
               out: str = "max_before", chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Greatest ``value`` among rows with a smaller ``order`` in the same ``partition``."""
    return prefix_aggregate(df, [partition], [order], value, out, how="max", chunk_size=chunk_size)
