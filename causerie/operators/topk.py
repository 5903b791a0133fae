"""Top-k, globally and per group.

Global top-k is ``orderBy(...).limit(k)``, which Spark plans as
``TakeOrderedAndProject``: every partition keeps its own k best rows and only
those reach the final merge, so there is no full sort.

Per-group top-k filters ``row_number() <= k`` over a window.  Spark plans a
partial ``WindowGroupLimit`` before the shuffle, so each input partition
forwards at most k rows per group: a group holding a third of all rows still
sends only k rows per partition to its final task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, with ``rank`` 1..k (INT).

    Ranks are numbered after the limit, over the k remaining rows, which form
    one group by construction (Spark warns about an unpartitioned window; it
    holds k rows).
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, group: list[str], k: int, order: list[Column],
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, with ``rank`` 1..k."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
