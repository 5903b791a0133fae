"""As-of join: for each row, the latest fact that was known at its time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from causerie.operators.ordered import prefix_aggregate

DAY = 86_400_000_000


def as_of(rows: DataFrame, facts: DataFrame, on: list[str], time: str, out: str,
          or_equal: bool = True, chunk_size: int = DAY) -> DataFrame:
    """``rows`` with ``out``, the greatest fact of the same key whose ``time`` is not later, or NULL.

    ``time`` is a whole number on both sides, such as microseconds; a fact of
    the same time counts only if ``or_equal``.  ``out`` is a struct of the
    columns of ``facts`` other than ``on``, ``time`` first, and facts of one
    time are compared by the others in their order.  For the earliest later
    fact, negate the time on both sides.  NULL keys match nothing.

    Both sides are put in order together, in chunks of ``chunk_size`` units of
    time, so that a key with a large share of the rows is spread over tasks.
    """
    fact = F.struct(time, *(c for c in facts.columns if c not in (*on, time)))
    keyed = facts.dropna(subset=on)
    both = rows.select(*on, F.col(time).alias("_time"), F.lit(or_equal).alias("_side"), F.struct(*rows.columns).alias("_row")).unionByName(
        keyed.select(*on, F.col(time).alias("_time"), F.lit(not or_equal).alias("_side"), fact.alias("_fact")), allowMissingColumns=True)
    placed = prefix_aggregate(both, on, ["_time", "_side"], "_fact", out, how="max", chunk_size=chunk_size)
    return placed.where(F.col("_row").isNotNull()).select("_row.*", out)
