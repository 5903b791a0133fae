"""Distinct counts over very large inputs by HyperLogLog sketches.

Spark's built-in sketches (``hll_sketch_agg``) aggregate partially on the map
side and are exact in practice for small groups.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def approx_distinct(col: Column | str, lg_config_k: int = 14) -> Column:
    """HyperLogLog estimate of distinct non-NULL values (relative error ~1.04/sqrt(2^k))."""
    c = F.col(col) if isinstance(col, str) else col
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_config_k))
