"""Connected components of a graph given by its links.

The links are rewired in alternating steps: every node hands its larger neighbours, then its
smaller ones, over to the smallest node it knows.  Trees flatten into stars within a number of
steps that grows with the logarithm of the graph, no step makes more links than it reads, and
no node's neighbours are ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from causerie.llm.storage import checkpointed


def _join_smaller(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("node").agg(F.min("other").alias("least"))
    moved = links.join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("other"))
    own = least.select("node", F.col("least").alias("other"))
    return moved.unionByName(own).where("node != other").distinct()


def _larger_first(links: DataFrame) -> DataFrame:
    return links.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(node, other)``; root is the component's smallest node.

    Nodes are longs.  Links may repeat, run in either direction or join a node to itself; a null
    end makes a link void.  No links give no rows.
    """
    links = checkpointed(_larger_first(links.where("node != other")).distinct())
    before = None
    while True:
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        least = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
        handed = (both.where("other > node").join(least, "node")
                  .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())
        links = checkpointed(_join_smaller(handed))
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select("node", F.col("other").alias("root")).unionByName(
                links.select(F.col("other").alias("node"), F.col("other").alias("root")).distinct())
        before = state
