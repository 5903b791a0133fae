"""Exact top-k inner products by best-first search in metric trees.

The vectors are dealt into groups of bounded size, and each group is indexed by an M-tree: pages of
vectors around a centre, grouped in turn under parent pages.  A page stores its covering radius,
and every entry its distance to the page's centre.  The triangle inequality turns these into upper
bounds of the inner product with a query: no entry can beat the product with the centre by more
than the query's length times the distance.  The search opens the most promising page first,
passes over entries whose stored distance rules them out without computing their product, and
stops when no page can hold a better result.

Queries come in blocks, and every block meets every group once; each pair returns at most ``k``
results per query, which are then merged.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from causerie.tables import read_table

GROUP, QUERY_BLOCK = 8192, 2048
PAGE, FANOUT = 128, 16
# Components in whole steps of 1/256; an infinite or undefined one stays as it is, since it has no floor.
STEPS = """transform(embedding, x -> if(isnan(x) OR abs(x) = double('infinity'), double(x),
                                        double(floor(256 * double(x)))))"""


@dataclass
class Page:
    """A node: leaves hold vectors, others hold pages; ``to_centre`` has each entry's distance to ``centre``."""

    centre: np.ndarray
    radius: float
    rows: np.ndarray
    to_centre: np.ndarray
    pages: list[Page] = field(default_factory=list)
    centres: np.ndarray | None = None
    radii: np.ndarray | None = None


def build_tree(vectors: np.ndarray, rows: np.ndarray, centre: np.ndarray | None = None) -> Page:
    """Index ``vectors[rows]``; pages split around vectors far from each other."""
    own = vectors[rows]
    centre = own.mean(0) if centre is None else centre
    distance = np.linalg.norm(own - centre, axis=1)
    page = Page(centre, float(distance.max(initial=0)), rows, distance)
    if len(rows) <= PAGE or page.radius == 0:
        return page
    nearest, part = np.full(len(rows), np.inf), np.zeros(len(rows), int)
    pick = int(distance.argmax())
    for number in range(FANOUT):
        away = np.linalg.norm(own - own[pick], axis=1)
        part[away < nearest] = number
        nearest = np.minimum(nearest, away)
        pick = int(nearest.argmax())
        if nearest[pick] == 0:
            break
    page.pages = [build_tree(vectors, rows[part == number]) for number in np.unique(part)]
    page.centres = np.stack([child.centre for child in page.pages])
    page.radii = np.array([child.radius for child in page.pages])
    page.to_centre = np.linalg.norm(page.centres - centre, axis=1)
    return page


def search(tree: Page, vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and products (one row per query) of the ``k`` best vectors with another id than the query's.

    Equal products go to smaller ids; places that stay free have a product of minus infinity.  The
    queries go through the tree together, and each page is read for those that it can still serve.
    """
    lengths = np.linalg.norm(queries, axis=1)
    slack = 1e-6 + 1e-9 * lengths * (np.linalg.norm(tree.centre) + tree.radius)  # rounding never rules out an equal
    best_ids, best = np.full((len(queries), k), np.iinfo(np.int64).max), np.full((len(queries), k), -np.inf)
    heap, opened = [(0.0, 0, queries @ tree.centre, tree)], 0
    while heap:
        _, _, products, page = heapq.heappop(heap)
        open_for = np.flatnonzero(products + lengths * page.radius + slack >= best[:, -1])
        if not len(open_for):
            continue
        # An entry matters to a query only from this distance to the page's centre on.
        from_distance = np.min((best[open_for, -1] - products[open_for] - slack[open_for]) / np.maximum(lengths[open_for], 1e-300))
        near = np.flatnonzero(page.to_centre + (page.radii if page.pages else 0) >= from_distance)
        if page.pages:
            for child, values in zip(near, page.centres[near] @ queries.T, strict=True):
                opened += 1
                promise = float(np.max(values[open_for] + lengths[open_for] * page.radii[child]))
                heapq.heappush(heap, (-promise, opened, values, page.pages[child]))
            continue
        rows = page.rows[near]
        scores = queries[open_for] @ vectors[rows].T
        scores[ids[rows][None, :] == own[open_for][:, None]] = -np.inf
        better = (scores >= best[open_for, -1:]).any(1)
        open_for, scores = open_for[better], scores[better]
        all_ids = np.hstack([best_ids[open_for], np.broadcast_to(ids[rows], scores.shape)])
        scores = np.hstack([best[open_for], scores])
        order = np.lexsort((all_ids, -scores), axis=-1)[:, :k]
        best_ids[open_for], best[open_for] = np.take_along_axis(all_ids, order, 1), np.take_along_axis(scores, order, 1)
    return best_ids, best


def _packed(rows: DataFrame, number: Column) -> DataFrame:
    """One row per group: its ids and its vectors, end to end."""
    return rows.groupBy(number.alias("number")).agg(F.sort_array(F.collect_list(F.struct("id", "vector"))).alias("held")).select(
        "number", F.col("held.id").alias("ids"), F.flatten("held.vector").alias("values"))


def top_products(vectors: DataFrame, queries: DataFrame, k: int, group: int = GROUP, block: int = QUERY_BLOCK) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` rows of ``vectors`` with the greatest product with each query.

    Both tables have ``id`` and ``vector``, an array of whole numbers as doubles; products are exact
    below 2^53.  A query never finds its own id, and finds fewer than ``k`` rows where there are no
    more.  Vectors that are null or hold a null, infinite or undefined number take no part; shorter
    ones end in zeros.  Rows that repeat an id are separate candidates.  Other columns are not read.
    """
    usable = "id IS NOT NULL AND vector IS NOT NULL AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    vectors, queries = (df.select("id", F.col("vector").cast("array<double>").alias("vector")).where(usable) for df in (vectors, queries))
    count, width = vectors.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    query_count, query_width = queries.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    width = max(width, query_width, 1)
    full = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector")))
    groups, blocks = max(1, -(-count // group)), max(1, -(-query_count // block))
    pages = _packed(vectors.withColumn("vector", full), F.pmod(F.xxhash64("id", "vector"), F.lit(groups)))
    asked = _packed(queries.withColumn("vector", full), F.pmod(F.xxhash64("id"), F.lit(blocks)))
    pairs = (pages.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
             .join(asked.select(F.col("number").alias("block"), F.col("ids").alias("query_ids"), F.col("values").alias("query_values")), "block"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, values, query_ids, query_values in zip(*batch.columns, strict=True):
                ids, held = ids.values.to_numpy(), values.values.to_numpy().reshape(-1, width)
                tree = build_tree(held, np.arange(len(ids)))
                asked_ids = query_ids.values.to_numpy()
                found, scores = search(tree, held, ids, query_values.values.to_numpy().reshape(-1, width), asked_ids, k)
                full = np.isfinite(scores)
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(asked_ids, full.sum(1))), pa.array(found[full]),
                                                  pa.array(scores[full].astype(np.int64))], ["query_id", "vec_id", "score"])

    found = pairs.select("ids", "values", "query_ids", "query_values").mapInArrow(run, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors by inner product, for every fiftieth vector; components in steps of 1/256."""
    rows = read_table(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"), F.expr(STEPS).alias("vector"))
    return top_products(rows, rows.where("id % 50 = 0"), k=5)
