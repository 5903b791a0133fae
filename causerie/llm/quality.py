"""Quality scores by a generalised additive model with pairwise interactions.

A text is described by a dozen measures of its form: how its characters divide into letters,
symbols and white space, how often words repeat, how long words, sentences and lines are.  The
model adds up one lookup table for each measure and one for each of a few pairs of measures, so
every score can be read off as a sum of named parts.

The tables are learned by cyclic boosting: measure after measure, a tree of two levels is fitted to
what the model still gets wrong, and a small step towards it is added to the measure's table.
Pairs come last, those first that explain most of the rest.  Scoring looks up bins and adds.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from causerie.llm.storage import checkpointed
from causerie.tables import read_table

MEASURES = ["log_words", "upper_share", "symbol_share", "digit_share", "non_ascii_share", "distinct_share", "repeat_share",
            "word_length", "bare_symbol_share", "sentence_length", "line_length", "log_longest_word"]
CLASSES = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "space": b" \t\n\r\x0b\x0c", "stop": b".!?",
           "symbol": b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"}
MAX_ROWS, BINS, ROUNDS, PAIR_ROUNDS, PAIRS, RATE = 50_000, 32, 60, 30, 4, 0.2


def measure(text: bytes) -> list[float]:
    """The values of ``MEASURES`` for a whole UTF-8 text; an empty text has zeros."""
    words = text.split()
    if not words:
        return [0.0] * len(MEASURES)
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    of = {name: int(counts[list(members)].sum()) for name, members in CLASSES.items()}
    size, written = len(words), len(text) - of["space"]
    bare = sum(1 for word in words if len(word) == 1 and word in CLASSES["symbol"])
    return [math.log1p(size), of["upper"] / written, of["symbol"] / written, of["digit"] / written, int(counts[128:].sum()) / written,
            len(set(words)) / size, sum(map(eq, words, words[1:])) / size, written / size, bare / size,
            size / (1 + of["stop"]), size / (1 + int(counts[10])), math.log1p(max(map(len, words)))]


def measures(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, measures)`` of every row of ``docs``; a null text counts as empty."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [measure(text or b"") for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.float64()))], ["doc_id", "measures"])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, measures array<double>")


def _cut(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best cut through a row of bins; place 0 if no cut gains."""
    g, h = np.cumsum(gradient), np.cumsum(weight)
    left, right = g[:-1] ** 2 / (h[:-1] + 1), (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + 1)
    gains = left + right - g[-1] ** 2 / (h[-1] + 1)
    best = int(np.argmax(gains)) if len(gains) else 0
    return (float(gains[best]), best + 1) if len(gains) and gains[best] > 1e-9 else (0.0, 0)


def _leaf(gradient: np.ndarray, weight: np.ndarray) -> float:
    return float(gradient.sum() / (weight.sum() + 1))


def small_tree(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Values of a tree of two levels over one row of bins."""
    values = np.zeros(len(gradient))
    _, middle = _cut(gradient, weight)
    for start, end in ((0, middle), (middle, len(gradient))):
        _, place = _cut(gradient[start:end], weight[start:end]) if end > start else (0.0, 0)
        for a, b in ((start, start + place), (start + place, end)):
            values[a:b] = _leaf(gradient[a:b], weight[a:b])
    return values


def pair_tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """Values and gain of a tree over a grid: one cut across, then one along each side."""
    best, values = 0.0, np.zeros(gradient.shape)
    for turned in (False, True):
        g, h = (gradient.T, weight.T) if turned else (gradient, weight)
        _, middle = _cut(g.sum(1), h.sum(1))
        tree, gain = np.zeros(g.shape), 0.0
        for rows in (slice(0, middle), slice(middle, None)):
            _, place = _cut(g[rows].sum(0), h[rows].sum(0))
            for columns in (slice(0, place), slice(place, None)):
                tree[rows, columns] = leaf = _leaf(g[rows, columns], h[rows, columns])
                gain += leaf * float(g[rows, columns].sum())
        if gain > best:
            best, values = gain, tree.T if turned else tree
    return values, best


@dataclass
class AdditiveModel:
    """Bin edges, the start value, and lookup tables by measure and by pair of measures."""

    edges: list[np.ndarray]
    start: float
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def bins(self, values: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(edge, column, "right") for edge, column in zip(self.edges, values.T, strict=True)], 1)

    def score(self, values: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row of measures."""
        bins = self.bins(values)
        total = self.start + sum(table[bins[:, i]] for i, table in enumerate(self.tables))
        for (i, j), table in self.pairs.items():
            total = total + table[bins[:, i], bins[:, j]]
        return 1 / (1 + np.exp(-total))


def fit_additive(values: np.ndarray, good: np.ndarray, rounds: int = ROUNDS, pair_rounds: int = PAIR_ROUNDS, pairs: int = PAIRS) -> AdditiveModel:
    """Learn a model from measures and 0/1 labels; labels of one kind, or none, give a constant score."""
    share = (good.sum() + 0.5) / (len(good) + 1)
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) if len(column) else np.empty(0) for column in values.T]
    sizes = [len(edge) + 1 for edge in edges]
    model = AdditiveModel(edges, math.log(share / (1 - share)), [np.zeros(n) for n in sizes], {})
    if not 0 < good.sum() < len(good):
        return model
    bins = model.bins(values)
    total = np.full(len(good), model.start)

    def missing(cells: np.ndarray, shape: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        count = math.prod(shape)
        return (np.bincount(cells, good - chance, count).reshape(shape), np.bincount(cells, chance * (1 - chance), count).reshape(shape))

    for _ in range(rounds):
        for i, table in enumerate(model.tables):
            step = RATE * small_tree(*missing(bins[:, i], (sizes[i],)))
            table += step
            total += step[bins[:, i]]
    cells = {(i, j): bins[:, i] * sizes[j] + bins[:, j] for i, j in combinations(range(len(sizes)), 2)}
    gains = {pair: pair_tree(*missing(cell, (sizes[pair[0]], sizes[pair[1]])))[1] for pair, cell in cells.items()}
    model.pairs = {pair: np.zeros((sizes[pair[0]], sizes[pair[1]])) for pair in sorted(gains, key=gains.get, reverse=True)[:pairs]}
    for _ in range(pair_rounds):
        for (i, j), table in model.pairs.items():
            step = RATE * pair_tree(*missing(cells[i, j], table.shape))[0]
            table += step
            total += step.ravel()[cells[i, j]]
    return model


def score_quality(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, score)`` of every row of ``docs``, learned from ``labels(doc_id, quality)``.

    The model is fitted on at most ``max_rows`` labels, those with the smallest hashed ids; nulls are
    left out.  Only a text's measures are inputs.  Null texts count as empty and are scored like any
    other; repeated rows stay repeated, and other columns are not read.  Without labels every score
    is 0.5, and an empty table gives no rows.
    """
    measured = checkpointed(measures(docs, id_column, text_column))
    sample = labels.select("doc_id", "quality").dropna().distinct().orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_rows)
    learned = measured.join(sample, "doc_id").select("measures", "quality").orderBy("measures", "quality").toPandas()
    values = np.array(learned["measures"].tolist(), float).reshape(-1, len(MEASURES))
    model = fit_additive(values, learned["quality"].to_numpy(float))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(1).flatten().to_numpy().reshape(-1, len(MEASURES))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(rows))], ["doc_id", "score"])

    return measured.mapInArrow(run, "doc_id long, score double")


def held_out(doc_id: Column) -> Column:
    """A fifth of all ids, kept apart from learning."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def run_score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents, learned from the labels that are not held out; 0.3 or more counts as good."""
    labels = read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    scored = score_quality(read_table(spark, data_dir, "documents"), labels)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
