"""Severity of toxic language by cumulative-link ordinal regression.

A text is the set of its words.  Words that toxic texts use far more than others form a vocabulary;
each has one weight, shared by all grades, and the sum of a text's weights is compared with ordered
thresholds, one between each two grades.  That gives the probability of every grade, and the
expected severity as their mean.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from causerie.storage import stored
from causerie.tables import read_table

MAX_ROWS, MAX_WORDS, MIN_TEXTS, MIN_LIFT = 50_000, 5_000, 5, 8.0
STEMS = (4, 5, 7)
WORD = re.compile(r"\w+")


def words_of(text: str | None) -> set[str]:
    """The lower-cased words of a whole text, and their beginnings marked by a hyphen, which inflected forms share."""
    words = set(WORD.findall((text or "").lower()))
    return words.union(*({word[:size] + "-" for word in words if len(word) > size} for size in STEMS))


@dataclass
class OrdinalModel:
    """One weight per word and the ordered thresholds between grades."""

    weights: dict[str, float]
    thresholds: np.ndarray

    def grades(self, texts: Iterable[str | None]) -> np.ndarray:
        """Probability of each grade (columns) for each text (rows)."""
        known = self.weights.keys()
        sums = np.array([sum(self.weights[word] for word in words_of(text) & known) for text in texts], float)
        upto = 1 / (1 + np.exp(np.clip(sums[:, None] - self.thresholds[None, :], -60, 60)))
        edge = np.ones((len(sums), 1))
        return np.diff(np.hstack([0 * edge, upto, edge]), axis=1)


def fit_ordinal(rows: np.ndarray, columns: np.ndarray, grades: np.ndarray, words: int, steps: int = 400, penalty: float = 1e-5) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds that make ``grades`` most likely; text ``rows[k]`` holds word ``columns[k]``.

    Thresholds are the first one and the logarithms of the gaps, so they stay in order.
    """
    levels = int(grades.max()) + 1
    value = np.concatenate([np.zeros(words), [2.0], np.zeros(levels - 2)])
    mean, square = np.zeros_like(value), np.zeros_like(value)
    for step in range(1, steps + 1):
        weights, gaps = value[:words], np.exp(value[words + 1:])
        thresholds = np.cumsum(np.append(value[words], gaps))
        sums = np.bincount(rows, weights[columns], len(grades))
        upto = 1 / (1 + np.exp(np.clip(sums[:, None] - thresholds[None, :], -60, 60)))
        upto = np.hstack([np.zeros((len(grades), 1)), upto, np.ones((len(grades), 1))])
        each = np.arange(len(grades))
        below, above = upto[each, grades], upto[each, grades + 1]
        chance = np.maximum(above - below, 1e-12)
        by_threshold = np.zeros(levels + 1)
        np.add.at(by_threshold, grades + 1, -above * (1 - above) / chance)
        np.add.at(by_threshold, grades, below * (1 - below) / chance)
        tail = np.cumsum(by_threshold[1:-1][::-1])[::-1]
        slope = np.concatenate([np.bincount(columns, (1 - above - below)[rows], words), tail[:1], tail[1:] * gaps]) / len(grades)
        slope[:words] += penalty * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        value = value - 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return value[:words], np.cumsum(np.append(value[words], np.exp(value[words + 1:])))


def _word_counts(texts: DataFrame) -> DataFrame:
    """``(word, toxic, clean)``: how many texts of grade 1 or more, and of grade 0, hold each word."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic, clean = Counter(), Counter()
            for text, grade in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                (toxic if grade else clean).update(words_of(text))
            words = list(toxic | clean)
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([toxic[w] for w in words], pa.int64()),
                                              pa.array([clean[w] for w in words], pa.int64())], ["word", "toxic", "clean"])

    counted = texts.select("text", "grade").mapInArrow(run, "word string, toxic long, clean long")
    return counted.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def fit_severity(docs: DataFrame, grades: DataFrame, max_rows: int = MAX_ROWS, max_words: int = MAX_WORDS) -> OrdinalModel:
    """Learn a model from ``docs(doc_id, text)`` and ``grades(doc_id, grade)``, grade 0 being harmless.

    At most ``max_rows`` graded texts are used, those with the smallest hashed ids, and at most
    ``max_words`` words.  Where the grades only tell toxic from harmless, toxic texts are split into
    a mild and a severe half by how many words of the vocabulary they hold.  Without toxic texts to
    learn from, no text is toxic.
    """
    sample = (grades.select("doc_id", F.col("grade").cast("int").alias("grade")).dropna().distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(max_rows))
    graded_docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(sample), "doc_id")  # at most max_rows small rows
    texts = stored(graded_docs, "graded-texts")  # read three times, so all documents are read once
    totals = texts.agg(F.count_if(F.col("grade") > 0), F.count_if(F.col("grade") == 0)).first()
    lift = (F.col("toxic") / (totals[0] or 1)) / ((F.col("clean") + 0.5) / (totals[1] + 1))
    chosen = (_word_counts(texts).where((F.col("toxic") >= MIN_TEXTS) & (lift >= MIN_LIFT))
              .orderBy((F.col("toxic") * F.log(lift)).desc(), "word").limit(max_words).collect())
    index = {row["word"]: i for i, row in enumerate(chosen)}
    if not index:
        return OrdinalModel({}, np.array([60.0]))

    def held(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(index[w] for w in words_of(text) & index.keys()) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int32())), batch.column(2)],
                                             ["doc_id", "held", "grade"])

    graded = texts.mapInArrow(held, "doc_id long, held array<int>, grade int").orderBy("doc_id", "grade").toPandas()
    level, sizes = graded["grade"].to_numpy(np.int64), graded["held"].map(len).to_numpy()
    if level.max() == 1:
        level = level + (level > 0) * (sizes > np.median(sizes[level > 0]))
    columns = np.concatenate(graded["held"].to_list()).astype(np.int64)
    weights, thresholds = fit_ordinal(np.repeat(np.arange(len(level)), sizes), columns, level, len(index))
    return OrdinalModel(dict(zip(index, weights.tolist(), strict=True)), thresholds)


def score_toxicity(docs: DataFrame, model: OrdinalModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, severity, grade, toxic)`` of every row of ``docs``.

    ``severity`` is the expected grade, ``grade`` the likeliest one, and ``toxic`` says whether
    any grade above 0 is likelier than 0.  A text without known words, null and empty ones included,
    is harmless.  Repeated rows stay repeated, and other columns are not read.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chances = model.grades(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(chances @ np.arange(chances.shape[1])), pa.array(chances.argmax(1).astype(np.int32)),
                 pa.array(chances[:, 0] < 0.5)], ["doc_id", "severity", "grade", "toxic"])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, severity double, grade int, toxic boolean")


def without_toxic(docs: DataFrame, model: OrdinalModel, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is harmless, null and empty texts included; columns stay as they are."""

    def harmless(texts: pd.Series) -> pd.Series:
        return pd.Series(model.grades(texts)[:, 0] >= 0.5)

    return docs.where(F.pandas_udf(harmless, "boolean")(F.col(text_column).cast("string")))


def labelled_severity(docs: DataFrame, labels: DataFrame) -> OrdinalModel:
    """The model that ``labels(doc_id, toxic)`` teach."""
    return fit_severity(docs, labels.select("doc_id", F.col("toxic").alias("grade")))


def run_score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity of all documents, learned from the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(docs, labelled_severity(docs, read_table(spark, data_dir, "labels")))
