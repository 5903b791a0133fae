"""From raw documents to packed training sequences.

``STAGES`` names the steps in order.  Each is a function of ``(spark, docs, data_dir)``; all but the
last return the columns they were given.  :func:`run` applies them to the documents of a data
folder and stores what each returns, so that a later step never repeats an earlier one.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from causerie.llm.line_dedup import dedup_lines
from causerie.llm.mixing import mixed_documents
from causerie.llm.packing import pack_documents
from causerie.llm.simhash_dedup import keep_one_per_group
from causerie.llm.toxicity import labelled_severity, without_toxic
from causerie.session import scratch_dir
from causerie.tables import read_table


def _sized(docs: DataFrame) -> DataFrame:
    """``n_chars`` of texts that a step has changed."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def _as_written(docs: DataFrame) -> DataFrame:
    """Stored rows in the order they were written in, which reading loses: it deals out files by size.

    Rows that do not come straight from files stay as they are.
    """
    name = F.col("_metadata.file_name")
    try:
        return docs.orderBy(F.length(name), name, "_metadata.row_index").select(docs.columns)
    except AnalysisException:
        return docs


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that the severity model finds toxic."""
    return without_toxic(docs, labelled_severity(docs, read_table(spark, data_dir, "labels")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut runs of lines that an earlier document has; a document that loses all its lines stays, empty."""
    return _sized(dedup_lines(docs).select(docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return keep_one_per_group(docs, max_distance=3, shingle=3)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat, cut and order documents by the training schedule of their sources."""
    return _sized(mixed_documents(docs))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Fill training sequences, numbered along the training order."""
    return pack_documents(_as_written(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_copies),
    ("mixing sources", mix_sources),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packed sequences from all documents of ``data_dir``."""
    folder = scratch_dir(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
