"""Publish messages to the log in ordered send batches.

Valid archive records are encoded as JSON messages (all seven keys, empty
fields as empty strings) and written to the log: a Kafka topic, or a folder
of files that :func:`causerie.sources.log.read_log_stream` can read.  Each
record gets ``send_batch = floor(k / batch_size)`` from its 0-based position
``k`` among the valid records of its file; the last batch of a file may be
partial.  Records are range-partitioned on (file, send batch) and sorted
within each task, so every send batch is written whole and in order by one
task, while a large file still spreads over many tasks.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from causerie.functions.codec import encode_message
from causerie.operators.ordered import DEFAULT_CHUNK, prefix_aggregate
from causerie.sources.archive import FIELDS


def assign_send_batches(messages: DataFrame, batch_size: int = 100,
                        file_col: str = "file_name", order_col: str = "record_no",
                        chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Add ``position`` (0-based among the file's records) and ``send_batch``.

    The position is a prefix count in record order, computed in chunks of
    record numbers so that a very large file is not numbered by one task.
    """
    counted = prefix_aggregate(messages.withColumn("_one", F.lit(1).cast("bigint")), [file_col],
                               [order_col], "_one", "position", chunk_size=chunk_size).drop("_one")
    return counted.withColumn("send_batch", F.floor(F.col("position") / F.lit(batch_size)).cast("bigint"))


def encode_archive_messages(batched: DataFrame) -> DataFrame:
    """``file_name, send_batch, position, value``: the JSON text of each record."""
    return batched.select("file_name", "send_batch", "position",
                          encode_message(*[F.col(f) for f in FIELDS]).alias("value"))


def publish(encoded: DataFrame, destination: str, fmt: str = "parquet",
            options: dict | None = None) -> None:
    """Write encoded messages to a folder (any file format) or a Kafka topic.

    For Kafka, ``destination`` is the topic and ``options`` carry
    ``kafka.bootstrap.servers``.  The value is sent without a key, as bytes.
    A folder keeps what it holds: records of a file are added from the first
    position that the log does not have yet, so publishing a file again adds
    nothing, and one that has grown adds its new records.
    """
    if fmt != "kafka":
        encoded = _unpublished(encoded, destination, fmt, options or {})
    ordered = (encoded.repartitionByRange("file_name", "send_batch")
               .sortWithinPartitions("file_name", "send_batch", "position"))
    if fmt == "kafka":
        (ordered.select(F.col("value").cast("binary").alias("value"))
         .write.format("kafka").option("topic", destination).options(**(options or {})).save())
        return
    (ordered.select("file_name", "send_batch", "position", F.col("value").cast("binary").alias("value"))
     .write.mode("append").format(fmt).options(**(options or {})).save(destination))


def _unpublished(encoded: DataFrame, destination: str, fmt: str, options: dict) -> DataFrame:
    schema = "file_name STRING, send_batch BIGINT, position BIGINT, value BINARY"
    try:
        log = encoded.sparkSession.read.schema(schema).format(fmt).options(**options).load(destination)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return encoded
    return encoded.join(log.select("file_name", "position"), ["file_name", "position"], "left_anti")
