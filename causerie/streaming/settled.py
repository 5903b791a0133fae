"""The log as a stream of settled time ranges.

Records reach the log roughly in the order of their event time, and several
log partitions are read at different speeds.  Spark's own watermark follows the
fastest of them.  Here each log partition keeps its own greatest event time.
A record more than the delay behind it is late and left out, as in
:mod:`causerie.streaming.late_monitor`.  A time is settled once every partition has passed it
by more than the delay, since nothing but late records can then come before it.

Each micro-batch hands over the records of the range settled by it.  Ranges follow each
other without gap or overlap, however the log is cut into micro-batches.  The
step that takes them can therefore keep its own state simple: it never sees a
record earlier than one it has dealt with.

State is kept as two copies that take turns.  A micro-batch that runs again after a restart
reads the copy of the batch before it and replaces its own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from causerie.operators.ordered import max_before
from causerie.plans.quality import WATERMARK_DELAY_SECONDS
from causerie.sources.log import decode_log

# Takes the settled records, the micros up to which all are settled (None: nothing is yet), and the batch's state.
Step = Callable[[DataFrame, int | None, "BatchState"], None]


class BatchState:
    """Tables that a micro-batch takes over from the one before and leaves to the next."""

    def __init__(self, spark: SparkSession, folder: str, batch_id: int):
        self.spark, self.folder, self.batch_id = spark, folder.rstrip("/"), batch_id

    def _path(self, name: str, batch_id: int) -> str:
        return f"{self.folder}/{name}/{'odd' if batch_id % 2 else 'even'}"

    def before(self, name: str, schema: str) -> DataFrame:
        if self.batch_id == 0:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self._path(name, self.batch_id - 1))

    def leave(self, name: str, rows: DataFrame) -> DataFrame:
        path = self._path(name, self.batch_id)
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def report(self, name: str, rows: DataFrame) -> None:
        """Add ``rows`` to a result, once for each batch."""
        rows.write.mode("overwrite").parquet(f"{self.folder}/{name}/batch={self.batch_id}")


def after_last_batch(spark: SparkSession, folder: str) -> BatchState:
    """What the last micro-batch has left, for readers between two runs."""
    last = spark.read.parquet(f"{folder.rstrip('/')}/maxima/*").agg(F.max("batch_id")).first()[0]
    return BatchState(spark, folder, 0 if last is None else last + 1)


def dated_partitions(log: DataFrame) -> list[int]:
    """The log partitions that hold a usable date."""
    dated = decode_log(log, keep=("log_partition",), fields=("event_time",)).where(F.col("event_time").isNotNull())
    return [row.log_partition for row in dated.select("log_partition").distinct().collect()]


def start_settled(log_stream: DataFrame, step: Step, folder: str, partitions: list[int], fields: tuple[str, ...],
                  delay_seconds: int = WATERMARK_DELAY_SECONDS) -> StreamingQuery:
    """Run ``step`` on each range of everything available now; ``folder`` keeps state, results and checkpoint.

    ``partitions`` are all that the topic will bring dated records in; nothing
    is settled before each of them has been read.  Records have ``log_offset, event_time`` and ``fields``.
    They must arrive in offset order from one micro-batch to the next.
    """
    delay = delay_seconds * 1_000_000

    def sink(batch: DataFrame, batch_id: int) -> None:
        state = BatchState(batch.sparkSession, folder, batch_id)
        maxima = state.before("maxima", "log_partition INT, newest BIGINT, batch_id BIGINT")
        decoded = decode_log(batch, keep=("log_offset", "log_partition"), fields=("event_time", *fields))
        # Stored, as it is read three times below and decoding costs more than all else.
        dated = state.leave("dated", decoded.where(F.col("event_time").isNotNull()).withColumn("_micros", F.unix_micros("event_time")))
        rows = max_before(dated, "log_partition", "log_offset", "_micros").join(maxima.select("log_partition", "newest"), "log_partition", "left")
        in_time = rows.where(F.coalesce(F.greatest("max_before", "newest") - F.col("_micros") <= delay, F.lit(True)))
        timely = in_time.select("log_offset", "event_time", *fields)

        newest = dated.select("log_partition", F.col("_micros").alias("newest")).unionByName(maxima.select("log_partition", "newest"))
        maxima = state.leave("maxima", newest.groupBy("log_partition").agg(F.max("newest").alias("newest"), F.lit(batch_id).cast("bigint").alias("batch_id")))
        reached = {row.log_partition: row.newest for row in maxima.collect()}  # one row for each log partition
        horizon = min(reached.values()) - delay if reached and set(partitions) <= set(reached) else None

        schema = ", ".join(f"{name} {kind}" for name, kind in timely.dtypes)
        waiting = state.leave("waiting", state.before("unsettled", schema).unionByName(timely))
        settled = F.unix_micros("event_time") < F.lit(horizon).cast("bigint")
        state.leave("unsettled", waiting.where(~F.coalesce(settled, F.lit(False))))
        step(waiting.where(settled), horizon, state)

    return (log_stream.writeStream.foreachBatch(sink).option("checkpointLocation", f"{folder.rstrip('/')}/checkpoint")
            .trigger(availableNow=True).start())
