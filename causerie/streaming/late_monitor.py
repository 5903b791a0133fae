"""Streaming detection of late records.

A record is late when its event time is more than the watermark delay behind
the greatest event time of earlier records of the same log partition.  Each
micro-batch compares its records with the running maximum inside the batch,
computed in chunks of offsets, and with the greatest event time that earlier
batches saw in the log partition, of which one row per partition is stored.

Both outputs are keyed by batch id, so a micro-batch that runs again after a
restart replaces what it wrote.  Records must arrive in offset order from one
micro-batch to the next, as a topic delivers them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from causerie.operators.ordered import max_before
from causerie.plans.quality import WATERMARK_DELAY_SECONDS, late_rows
from causerie.sources.log import decode_log


def _sink(out_path: str, maxima_path: str, delay_seconds: int):
    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        dated = (decode_log(batch, keep=("log_offset", "log_partition"), fields=("event_time",))
                 .where(F.col("event_time").isNotNull()))
        newest = dated.groupBy("log_partition").agg(F.max("event_time").alias("newest"))
        rows = max_before(dated, "log_partition", "log_offset", "event_time")
        if batch_id > 0:
            earlier = spark.read.parquet(f"{maxima_path}/{batch_id - 1}")
            rows = (rows.join(earlier, "log_partition", "left")
                    .withColumn("max_before", F.greatest("max_before", "newest")).drop("newest"))
            newest = newest.unionByName(earlier).groupBy("log_partition").agg(F.max("newest").alias("newest"))
        late_rows(rows, delay_seconds).write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")
        newest.write.mode("overwrite").parquet(f"{maxima_path}/{batch_id}")
    return sink


def start_late_monitor(log_stream: DataFrame, out_path: str, checkpoint: str,
                       delay_seconds: int = WATERMARK_DELAY_SECONDS) -> StreamingQuery:
    """Write the late records of everything available now to ``out_path`` (Parquet, a folder per batch).

    Columns: ``log_offset, event_time, max_before, lateness_seconds``.
    """
    return (log_stream.writeStream.foreachBatch(_sink(out_path, f"{checkpoint.rstrip('/')}-maxima", delay_seconds))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
