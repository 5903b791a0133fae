"""The message log: records of a topic whose ``value`` is a JSON message.

A log record carries ``log_offset``, ``log_partition``, ``topic``,
``log_time`` and ``value`` (bytes).  :func:`decode_log` turns records into
typed messages; it is shared by batch jobs, which read a table of records, and
by streaming jobs, which read the same columns from Kafka or a folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from causerie.functions import codec
from causerie.functions.dates import parse_event_time

MESSAGE_COLUMNS = ["event_time", "channel", "server_id", "server_name", "user_id",
                   "message", "attachments"]

# The wire key that each column comes from; ``date`` is the event time as written.
WIRE_KEY = dict(zip(MESSAGE_COLUMNS, codec.WIRE_KEYS, strict=True)) | {"date": "Date"}

# Decode outcomes, in order of precedence.
NULL_PAYLOAD = "null_payload"
BAD_JSON = "bad_json"
NO_KNOWN_KEY = "no_known_key"
BAD_DATE = "bad_date"
OK = "ok"

LOG_SCHEMA = "log_offset BIGINT, log_partition INT, topic STRING, log_time TIMESTAMP, value BINARY"


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a table of log records (Parquet)."""
    return spark.read.parquet(path)


def decode_log(log: DataFrame, keep: tuple[str, ...] = ("log_offset",),
               with_outcome: bool = False, fields: tuple[str, ...] = tuple(MESSAGE_COLUMNS)) -> DataFrame:
    """One typed message per log record; undecodable records give NULL fields.

    Columns: ``keep`` + ``fields``, by default ``event_time, channel,
    server_id, server_name, user_id, message, attachments`` (+ ``outcome`` and
    ``payload`` when ``with_outcome``).  ``date``, the date as written, comes
    only when asked for.  Each payload is parsed once, for the fields asked for:
    ``explode`` of the one message keeps a later filter from moving below the
    parser, where it would parse the payload again for each use of a field.
    """
    text = codec.payload_text(F.col("value"))
    used = [name for name in WIRE_KEY if name in fields or (with_outcome and name == "event_time")]
    keys = list(dict.fromkeys(WIRE_KEY[name] for name in used))
    parsed = (log.select(*keep, "value", codec.parse_payload(text, keys).alias("_parsed"))
              .select(*keep, "value", F.explode(F.array(codec.one_object(F.col("_parsed"), text))).alias("_message")))
    values = {name: F.col("_message").getField(WIRE_KEY[name]) for name in used}
    if "user_id" in values:
        values["user_id"] = codec.number_as_written(text, WIRE_KEY["user_id"], values["user_id"])
    if "event_time" in values:
        values["event_time"] = parse_event_time(values["event_time"])
    cols = [F.col(c) for c in keep] + [values[name].alias(name) for name in fields]
    if with_outcome:
        cols += [_outcome(text, values["event_time"]).alias("outcome"), text.alias("payload")]
    return parsed.select(*cols)


def _outcome(text: Column, event_time: Column) -> Column:
    return (
        F.when(text.isNull(), F.lit(NULL_PAYLOAD))
        .when(F.col("_message").isNull(), F.lit(BAD_JSON))
        .when(~F.coalesce(codec.has_known_key(text), F.lit(False)), F.lit(NO_KNOWN_KEY))
        .when(event_time.isNull(), F.lit(BAD_DATE))
        .otherwise(F.lit(OK))
    )


def write_messages(log: DataFrame, path: str) -> None:
    """Decode log records once into a typed message table, partitioned by UTC month.

    Queries over a large log then read typed columns (and prune months)
    instead of parsing JSON again; every plan function accepts the table in
    place of :func:`decode_log` output.  Records without a usable date land
    in the NULL-month partition.
    """
    from causerie.functions.dates import month_key
    decoded = decode_log(log, keep=("log_offset", "log_partition"))
    (decoded.withColumn("month", month_key(F.col("event_time")))
     .hint("rebalance", "month").write.mode("overwrite").partitionBy("month").parquet(path))


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read a typed message table written by :func:`write_messages`."""
    return spark.read.parquet(path).drop("month")


def read_log_stream(spark: SparkSession, source: str, fmt: str = "parquet",
                    max_per_trigger: int | None = None, options: dict | None = None,
                    min_partitions: int | None = None) -> DataFrame:
    """Read the log as a stream from its earliest offset.

    ``fmt="kafka"``: ``source`` is the topic, ``options`` carry
    ``kafka.bootstrap.servers``; ``max_per_trigger`` bounds offsets per batch
    and ``min_partitions`` lets Spark split the offset range of a busy topic
    partition over several tasks, so one hot partition does not hold up a
    micro-batch.
    Any file format (default Parquet): ``source`` is a folder of files with
    the log-record columns; ``max_per_trigger`` bounds files per batch.
    Both give the columns of :data:`LOG_SCHEMA`.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        reader = (spark.readStream.format("kafka").option("subscribe", source)
                  .option("startingOffsets", "earliest"))
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
        if min_partitions:
            reader = reader.option("minPartitions", str(min_partitions))
        raw = reader.options(**opts).load()
        return raw.select(F.col("offset").alias("log_offset"),
                          F.col("partition").alias("log_partition"),
                          "topic", F.col("timestamp").alias("log_time"), "value")
    reader = spark.readStream.format(fmt).schema(LOG_SCHEMA)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
    return reader.options(**opts).load(source)
