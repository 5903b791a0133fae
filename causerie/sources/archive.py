"""The CSV message archive.

Each archive file is UTF-8 CSV: comma separated, ``"`` quoting with ``""``
for a quote inside quotes; a quoted field may hold commas and line breaks.
The first record of a file is the header ``Date,Channel,ServerID,
ServerName,UserID,Message,Attachments`` and is skipped unchecked.  Every
other record must have exactly seven fields; the rest are rejected and
reported, never dropped silently.

Records are handled as rows ``file_name, record_no, raw_record``:

* :func:`read_archive_records` splits archive files into such rows;
* :func:`parse_archive_records` counts fields and parses the valid ones with
  the fixed seven-string schema (``from_csv``);
* :func:`archive_messages` / :func:`archive_rejects` are its two outputs.

Files are read line by line, so even one very large file spreads over many
tasks; records are rebuilt from lines with chunked prefix sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from causerie.operators.ordered import prefix_aggregate

HEADER = "Date,Channel,ServerID,ServerName,UserID,Message,Attachments"
FIELDS = ["date", "channel", "server_id", "server_name", "user_id", "message", "attachments"]
FIELD_SCHEMA = ", ".join(f"{f} STRING" for f in FIELDS)
CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"'}

# A whole quoted field: from a field start to the quote before the next comma
# or the end of the record.  Possessive quantifiers keep long fields cheap.
QUOTED_FIELD = r'(^|,)"(?:[^"]++|"")*+"(?=,|\z)'


def field_count(record: Column) -> Column:
    """Number of fields of one CSV record: one more than its unquoted commas."""
    unquoted = F.regexp_replace(record, QUOTED_FIELD, "$1")
    return (F.length(unquoted) - F.length(F.replace(unquoted, F.lit(","), F.lit(""))) + 1).cast("int")


def read_archive_records(spark: SparkSession, path: str) -> DataFrame:
    """Split CSV archive files into records: ``file_name, record_no, raw_record``.

    Files are read line by line (split on line feeds only), so a large file is
    read by many tasks.  Lines are joined back into records by quote parity:
    a line continues the previous record while the ``"`` characters before it
    in the file are odd in number.  That parity and the record numbers are
    prefix sums in file order, computed in chunks of one file split each
    (:func:`causerie.operators.ordered.prefix_aggregate`), so no task ever
    holds a whole file.  Records keep the file's base name; later steps key
    on it, so export file names are expected to be unique within ``path``.
    """
    lines = (spark.read.option("lineSep", "\n").text(path)
             .select(F.col("_metadata.file_path").alias("_path"),
                     F.col("_metadata.file_name").alias("file_name"),
                     F.col("_metadata.file_block_start").alias("block"),
                     F.monotonically_increasing_id().alias("seq"),
                     F.col("value").alias("line")))
    quotes = F.length("line") - F.length(F.replace(F.col("line"), F.lit('"'), F.lit("")))
    lines = lines.withColumn("_q", quotes.cast("bigint"))
    order = ["block", "seq"]
    files = ["_path", "file_name"]
    lines = prefix_aggregate(lines, files, order, "_q", "_q_before", chunk="block")
    lines = lines.withColumn("_start", F.when(F.col("_q_before") % 2 == 0, 1).otherwise(0).cast("bigint"))
    lines = prefix_aggregate(lines, files, order, "_start", "_starts", inclusive=True, chunk="block")
    records = lines.groupBy(*files, (F.col("_starts") - 1).alias("record_no")).agg(
        F.array_sort(F.collect_list(F.struct("block", "seq", "line"))).alias("_lines"))
    return records.select("file_name", F.col("record_no").cast("bigint"),
                          F.array_join(F.col("_lines.line"), "\n").alias("raw_record"))


def parse_archive_records(records: DataFrame, order: str = "record_no") -> DataFrame:
    """Classify records: adds ``is_header``, ``field_count`` and the seven fields.

    The header is the first record (smallest ``order``) of each file.  Field
    values of valid records are kept exactly as text; an empty field is the
    empty string.
    """
    firsts = records.groupBy("file_name").agg(F.min(order).alias("_first"))
    marked = records.join(firsts, "file_name").withColumn("is_header", F.col(order) == F.col("_first"))
    marked = marked.drop("_first").withColumn("field_count", field_count(F.col("raw_record")))
    parsed = F.from_csv(F.col("raw_record"), FIELD_SCHEMA, CSV_OPTIONS)
    values = [F.when(F.col("field_count") == 7, F.coalesce(parsed.getField(f), F.lit(""))).alias(f)
              for f in FIELDS]
    return marked.select(*marked.columns, *values)


def archive_messages(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid records as seven named string columns."""
    return (parsed.where(~F.col("is_header") & (F.col("field_count") == 7))
            .select(*keep, *FIELDS))


def archive_rejects(parsed: DataFrame) -> DataFrame:
    """``file_name, record_text, field_count`` of every non-header record without seven fields."""
    return (parsed.where(~F.col("is_header") & (F.col("field_count") != 7))
            .select("file_name", F.col("raw_record").alias("record_text"), "field_count"))


def write_archive(parsed: DataFrame, messages_path: str, rejects_path: str) -> None:
    """Write valid messages and rejected (quarantined) records to their own tables."""
    archive_messages(parsed, keep=("file_name", "record_no")).write.mode("overwrite").parquet(messages_path)
    archive_rejects(parsed).write.mode("overwrite").parquet(rejects_path)
