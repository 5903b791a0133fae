"""The message log written back as a CSV archive, for records that the log will drop."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from causerie import tables
from causerie.functions.dates import month_key
from causerie.plans.common import DECODED_LOG_CTE
from causerie.session import scratch_dir
from causerie.sources.archive import FIELDS, HEADER
from causerie.sources.log import BAD_DATE, OK, decode_log


def csv_record(*fields: Column) -> Column:
    """One CSV record without line end.  Fields are quoted only where they have to be; NULL is an empty field."""
    def written(field: Column) -> Column:
        quoted = F.concat(F.lit('"'), F.replace(field, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.when(field.rlike('[,"\n\r]'), quoted).otherwise(F.coalesce(field, F.lit("")))
    return F.concat_ws(",", *(written(field) for field in fields))


def log_to_archive(log: DataFrame, folder: str) -> DataFrame:
    """``log_offset, month, raw_record`` of each record that holds a message, in ``folder`` as CSV files by month.

    ``archive`` has the files.  Each begins with the header, and a busy month is spread over several; their
    fields are all quoted.  ``left_out`` reports the other records with the reason.  Dates stay as
    written, and those that name no month share a folder.
    """
    spark = log.sparkSession
    decoded = decode_log(log, with_outcome=True, fields=("event_time", *FIELDS)).withColumn("month", month_key(F.col("event_time")))
    decoded.drop("event_time").write.parquet(f"{folder}/decoded")  # three results come from it
    decoded = spark.read.parquet(f"{folder}/decoded")
    held = F.col("outcome").isin(OK, BAD_DATE)
    decoded.where(~held).select("log_offset", "outcome", "payload").write.parquet(f"{folder}/left_out")
    messages = decoded.where(held)
    named = messages.select("month", *(F.coalesce(field, F.lit("")).alias(name) for field, name in zip(FIELDS, HEADER.split(","), strict=True)))
    (named.hint("rebalance", "month").write.partitionBy("month").option("header", True).option("quoteAll", True).option("escape", '"')
     .option("emptyValue", "").option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(f"{folder}/archive"))
    return messages.select("log_offset", "month", csv_record(*(F.col(field) for field in FIELDS)).alias("raw_record"))


def run_log_to_archive(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    return log_to_archive(tables.read_table(spark, data_dir, tables.MESSAGE_LOG), out or scratch_dir(spark, "log-archive"))


def _written(field: str) -> str:
    return f"""CASE WHEN regexp_matches({field}, '[,"\\n\\r]') THEN '"' || replace({field}, '"', '""') || '"' ELSE coalesce({field}, '') END"""


# The same records in SQL (DuckDB dialect).
LOG_TO_ARCHIVE_SQL = f"""WITH {DECODED_LOG_CTE}
SELECT log_offset, month, concat_ws(',', {", ".join(_written("date_text" if field == "date" else field) for field in FIELDS)}) AS raw_record
FROM messages WHERE list_has_any(json_keys(j), {HEADER.split(",")})"""
