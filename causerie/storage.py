"""Intermediate tables kept in the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from causerie.session import scratch_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written there as Parquet, for steps that read some of its columns each."""
    path = f"{scratch_dir(df.sparkSession, name)}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def bucketed(df: DataFrame, name: str, key: str) -> DataFrame:
    """``df`` stored like that, and dealt out by ``key``, so that joins on it do not move the rows again."""
    spark, table = df.sparkSession, f"{name}_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.bucketBy(buckets, key).saveAsTable(table, format="parquet", path=f"{scratch_dir(spark, name)}/{name}")
    rows = spark.table(table)
    spark.sql(f"DROP TABLE {table}")  # the catalog forgets the name; the files stay, as they lie outside the warehouse
    return rows
