"""Keyed count tables with idempotent, batch-at-a-time upserts.

A streaming sink hands over one micro-batch at a time, and may hand over the
same batch again after a restart.  The table stores rows ``key, count,
batch_id`` in commit partitions ``commit=...`` (with optional table
partitions such as ``checkpoint=...`` below them):

* a micro-batch is its own commit ``commit=b<batch id>``; re-applying the
  batch id replaces that commit with the same rows, so a repeated delivery
  changes nothing;
* a bulk application of many batches is one new commit; batch ids the table
  already holds are skipped, so a rerun or a resume counts nothing twice.

Commits are written with dynamic partition overwrite, which moves each
(commit, table) partition into place as a whole: after a crash every batch is
either complete or absent.  Nothing is ever deleted.

A long-running stream adds a commit per micro-batch, so :meth:`compact`
folds everything up to a batch id into one compact commit ``c<batch id>`` at
the start of a new folder ``generation=...``, where later commits go too.
Readers open only the newest of these folders, so reading the table costs the
size of the table plus the recent batches, not the whole history.

Two merge semantics read the same storage:

* ``replace`` -- each batch carries running totals; a key's stored count is
  its count in the highest batch id that carries it (matched keys are
  overwritten, new keys inserted, others kept).
* ``add``     -- each batch carries per-batch counts; a key's stored count is
  the sum over applied batch ids.

Keys compare NULL-safely: a NULL key is one row.  Reading the table is one
aggregation over the applied batches.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REPLACE = "replace"
ADD = "add"
COMPACT_PREFIX = "c"
GENERATION = "generation"
FIRST_GENERATION = "g"


class KeyedCountTable:
    def __init__(self, spark: SparkSession, path: str, key: str | tuple[str, ...] = "group_key", mode: str = REPLACE,
                 table_cols: tuple[str, ...] = (), key_type: T.DataType = T.StringType()):
        if mode not in (REPLACE, ADD):
            raise ValueError(f"mode must be {REPLACE!r} or {ADD!r}")
        self.spark, self.path, self.mode = spark, path, mode
        self.keys = (key,) if isinstance(key, str) else tuple(key)
        self.table_cols = tuple(table_cols)
        fields = [T.StructField(k, key_type) for k in self.keys]
        fields += [T.StructField("count", T.LongType()), T.StructField("batch_id", T.LongType()),
                   T.StructField("commit", T.StringType())]
        fields += [T.StructField(c, T.StringType()) for c in self.table_cols]
        self.schema = T.StructType(fields)

    # -- reading -------------------------------------------------------------

    def _generations(self) -> list[str]:
        """Names of the table's folders, oldest first; none before the first write."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        fs = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        names = [f.getPath().getName() for f in fs.listStatus(path)] if fs.exists(path) else []
        return sorted(n.split("=", 1)[1] for n in names if n.startswith(f"{GENERATION}="))

    def _read(self, path: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(path)

    def stored_rows(self) -> DataFrame:
        """All applied batch rows: key, count, batch_id, commit, table columns."""
        return self._read(self.path) if self._generations() else self.spark.createDataFrame([], self.schema)

    def recent_rows(self) -> DataFrame:
        """The rows of the newest folder, which are all that the current table needs."""
        found = self._generations()
        return self._read(f"{self.path}/{GENERATION}={found[-1]}") if found else self.stored_rows()

    def applied_batches(self) -> DataFrame:
        batches = self.stored_rows().where(~F.col("commit").startswith(COMPACT_PREFIX))
        return batches.select(*self.table_cols, "batch_id").distinct()

    def _latest_compaction(self) -> tuple[str, int] | None:
        """Name and last folded batch id of the newest compact commit, if any."""
        newest = ([FIRST_GENERATION] + self._generations())[-1]
        return None if newest == FIRST_GENERATION else (f"{COMPACT_PREFIX}{newest[1:]}", int(newest[1:]))

    def _live_rows(self) -> DataFrame:
        """Rows that make up the table: the latest compact commit plus later batches."""
        rows = self.recent_rows()
        latest = self._latest_compaction()
        batches = rows.where(~F.col("commit").startswith(COMPACT_PREFIX))
        if latest is not None:
            name, folded = latest
            batches = rows.where((F.col("commit") == name)
                                 | (~F.col("commit").startswith(COMPACT_PREFIX) & (F.col("batch_id") > folded)))
        return batches

    def _aggregate(self, rows: DataFrame) -> DataFrame:
        group = [*self.table_cols, *self.keys]
        if self.mode == REPLACE:
            agg = F.max_by("count", "batch_id").alias("count")
        else:
            agg = F.sum("count").cast("bigint").alias("count")
        return rows.groupBy(*group).agg(agg, F.max("batch_id").alias("batch_id"))

    def snapshot(self) -> DataFrame:
        """The table as of the last applied batch: table columns, key, count."""
        return self._aggregate(self._live_rows()).drop("batch_id")

    def compact(self, upto: int) -> None:
        """Fold every batch into one compact commit in a new folder.

        ``upto`` is the newest batch id; a table that already holds a later
        batch, or is compacted as far, stays as it is.  A table without table
        columns is one partition of the new folder, which appears as a whole.
        """
        latest = self._latest_compaction()
        newest = self.recent_rows().agg(F.max("batch_id")).first()[0]
        if newest is None or newest > upto or (latest is not None and latest[1] >= upto):
            return
        folded = self._aggregate(self._live_rows()).withColumn("batch_id", F.lit(upto).cast("bigint"))
        self._write(folded, f"{COMPACT_PREFIX}{upto:020d}", f"{FIRST_GENERATION}{upto:020d}")

    # -- writing -------------------------------------------------------------

    def _write(self, rows: DataFrame, commit: str, generation: str | None = None) -> None:
        """Write one commit into the newest folder, or into a new one."""
        generation = generation or ([FIRST_GENERATION] + self._generations())[-1]
        out = rows.withColumn("commit", F.lit(commit)).select(F.lit(generation).alias(GENERATION),
                          *[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields])
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(GENERATION, "commit", *self.table_cols).parquet(self.path))

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch (key, count [, table columns]) as its own commit.

        Writing the same batch id again replaces that commit with the same
        rows, which is what makes a redelivered micro-batch harmless.
        """
        self.apply_batches(batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")), batch_id)

    def apply_batches(self, batches: DataFrame, last_id: int) -> None:
        """Apply consecutive micro-batches, told apart by ``batch_id``, as one commit named after the last."""
        self._write(batches, f"b{last_id:020d}")

    def apply_deliveries(self, deliveries: DataFrame, attempt_col: str | None = "attempt") -> None:
        """Apply many delivered batches at once, as one new commit.

        Only the first delivery (lowest attempt) of each batch id counts, and
        batch ids that the table already holds are skipped.  New batch ids at
        or below the latest compaction are refused, since readers start
        after it.
        """
        keys = [*self.table_cols, "batch_id"]
        rows = deliveries
        if attempt_col and attempt_col in deliveries.columns:
            first = deliveries.groupBy(*keys).agg(F.min(attempt_col).alias("_first"))
            rows = (deliveries.join(first, keys)
                    .where(F.col(attempt_col) == F.col("_first")).drop("_first"))
        rows = rows.join(self.applied_batches(), keys, "left_anti")
        latest = self._latest_compaction()
        if latest is not None and rows.where(F.col("batch_id") <= latest[1]).limit(1).count() > 0:
            raise ValueError(f"batch ids at or below the compaction up to {latest[1]} cannot be applied")
        self._write(rows, f"r{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")

