"""Intermediate results kept in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from causerie.session import scratch_dir


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's shared checkpoint folder.

    The rows survive lost executors, and later steps do not compute them again.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(scratch_dir(df.sparkSession, "lineage"))
    return df.checkpoint()
