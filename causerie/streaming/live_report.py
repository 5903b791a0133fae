"""Refresh the report from the stored count tables while the counters run.

Every ``interval_seconds`` the report (top words, top users by display name,
the series of the chosen or latest year) is rebuilt from the latest snapshot
of each stored table and appended to a report table with its refresh number
and time.  A refresh reads only what the counters have committed, so it never
blocks them; the three tables need not reflect the same offsets.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from causerie.plans.reports import dashboard_snapshot
from causerie.sources.members import members_latest
from causerie.streaming.counters import CounterLayout, stored_counts

MISSED_IN_A_ROW = 5


def snapshot_from_tables(spark: SparkSession, layout: CounterLayout, members: DataFrame,
                         year: str | None = None, k_words: int = 10, k_users: int = 3) -> DataFrame:
    """The report from the stored tables: ``section, rank, label, count``."""
    w = stored_counts(spark, layout, "word").withColumnRenamed("group_key", "word")
    u = stored_counts(spark, layout, "user").withColumnRenamed("group_key", "user_id")
    m = stored_counts(spark, layout, "month").withColumnRenamed("group_key", "month")
    return dashboard_snapshot(w, u, m, members_latest(members), year, k_words, k_users)


def refresh_report(spark: SparkSession, layout: CounterLayout, members: DataFrame, out_path: str,
                   interval_seconds: float = 5.0, keep_going: Callable[[], bool] | None = None,
                   max_refreshes: int | None = None, year: str | None = None,
                   first_refresh: int = 0) -> int:
    """Append report snapshots to ``out_path`` until ``keep_going()`` is false.

    Refreshes are numbered from ``first_refresh``; returns the number after
    the last one written.  At least one refresh is made.
    """
    n, missed = first_refresh, 0
    while True:
        started = time.monotonic()
        try:
            snap = snapshot_from_tables(spark, layout, members, year)
            (snap.select(F.lit(n).alias("refresh"), F.current_timestamp().alias("refreshed_at"), "*")
             .coalesce(1).write.mode("append").parquet(out_path))
            n, missed = n + 1, 0
        except Exception as err:
            # A counter replaced a commit while this refresh was reading it;
            # the next refresh reads the new files.  A file that stays away is lost.
            missed += 1
            if missed == MISSED_IN_A_ROW or not _raced_with_a_commit(err):
                raise
        if max_refreshes is not None and n - first_refresh >= max_refreshes:
            return n
        if keep_going is not None and not keep_going():
            return n
        time.sleep(max(0.0, interval_seconds - (time.monotonic() - started)))


def _raced_with_a_commit(err: Exception) -> bool:
    text = str(err)
    return "FILE_NOT_EXIST" in text or "FileNotFoundException" in text


def register_report_views(spark: SparkSession, layout: CounterLayout, members: DataFrame) -> list[str]:
    """Expose the stored tables and the member export as temp views for SQL.

    Views: ``word_counts (word, count)``, ``monthly_counts (month, count)``,
    ``user_counts (user_id, count)`` and ``members`` (one row per member id).
    """
    views = {
        "word_counts": stored_counts(spark, layout, "word").withColumnRenamed("group_key", "word"),
        "monthly_counts": stored_counts(spark, layout, "month").withColumnRenamed("group_key", "month"),
        "user_counts": stored_counts(spark, layout, "user").withColumnRenamed("group_key", "user_id"),
        "members": members_latest(members),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def fetch_report(report: DataFrame):
    """Hand a finished report to a client as pandas: top-k lists or a year's series, whose size k or the year bounds."""
    return report.toPandas()
