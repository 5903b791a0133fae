"""The member export: one row per exported line, ids may repeat.

The export is a semicolon CSV with a header (``Member ID;Member Name;
Nickname;Joined At;Roles``) or a table with the columns ``member_id,
member_name, nickname, joined_at, roles``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MEMBER_COLUMNS = ["member_id", "member_name", "nickname", "joined_at", "roles"]
CSV_HEADER = ["Member ID", "Member Name", "Nickname", "Joined At", "Roles"]


def read_members_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a semicolon member export; every column is a string, empty is NULL."""
    schema = ", ".join(f"`{c}` STRING" for c in CSV_HEADER)
    raw = spark.read.schema(schema).options(header=True, sep=";", encoding="UTF-8").csv(path)
    return raw.toDF(*MEMBER_COLUMNS)


def write_members_csv(members: DataFrame, path: str) -> None:
    """Write members as a semicolon export with the export header."""
    (members.select(*MEMBER_COLUMNS).toDF(*CSV_HEADER)
     .write.mode("overwrite").options(header=True, sep=";").csv(path))


def members_latest(members: DataFrame) -> DataFrame:
    """One row per member id: the latest ``joined_at``.

    Ties go to the smallest ``member_name``, then the smallest ``nickname``
    and ``roles`` with NULL last.  Two aggregations rather than a window, so
    an id repeated on many rows never lands whole in one task: the first
    finds each id's latest join (partial aggregation on the map side), the
    second picks the smallest remaining row.
    """
    m = members.select(*MEMBER_COLUMNS)
    latest = m.groupBy("member_id").agg(F.max("joined_at").alias("_latest"))
    return members_by_join(m.join(latest, "member_id").where(F.col("joined_at") == F.col("_latest")))


def members_by_join(members: DataFrame) -> DataFrame:
    """One row per member id and ``joined_at``, chosen as in :func:`members_latest`."""
    best = members.groupBy("member_id", "joined_at").agg(
        F.min(F.struct(
            F.col("member_name"),
            F.col("nickname").isNull().alias("_nick_null"), F.col("nickname"),
            F.col("roles").isNull().alias("_roles_null"), F.col("roles"),
        )).alias("_row"))
    return best.select("member_id", "_row.member_name", "_row.nickname", "joined_at", "_row.roles")


def duplicate_members(members: DataFrame) -> DataFrame:
    """Ids listed more than once: rows, distinct full rows, latest join."""
    m = members.select(*MEMBER_COLUMNS)
    per_row = m.groupBy(*MEMBER_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    return (per_row.groupBy("member_id")
            .agg(F.sum("_copies").alias("rows"),
                 F.count(F.lit(1)).alias("distinct_rows"),
                 F.max("joined_at").alias("latest_joined_at"))
            .where(F.col("rows") >= 2))
