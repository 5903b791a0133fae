"""The report: monthly timeline, years, gap-filled series, users by display name.

These functions take count tables -- freshly computed, or the stored tables
that the streaming counters keep -- so the same code serves the one-off batch
report and the refreshing one.  Everything stays a Spark plan; only the
final, bounded report rows are ever handed to a client.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from causerie.functions.dates import month_of_year_text, month_year_text, year_key
from causerie.operators.counting import count_by
from causerie.operators.topk import top_k, top_k_per_group
from causerie.plans import activity, words
from causerie.plans.common import DECODED_LOG_CTE, TOKENS_CTE, decoded_log, members, stop_words
from causerie.sources.members import members_latest

def user_order() -> list:
    """Count descending, then user id ascending with NULL last."""
    return [F.col("count").desc(), F.col("user_id").asc_nulls_last()]


def monthly_timeline(monthly: DataFrame) -> DataFrame:
    """``year, month_of_year, count`` in date order, the NULL month first."""
    return (monthly.select(month_year_text(F.col("month")).alias("year"),
                           month_of_year_text(F.col("month")).alias("month_of_year"), "count")
            .orderBy(F.col("year").asc_nulls_first(), F.col("month_of_year").asc_nulls_first()))


def available_years(monthly: DataFrame) -> DataFrame:
    """Distinct non-NULL ``year`` (yyyy text), ascending."""
    years = monthly.select(month_year_text(F.col("month")).alias("year"))
    return years.where(F.col("year").isNotNull()).distinct().orderBy("year")


def latest_year(monthly: DataFrame) -> DataFrame:
    """One row with the greatest year that has messages; no row if none."""
    return (monthly.select(F.max(month_year_text(F.col("month"))).alias("year"))
            .where(F.col("year").isNotNull()))


def _series(years: DataFrame, monthly: DataFrame) -> DataFrame:
    """Twelve rows per year of ``years``, filled from ``monthly``.

    The month spine is generated per year row with ``explode(sequence(1,
    12))``: no cross join, and the spine grows only with the years asked for.
    """
    spine = years.select("year", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("_m"))
    spine = spine.select("year", F.lpad(F.col("_m").cast("string"), 2, "0").alias("month_of_year"))
    counts = monthly.where(F.col("month").isNotNull()).select(
        month_year_text(F.col("month")).alias("year"),
        month_of_year_text(F.col("month")).alias("month_of_year"), "count")
    filled = spine.join(counts, ["year", "month_of_year"], "left")
    return (filled.select("year", "month_of_year",
                          F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))
            .orderBy("year", "month_of_year"))


def yearly_series(monthly: DataFrame, year: str | None = None) -> DataFrame:
    """Twelve months of ``year`` (default: the latest year), zero-filled."""
    if year is None:
        years = latest_year(monthly)
    else:
        years = monthly.sparkSession.range(1).select(F.lit(str(year)).alias("year"))
    return _series(years, monthly)


def all_years_series(monthly: DataFrame) -> DataFrame:
    """Twelve zero-filled months for every year that has messages."""
    return _series(available_years(monthly), monthly)


def display_name(nickname: Column, member_name: Column, user_id: Column) -> Column:
    """Nickname, else member name, else the user id (a blank nickname is kept)."""
    return F.coalesce(nickname, member_name, user_id)


def attach_display_name(users: DataFrame, latest_members: DataFrame) -> DataFrame:
    """``users`` plus ``display_name``, joined on ``user_id = member_id`` exactly.

    Members are reduced to one row per id first, so a repeated id never
    duplicates a user.  No join hint: Spark broadcasts the member side only
    when its measured size is small and shuffles both sides otherwise.
    """
    m = latest_members.select("member_id", "member_name", "nickname")
    joined = users.join(m, users["user_id"] == m["member_id"], "left")
    name = display_name(F.col("nickname"), F.col("member_name"), F.col("user_id"))
    return joined.select(*[users[c] for c in users.columns], name.alias("display_name"))


def user_display_names(users: DataFrame, latest_members: DataFrame) -> DataFrame:
    """``user_id, display_name, count`` for every counted user, NULL user included."""
    return attach_display_name(users, latest_members).select("user_id", "display_name", "count")


def top_users(named_users: DataFrame, k: int = 3) -> DataFrame:
    """``rank, user_id, display_name, count``: ranked by count, then user id."""
    return top_k(named_users, k, user_order()).select("rank", "user_id", "display_name", "count")


def top_users_per_year(messages: DataFrame, latest_members: DataFrame, k: int = 3) -> DataFrame:
    dated = messages.where(F.col("event_time").isNotNull() & F.col("user_id").isNotNull())
    per_year = count_by(dated.select(year_key(F.col("event_time")).alias("year"), "user_id"),
                        "year", "user_id")
    best = top_k_per_group(per_year, ["year"], k, [F.col("count").desc(), F.col("user_id").asc()])
    return attach_display_name(best, latest_members).select(
        "year", "rank", "user_id", "display_name", "count")


def unmatched_users(users: DataFrame, all_members: DataFrame) -> DataFrame:
    """Counted users (not NULL) with no member row at all."""
    ids = all_members.select(F.col("member_id"))
    u = users.where(F.col("user_id").isNotNull())
    return u.join(ids, u["user_id"] == ids["member_id"], "left_anti").select("user_id", "count")


def inactive_members(latest_members: DataFrame, messages: DataFrame) -> DataFrame:
    """Members whose id equals no user id of the log."""
    posters = messages.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    return (latest_members.join(posters, latest_members["member_id"] == posters["user_id"], "left_anti")
            .select("member_id", "member_name", "joined_at"))


def dashboard_snapshot(word_counts: DataFrame, users: DataFrame, monthly: DataFrame,
                       latest_members: DataFrame, year: str | None = None,
                       k_words: int = 10, k_users: int = 3) -> DataFrame:
    """The report in one result: ``section, rank, label, count``.

    ``words``: the top words; ``users``: the top users by display name;
    ``series``: the twelve months of ``year`` (default the latest), labelled
    ``yyyy-MM`` with rank = month number.
    """
    w = words.top_words(word_counts, k_words).select(
        F.lit("words").alias("section"), "rank", F.col("word").alias("label"), "count")
    u = top_users(user_display_names(users, latest_members), k_users).select(
        F.lit("users").alias("section"), "rank", F.col("display_name").alias("label"), "count")
    s = yearly_series(monthly, year).select(
        F.lit("series").alias("section"), F.col("month_of_year").cast("int").alias("rank"),
        F.concat_ws("-", "year", "month_of_year").alias("label"), "count")
    return w.unionByName(u).unionByName(s)


# -- runs over a data folder -------------------------------------------------

def _monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.monthly_counts(decoded_log(spark, data_dir, fields=("event_time",)))


def run_monthly_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_timeline(_monthly(spark, data_dir))


def run_available_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return available_years(_monthly(spark, data_dir))


def run_latest_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_year(_monthly(spark, data_dir))


def run_yearly_series(spark: SparkSession, data_dir: str, year: str | None = None) -> DataFrame:
    return yearly_series(_monthly(spark, data_dir), year)


def run_all_years_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return all_years_series(_monthly(spark, data_dir))


def run_members_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return members_latest(members(spark, data_dir))


def run_user_display_names(spark: SparkSession, data_dir: str) -> DataFrame:
    users = activity.user_counts(decoded_log(spark, data_dir, fields=("user_id",)))
    return user_display_names(users, members_latest(members(spark, data_dir)))


def run_top_users(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return top_users(run_user_display_names(spark, data_dir), k)


def run_top_users_per_year(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return top_users_per_year(decoded_log(spark, data_dir), members_latest(members(spark, data_dir)), k)


def run_unmatched_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return unmatched_users(activity.user_counts(decoded_log(spark, data_dir, fields=("user_id",))), members(spark, data_dir))


def run_inactive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return inactive_members(members_latest(members(spark, data_dir)), decoded_log(spark, data_dir))


def run_duplicate_members(spark: SparkSession, data_dir: str) -> DataFrame:
    from causerie.sources.members import duplicate_members
    return duplicate_members(members(spark, data_dir))


def run_dashboard_snapshot(spark: SparkSession, data_dir: str, year: str | None = None,
                           k_words: int = 10, k_users: int = 3, tables_dir: str | None = None) -> DataFrame:
    """The report from the latest snapshot of the stored count tables.

    ``tables_dir`` names the counters' tables; without it the log of
    ``data_dir`` is first counted in batch into fresh tables.
    """
    from causerie.session import scratch_dir
    from causerie.streaming.counters import CounterLayout, store_batch_counts
    from causerie.streaming.live_report import snapshot_from_tables
    if tables_dir is None:
        tables_dir = scratch_dir(spark, "report-tables")
        store_batch_counts(spark, decoded_log(spark, data_dir), stop_words(spark, data_dir),
                           CounterLayout(tables_dir, tables_dir))
    return snapshot_from_tables(spark, CounterLayout(tables_dir, tables_dir), members(spark, data_dir),
                                year, k_words, k_users)


# -- Equivalent SQL (DuckDB), compared with the jobs above in the tests ------

MONTHLY_CTE = DECODED_LOG_CTE + """,
monthly AS (SELECT month, count(*) AS count FROM messages GROUP BY month),
years AS (SELECT DISTINCT substr(month, 1, 4) AS year FROM monthly WHERE month IS NOT NULL),
months AS (SELECT lpad(CAST(m AS VARCHAR), 2, '0') AS month_of_year FROM range(1, 13) t(m))"""

MONTHLY_TIMELINE_SQL = f"""WITH {MONTHLY_CTE}
SELECT substr(month, 1, 4) AS year, substr(month, 6, 2) AS month_of_year, count
FROM monthly ORDER BY year NULLS FIRST, month_of_year NULLS FIRST"""

AVAILABLE_YEARS_SQL = f"WITH {MONTHLY_CTE} SELECT year FROM years ORDER BY year"

LATEST_YEAR_SQL = f"WITH {MONTHLY_CTE} SELECT max(year) AS year FROM years HAVING max(year) IS NOT NULL"


def _series_sql(years_query: str) -> str:
    return f"""WITH {MONTHLY_CTE},
chosen AS ({years_query})
SELECT c.year, m.month_of_year, CAST(coalesce(mc.count, 0) AS BIGINT) AS count
FROM chosen c CROSS JOIN months m
LEFT JOIN monthly mc ON mc.month = c.year || '-' || m.month_of_year
ORDER BY c.year, m.month_of_year"""


YEARLY_SERIES_SQL = _series_sql("SELECT max(year) AS year FROM years HAVING max(year) IS NOT NULL")
ALL_YEARS_SERIES_SQL = _series_sql("SELECT year FROM years")

MEMBERS_LATEST_CTE = """members_latest AS (
  SELECT member_id, member_name, nickname, joined_at, roles FROM (
    SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY joined_at DESC, member_name,
                                 nickname NULLS LAST, roles NULLS LAST) AS rn
    FROM guild_members) WHERE rn = 1
)"""

MEMBERS_LATEST_SQL = f"WITH {MEMBERS_LATEST_CTE} SELECT * FROM members_latest"

NAMED_USERS_CTE = DECODED_LOG_CTE + f""",
{MEMBERS_LATEST_CTE},
user_counts AS (SELECT user_id, count(*) AS count FROM messages GROUP BY user_id),
named AS (
  SELECT u.user_id, coalesce(m.nickname, m.member_name, u.user_id) AS display_name, u.count
  FROM user_counts u LEFT JOIN members_latest m ON m.member_id = u.user_id
)"""

USER_DISPLAY_NAMES_SQL = f"WITH {NAMED_USERS_CTE} SELECT * FROM named"

TOP_USERS_SQL = f"""WITH {NAMED_USERS_CTE}
SELECT CAST(row_number() OVER (ORDER BY count DESC, user_id NULLS LAST) AS INTEGER) AS rank,
       user_id, display_name, count
FROM named ORDER BY count DESC, user_id NULLS LAST LIMIT 3"""

TOP_USERS_PER_YEAR_SQL = f"""WITH {NAMED_USERS_CTE},
per AS (SELECT CAST(year(event_time) AS INTEGER) AS year, user_id, count(*) AS count
        FROM messages WHERE event_time IS NOT NULL AND user_id IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY count DESC, user_id)
                          AS INTEGER) AS rank FROM per)
SELECT r.year, r.rank, r.user_id, coalesce(m.nickname, m.member_name, r.user_id) AS display_name,
       r.count
FROM ranked r LEFT JOIN members_latest m ON m.member_id = r.user_id WHERE r.rank <= 3"""

UNMATCHED_USERS_SQL = f"""WITH {NAMED_USERS_CTE}
SELECT user_id, count FROM user_counts
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT member_id FROM guild_members)"""

INACTIVE_MEMBERS_SQL = f"""WITH {NAMED_USERS_CTE}
SELECT member_id, member_name, joined_at FROM members_latest
WHERE member_id NOT IN (SELECT user_id FROM messages WHERE user_id IS NOT NULL)"""

DUPLICATE_MEMBERS_SQL = """WITH
r AS (SELECT member_id, count(*) AS rows, max(joined_at) AS latest_joined_at
      FROM guild_members GROUP BY member_id HAVING count(*) >= 2),
d AS (SELECT member_id, count(*) AS distinct_rows
      FROM (SELECT DISTINCT * FROM guild_members) GROUP BY member_id)
SELECT r.member_id, r.rows, d.distinct_rows, r.latest_joined_at FROM r JOIN d USING (member_id)"""

DASHBOARD_SNAPSHOT_SQL = f"""WITH {TOKENS_CTE},
{MEMBERS_LATEST_CTE},
user_counts AS (SELECT user_id, count(*) AS count FROM messages GROUP BY user_id),
named AS (
  SELECT u.user_id, coalesce(m.nickname, m.member_name, u.user_id) AS display_name, u.count
  FROM user_counts u LEFT JOIN members_latest m ON m.member_id = u.user_id
),
monthly AS (SELECT month, count(*) AS count FROM messages GROUP BY month),
latest AS (SELECT max(substr(month, 1, 4)) AS year FROM monthly
           HAVING max(substr(month, 1, 4)) IS NOT NULL),
w AS (SELECT 'words' AS section, CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank,
             word AS label, count FROM word_counts ORDER BY count DESC, word LIMIT 10),
u AS (SELECT 'users' AS section,
             CAST(row_number() OVER (ORDER BY count DESC, user_id NULLS LAST) AS INTEGER) AS rank,
             display_name AS label, count FROM named ORDER BY count DESC, user_id NULLS LAST LIMIT 3),
s AS (SELECT 'series' AS section, CAST(m AS INTEGER) AS rank,
             l.year || '-' || lpad(CAST(m AS VARCHAR), 2, '0') AS label,
             CAST(coalesce(mc.count, 0) AS BIGINT) AS count
      FROM latest l CROSS JOIN range(1, 13) t(m)
      LEFT JOIN monthly mc ON mc.month = l.year || '-' || lpad(CAST(m AS VARCHAR), 2, '0'))
SELECT * FROM w UNION ALL SELECT * FROM u UNION ALL SELECT * FROM s"""
