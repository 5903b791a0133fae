"""Report operators: member reduction, display names, rankings and series."""

from __future__ import annotations

from causerie.plans import reports, words
from causerie.sources.members import duplicate_members, members_latest

MEMBER_SCHEMA = "member_id STRING, member_name STRING, nickname STRING, joined_at STRING, roles STRING"


def test_members_latest_tie_breaks(spark):
    # Made-up member export rows.
    rows = [("1", "b", "n1", "2023-01-01 00:00:00", None),
            ("1", "a", None, "2023-01-01 00:00:00", "r"),
            ("1", "a", "z", "2023-01-01 00:00:00", "r"),
            ("1", "a", "z", "2023-01-01 00:00:00", None),
            ("1", "c", "old", "2022-01-01 00:00:00", None),
            ("2", "x", " ", "2020-01-01 00:00:00", None),
            ("2", "x", " ", "2020-01-01 00:00:00", None)]
    got = sorted(tuple(r) for r in members_latest(spark.createDataFrame(rows, MEMBER_SCHEMA)).collect())
    assert got == [("1", "a", "z", "2023-01-01 00:00:00", "r"), ("2", "x", " ", "2020-01-01 00:00:00", None)]
    dup = sorted(tuple(r) for r in duplicate_members(spark.createDataFrame(rows, MEMBER_SCHEMA)).collect())
    assert dup == [("1", 5, 5, "2023-01-01 00:00:00"), ("2", 2, 1, "2020-01-01 00:00:00")]


def test_display_names_and_top_users(spark):
    # Made-up members and counts.
    members = spark.createDataFrame([("u1", "name1", None, "2020-01-01 00:00:00", None),
                                     ("u2", "name2", " nick ", "2020-01-01 00:00:00", None),
                                     ("u2", "name2", "older", "2019-01-01 00:00:00", None)], MEMBER_SCHEMA)
    users = spark.createDataFrame([("u1", 5), ("u2", 5), ("u3", 7), (None, 7)], "user_id STRING, count BIGINT")
    named = reports.user_display_names(users, members_latest(members))
    assert sorted((r.user_id or "", r.display_name or "", r["count"]) for r in named.collect()) == \
        [("", "", 7), ("u1", "name1", 5), ("u2", " nick ", 5), ("u3", "u3", 7)]
    top = [(r["rank"], r.user_id, r["count"]) for r in reports.top_users(named, 3).collect()]
    assert top == [(1, "u3", 7), (2, None, 7), (3, "u1", 5)]


def test_top_words_ties_by_word(spark):
    counts = spark.createDataFrame([("b", 3), ("a", 3), ("c", 5), ("d", 1)], "word STRING, count BIGINT")
    got = [(r["rank"], r.word) for r in words.top_words(counts, 3).collect()]
    assert got == [(1, "c"), (2, "a"), (3, "b")]


def test_series_fills_months_and_years(spark):
    monthly = spark.createDataFrame([("2021-03", 4), ("2023-12", 1), (None, 9)], "month STRING, count BIGINT")
    all_years = reports.all_years_series(monthly).collect()
    assert len(all_years) == 24 and {r.year for r in all_years} == {"2021", "2023"}
    assert sum(r["count"] for r in all_years) == 5
    chosen = reports.yearly_series(monthly, "2022").collect()
    assert [r["count"] for r in chosen] == [0] * 12 and chosen[0].month_of_year == "01"
    assert reports.latest_year(monthly).first().year == "2023"
    empty = spark.createDataFrame([(None, 3)], "month STRING, count BIGINT")
    assert reports.latest_year(empty).count() == 0 and reports.yearly_series(empty).count() == 0


def test_member_export_round_trip(spark, tmp_path):
    from causerie.sources.members import read_members_csv, write_members_csv
    # Made-up member export rows.
    rows = [("1", "ána", None, "2023-01-01 00:00:00", "admin, dev"),
            ("2", "b;c", "Nick", "2023-02-01 00:00:00", None)]
    df = spark.createDataFrame(rows, MEMBER_SCHEMA)
    path = str(tmp_path / "members")
    write_members_csv(df, path)
    back = sorted(tuple(r) for r in read_members_csv(spark, path).collect())
    assert back == sorted(rows)
