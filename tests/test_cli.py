"""The command-line jobs chained: publish an archive, consume the log, report."""

from __future__ import annotations

import os

from causerie import cli
from causerie.streaming import counters
from tests.test_archive import ARCHIVE


def test_publish_consume_report(spark, tmp_folder, capsys):
    archive = os.path.join(tmp_folder, "archive")
    os.makedirs(archive)
    with open(os.path.join(archive, "export-000-0000.csv"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(ARCHIVE) + "\n")
    # Made-up stop list and member export for the pipeline.
    stop = os.path.join(tmp_folder, "stop.txt")
    with open(stop, "w", encoding="utf-8") as fh:
        fh.write("un\ndeux\n")
    members = os.path.join(tmp_folder, "member-export.csv")
    with open(members, "w", encoding="utf-8") as fh:
        fh.write("Member ID;Member Name;Nickname;Joined At;Roles\n101;alpha;;2022-01-01 00:00:00;\n")
    log, tables = os.path.join(tmp_folder, "log"), os.path.join(tmp_folder, "tables")
    cli.cmd_publish(spark, cli.argparse.Namespace(
        archive=archive, destination=log, rejects=os.path.join(tmp_folder, "rejects"),
        format="parquet", bootstrap_servers=None, batch_size=2))
    assert spark.read.parquet(os.path.join(tmp_folder, "rejects")).count() == 3
    cli.cmd_consume(spark, cli.argparse.Namespace(
        source=log, tables=tables, checkpoints=os.path.join(tmp_folder, "cp"), stop_words=stop,
        format="parquet", bootstrap_servers=None, max_per_trigger=1, trigger=None, available_now=True,
        min_partitions=None))
    layout = counters.CounterLayout(tables, tables)
    users = {r.group_key: r["count"] for r in counters.stored_counts(spark, layout, "user").collect()}
    assert users == {"101": 2, "102": 1, "103": 1}
    words = {r.group_key: r["count"] for r in counters.stored_counts(spark, layout, "word").collect()}
    assert words["ligne"] == 2 and "un" not in words and words["il"] == 1
    cli.cmd_report(spark, cli.argparse.Namespace(tables=tables, members=members, year=None,
                                                 k_words=10, k_users=3, every=None))
    out = capsys.readouterr().out
    assert "alpha" in out and "2024-01" in out


def test_decode_once_then_count(spark, sf001, tmp_folder):
    from pyspark.sql import functions as F

    from causerie.plans import activity, words
    from causerie.plans.common import stop_words
    from causerie.sources.log import read_messages
    out = os.path.join(tmp_folder, "messages")
    cli.cmd_decode(spark, cli.argparse.Namespace(log=f"{sf001}/message_log.parquet", out=out))
    messages = read_messages(spark, out)
    assert messages.count() == spark.read.parquet(f"{sf001}/message_log.parquet").count()
    def table(df):
        return sorted((r.month or "", r["count"]) for r in df.collect())
    assert table(activity.monthly_counts(messages)) == table(activity.run_monthly_counts(spark, sf001))
    from causerie.plans.common import kept_token_rows
    wc = words.word_counts(kept_token_rows(messages, stop_words(spark, sf001), []))
    assert wc.agg(F.sum("count")).first()[0] == words.run_word_counts(spark, sf001).agg(F.sum("count")).first()[0]


def test_long_reports_print_in_full_and_publishing_adds(spark, tmp_folder, capsys):
    # Made-up archives of 80 words and two records.
    for name, texts in (("a", [f"word{i}" for i in range(80)]), ("b", ["more", "more"])):
        os.makedirs(os.path.join(tmp_folder, name))
        with open(os.path.join(tmp_folder, name, f"{name}.csv"), "w", encoding="utf-8") as fh:
            fh.write("\n".join([ARCHIVE[0], *(f"2024-01-02 10:00:00,c,1,s,9,{t}," for t in texts), "too,few"]) + "\n")
    log, tables = os.path.join(tmp_folder, "log"), os.path.join(tmp_folder, "tables")
    for name in ("a", "b", "a"):
        cli.cmd_publish(spark, cli.argparse.Namespace(archive=os.path.join(tmp_folder, name), destination=log, rejects=None,
                                                      format="parquet", bootstrap_servers=None, batch_size=100))
        assert spark.read.parquet(f"{log}-rejects").count() == 1
    assert spark.read.parquet(log).count() == 82
    cli.cmd_consume(spark, cli.argparse.Namespace(
        source=log, tables=tables, checkpoints=os.path.join(tmp_folder, "cp"), stop_words=None, format="parquet",
        bootstrap_servers=None, max_per_trigger=None, trigger=None, available_now=True, min_partitions=None))
    members = os.path.join(tmp_folder, "members.csv")
    with open(members, "w", encoding="utf-8") as fh:
        fh.write("Member ID;Member Name;Nickname;Joined At;Roles\n9;nine;;2022-01-01 00:00:00;\n")
    cli.cmd_report(spark, cli.argparse.Namespace(tables=tables, members=members, year=None, k_words=81, k_users=3, every=None))
    out = capsys.readouterr().out
    assert all(f"word{i}" in out for i in range(80)) and "nine" in out
