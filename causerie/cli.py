"""Command-line entry points, for ``spark-submit`` or ``python -m causerie.cli``.

Sub-commands:

``publish``   encode the valid records of a CSV archive as JSON messages and
              publish them to a log folder or Kafka topic in send batches;
              rejected records go to a quarantine table.
``consume``   run the word, month and user counters over the log stream,
              each with its own table and checkpoint; stop all when one fails.
``backfill``  count a CSV archive into the three tables in bounded batches.
``decode``    decode a table of log records once into typed messages,
              partitioned by UTC month, for repeated batch reports.
``report``    print the report (top words, top users, the year's series)
              from the stored tables and the member export, once or every
              few seconds.

Every path is a parameter.  Session settings (master, shuffle partitions,
checkpoint folder) come from ``spark-submit`` or ``--conf`` as usual.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from causerie.session import build_session


def _stop_words(spark: SparkSession, path: str | None):
    from causerie.sources.stopwords import french_stop_words, read_stop_words_text
    if path is None:
        return french_stop_words(spark)
    if path.endswith(".parquet"):
        return spark.read.parquet(path)
    return read_stop_words_text(spark, path)


def _members(spark: SparkSession, path: str):
    from causerie.sources.members import read_members_csv
    return spark.read.parquet(path) if path.endswith(".parquet") else read_members_csv(spark, path)


def _parsed_archive(spark: SparkSession, args, beside: str):
    """The parsed archive; its rejected records go to ``--rejects``, or next to the job's output."""
    from causerie.sources.archive import archive_rejects, parse_archive_records, read_archive_records
    parsed = parse_archive_records(read_archive_records(spark, args.archive))
    archive_rejects(parsed).write.mode("overwrite").parquet(args.rejects or f"{beside.rstrip('/')}-rejects")
    return parsed


def cmd_publish(spark: SparkSession, args) -> None:
    from causerie.sources.archive import archive_messages
    from causerie.streaming.publish import assign_send_batches, encode_archive_messages, publish
    messages = archive_messages(_parsed_archive(spark, args, args.destination), keep=("file_name", "record_no"))
    options = {"kafka.bootstrap.servers": args.bootstrap_servers} if args.format == "kafka" else {}
    publish(encode_archive_messages(assign_send_batches(messages, args.batch_size)),
            args.destination, fmt=args.format, options=options)


def cmd_consume(spark: SparkSession, args) -> None:
    from causerie.sources.log import read_log_stream
    from causerie.streaming import counters
    options = {"kafka.bootstrap.servers": args.bootstrap_servers} if args.format == "kafka" else {}
    stream = read_log_stream(spark, args.source, fmt=args.format,
                             max_per_trigger=args.max_per_trigger, options=options,
                             min_partitions=args.min_partitions)
    layout = counters.CounterLayout(args.tables, args.checkpoints)
    queries = counters.start_counters(spark, stream, _stop_words(spark, args.stop_words), layout,
                                      available_now=args.available_now,
                                      processing_time=None if args.available_now else args.trigger)
    counters.await_all(queries)


def cmd_backfill(spark: SparkSession, args) -> None:
    from causerie.sources.archive import archive_messages
    from causerie.streaming.backfill import backfill_counts
    messages = archive_messages(_parsed_archive(spark, args, args.tables), keep=("file_name", "record_no"))
    backfill_counts(spark, messages, _stop_words(spark, args.stop_words), args.tables, args.batch_size)


def cmd_decode(spark: SparkSession, args) -> None:
    from causerie.sources.log import read_log, write_messages
    write_messages(read_log(spark, args.log), args.out)


def cmd_report(spark: SparkSession, args) -> None:
    import time

    from causerie.streaming.counters import CounterLayout
    from causerie.streaming.live_report import fetch_report, snapshot_from_tables
    layout = CounterLayout(args.tables, args.tables)
    members = _members(spark, args.members)
    while True:
        snapshot = snapshot_from_tables(spark, layout, members, args.year, args.k_words, args.k_users)
        print(fetch_report(snapshot).to_string(index=False))
        if not args.every:
            return
        time.sleep(args.every)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="causerie")
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("publish", help="publish a CSV archive to the log")
    p.add_argument("--archive", required=True)
    p.add_argument("--destination", required=True, help="folder, or topic with --format kafka")
    p.add_argument("--rejects", help="folder for rejected records (default: next to the output)")
    p.add_argument("--format", default="parquet")
    p.add_argument("--bootstrap-servers")
    p.add_argument("--batch-size", type=int, default=100)

    c = sub.add_parser("consume", help="run the counters over the log stream")
    c.add_argument("--source", required=True, help="log folder, or topic with --format kafka")
    c.add_argument("--tables", required=True)
    c.add_argument("--checkpoints", required=True)
    c.add_argument("--stop-words")
    c.add_argument("--format", default="parquet")
    c.add_argument("--bootstrap-servers")
    c.add_argument("--max-per-trigger", type=int)
    c.add_argument("--min-partitions", type=int, help="Kafka: split busy topic partitions over more tasks")
    c.add_argument("--trigger", default="10 seconds")
    c.add_argument("--available-now", action="store_true", help="process what is there, then stop")

    b = sub.add_parser("backfill", help="count a CSV archive into the tables")
    b.add_argument("--archive", required=True)
    b.add_argument("--tables", required=True)
    b.add_argument("--stop-words")
    b.add_argument("--rejects", help="folder for rejected records (default: next to the output)")
    b.add_argument("--batch-size", type=int, default=100_000,
                   help="records of each file per commit")

    d = sub.add_parser("decode", help="decode a table of log records into typed messages by month")
    d.add_argument("--log", required=True)
    d.add_argument("--out", required=True)

    r = sub.add_parser("report", help="print the report from the stored tables")
    r.add_argument("--tables", required=True)
    r.add_argument("--members", required=True)
    r.add_argument("--year")
    r.add_argument("--k-words", type=int, default=10)
    r.add_argument("--k-users", type=int, default=3)
    r.add_argument("--every", type=float, help="refresh every N seconds")

    args = parser.parse_args(argv)
    spark = build_session(app_name=f"causerie-{args.command}")
    {"publish": cmd_publish, "consume": cmd_consume, "backfill": cmd_backfill,
     "decode": cmd_decode, "report": cmd_report}[args.command](spark, args)


if __name__ == "__main__":
    main(sys.argv[1:])
