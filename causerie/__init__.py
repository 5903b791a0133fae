"""causerie: chat-message analytics on Spark.

Batch and streaming jobs over a chat message log: decode JSON payloads,
tokenize text, drop stop words, keep running counts by word, month and user
in idempotent keyed tables, and build the reports on top of them (top words,
top users by display name, gap-filled monthly series).

Sub-packages:

* ``sources``   -- readers for the message log, the CSV archive, the member
  export and the stop-word list.
* ``functions`` -- column expressions: date parsing, month labels, tokenizers,
  JSON encoding and decoding.
* ``operators`` -- reusable DataFrame operators: counting, top-k (global and
  per group), mergeable summaries and sketches, chunked prefix sums and
  maxima, keyed count tables with idempotent upserts and compaction.
* ``plans``     -- the analytical queries, each as ``DataFrame -> DataFrame``
  functions plus a ``run_*`` function that reads the tables of a data folder.
* ``streaming`` -- Structured Streaming counters, the late-record monitor,
  the archive backfill, publishing to the log, and the refreshing report.

Also: ``session`` (session settings, shared work folders), ``tables`` (the
tables of a data folder) and ``cli`` (command-line jobs).
"""

from causerie.session import build_session, scratch_dir

__all__ = ["build_session", "scratch_dir"]
