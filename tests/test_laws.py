"""Laws between queries, approximate-query error bounds, and the chunked running maximum."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from causerie.operators.ordered import max_before
from causerie.plans import activity, approx, quality, words
from causerie.plans.common import decoded_log
from causerie.tables import MESSAGE_LOG, read_table


def test_counts_sum_to_log_rows(spark, sf001):
    n = read_table(spark, sf001, MESSAGE_LOG).count()
    for df in (activity.run_monthly_counts(spark, sf001), activity.run_user_counts(spark, sf001),
               activity.run_server_monthly_counts(spark, sf001)):
        assert df.agg(F.sum("count")).first()[0] == n
    assert activity.run_monthly_counts(spark, sf001).where(F.col("month").isNull()).count() <= 1
    assert words.run_tokenize(spark, sf001).where(~F.col("word").rlike("^[a-z0-9_]+$")).count() == 0
    hits = words.run_stopword_hits(spark, sf001).agg(F.sum("hits")).first()[0]
    assert hits + words.run_stopword_filter(spark, sf001).count() == words.run_tokenize(spark, sf001).count()
    q = quality.run_decode_quality(spark, sf001)
    assert q.agg(F.sum("records")).first()[0] == n
    bad = q.where(F.col("outcome") != "ok").agg(F.sum("records")).first()[0]
    assert quality.run_log_quarantine(spark, sf001).count() == bad


def test_approx_top_words_bounds(spark, sf001):
    exact = {r.word: r["count"] for r in words.run_word_counts(spark, sf001).collect()}
    n = sum(exact.values())
    ranked = sorted(exact.items(), key=lambda kv: (-kv[1], kv[0]))
    c = ranked[9][1] if len(ranked) >= 10 else 0
    got = approx.run_approx_top_words(spark, sf001).collect()
    assert len(got) <= 10 and len({r.word for r in got}) == len(got)
    for r in got:
        assert abs(r.estimate - exact[r.word]) <= 0.001 * n
        assert exact[r.word] >= c - 0.002 * n
    for w, count in exact.items():
        if count > c + 0.002 * n:
            assert w in {r.word for r in got}


def test_approx_top_users_bounds(spark, sf001):
    exact = {r.user_id: r["count"] for r in activity.run_user_counts(spark, sf001).collect()
             if r.user_id is not None}
    n = sum(exact.values())
    c = sorted(exact.values(), reverse=True)[2]
    got = approx.run_approx_top_users(spark, sf001).collect()
    for r in got:
        assert abs(r.estimate - exact[r.user_id]) <= 0.001 * n and exact[r.user_id] >= c - 0.002 * n
    for u, count in exact.items():
        if count > c + 0.002 * n:
            assert u in {r.user_id for r in got}


def test_approx_distinct_bounds(spark, sf001):
    exact = {r.month: r.active_users for r in activity.run_monthly_active_users(spark, sf001).collect()}
    est = {r.month: r.estimate for r in approx.run_approx_distinct_users_by_month(spark, sf001).collect()}
    assert set(est) == set(exact)
    for m, v in exact.items():
        assert est[m] == v if v < 100 else abs(est[m] - v) <= 0.05 * v
    vocab = words.run_word_counts(spark, sf001).count()
    got = approx.run_approx_distinct_words(spark, sf001).first().estimate
    assert abs(got - vocab) <= 0.03 * vocab


def test_max_before_with_small_chunks_matches_brute_force(spark):
    rng = random.Random(3)
    rows = [(off, off % 3, rng.choice([None, rng.randint(0, 1000)])) for off in range(400)]
    df = spark.createDataFrame(rows, "o BIGINT, p INT, v INT")
    got = {r.o: r.max_before for r in max_before(df, "p", "o", "v", chunk_size=17).collect()}
    for off, part, _ in rows:
        earlier = [v for o, p, v in rows if p == part and o < off and v is not None]
        assert got[off] == (max(earlier) if earlier else None)


def test_late_records_sample(spark, sf001):
    late = quality.late_records(decoded_log(spark, sf001, keep=("log_offset", "log_partition")),
                                chunk_size=1000)
    assert late.count() == quality.run_stream_late_records(spark, sf001).count()


def test_prefix_sum_with_small_chunks_matches_brute_force(spark):
    from causerie.operators.ordered import prefix_aggregate
    rng = random.Random(9)
    rows = [(g, o, rng.randint(0, 5)) for g in ("a", "b") for o in rng.sample(range(1000), 150)]
    df = spark.createDataFrame(rows, "g STRING, o BIGINT, v BIGINT")
    for inclusive in (False, True):
        got = {(r.g, r.o): r.s for r in prefix_aggregate(df, ["g"], ["o"], "v", "s", inclusive=inclusive,
                                                         chunk_size=37).collect()}
        for g, o, v in rows:
            expected = sum(v2 for g2, o2, v2 in rows if g2 == g and (o2 < o or (inclusive and o2 == o)))
            assert got[(g, o)] == expected
