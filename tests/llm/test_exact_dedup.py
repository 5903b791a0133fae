from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import functions as F

from causerie.llm import exact_dedup


def rows(df):
    return {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in df.collect()}


def test_groups_nulls_with_empty_texts_and_keeps_the_largest_id(documents):
    docs = documents((1, "a b"), (2, "a b "), (3, "a b"), (4, None), (5, ""), (6, "x" * 200_000), (7, "x" * 200_000), extra=True)
    found = exact_dedup.exact_copies(docs)
    assert rows(found) == {1: (3, 2, False), 3: (3, 2, True), 2: (2, 1, True), 4: (5, 2, False), 5: (5, 2, True),
                           6: (7, 2, False), 7: (7, 2, True)}
    assert found.where("doc_id = 4").first().text_sha256 == hashlib.sha256(b"").hexdigest()


def test_repeated_rows_and_null_ids(documents):
    found = exact_dedup.exact_copies(documents((1, "a"), (1, "a"), (None, "a"), (None, "b"))).collect()
    assert sorted((r.doc_id or 0, r.keep_id, r.group_size, r.kept) for r in found if r.keep_id) == [(0, 1, 3, False), (1, 1, 3, True), (1, 1, 3, True)]
    assert [(r.group_size, r.kept) for r in found if r.keep_id is None] == [(1, True)]


def test_empty_table(documents):
    assert exact_dedup.exact_copies(documents()).collect() == []


def test_merged_filters_count_like_a_plain_count(spark):
    values = np.random.default_rng(1).integers(-2**63, 2**63 - 1, 300).tolist()
    table = spark.createDataFrame([(v,) for v in values + values[:50] + values[:20] * 3], "fingerprint long").repartition(7)
    merged = exact_dedup.merged_repeats(exact_dedup.partition_filters(table, capacity=16))
    plain = table.groupBy("fingerprint").agg(F.count("*").alias("copies")).where("copies > 1")
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, plain.collect()))


def test_equals_sql(documents):
    import duckdb
    docs = documents((1, "a"), (2, "a"), (3, None), (4, ""), (5, "é"), (6, "e"))
    con = duckdb.connect()
    con.register("documents", docs.toPandas())
    expected = con.sql(exact_dedup.EXACT_COPIES_SQL).fetchall()
    assert sorted(map(tuple, exact_dedup.exact_copies(docs).collect())) == sorted(expected)
