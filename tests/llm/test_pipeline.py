from __future__ import annotations

from collections import Counter

import corpus_pipeline


def test_stages_keep_columns_and_the_result_has_no_near_copies(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, sf001)
        assert after.columns == docs.columns, name
    packed = corpus_pipeline.run(spark, sf001).collect()
    assert packed and all(r.words <= 2048 for r in packed)
    times = Counter((p.doc_id, p.start) for r in packed for p in r.pieces)
    assert max(times.values()) <= 2


def test_stages_take_empty_tables(spark, sf001):
    for _, stage in corpus_pipeline.STAGES:
        docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(0)
        assert stage(spark, docs, sf001).collect() == []


def test_sequences_follow_the_order_of_a_mix_in_several_files(spark, documents, tmp_folder):
    rows = [(i, " ".join(f"d{i}w{j}" for j in range(1100 + i * 37 % 900))) for i in range(40)]
    files = [documents(*rows[a:b]).coalesce(1) for a, b in ((0, 3), (3, 25), (25, 30), (30, 40))]
    mix = files[0].union(files[1]).union(files[2]).union(files[3])
    mix.write.parquet(f"{tmp_folder}/mix")
    packed = corpus_pipeline.pack(spark, spark.read.parquet(f"{tmp_folder}/mix"), "").orderBy("sequence_id")
    assert [r.doc_ids for r in packed.collect()] == [[i] for i in range(40)]
    assert corpus_pipeline.pack(spark, mix, "").count() == 40
