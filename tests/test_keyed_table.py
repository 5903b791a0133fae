"""Keyed count tables: replace and add merges, NULL keys, redelivered batches."""

from __future__ import annotations

from causerie.operators.keyed_table import ADD, REPLACE, KeyedCountTable


def _batch(spark, rows):
    return spark.createDataFrame(rows, "group_key STRING, count BIGINT")


def _snap(table):
    return sorted(((r.group_key or "<null>"), r["count"]) for r in table.snapshot().collect())


def test_replace_merge(spark, tmp_folder):
    t = KeyedCountTable(spark, f"{tmp_folder}/t", mode=REPLACE)
    assert _snap(t) == []
    t.apply_batch(_batch(spark, [("a", 1), ("b", 2), (None, 1)]), 0)
    t.apply_batch(_batch(spark, [("a", 5), (None, 3)]), 1)
    t.apply_batch(_batch(spark, [("a", 5), (None, 3)]), 1)
    t.apply_batch(_batch(spark, [("c", 1)]), 2)
    assert _snap(t) == [("<null>", 3), ("a", 5), ("b", 2), ("c", 1)]


def test_additive_merge_applies_each_batch_once(spark, tmp_folder):
    t = KeyedCountTable(spark, f"{tmp_folder}/t", mode=ADD)
    t.apply_batch(_batch(spark, [("u1", 2), (None, 1)]), 0)
    t.apply_batch(_batch(spark, [("u1", 1)]), 1)
    t.apply_batch(_batch(spark, [("u1", 1)]), 1)
    t.apply_batch(_batch(spark, [("u2", 1), (None, 1)]), 2)
    assert _snap(t) == [("<null>", 2), ("u1", 3), ("u2", 1)]


def test_deliveries_skip_redelivered_and_applied_batches(spark, tmp_folder):
    t = KeyedCountTable(spark, f"{tmp_folder}/t", mode=ADD, table_cols=("checkpoint",))
    rows = [("c1", 0, 0, "x", 1), ("c1", 0, 1, "x", 1), ("c1", 1, 0, "x", 2),
            ("c2", 0, 0, None, 4), ("c2", 0, 1, None, 4)]
    schema = "checkpoint STRING, batch_id BIGINT, attempt INT, group_key STRING, count BIGINT"
    t.apply_deliveries(spark.createDataFrame(rows, schema))
    t.apply_deliveries(spark.createDataFrame(rows, schema))
    got = sorted((r.checkpoint, r.group_key, r["count"]) for r in t.snapshot().collect())
    assert got == [("c1", "x", 3), ("c2", None, 4)]


def test_replace_and_add_match_brute_force_for_random_deliveries(spark, tmp_folder):
    """Random deliveries with redeliveries: stored tables equal a direct computation."""
    import random
    rng = random.Random(11)
    keys = ["a", "b", "c", None]
    rows, expected_replace, expected_add = [], {}, {}
    for batch_id in range(6):
        touched = rng.sample(keys, rng.randint(1, len(keys)))
        counts = {k: rng.randint(1, 9) for k in touched}
        attempts = 2 if rng.random() < 0.5 else 1
        for attempt in range(attempts):
            rows += [("cp", batch_id, attempt, k, c) for k, c in counts.items()]
        for k, c in counts.items():
            expected_replace[k] = c
            expected_add[k] = expected_add.get(k, 0) + c
    rng.shuffle(rows)
    schema = "checkpoint STRING, batch_id BIGINT, attempt INT, group_key STRING, count BIGINT"
    for mode, expected in ((REPLACE, expected_replace), (ADD, expected_add)):
        t = KeyedCountTable(spark, f"{tmp_folder}/{mode}", mode=mode, table_cols=("checkpoint",))
        first, rest = [r for r in rows if r[1] < 3], rows
        t.apply_deliveries(spark.createDataFrame(first, schema))
        t.apply_deliveries(spark.createDataFrame(rest, schema))
        got = {r.group_key: r["count"] for r in t.snapshot().collect()}
        assert got == expected


def test_compaction_keeps_the_table(spark, tmp_folder):
    import random
    rng = random.Random(4)
    for mode in (REPLACE, ADD):
        t = KeyedCountTable(spark, f"{tmp_folder}/{mode}", mode=mode)
        expected = {}
        for batch_id in range(8):
            counts = {k: rng.randint(1, 5) for k in rng.sample(["a", "b", "c", None], 2)}
            t.apply_batch(_batch(spark, list(counts.items())), batch_id)
            for k, c in counts.items():
                expected[k] = c if mode == REPLACE else expected.get(k, 0) + c
            if batch_id in (3, 6):
                t.compact(batch_id)
                t.compact(batch_id)
            if batch_id == 5:
                t.apply_batch(_batch(spark, list(counts.items())), batch_id)
        t.compact(2)
        got = {r.group_key: r["count"] for r in t.snapshot().collect()}
        assert got == expected
        assert t.applied_batches().count() == 8


def test_old_batches_after_compaction_are_refused(spark, tmp_folder):
    import pytest
    t = KeyedCountTable(spark, f"{tmp_folder}/t", mode=ADD)
    schema = "batch_id BIGINT, group_key STRING, count BIGINT"
    t.apply_deliveries(spark.createDataFrame([(0, "a", 1), (2, "a", 1)], schema), attempt_col=None)
    t.compact(2)
    t.apply_deliveries(spark.createDataFrame([(2, "a", 1), (3, "a", 1)], schema), attempt_col=None)
    assert t.snapshot().first()["count"] == 3
    with pytest.raises(ValueError):
        t.apply_deliveries(spark.createDataFrame([(1, "a", 5)], schema), attempt_col=None)


def test_snapshot_opens_only_the_newest_folder_and_raises_read_errors(spark, tmp_folder):
    import pytest
    t = KeyedCountTable(spark, f"{tmp_folder}/t", mode=ADD)
    for batch_id in range(4):
        t.apply_batch(_batch(spark, [("a", 1)]), batch_id)
        t.compact(batch_id)
    t.apply_batch(_batch(spark, [("a", 1)]), 4)
    files = t.snapshot().inputFiles()
    assert len(files) == 2 and all("generation=g00000000000000000003/" in f for f in files)
    assert t.snapshot().first()["count"] == 5
    with open(files[0].replace("file://", ""), "wb") as out:
        out.write(b"made up for the test: not a Parquet file")
    with pytest.raises(Exception):
        t.snapshot().collect()
