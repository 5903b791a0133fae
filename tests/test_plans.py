"""Physical plans: pruning, pushdown, top-k without a full sort, no Python rows."""

from __future__ import annotations

from causerie.plans import activity, approx, quality, reports, words


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_words_uses_take_ordered(spark, sf001):
    plan = _plan(words.run_top_words(spark, sf001))
    assert "TakeOrderedAndProject" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_per_group_top_k_limits_before_shuffle(spark, sf001):
    plan = _plan(words.run_top_words_per_user(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(activity.run_user_counts(spark, sf001))
    assert "ReadSchema: struct<value:binary>" in plan
    plan = _plan(reports.run_members_latest(spark, sf001))
    assert "member_id" in plan and "BatchEvalPython" not in plan


def _batch_jobs():
    from causerie.plans import activity, quality, reports, sinks
    jobs = []
    for module in (activity, words, reports, quality, sinks):
        for name in sorted(dir(module)):
            if name.startswith("run_") and name not in ("run_log_quarantine", "run_sink_replace_merge",
                                                        "run_sink_additive_merge", "run_dashboard_snapshot"):
                jobs.append((module.__name__.rsplit(".", 1)[1], name))
    return jobs


def test_batch_queries_stay_in_the_jvm(spark, sf001):
    import importlib
    python_nodes = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
    for module, name in _batch_jobs():
        df = getattr(importlib.import_module(f"causerie.plans.{module}"), name)(spark, sf001)
        plan = _plan(df)
        assert not any(node in plan for node in python_nodes), name


def test_plans_aggregate_before_they_sort_or_shuffle(spark, sf001):
    plan = _plan(activity.run_server_monthly_counts(spark, sf001))
    scan = plan.index("from_json")
    assert "Sort [" not in plan[plan.rindex("Exchange", 0, scan):scan]
    assert _plan(quality.run_corpus_summary(spark, sf001)).count("FileScan parquet") <= 6
    top = _plan(approx.run_approx_top_words(spark, sf001))
    assert "partial_approx_top_k" in top and "MapInPandas" not in top


def test_scratch_folders_live_under_the_checkpoint_folder(spark):
    from causerie.session import checkpoint_root, scratch_dir
    root = checkpoint_root(spark)
    assert root
    first, second = scratch_dir(spark, "job"), scratch_dir(spark, "job")
    assert first != second
    for path in (first, second):
        assert path.startswith(root.rstrip("/"))
