"""Physical plan checks: pruning reaches the scan, small sides are broadcast, no Python runs per row."""

import os

from moodlens.plans import jobs
from moodlens.plans import reports as rp
from moodlens.plans.setup import load_setup


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_single_run_prunes_dates_and_columns(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    plan = _plan(jobs.gauge_run(spark, base, publish=False))
    pushed = plan[plan.index("PushedFilters: ["):]
    pushed = pushed[: pushed.index("ReadSchema")]
    assert "GreaterThanOrEqual(partition_date,2025-09-14)" in pushed
    assert "ReadSchema: struct<record_id:string,partition_date:date" in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_entity_plan_broadcasts_suffixes_and_never_shuffles_articles_for_domains(spark, data_dir):
    s = load_setup(spark, os.path.join(data_dir, "sf0.01"))
    plan = _plan(rp.entity_stats_at(s, jobs.DEFAULT_AS_OF))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_range_plan_has_no_python_and_one_article_scan(spark, data_dir):
    s = load_setup(spark, os.path.join(data_dir, "sf0.01"))
    stats = rp.window_stats(s, "2025-09-02", "2025-09-05")
    plan = _plan(stats)
    assert plan.count("articles.parquet") == 1
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
