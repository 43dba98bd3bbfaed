"""Physical plans: filters and column pruning reach the Parquet scan, hot
paths stay in the JVM, comments are aggregated before the join."""

from __future__ import annotations

import importlib

import pytest

from threadpulse.plans import curation, reports, trends


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_trend_scan_pushes_filters_and_prunes_columns(spark, sf001):
    plan = _plan(trends.daily_sentiment(spark, sf001))
    scan = [line for line in plan.splitlines() if "comments.parquet" in line][0]
    pushed = scan[scan.index("PushedFilters"):]
    assert "IsNotNull(pred_label)" in pushed and "GreaterThanOrEqual(created_utc," in pushed
    read_schema = scan[scan.index("ReadSchema"):]
    assert "body" not in read_schema and "author" not in read_schema
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_comments_are_aggregated_per_post_before_joining_posts(spark, sf001):
    plan = _plan(trends.daily_sentiment(spark, sf001))
    join_at = min(plan.find("SortMergeJoin"), plan.find("BroadcastHashJoin")) if (
        "SortMergeJoin" in plan and "BroadcastHashJoin" in plan) else max(
        plan.find("SortMergeJoin"), plan.find("BroadcastHashJoin"))
    assert join_at > 0
    below_join = plan[join_at:]
    assert "HashAggregate(keys=[post_id" in below_join


@pytest.mark.parametrize("job", ["thread_shape", "admitted_thread_comments", "listing_head", "unseen_posts"])
def test_snapshots_are_slim_before_copies_are_removed(spark, sf001, job):
    plan = getattr(curation, job)(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "first(comments" not in plan and "first(posts" not in plan
    assert not any("Aggregate" in line and ("body" in line or "title" in line) for line in plan.splitlines())


def test_top_k_per_community_uses_group_limit(spark, sf001):
    optimized = reports.most_commented_posts(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in optimized


PURE_JOBS = [
    ("trends", "hourly_sentiment"), ("trends", "monthly_sentiment_ma"), ("trends", "trend_long"),
    ("reports", "post_features"), ("reports", "sentiment_summary"), ("reports", "community_overview"),
    ("reports", "diverging_counts"), ("distributions", "score_histogram"),
    ("distributions", "score_kde"), ("distributions", "post_mean_kde"), ("distributions", "score_density"),
    ("curation", "balanced_post_sample"), ("curation", "admitted_thread_comments"),
    ("curation", "listing_head"), ("curation", "unseen_posts"), ("cleaning", "caps_word_count"),
    ("cleaning", "post_preview"), ("scoring", "label_from_logits"),
]


@pytest.mark.parametrize("module, job", PURE_JOBS)
def test_no_python_evaluation_outside_scoring(spark, sf0001, module, job):
    fn = getattr(importlib.import_module(f"threadpulse.plans.{module}"), job)
    plan = _plan(fn(spark, sf0001))
    for node in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan, (job, node)
