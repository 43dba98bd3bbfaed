"""Trends from the hourly rollup equal those made from all comments, whatever the time."""

from __future__ import annotations

import re

import pytest

from tests import frames
from tests.oracle import check_against_sql
from threadpulse.operators import rollups, trends
from threadpulse.plans import common
from threadpulse.plans import trends as jobs

HOUR, DAY = 3600, 86400
NOW = 400 * DAY


def _tables(spark):
    offsets = [-366 * DAY, -365 * DAY - 1, -365 * DAY, -90 * DAY, -90 * DAY - 1, -30 * DAY + 59, -4 * DAY, -4 * DAY + 1, -4 * DAY - 1,
               -HOUR, -1, 0, 1, HOUR, 2 * DAY]
    rows = [(f"c{i}-{p}", p, NOW + 1800 + o, 0.1 * (i % 7), None if i == 3 else 0.2, 0.3, "neutral") for i, o in enumerate(offsets) for p in ("p1", "p2", "ghost")]
    rows.append(("open", "p1", NOW, None, None, None, None))
    return frames.comments(spark, rows), frames.posts(spark, [("p1", "a", "hot"), ("p2", "b", "hot")])


def _rounded(rows):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows)


@pytest.mark.parametrize("at", [NOW, NOW + 1800, NOW + 1801, NOW + 3599])
def test_any_time_gives_the_direct_trends(spark, at):
    comments, posts = _tables(spark)
    rollup = rollups.hourly_rollup(comments, posts)
    found = rollups.trends_from_rollup(rollup, comments, posts, [at]).drop("as_of_s").select("subreddit_name", "grain", "bucket_s", "n_comments", *trends.MEAN_COLUMNS)
    direct = trends.sentiment_buckets(comments, posts, at).select(found.columns)
    assert _rounded(map(tuple, found.collect())) == _rounded(map(tuple, direct.collect()))


def test_only_the_hours_at_the_edges_are_read_from_comments(spark, sf0001, scratch_dir):
    comments, posts = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("comments", "posts"))
    rollups.hourly_rollup(comments, posts).write.parquet(f"{scratch_dir}/rollup")
    found = rollups.trends_from_rollup(spark.read.parquet(f"{scratch_dir}/rollup"), comments, posts, ["2026-01-01 00:30:00"], ["hour"])
    plan = found._jdf.queryExecution()
    start = 1767227400 - 4 * DAY - 1800
    filters = re.findall(r"created_utc#\w+ (>=|<) (\d+)", plan.optimizedPlan().toString())
    assert set(filters) == {(">=", str(start)), ("<", str(start + HOUR))}
    scans = [line for line in plan.executedPlan().toString().splitlines() if "comments.parquet" in line]
    assert len(scans) == 1 and "GreaterThanOrEqual(created_utc" in scans[0]


def test_history_equals_sql(spark, odd_dir):
    check_against_sql(jobs.trend_history(spark, odd_dir), common.oracle_sql("trend_history"), odd_dir)


def test_no_times_are_refused(spark):
    with pytest.raises(ValueError):
        rollups.trends_from_rollup(None, None, None, [])
