"""Trend operators: lookback cutoff, buckets and the row-based moving average."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests import frames
from threadpulse.operators import trends

AS_OF = 1_706_661_000  # 2024-01-31 00:30:00 UTC
DAY = 86400


def test_cutoff_is_inclusive_with_no_upper_bound(spark):
    cutoff = AS_OF - 30 * DAY
    posts = frames.posts(spark, [("p1", "c1", "hot")])
    comments = frames.comments(spark, [
        ("at", "p1", cutoff, 0.2, 0.3, 0.5, "positive"),
        ("before", "p1", cutoff - 1, 0.9, 0.05, 0.05, "negative"),
        ("after", "p1", AS_OF + 3600, 0.4, 0.3, 0.3, "negative"),
        ("unlabelled", "p1", AS_OF, None, None, None, None),
    ])
    out = trends.sentiment_trend(comments, posts, "day", AS_OF).orderBy("bucket").collect()
    assert [r["n_comments"] for r in out] == [1, 1]
    assert out[0]["avg_positive"] == pytest.approx(0.5)
    assert out[1]["bucket_label"] == "2024-01-31"


def test_means_weigh_each_comment_and_skip_null_scores(spark):
    posts = frames.posts(spark, [("p1", "c1", "hot"), ("p2", "c1", "top")])
    comments = frames.comments(spark, [
        ("a", "p1", AS_OF - 10, 0.1, 0.1, 0.8, "positive"),
        ("b", "p1", AS_OF - 20, 0.3, 0.3, 0.4, "positive"),
        ("c", "p2", AS_OF - 30, None, 0.5, 0.5, "neutral"),
    ])
    row = trends.sentiment_trend(comments, posts, "hour", AS_OF).first()
    assert row["n_comments"] == 3
    assert row["avg_negative"] == pytest.approx(0.2)
    assert row["avg_positive"] == pytest.approx((0.8 + 0.4 + 0.5) / 3)


def test_moving_average_counts_rows_not_time(spark):
    trend = spark.createDataFrame(
        [("c1", 1, 0.2), ("c1", 2, 0.4), ("c1", 9, 0.9), ("c2", 1, 0.5)],
        "subreddit_name string, d int, v double",
    ).select("subreddit_name", F.timestamp_seconds(F.col("d") * DAY).alias("bucket"),
             *[F.col("v").alias(m) for m in trends.MEAN_COLUMNS])
    out = trends.with_moving_average(trend, 2).orderBy("subreddit_name", "bucket").collect()
    assert [r["avg_negative_ma"] for r in out] == pytest.approx([0.2, 0.3, 0.65, 0.5])


def test_shared_window_widths_match_single_grain_windows(spark):
    trend = spark.createDataFrame(
        [("c1", g, d, float(d) / 10) for g in ("day", "month") for d in range(1, 8)] +
        [("c1", "day", 8, None)],
        "subreddit_name string, grain string, bucket_s long, v double",
    ).select("subreddit_name", "grain", "bucket_s", *[F.col("v").alias(m) for m in trends.MEAN_COLUMNS])
    shared = trends.with_moving_average(trend, {"day": 7, "month": 3}, ("subreddit_name", "grain"), "bucket_s")
    got = {(r["grain"], r["bucket_s"]): r["avg_neutral_ma"] for r in shared.collect()}
    assert got[("month", 7)] == pytest.approx((0.5 + 0.6 + 0.7) / 3)
    assert got[("day", 7)] == pytest.approx(sum(range(1, 8)) / 70)
    assert got[("day", 8)] == pytest.approx(sum(range(2, 8)) / 60)


def test_long_windows_agree_for_int_and_per_grain_widths(spark):
    trend = spark.range(1, 61).select(
        F.lit("c1").alias("subreddit_name"), F.lit("hour").alias("grain"), F.col("id").alias("bucket_s"),
        *[F.col("id").cast("double").alias(m) for m in trends.MEAN_COLUMNS])
    keys = ("subreddit_name", "grain")
    one = trends.with_moving_average(trend, 30, keys, "bucket_s").orderBy("bucket_s").collect()
    each = trends.with_moving_average(trend, {"hour": 30}, keys, "bucket_s").orderBy("bucket_s").collect()
    assert one == each
    assert one[-1]["avg_neutral_ma"] == pytest.approx(sum(range(31, 61)) / 30)
