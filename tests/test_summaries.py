"""Rollups and headline figures with hand-derived answers."""

from __future__ import annotations

import pytest

from tests import frames
from threadpulse.operators import summaries


def test_sentiment_summary_counts_neutral_in_denominator(spark):
    communities = frames.communities(spark, [("Alpha", 1), ("empty", 0)])
    posts = frames.posts(spark, [("p1", "alpha", "hot"), ("p2", "alpha", "top")])
    comments = frames.comments(spark, [
        ("a", "p1", 1, 0.1, 0.1, 0.8, "positive"), ("b", "p1", 1, 0.1, 0.8, 0.1, "neutral"),
        ("c", "p2", 1, 0.8, 0.1, 0.1, "negative"), ("d", "p2", 1, 0.8, 0.1, 0.1, "negative"),
        ("e", "p2", 1, None, None, None, None),
    ])
    rows = {r["subreddit_name"]: r for r in
            summaries.sentiment_summary(communities, posts, comments).collect()}
    assert rows["alpha"]["n_posts"] == 2 and rows["alpha"]["n_labelled"] == 4
    assert rows["alpha"]["pct_positive"] == pytest.approx(25.0)
    assert rows["alpha"]["pct_negative"] == pytest.approx(50.0)
    assert (rows["empty"]["n_posts"], rows["empty"]["pct_positive"]) == (0, 0.0)


def test_post_features_and_top_k_ties_by_id(spark):
    posts = frames.posts(spark, [("p1", "c", "hot"), ("p2", "c", "hot"), ("p3", "c", "hot")])
    comments = frames.comments(spark, [
        ("a", "p2", 1, 0.2, 0.2, 0.6, "positive"), ("b", "p1", 1, 0.6, 0.2, 0.2, "negative"),
        ("c", "p1", 1, None, None, None, None),
    ])
    features = summaries.post_features(posts, comments)
    by_id = {r["post_id"]: r for r in features.collect()}
    assert by_id["p1"]["num_comments"] == 1 and by_id["p1"]["pct_negative"] == 100.0
    assert by_id["p3"]["num_comments"] == 0 and by_id["p3"]["avg_positive"] is None
    top = summaries.most_commented_posts(features, k=2).orderBy("rank").collect()
    assert [r["post_id"] for r in top] == ["p1", "p2"]
    diverging = {(r["post_id"], r["sentiment"]): r["count"]
                 for r in summaries.diverging_counts(features, k=5).collect()}
    assert diverging[("p1", "negative")] == -1 and diverging[("p2", "positive")] == 1
    assert len(diverging) == 6


def test_posts_without_comments_ignores_labels(spark):
    posts = frames.posts(spark, [("p1", "c", "hot"), ("p2", "c", "hot")])
    comments = frames.comments(spark, [("a", "p1", 1, None, None, None, None)])
    assert [r["post_id"] for r in summaries.posts_without_comments(posts, comments).collect()] == ["p2"]


def test_backlog_slice_is_the_first_ids_and_whole_backlog_by_default(spark):
    comments = frames.comments(spark, [(c, "p", 1, None, None, None, None) for c in ("d", "b", "a", "c")] +
                               [("e", "p", 1, 0.1, 0.1, 0.8, "positive")])
    assert sorted(r["comment_id"] for r in summaries.pending_comments(comments).collect()) == ["a", "b", "c", "d"]
    assert [r["comment_id"] for r in summaries.pending_comments(comments, limit=2).collect()] == ["a", "b"]
