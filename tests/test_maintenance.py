"""Insert-only maintenance: outcomes, first appearance, deletes, merges."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests import frames
from threadpulse.operators import maintenance, scoring


def test_listing_inserts_report_reasons(spark):
    communities = frames.communities(spark, [("Known", 0)])
    posts = frames.posts(spark, [("stored", "known", "hot")])

    def item(pid, title="t"):
        return (pid, title, None, 1, 100.7)

    listings = frames.listings(spark, [
        (2, 50, "KNOWN", "Hot", [item("STORED"), item("fresh"), item("notitle", None)]),
        (1, 50, "nowhere", "hot", [item("orphan")]),
        (3, 60, "known", "top", [item("fresh")]),
    ])
    got = {(r["snapshot_id"], r["listing_rank"]): r for r in
           maintenance.insert_listing_posts(listings, communities, posts).collect()}
    assert got[(2, 1)]["outcome"] == "duplicate_key"
    assert got[(2, 2)]["outcome"] == "inserted"
    assert got[(2, 2)]["author"] == "none" and got[(2, 2)]["created_utc"] == 100
    assert got[(2, 2)]["fetch_type"] == "hot" and got[(2, 2)]["subreddit_name"] == "known"
    assert got[(2, 3)]["outcome"] == "null_field"
    assert got[(1, 1)]["outcome"] == "missing_parent"
    assert got[(3, 1)]["outcome"] == "duplicate_key"


def test_insert_communities_is_idempotent(spark):
    communities = frames.communities(spark, [("Hearth", 1)])
    candidates = spark.createDataFrame([(" hearth ",), ("New",), ("new",), (None,)], "name string")
    nxt, report = maintenance.insert_communities(communities, candidates)
    assert sorted(map(tuple, nxt.collect())) == [("Hearth", 1), ("new", 0)]
    again, _ = maintenance.insert_communities(nxt, candidates)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, nxt.collect()))
    assert {r["name"]: r["outcome"] for r in report.collect()} == {"hearth": "duplicate_key", "new": "inserted"}


def test_delete_blocks_communities_with_posts_unless_cascading(spark):
    communities = frames.communities(spark, [("Busy", 0), ("idle", 0)])
    posts = frames.posts(spark, [("p1", "busy", "hot")])
    comments = frames.comments(spark, [("c1", "p1", 1, None, None, None, None)])
    names = spark.createDataFrame([("Busy",), ("idle",), ("ghost",)], "name string")
    report, nxt, _, _ = maintenance.delete_communities(communities, posts, comments, names)
    assert {r["name"]: r["outcome"] for r in report.collect()} == {
        "Busy": "blocked", "idle": "deleted", "ghost": "absent"}
    assert [r["name"] for r in nxt.collect()] == ["Busy"]
    report, nxt, nposts, ncomments = maintenance.delete_communities(
        communities, posts, comments, names, cascade=True)
    busy = [r for r in report.collect() if r["name"] == "Busy"][0]
    assert (busy["outcome"], busy["posts_removed"], busy["comments_removed"]) == ("deleted", 1, 1)
    assert nxt.count() == 0 and nposts.count() == 0 and ncomments.count() == 0


def test_merge_keeps_latest_seq_and_ignores_unknown_ids(spark):
    comments = frames.comments(spark, [("c1", "p", 1, 0.2, 0.2, 0.6, "positive"),
                                       ("c2", "p", 1, None, None, None, None)])
    predictions = spark.createDataFrame([
        ("c2", [0.0, 0.0, 1000.0], 5), ("c2", [1000.0, 0.0, 0.0], 3), ("ghost", [1.0, 1.0, 1.0], 9),
        ("c1", None, 10),
    ], "comment_id string, logits array<double>, seq long").withColumn("scored_at", F.current_timestamp())
    merged = scoring.merge_predictions(comments, predictions)
    rows = {r["comment_id"]: r for r in merged.collect()}
    assert set(rows) == {"c1", "c2"}
    assert rows["c2"]["pred_label"] == "positive" and rows["c2"]["positive_score"] == 1.0
    assert rows["c1"]["positive_score"] == pytest.approx(0.6)
    twice = scoring.merge_predictions(merged, predictions)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, merged.collect()))
    reasons = {r["comment_id"]: r["reason"] for r in scoring.rejected_predictions(comments, predictions).collect()}
    assert reasons == {"ghost": "unknown_comment", "c1": "null_logits"}
