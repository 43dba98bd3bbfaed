"""Two collection cycles over a small table folder built by the test."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests import frames
from threadpulse.functions.scorers import LexiconSentimentScorer
from threadpulse.plans import cycle

DAY = 86400


def _table_folder(spark, folder):
    now = 100 * DAY
    frames.communities(spark, [("Top", 2), ("Low", 0)]).write.parquet(f"{folder}/communities.parquet")
    frames.posts(spark, [("old", "top", "hot")]).write.parquet(f"{folder}/posts.parquet")
    frames.comments(spark, [("c0", "old", now, 0.2, 0.2, 0.6, "positive")]).write.parquet(
        f"{folder}/comments.parquet")

    def item(pid):
        return (pid, "t", "a", 1, float(now - DAY))

    frames.listings(spark, [
        (1, now - 600, "Top", "rising", [item("stale")]),
        (2, now, "Top", "rising", [item("a"), item("b"), item("c")]),
        (3, now, "Low", "hot", [item("z")]),
    ]).write.parquet(f"{folder}/listing_snapshots.parquet")

    def comment(cid, post, author="u"):
        return (cid, "comment", f"t3_{post}", author, "great stuff", 1, float(now))

    frames.threads(spark, [
        (10, now, "a", [comment("ka1", "a"), comment("ka2", "a", "AutoModerator")]),
        (11, now + 60, "a", [comment("ka1", "a")]),
        (12, now, "c", [comment("kc1", "c")]),
    ]).write.parquet(f"{folder}/thread_snapshots.parquet")


def test_cycles_admit_two_posts_then_the_next_ones(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "tables")
    _table_folder(spark, folder)
    out = os.path.join(scratch_dir, "loop")
    final = cycle.collect_and_score_loop(spark, folder, cycles=2,
                                         scorer_factory=LexiconSentimentScorer, output_path=out)
    reports = spark.read.parquet(f"{out}/post_report")
    by_cycle = {(r["batch_id"], r["post_id"]) for r in reports.filter(F.col("outcome") == "inserted").collect()}
    assert by_cycle == {(0, "a"), (0, "b"), (1, "c")}
    rows = {r["comment_id"]: r for r in final.collect()}
    assert set(rows) == {"c0", "ka1", "kc1"}
    assert rows["c0"]["pred_label"] == "positive"
    assert rows["ka1"]["pred_label"] == "positive" and rows["kc1"]["pred_label"] == "positive"


def test_a_post_of_two_communities_is_admitted_once_and_one_without_an_id_never(spark):
    from threadpulse.operators.cycle import admit_posts

    now = 100 * DAY
    shared = ("same", "t", "a", 1, float(now - DAY))
    listings = frames.listings(spark, [(1, now, "One", "hot", [shared]), (2, now, "Two", "hot", [shared, (None, "t", "a", 1, float(now - DAY))])])
    found = admit_posts(listings, frames.communities(spark, [("One", 2), ("Two", 2)]), frames.posts(spark, [("old", "one", "hot")])).collect()
    same = sorted((r["subreddit_name"], r["outcome"]) for r in found if r["post_id"] == "same")
    assert same == [("one", "inserted"), ("two", "duplicate_key")]
    assert all(r["outcome"] == "null_field" for r in found if r["post_id"] is None)


def test_threads_are_reduced_to_the_latest_before_they_meet_the_list(spark):
    from threadpulse.operators.cycle import latest_threads

    item = ("c", "comment", "t3_pinned", "u", "text", 1, 5.0)
    threads = frames.threads(spark, [(1, 10, "pinned", [item]), (2, 30, "pinned", []), (3, 20, "pinned", [item]), (4, 20, "other", [item])])
    wanted = spark.createDataFrame([("pinned",)], "post_id string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with a list too long to broadcast
    try:
        latest = latest_threads(threads, wanted)
        plan = latest._jdf.queryExecution().optimizedPlan().toString()
        assert 0 < plan.index("Join LeftSemi") < plan.index("max_by(")
        assert [(r["post_id"], r["snapshot_id"]) for r in latest.collect()] == [("pinned", 2)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_replies_and_placeholders_stay_out_of_the_comparison_of_threads(spark):
    from threadpulse.operators.cycle import admit_comments

    def item(cid, parent="t3_p", kind="comment"):
        return (cid, kind, parent, "u", "text", 1, 5.0)

    threads = frames.threads(spark, [(1, 10, "p", [item("reply", "t1_a"), item("a"), item("more", kind="more"), item("b")])])
    report = admit_comments(threads, frames.posts(spark, [("p", "c", "hot")]), frames.comments(spark, []))
    assert sorted((r["comment_id"], r["outcome"]) for r in report.collect()) == [("a", "inserted"), ("b", "inserted")]
    plan = report._jdf.queryExecution().optimizedPlan().toString().splitlines()
    below = plan[max(k for k, line in enumerate(plan) if "max_by(" in line) + 1:]
    assert any("slice(filter(" in line for line in below)
