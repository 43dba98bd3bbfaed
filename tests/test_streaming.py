"""Streaming jobs end where the batch operators end, across restarts and any
arrival order, and replaying a finished batch changes nothing."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests import frames
from threadpulse import schemas
from threadpulse.operators import maintenance, scoring
from threadpulse.streaming import common, merge_predictions, registration, trends

DAY = 86400


def _land(df, folder):
    df.coalesce(1).write.parquet(folder)


def test_registration_stream_equals_batch_after_restart(spark, scratch_dir):
    base = frames.communities(spark, [("Hearth", 1)])
    item = [("p1", "t", "a", 1, 1.0)]
    waves = [
        frames.listings(spark, [(1, 10, "hearth", "hot", item), (2, 10, "NewOne", "hot", item)]),
        frames.listings(spark, [(3, 20, "newone ", "top", item), (4, 20, "other", "hot", item)]),
    ]
    landing, ckpt, out = (os.path.join(scratch_dir, d) for d in ("landing", "ckpt", "out"))
    for i, wave in enumerate(waves):
        _land(wave, f"{landing}/w{i}")
        registration.run(spark, f"{landing}/w*", base, out, ckpt)
    got = sorted(map(tuple, registration.communities_table(spark, base, out).collect()))
    batch, _ = maintenance.insert_communities(
        base, waves[0].unionByName(waves[1]).select(F.col("subreddit").alias("name")))
    assert got == sorted(map(tuple, batch.collect()))
    assert got == [("Hearth", 1), ("newone", 0), ("other", 0)]


def test_prediction_stream_keeps_greatest_seq_whatever_arrives_first(spark, scratch_dir):
    comments = frames.comments(spark, [("c1", "p", 1, None, None, None, None),
                                       ("c2", "p", 1, 0.1, 0.1, 0.8, "positive")])
    schema = "comment_id string, logits array<double>, seq long"
    newer = spark.createDataFrame([("c1", [0.0, 0.0, 5.0], 7), ("ghost", [1.0, 1.0, 1.0], 1)], schema)
    older = spark.createDataFrame([("c1", [5.0, 0.0, 0.0], 2), ("c2", None, 9)], schema)
    landing, ckpt, out = (os.path.join(scratch_dir, d) for d in ("landing", "ckpt", "out"))
    for i, wave in enumerate([newer, older]):
        _land(wave.withColumn("scored_at", F.current_timestamp()), f"{landing}/w{i}")
        merge_predictions.run(spark, f"{landing}/w*", comments, out, ckpt)
    streamed = merge_predictions.current_comments(spark, comments, out)
    batch = scoring.merge_predictions(
        comments, newer.unionByName(older).withColumn("scored_at", F.current_timestamp()))
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))
    assert {r["comment_id"]: r["pred_label"] for r in streamed.collect()} == {
        "c1": "positive", "c2": "positive"}
    assert [r["comment_id"] for r in merge_predictions.unknown_predictions(spark, comments, out).collect()] == [
        "ghost"]
    set_aside = common.read_batches(spark, f"{out}/unknown_ids", merge_predictions.LATEST)
    assert [r["comment_id"] for r in set_aside.collect()] == ["ghost"]


def test_trend_stream_updates_old_bucket_with_late_comment(spark, scratch_dir):
    posts = frames.posts(spark, [("p1", "c", "hot")])
    now = 400 * DAY
    early = frames.comments(spark, [("a", "p1", now, 0.2, 0.2, 0.6, "positive")])
    late = frames.comments(spark, [("b", "p1", now - 300 * DAY, 0.6, 0.2, 0.2, "negative"),
                                   ("c", "p1", now + 10, 0.4, 0.4, 0.2, "neutral"),
                                   ("d", "p1", now, None, None, None, None)])
    landing, ckpt, out = (os.path.join(scratch_dir, d) for d in ("landing", "ckpt", "out"))
    for i, wave in enumerate([early, late]):
        _land(wave, f"{landing}/w{i}")
        trends.run(spark, f"{landing}/w*", lambda: posts, out, ckpt)
    table = {(r["grain"], r["bucket"].timestamp() if hasattr(r["bucket"], "timestamp") else r["bucket"]):
             r for r in trends.bucket_table(spark, out).collect()}
    months = [r for (g, _), r in table.items() if g == "month"]
    assert sorted(r["n_comments"] for r in months) == [1, 2]
    hours = [r for (g, _), r in table.items() if g == "hour"]
    assert sorted(r["n_comments"] for r in hours) == [1, 2]
    day_rows = [r for (g, _), r in table.items() if g == "day" and r["n_comments"] == 2]
    assert abs(day_rows[0]["avg_negative"] - 0.3) < 1e-12


def test_trend_stream_counts_a_comment_once_and_waits_for_its_post(spark, scratch_dir):
    landing, posts, ckpt, out = (os.path.join(scratch_dir, d) for d in ("landing", "posts", "ckpt", "out"))
    a, b = ("a", "p1", 10, 0.2, 0.2, 0.6, "positive"), ("b", "p2", 20, 0.4, 0.2, 0.4, "positive")
    _land(frames.posts(spark, [("p1", "c", "hot")]), f"{posts}/w0")

    def counts():
        return {(r["subreddit_name"], r["n_comments"]) for r in trends.bucket_table(spark, out).collect()}

    for i, (rows, expected) in enumerate([([a, a, b], {("c", 1)}), ([a, b], {("c", 1)}), ([], {("c", 1), ("d", 1)})]):
        if i == 2:
            _land(frames.posts(spark, [("p2", "d", "hot")]), f"{posts}/w1")
        _land(frames.comments(spark, rows or [("z", "p9", 5, None, None, None, None)]), f"{landing}/w{i}")
        trends.run(spark, f"{landing}/w*", lambda: spark.read.parquet(f"{posts}/w*"), out, ckpt)
        assert counts() == expected  # the current table, read after each batch


def test_completed_batch_partition_is_not_rewritten(spark, scratch_dir):
    root = os.path.join(scratch_dir, "table")
    first = spark.createDataFrame([("a",)], "k string")
    assert common.write_batch(first, root, 0)
    assert not common.write_batch(spark.createDataFrame([("b",)], "k string"), root, 0)
    assert [r["k"] for r in spark.read.parquet(root).collect()] == ["a"]


def test_listing_stream_keeps_quota_when_a_cycle_spans_batches(spark, scratch_dir):
    from threadpulse.streaming import listing_ingest

    communities = frames.communities(spark, [("Com", 0)])
    base = frames.posts(spark, [("old", "com", "hot")])
    now = 10 * DAY

    def items(*ids):
        return [(i, "t", None, 1, float(now - DAY)) for i in ids]

    waves = [
        frames.listings(spark, [(1, now, "Com", "rising", items("a", "b", "c")),
                                (2, now + 600, "Com", "hot", items("a", "x"))]),
        frames.listings(spark, [(3, now, "Com", "top", items("d", "e")),
                                (4, now + 600, "Com", "top", items("x", "y", "z"))]),
    ]
    landing, ckpt, out = (os.path.join(scratch_dir, d) for d in ("landing", "ckpt", "out"))
    for i, wave in enumerate(waves):
        _land(wave, f"{landing}/w{i}")
        listing_ingest.run(spark, f"{landing}/w*", communities, base, out, ckpt)
    admitted = listing_ingest.admitted_posts(spark, f"{out}/posts")
    ids = [r["post_id"] for r in admitted.collect()]
    assert len(ids) == len(set(ids))
    log = spark.read.parquet(f"{out}/admissions")
    per_cycle = {r["fetched_at"]: r["count"] for r in log.groupBy("fetched_at").count().collect()}
    assert all(n <= 2 for n in per_cycle.values())
    # The later cycle's pick of "a" loses to the earlier cycle and still uses
    # quota, so that cycle has no quota left for "y" when its second half lands.
    assert sorted(ids) == ["a", "b", "x"]
    assert admitted.filter(F.col("author") != "none").count() == 0


def test_thread_stream_inserts_each_comment_once(spark, scratch_dir):
    from threadpulse.streaming import thread_ingest

    def item(cid, author="u", body="b", post="p1"):
        return (cid, "comment", f"t3_{post}", author, body, 1, 5.9)

    base = frames.comments(spark, [("stored", "p1", 1, None, None, None, None)])
    waves = [
        frames.threads(spark, [(1, 10, "p1", [item("stored"), item("n1"), item("n2", body=None), item(None), item(None)]),
                               (2, 10, "ghost", [item("g1", post="ghost")])]),
        frames.threads(spark, [(3, 20, "p1", [item("n1"), item("n3")]),
                               (1, 10, "p1", [item("stored"), item("n1"), item("n2", body=None)])]),
    ]
    landing, posts, ckpt, out = (os.path.join(scratch_dir, d) for d in ("landing", "posts", "ckpt", "out"))
    _land(frames.posts(spark, [("p1", "c", "hot")]), f"{posts}/w0")
    for i, wave in enumerate(waves):
        _land(wave, f"{landing}/w{i}")
        thread_ingest.run(spark, f"{landing}/w*", base, f"{posts}/w*", out, ckpt, patience_seconds=0)
    added = thread_ingest.inserted_comments(spark, f"{out}/comments")
    assert sorted(r["comment_id"] for r in added.collect()) == ["n1", "n3"]
    assert {r["created_utc"] for r in added.collect()} == {5}
    reasons = {(r["comment_id"], r["reason"]) for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert reasons == {("g1", "missing_parent"), ("n2", "null_field"), (None, "null_field")}


def test_thread_waits_for_its_post_in_a_running_stream_and_across_a_restart(spark, scratch_dir):
    from threadpulse.streaming import thread_ingest

    def thread(snapshot_id, post):
        return (snapshot_id, 10, post, [(f"c-{post}", "comment", f"t3_{post}", "u", "b", 1, 5.9)])

    landing, posts, ckpt, out = (os.path.join(scratch_dir, d) for d in ("landing", "posts", "ckpt", "out"))

    def stored():
        return sorted(r["comment_id"] for r in thread_ingest.inserted_comments(spark, f"{out}/comments").collect())

    base = spark.createDataFrame([], schemas.COMMENTS)
    _land(frames.posts(spark, [("p0", "c", "hot")]), f"{posts}/w0")
    _land(frames.threads(spark, [thread(1, "p1"), thread(2, "p2"), thread(3, "p0")]), f"{landing}/w0")
    query = thread_ingest.run(spark, f"{landing}/w*", base, f"{posts}/w*", out, ckpt, available_now=False, every="1 second")
    try:
        query.processAllAvailable()
        assert stored() == ["c-p0"]
        _land(frames.posts(spark, [("p1", "c", "hot")]), f"{posts}/w1")  # between two batches of one query
        query.processAllAvailable()
        assert stored() == ["c-p0", "c-p1"]
    finally:
        query.stop()
    _land(frames.posts(spark, [("p2", "c", "hot")]), f"{posts}/w2")
    thread_ingest.run(spark, f"{landing}/w*", base, f"{posts}/w*", out, ckpt)
    assert stored() == ["c-p0", "c-p1", "c-p2"]


def test_posts_and_threads_meet_without_state_for_each_post(spark, scratch_dir):
    from threadpulse.streaming import thread_ingest

    landing, posts, ckpt, out = (os.path.join(scratch_dir, d) for d in ("landing", "posts", "ckpt", "out"))
    _land(frames.posts(spark, [("p1", "c", "hot"), ("p2", "c", "hot")]), f"{posts}/w0")
    copies = [(i, 10 + i, "p1", [("a", "comment", "t3_p1", "u", f"text {i}", 1, 5.9)]) for i in (3, 1, 2)]
    _land(frames.threads(spark, copies), f"{landing}/w0")
    query = thread_ingest.run(spark, f"{landing}/w*", spark.createDataFrame([], schemas.COMMENTS), f"{posts}/w*", out, ckpt)
    assert query.lastProgress["stateOperators"] == []
    assert [(r["comment_id"], r["body"]) for r in thread_ingest.inserted_comments(spark, f"{out}/comments").collect()] == [("a", "text 1")]


def test_a_repeated_batch_decides_about_waiting_threads_as_before(spark, scratch_dir):
    from threadpulse.streaming.waiting_room import arrivals, meet_posts

    threads = frames.threads(spark, [(1, 10, "known", []), (2, 10, "late", []), (3, 10, None, [])])
    batch = arrivals(threads, frames.posts(spark, [("known", "c", "hot"), ("known", "c", "hot")]))

    def decided(batch_id, patience):
        return {tuple(r) for r in meet_posts(batch, scratch_dir, batch_id, patience)[1].select("post_id", "decision").collect()}

    first = {("known", "pass"), ("late", "wait"), ("", "wait")}
    assert decided(0, 1000) == first
    assert decided(0, 0) == first  # the same batch again, now out of patience
    assert decided(1, 0) == {("known", "pass"), ("late", "give_up"), ("", "give_up")}


def test_score_stream_scores_only_new_unlabelled_comments(spark, scratch_dir):
    from threadpulse.functions.scorers import LexiconSentimentScorer
    from threadpulse.streaming import score

    waves = [frames.comments(spark, [("a", "p", 1, None, None, None, None, "great"),
                                     ("b", "p", 1, 0.1, 0.1, 0.8, "positive", "awful")]),
             frames.comments(spark, [("c", "p", 1, None, None, None, None, "awful")])]
    landing, ckpt, out = (os.path.join(scratch_dir, d) for d in ("landing", "ckpt", "out"))
    for i, wave in enumerate(waves):
        _land(wave, f"{landing}/w{i}")
        score.run(spark, f"{landing}/w*", out, ckpt, LexiconSentimentScorer)
    got = {r["comment_id"]: r["pred_label"] for r in spark.read.parquet(out).collect()}
    assert got == {"a": "positive", "c": "negative"}


def test_a_half_written_batch_neither_stops_a_restart_nor_counts_twice(spark, scratch_dir):
    root = os.path.join(scratch_dir, "table")
    rows = frames.communities(spark, [("a", 0), ("b", 1)])
    common.write_batch(rows, root, 0)
    rows.write.parquet(f"{common.batch_path(root, 1)}/attempt=failed")
    os.remove(f"{common.batch_path(root, 1)}/attempt=failed/_SUCCESS")
    assert common.read_batches(spark, root, rows.schema).count() == 2
    assert common.write_batch(rows, root, 1)
    assert not common.write_batch(rows, root, 1)
    assert common.read_batches(spark, root, rows.schema).groupBy("batch_id").count().orderBy("batch_id").collect() == [(0, 2), (1, 2)]
