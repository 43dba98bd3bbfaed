"""Topics, events and one community's dashboard on small made-up tables, and
the ingest job's written tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests import frames
from threadpulse.operators import analysis, maintenance
from threadpulse.plans import analysis as jobs
from threadpulse.operators.trends import sentiment_trend
from threadpulse.plans.maintenance import ingest_snapshots


def test_topic_terms_match_whole_words_only(spark):
    texts = ["(USA) now", "usa!", "rusa", "usa1", "café", "Café.", "ÜBER", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    found = df.select(analysis.topics_of("text", {"t": ("USA", "Café", "über", "cafe")}).alias("t")).collect()
    assert [bool(r["t"]) for r in found] == [True, True, False, False, False, True, True, False, False]


def test_comment_counts_once_for_a_topic_in_title_and_body(spark):
    posts = frames.posts(spark, [("wiki", "c", "hot"), ("p2", "c", "hot")])
    comments = frames.comments(spark, [("a", "wiki", 0, 0.2, 0.3, 0.5, "positive", "a wiki"),
                                       ("b", "p2", 0, 0.4, 0.3, 0.3, "negative", "nothing"),
                                       ("d", "wiki", 0, 0.4, None, 0.3, "negative", "nothing")])
    (row,) = analysis.topic_sentiment_trend(comments, posts, {"web": ("wiki", "forum")}).collect()
    assert (row["n_comments"], round(row["avg_negative"], 9), row["avg_neutral"]) == (2, 0.3, 0.3)


def test_event_second_belongs_to_the_time_after(spark):
    posts = frames.posts(spark, [("p", "c", "hot")])
    day = 86400
    comments = frames.comments(spark, [(str(t), "p", t, s, None, None, "negative") for t, s in
                                       ((9 * day, 0.1), (10 * day - 1, 0.3), (10 * day, 0.5), (11 * day, 0.9), (8 * day, 0.9))])
    (row,) = analysis.event_response(comments, posts, [("e", 10 * day)], span_days=1).collect()
    assert (row["n_before"], row["n_after"], round(row["change"], 9)) == (2, 1, 0.3)


def test_dashboard_holds_one_community_in_every_width(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    rows = jobs.community_dashboard(spark, sf001, "HEARTHchat", output_path=out)
    assert {tuple(r) for r in rows.select("grain", "ma_rows").distinct().collect()} == {
        ("hour", 6), ("hour", 12), ("hour", 24), ("day", 7), ("week", 4), ("month", 3)}
    report = (sentiment_trend(*jobs._inputs(spark, sf001), "day", jobs.REPORT_AS_OF)
              .filter("subreddit_name = 'hearthchat'").collect())
    assert {(r["bucket"], r["n_comments"]) for r in report} == {
        (r["bucket"], r["n_comments"]) for r in rows.filter("grain = 'day'").collect()}
    assert [r["subreddit_name"] for r in spark.read.parquet(f"{out}/summary").collect()] == ["hearthchat"]
    assert spark.read.parquet(f"{out}/histogram").select("subreddit_name").distinct().count() == 1
    assert jobs.community_dashboard(spark, sf001, "no such place").count() == 0


def test_rejected_listing_leaves_its_key_to_a_later_one(spark):
    item = ("p1", "t", "a", 1, 5.0)
    listings = frames.listings(spark, [(1, 10, "unknown", "hot", [item]), (2, 20, "Known", "hot", [item]),
                                       (3, 30, "unknown", "hot", [item]), (4, 40, "known", "hot", [("p2", None, "a", 1, 5.0)])])
    report = maintenance.insert_listing_posts(listings, frames.communities(spark, [("Known", 0)]), frames.posts(spark, []))
    assert {r["snapshot_id"]: r["outcome"] for r in report.collect()} == {
        1: "missing_parent", 2: "inserted", 3: "duplicate_key", 4: "null_field"}


def test_second_ingest_of_the_same_snapshots_inserts_nothing(spark, sf0001, scratch_dir):
    first = ingest_snapshots(spark, sf0001, os.path.join(scratch_dir, "one"))
    again = ingest_snapshots(spark, sf0001, os.path.join(scratch_dir, "two"), os.path.join(scratch_dir, "one"))
    assert first.filter("is_new").count() > 0 and again.filter("is_new").count() == 0
    assert sorted(map(tuple, first.drop("is_new").collect())) == sorted(map(tuple, again.drop("is_new").collect()))
    assert spark.read.parquet(f"{scratch_dir}/two/quarantine/posts").filter(F.col("outcome") == "inserted").isEmpty()


def test_topics_without_terms_match_nothing(spark):
    texts = spark.createDataFrame([("a word",), ("",)], "body string")
    found = texts.select(analysis.topics_of("body", {"empty": [], "blank": [""], "real": ["", "word"]}).alias("t")).collect()
    assert [r["t"] for r in found] == [["real"], []]
    assert texts.select(analysis.topics_of("body", {"empty": []}).alias("t")).first()["t"] == []
