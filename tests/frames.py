"""Small hand-built tables for edge-case tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from threadpulse import schemas


def posts(spark, rows):
    """rows: (post_id, subreddit_name, fetch_type[, created_utc])."""
    full = []
    for r in rows:
        pid, sub, ftype = r[:3]
        utc = r[3] if len(r) > 3 else 1_700_000_000
        full.append((pid, f"title {pid}", "someone", 1, utc, None, ftype, sub))
    df = spark.createDataFrame(full, "post_id string, title string, author string, score long, "
                                     "created_utc long, created_datetime timestamp, fetch_type string, "
                                     "subreddit_name string")
    return df.withColumn("created_datetime", F.timestamp_seconds("created_utc")).select(
        *[f.name for f in schemas.POSTS.fields])


def comments(spark, rows):
    """rows: (comment_id, post_id, created_utc, neg, neu, pos, label[, body])."""
    full = []
    for r in rows:
        cid, pid, utc, neg, neu, pos, label = r[:7]
        body = r[7] if len(r) > 7 else "text"
        full.append((cid, pid, "User", body, 0, utc, None, neg, neu, pos, label))
    df = spark.createDataFrame(full, "comment_id string, post_id string, author string, body string, "
                                     "score long, created_utc long, created_datetime timestamp, "
                                     "negative_score double, neutral_score double, positive_score double, "
                                     "pred_label string")
    return df.withColumn("created_datetime", F.timestamp_seconds("created_utc"))


def communities(spark, rows):
    return spark.createDataFrame(rows, "name string, priority long")


def threads(spark, rows):
    """rows: (snapshot_id, fetched_at_epoch, post_id, [(id, kind, parent_id, author, body, score, utc)])."""
    return spark.createDataFrame(
        [(s, t, p, items) for s, t, p, items in rows],
        "snapshot_id long, fetched_at long, post_id string, comments array<struct<id: string, "
        "kind: string, parent_id: string, author: string, body: string, score: long, "
        "created_utc: double>>").withColumn("fetched_at", F.timestamp_seconds("fetched_at"))


def listings(spark, rows):
    """rows: (snapshot_id, fetched_at_epoch, subreddit, fetch_type, [(id, title, author, score, utc)])."""
    return spark.createDataFrame(
        rows, "snapshot_id long, fetched_at long, subreddit string, fetch_type string, "
              "posts array<struct<id: string, title: string, author: string, score: long, "
              "created_utc: double>>").withColumn("fetched_at", F.timestamp_seconds("fetched_at"))
