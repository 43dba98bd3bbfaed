"""Declared schemas of the stored tables, landed snapshots and legacy exports."""

from __future__ import annotations

from pyspark.sql import types as T

COMMUNITIES = T.StructType([
    T.StructField("name", T.StringType(), False),
    T.StructField("priority", T.LongType(), False),
])

POSTS = T.StructType([
    T.StructField("post_id", T.StringType(), False),
    T.StructField("title", T.StringType(), False),
    T.StructField("author", T.StringType(), False),
    T.StructField("score", T.LongType(), False),
    T.StructField("created_utc", T.LongType(), False),
    T.StructField("created_datetime", T.TimestampType(), False),
    T.StructField("fetch_type", T.StringType(), False),
    T.StructField("subreddit_name", T.StringType(), False),
])

COMMENTS = T.StructType([
    T.StructField("comment_id", T.StringType(), False),
    T.StructField("post_id", T.StringType(), False),
    T.StructField("author", T.StringType(), False),
    T.StructField("body", T.StringType(), False),
    T.StructField("score", T.LongType(), False),
    T.StructField("created_utc", T.LongType(), False),
    T.StructField("created_datetime", T.TimestampType(), False),
    T.StructField("negative_score", T.DoubleType(), True),
    T.StructField("neutral_score", T.DoubleType(), True),
    T.StructField("positive_score", T.DoubleType(), True),
    T.StructField("pred_label", T.StringType(), True),
])

PREDICTIONS = T.StructType([
    T.StructField("comment_id", T.StringType(), True),
    T.StructField("logits", T.ArrayType(T.DoubleType()), True),
    T.StructField("scored_at", T.TimestampType(), True),
    T.StructField("seq", T.LongType(), True),
])

LISTING_ITEM = T.StructType([
    T.StructField("id", T.StringType(), True),
    T.StructField("title", T.StringType(), True),
    T.StructField("author", T.StringType(), True),
    T.StructField("score", T.LongType(), True),
    T.StructField("created_utc", T.DoubleType(), True),
])

LISTING_SNAPSHOTS = T.StructType([
    T.StructField("snapshot_id", T.LongType(), True),
    T.StructField("fetched_at", T.TimestampType(), True),
    T.StructField("subreddit", T.StringType(), True),
    T.StructField("fetch_type", T.StringType(), True),
    T.StructField("posts", T.ArrayType(LISTING_ITEM), True),
])

THREAD_ITEM = T.StructType([
    T.StructField("id", T.StringType(), True),
    T.StructField("kind", T.StringType(), True),
    T.StructField("parent_id", T.StringType(), True),
    T.StructField("author", T.StringType(), True),
    T.StructField("body", T.StringType(), True),
    T.StructField("score", T.LongType(), True),
    T.StructField("created_utc", T.DoubleType(), True),
])

THREAD_SNAPSHOTS = T.StructType([
    T.StructField("snapshot_id", T.LongType(), True),
    T.StructField("fetched_at", T.TimestampType(), True),
    T.StructField("post_id", T.StringType(), True),
    T.StructField("comments", T.ArrayType(THREAD_ITEM), True),
])

# Legacy exports: every column nullable; integers are read as bigint so that
# overflowing or malformed values become null instead of failing the job.
RAW_POSTS = T.StructType([
    T.StructField("post_id", T.StringType(), True),
    T.StructField("subreddit", T.StringType(), True),
    T.StructField("title", T.StringType(), True),
    T.StructField("author", T.StringType(), True),
    T.StructField("score", T.LongType(), True),
    T.StructField("num_comments", T.LongType(), True),
    T.StructField("created_utc", T.LongType(), True),
    T.StructField("selftext", T.StringType(), True),
    T.StructField("fetch_type", T.StringType(), True),
    T.StructField("author_comment_karma", T.LongType(), True),
    T.StructField("author_link_karma", T.LongType(), True),
])

RAW_COMMENTS = T.StructType([
    T.StructField("comment_id", T.StringType(), True),
    T.StructField("post_id", T.StringType(), True),
    T.StructField("parent_id", T.StringType(), True),
    T.StructField("author", T.StringType(), True),
    T.StructField("body", T.StringType(), True),
    T.StructField("score", T.LongType(), True),
    T.StructField("created_utc", T.LongType(), True),
    T.StructField("author_comment_karma", T.LongType(), True),
    T.StructField("author_link_karma", T.LongType(), True),
])

PROCESSED_TIME_COLUMNS = [
    T.StructField("created_ts", T.TimestampType(), True),
    T.StructField("created_date", T.DateType(), True),
    T.StructField("created_time", T.StringType(), True),
]

PROCESSED_POSTS = T.StructType(RAW_POSTS.fields + PROCESSED_TIME_COLUMNS)

PROCESSED_COMMENTS = T.StructType(RAW_COMMENTS.fields + PROCESSED_TIME_COLUMNS + [
    T.StructField("body_len_chars", T.IntegerType(), True),
    T.StructField("body_len_words", T.IntegerType(), True),
    T.StructField("num_urls", T.IntegerType(), True),
    T.StructField("created_dayofweek", T.IntegerType(), True),
])

STORED = {
    "communities": COMMUNITIES,
    "posts": POSTS,
    "comments": COMMENTS,
    "predictions": PREDICTIONS,
    "listing_snapshots": LISTING_SNAPSHOTS,
    "thread_snapshots": THREAD_SNAPSHOTS,
    "raw_posts": RAW_POSTS,
    "raw_comments": RAW_COMMENTS,
}
