"""Counts, per-post rollups, per-community headline figures and work lists.

Comments are always reduced to one row per post (a partial and final hash
aggregate) before they meet the posts table, so a post holding a large share
of all comments costs one row in the join, not millions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadpulse.config import ROTATION_TYPES, SCORE_COLUMNS



def _labelled() -> F.Column:
    return F.col("pred_label").isNotNull()


def _pct(part, whole) -> F.Column:
    return F.lit(100.0) * part / whole


def post_counts(posts: DataFrame) -> DataFrame:
    """Stored posts per community; communities without posts are absent."""
    return posts.groupBy("subreddit_name").agg(F.count(F.lit(1)).alias("n_posts"))


def total_posts(posts: DataFrame) -> DataFrame:
    """One row: the number of stored posts over all communities."""
    return posts.agg(F.count(F.lit(1)).alias("n_posts"))


def fetch_type_counts(posts: DataFrame) -> DataFrame:
    """Stored posts per community and listing type; no zero rows."""
    return (posts.groupBy("subreddit_name", "fetch_type")
            .agg(F.count(F.lit(1)).alias("n_posts")))


def comment_rollup(comments: DataFrame) -> DataFrame:
    """One row per post that has comments: every count the reports need.

    Columns: post_id, n_comments (all), num_comments (labelled), the three
    score sums and non-null counts over labelled comments, num_positive,
    num_negative, n_pending, last_comment_utc.
    """
    return comments.groupBy("post_id").agg(
        F.count(F.lit(1)).alias("n_comments"),
        F.count_if(_labelled()).alias("num_comments"),
        *[F.sum(F.when(_labelled(), F.col(c))).alias(f"sum_{c}") for c in SCORE_COLUMNS],
        *[F.count(F.when(_labelled(), F.col(c))).alias(f"cnt_{c}") for c in SCORE_COLUMNS],
        F.count_if(F.col("pred_label") == "positive").alias("num_positive"),
        F.count_if(F.col("pred_label") == "negative").alias("num_negative"),
        F.count_if(~_labelled()).alias("n_pending"),
        F.max("created_utc").alias("last_comment_utc"),
    )


def post_features(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Per stored post: labelled comment count, mean scores, positive and
    negative counts and percentages. Posts without labelled comments get
    count 0 and null means and percentages; unlabelled comments count nowhere."""
    rolled = comment_rollup(comments)
    n = F.coalesce(F.col("num_comments"), F.lit(0)).cast("long")
    has = n > 0
    means = {
        m: F.when(F.col(f"cnt_{c}") > 0, F.col(f"sum_{c}") / F.col(f"cnt_{c}"))
        for m, c in (("avg_negative", "negative_score"), ("avg_neutral", "neutral_score"),
                     ("avg_positive", "positive_score"))
    }
    pos = F.coalesce(F.col("num_positive"), F.lit(0)).cast("long")
    neg = F.coalesce(F.col("num_negative"), F.lit(0)).cast("long")
    return (
        posts.select("post_id", "subreddit_name")
        .join(rolled, "post_id", "left")
        .select("post_id", "subreddit_name", n.alias("num_comments"),
                *[v.alias(k) for k, v in means.items()],
                pos.alias("num_positive"), neg.alias("num_negative"),
                F.when(has, _pct(pos, n)).alias("pct_positive"),
                F.when(has, _pct(neg, n)).alias("pct_negative"))
    )


def scored_posts(features: DataFrame) -> DataFrame:
    """Posts that have means: at least one labelled comment."""
    return features.filter(F.col("num_comments") > 0)


def most_commented_posts(features: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` posts per community by labelled comments, ties by post id.

    The ``rank <= k`` filter over ``row_number`` lets Spark keep only the top
    ``k`` rows per community on each map task before the shuffle, so a huge
    community costs ``k`` rows per task, not all of its posts.
    """
    w = Window.partitionBy("subreddit_name").orderBy(F.desc("num_comments"), "post_id")
    return (features.select("subreddit_name", "post_id", "num_comments")
            .withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("subreddit_name", "rank", "post_id", "num_comments"))


def diverging_counts(features: DataFrame, k: int = 5) -> DataFrame:
    """Positive and (negated) negative comment counts of each community's top
    ``k`` posts, in long form for a diverging bar chart."""
    w = Window.partitionBy("subreddit_name").orderBy(F.desc("num_comments"), "post_id")
    top = (features.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
           .select("subreddit_name", "rank", "post_id",
                   F.col("num_positive").alias("positive"),
                   (-F.col("num_negative")).alias("negative")))
    return top.unpivot(["subreddit_name", "rank", "post_id"], ["positive", "negative"],
                       "sentiment", "count")


def posts_without_comments(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Stored posts with no stored comment at all: the thread-fetch work list.

    The commented post ids are de-duplicated first (combined map-side), so a
    thread with millions of comments is one row in the anti-join.
    """
    commented = comments.select("post_id").distinct()
    return (posts.select("post_id", "subreddit_name", "created_utc")
            .join(commented, "post_id", "left_anti"))


def pending_comments(comments: DataFrame, limit: int | None = None) -> DataFrame:
    """The scoring backlog: unlabelled comments with their raw body.

    With ``limit``, the first ``limit`` by comment id (a deterministic slice of
    the backlog for one scoring cycle); the whole backlog otherwise.
    """
    pending = comments.filter(F.col("pred_label").isNull()).select("comment_id", "body")
    return pending if limit is None else pending.orderBy("comment_id").limit(limit)


def community_post_ids(posts: DataFrame) -> DataFrame:
    """Stored post ids per community: the collector's seen-id list."""
    return posts.select("subreddit_name", "post_id")


def comment_sentiment(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Every labelled comment with its post's community, label, scores and time."""
    return (comments.filter(_labelled())
            .select("comment_id", "post_id", "pred_label", *SCORE_COLUMNS, "created_utc")
            .join(posts.select("post_id", "subreddit_name"), "post_id")
            .select("comment_id", "post_id", "subreddit_name", "pred_label",
                    *SCORE_COLUMNS, "created_utc"))


def scores_long(comments: DataFrame) -> DataFrame:
    """One row per (comment, sentiment column) with its probability; nulls kept."""
    return (comments.select("comment_id", *SCORE_COLUMNS)
            .unpivot(["comment_id"], list(SCORE_COLUMNS), "sentiment", "probability"))


def community_rollup(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Per community with posts: post count, comment counts, label counts,
    rotation types present, latest comment time."""
    per_post = posts.select("post_id", "subreddit_name", "fetch_type").join(
        comment_rollup(comments), "post_id", "left")
    zero = F.lit(0).cast("long")
    return per_post.groupBy("subreddit_name").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.coalesce(F.sum("n_comments"), zero).alias("n_comments"),
        F.coalesce(F.sum("num_comments"), zero).alias("n_labelled"),
        F.coalesce(F.sum("n_pending"), zero).alias("n_pending"),
        F.coalesce(F.sum("num_positive"), zero).alias("n_positive"),
        F.coalesce(F.sum("num_negative"), zero).alias("n_negative"),
        F.max("last_comment_utc").alias("last_comment_utc"),
        *[F.max((F.col("fetch_type") == t).cast("int")).alias(f"has_{t}") for t in ROTATION_TYPES],
    )


def _registered(communities: DataFrame) -> DataFrame:
    return communities.select("name", F.lower("name").alias("subreddit_name"), "priority")


def sentiment_summary(communities: DataFrame, posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Per registered community: posts stored, labelled comments, percent
    positive and negative (neutral counts in the denominator; 0 when none)."""
    rolled = community_rollup(posts, comments)
    n_lab = F.coalesce(F.col("n_labelled"), F.lit(0)).cast("long")
    return (
        _registered(communities).join(rolled, "subreddit_name", "left")
        .select("subreddit_name",
                F.coalesce(F.col("n_posts"), F.lit(0)).cast("long").alias("n_posts"),
                n_lab.alias("n_labelled"),
                F.when(n_lab > 0, _pct(F.col("n_positive"), n_lab)).otherwise(0.0).alias("pct_positive"),
                F.when(n_lab > 0, _pct(F.col("n_negative"), n_lab)).otherwise(0.0).alias("pct_negative"))
    )


def community_overview(communities: DataFrame, posts: DataFrame, comments: DataFrame) -> DataFrame:
    """One dashboard row per registered community: counts, backlog, label
    shares, missing rotation types and latest comment time."""
    rolled = community_rollup(posts, comments)
    zero = F.lit(0).cast("long")
    n_lab = F.coalesce(F.col("n_labelled"), zero)
    present = sum(F.coalesce(F.col(f"has_{t}"), F.lit(0)) for t in ROTATION_TYPES)
    return (
        _registered(communities).join(rolled, "subreddit_name", "left")
        .select("name", "subreddit_name", "priority",
                F.coalesce(F.col("n_posts"), zero).alias("n_posts"),
                F.coalesce(F.col("n_comments"), zero).alias("n_comments"),
                n_lab.alias("n_labelled"),
                F.coalesce(F.col("n_pending"), zero).alias("n_pending"),
                F.when(n_lab > 0, _pct(F.col("n_positive"), n_lab)).otherwise(0.0).alias("pct_positive"),
                F.when(n_lab > 0, _pct(F.col("n_negative"), n_lab)).otherwise(0.0).alias("pct_negative"),
                (F.lit(len(ROTATION_TYPES)) - present).cast("int").alias("n_missing_types"),
                "last_comment_utc")
    )
