"""Comparisons for analysts: authors, scorer confidence, competing scorers,
weekly movers, events, topics, and one community's dashboard.

Comments are always reduced per post (or post and author) before they meet the
posts table, so a very busy thread is a few rows in the join.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadpulse.config import SCORE_COLUMNS
from threadpulse.functions import timebuckets as tb
from threadpulse.functions.binning import unit_bin
from threadpulse.operators.scoring import label_predictions, latest_predictions
from threadpulse.operators.trends import MEAN_COLUMNS, mean_of, sentiment_buckets, sentiment_trend, with_moving_average
from threadpulse.timeutil import to_epoch_seconds

LABELS = ("negative", "neutral", "positive")

#: Moving-average widths, in rows, that a dashboard offers for each grain.
DASHBOARD_WIDTHS = {"hour": (6, 12, 24), "day": (7,), "week": (4,), "month": (3,)}


def _in_communities(per_post: DataFrame, posts: DataFrame) -> DataFrame:
    return per_post.join(posts.select("post_id", "subreddit_name"), "post_id")


def _share(count: str, *of: str) -> F.Column:
    """Percent of ``count`` within the rows that agree in ``of``; for groups of a few rows."""
    return F.lit(100.0) * F.col(count) / F.sum(count).over(Window.partitionBy(*of))


def comment_sentiment_by_author(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Labelled comments of each author in each community, with the percent of
    each label and the author's percent of the community's labelled comments."""
    per_post = comments.filter(F.col("pred_label").isNotNull()).groupBy("post_id", "author").agg(
        F.count(F.lit(1)).alias("n_labelled"), *[F.count_if(F.col("pred_label") == x).alias(x) for x in LABELS])
    authors = _in_communities(per_post, posts).groupBy("subreddit_name", "author").agg(
        *[F.sum(c).alias(c) for c in ("n_labelled", *LABELS)])
    # A community can have millions of authors, so its total is an aggregate and not a window.
    totals = authors.groupBy("subreddit_name").agg(F.sum("n_labelled").alias("total"))
    return authors.join(totals, "subreddit_name").select(
        "subreddit_name", "author", "n_labelled",
        *[(F.lit(100.0) * F.col(x) / F.col("n_labelled")).alias(f"pct_{x}") for x in LABELS],
        (F.lit(100.0) * F.col("n_labelled") / F.col("total")).alias("pct_of_community"))


def score_calibration(comments: DataFrame, posts: DataFrame, n_bins: int = 25) -> DataFrame:
    """How confident the scorer is: bins of the winning probability per community and label."""
    winning = F.coalesce(*[F.when(F.col("pred_label") == x, F.col(f"{x}_score")) for x in LABELS])
    per_post = (comments.select("post_id", "pred_label", unit_bin(winning, n_bins).alias("bin"))
                .filter(F.col("bin").isNotNull())
                .groupBy("post_id", "pred_label", "bin").agg(F.count(F.lit(1)).alias("n")))
    return (_in_communities(per_post, posts)
            .groupBy("subreddit_name", "pred_label", "bin").agg(F.sum("n").alias("n"))
            .withColumn("percent", _share("n", "subreddit_name", "pred_label")))


def scorer_comparison(comments: DataFrame, posts: DataFrame, predictions: DataFrame) -> DataFrame:
    """Stored label against the label of the latest prediction, counted per
    community; ``percent`` is of the comments with the same stored label."""
    new = label_predictions(latest_predictions(predictions)).select("comment_id", F.col("pred_label").alias("new_label"))
    per_post = (comments.filter(F.col("pred_label").isNotNull())
                .select("comment_id", "post_id", F.col("pred_label").alias("old_label"))
                .join(new, "comment_id")
                .groupBy("post_id", "old_label", "new_label").agg(F.count(F.lit(1)).alias("n_comments")))
    return (_in_communities(per_post, posts)
            .groupBy("subreddit_name", "old_label", "new_label").agg(F.sum("n_comments").alias("n_comments"))
            .withColumn("percent", _share("n_comments", "subreddit_name", "old_label")))


def community_trend_change(comments: DataFrame, posts: DataFrame, as_of) -> DataFrame:
    """Change of the daily means between the last two complete weeks (Monday to
    Sunday, UTC), for each day and for the weeks' plain means of their days."""
    now = to_epoch_seconds(as_of)
    end = now - (now - tb.EPOCH_MONDAY_OFFSET) % tb.SECONDS_PER_WEEK
    middle = end - tb.SECONDS_PER_WEEK
    second = F.unix_seconds("bucket")
    later = second >= middle
    days = (sentiment_trend(comments, posts, "day", as_of)
            .filter((second >= middle - tb.SECONDS_PER_WEEK) & (second < end))
            .groupBy("subreddit_name", tb.utc_date(F.when(later, second).otherwise(second + tb.SECONDS_PER_WEEK)).alias("day"))
            .agg(*[F.max(F.when(when, F.col(m))).alias(f"{side}_{m}")
                   for m in MEAN_COLUMNS for side, when in (("new", later), ("old", ~later))]))
    week = Window.partitionBy("subreddit_name")
    return days.select(
        "subreddit_name", "day",
        *[(F.col(f"new_avg_{x}") - F.col(f"old_avg_{x}")).alias(f"change_{x}") for x in LABELS],
        *[(F.avg(f"new_avg_{x}").over(week) - F.avg(f"old_avg_{x}").over(week)).alias(f"week_change_{x}") for x in LABELS])


def event_response(comments: DataFrame, posts: DataFrame, events: Iterable[tuple[str, object]],
                   span_days: int = 7) -> DataFrame:
    """Mean scores in the ``span_days`` before and after each event (name, time).

    An event's own second belongs to the time after it. Spans may overlap; a
    comment counts for every event it is near to.
    """
    span = span_days * tb.SECONDS_PER_DAY
    times = [(name, to_epoch_seconds(at)) for name, at in events]
    t = F.col("created_utc")
    near = F.array_compact(F.array(*[
        F.when((t >= at - span) & (t < at + span), F.struct(F.lit(name).alias("event"), (t >= at).alias("after")))
        for name, at in times]))
    rows = (comments.filter(F.col("pred_label").isNotNull() & (t >= min(at for _, at in times) - span)
                            & (t < max(at for _, at in times) + span))
            .select("post_id", *[F.col(f"{x}_score").alias(x) for x in LABELS], F.inline(near))
            .unpivot(["post_id", "event", "after"], list(LABELS), "sentiment", "value")
            .filter(F.col("value").isNotNull()))
    sides = (("before", ~F.col("after")), ("after", F.col("after")))
    per_post = rows.groupBy("post_id", "event", "sentiment").agg(
        *[F.count_if(when).alias(f"n_{side}") for side, when in sides],
        *[F.sum(F.when(when, F.col("value"))).alias(f"sum_{side}") for side, when in sides])
    both = _in_communities(per_post, posts).groupBy("event", "subreddit_name", "sentiment").agg(
        *[F.sum(f"{c}_{side}").alias(f"{c}_{side}") for c in ("n", "sum") for side, _ in sides])
    before, after = mean_of("sum_before", "n_before"), mean_of("sum_after", "n_after")
    return both.select("event", "subreddit_name", "sentiment", "n_before", "n_after",
                       before.alias("avg_before"), after.alias("avg_after"), (after - before).alias("change"))


def topics_of(text: str, topics: Mapping[str, Iterable[str]]) -> F.Column:
    """Names of the topics with a term in the column ``text``, both lower-cased;
    a term counts where no letter, digit or combining mark touches it. Empty terms
    and topics without terms match nothing."""
    part = r"[\p{L}\p{Nd}\p{M}]"
    topics = {name: [x for x in terms if x] for name, terms in topics.items()}
    return F.array_compact(F.array(*[
        F.when(F.lower(text).rlike(f"(?<!{part})(?:{'|'.join(re.escape(x.lower()) for x in terms)})(?!{part})"), F.lit(name))
        for name, terms in topics.items() if terms]).cast("array<string>"))


def topic_sentiment_trend(comments: DataFrame, posts: DataFrame, topics: Mapping[str, Iterable[str]]) -> DataFrame:
    """Weekly means per topic and community. A comment belongs to each topic
    that its body or its post's title mentions."""
    sums = [f"{kind}_{x}" for kind in ("sum", "n") for x in LABELS]
    per_post = (comments.filter(F.col("pred_label").isNotNull())
                .groupBy("post_id", tb.bucket_start_seconds("created_utc", "week").alias("week"),
                         topics_of("body", topics).alias("in_body"))
                .agg(F.count(F.lit(1)).alias("n_comments"), *[F.sum(c).alias(f"sum_{x}") for c, x in zip(SCORE_COLUMNS, LABELS)],
                     *[F.count(c).alias(f"n_{x}") for c, x in zip(SCORE_COLUMNS, LABELS)]))
    titled = posts.select("post_id", "subreddit_name", F.coalesce(topics_of("title", topics), F.array()).alias("in_title"))
    return (per_post.join(titled, "post_id")
            .withColumn("topic", F.explode(F.array_union("in_body", "in_title")))
            .groupBy("topic", "subreddit_name", "week").agg(*[F.sum(c).alias(c) for c in ("n_comments", *sums)])
            .select("topic", "subreddit_name", F.timestamp_seconds("week").alias("week"), "n_comments",
                    *[mean_of(f"sum_{x}", f"n_{x}").alias(f"avg_{x}") for x in LABELS]))


def of_community(communities: DataFrame, posts: DataFrame, comments: DataFrame, community: str):
    """The three tables reduced to one community, named in any case."""
    own_posts = posts.filter(F.lower("subreddit_name") == F.lower(F.lit(community))).withColumn(
        "subreddit_name", F.lower("subreddit_name"))
    return (communities.filter(F.lower("name") == F.lower(F.lit(community))), own_posts,
            comments.join(own_posts.select("post_id"), "post_id", "left_semi"))


def dashboard_trends(comments: DataFrame, posts: DataFrame, as_of,
                     widths: Mapping[str, Iterable[int]] = DASHBOARD_WIDTHS) -> DataFrame:
    """Trends in every grain, each row once for every moving-average width on offer."""
    offered, label = F.lit(None), F.lit(None)
    for g, rows in widths.items():
        offered = F.when(F.col("grain") == g, F.array(*map(F.lit, rows))).otherwise(offered)
        label = F.when(F.col("grain") == g, tb.bucket_label("bucket_s", g)).otherwise(label)
    rows = sentiment_buckets(comments, posts, as_of, widths).select(
        "*", F.timestamp_seconds("bucket_s").alias("bucket"), label.alias("bucket_label"), F.explode(offered).alias("ma_rows"))
    every = {w: w for ws in widths.values() for w in ws}
    return with_moving_average(rows, every, ("subreddit_name", "grain", "ma_rows"), "bucket_s", "ma_rows").select(
        "grain", "ma_rows", "bucket", "bucket_label", "n_comments", *MEAN_COLUMNS, *[f"{m}_ma" for m in MEAN_COLUMNS])
