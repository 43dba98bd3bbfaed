"""Per-community sentiment trends at hourly, daily, weekly and monthly grain.

Plan shape (one scan of comments for any number of grains):

    comments --filter(labelled, time >= earliest cutoff)--> one row per
    (comment, grain) still inside that grain's lookback --> partial+final
    aggregate per (post_id, grain, bucket) --> join posts for the community
    --> aggregate per (community, grain, bucket) --> means.

Aggregating per post before the join shrinks the shuffled rows and removes
the skew of very busy posts (a pinned thread can hold a tenth of all
comments): the join then sees one row per post and bucket. The moving
average runs over the aggregated series only, partitioned by community.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadpulse.config import TREND_LOOKBACK_DAYS, TREND_MA_WIDTH
from threadpulse.functions import timebuckets as tb
from threadpulse.timeutil import to_epoch_seconds

MEAN_COLUMNS = ("avg_negative", "avg_neutral", "avg_positive")
_SCORES = (("negative_score", "avg_negative"), ("neutral_score", "avg_neutral"),
           ("positive_score", "avg_positive"))


def recent_labelled(comments: DataFrame, cutoff_epoch: int) -> DataFrame:
    """Labelled comments created at or after the cutoff; no upper bound."""
    return comments.filter(F.col("pred_label").isNotNull()
                           & (F.col("created_utc") >= F.lit(cutoff_epoch)))


def _grain_rows(grains, as_of_epoch, lookbacks):
    """Array of (grain, bucket) structs for the grains whose lookback holds the comment."""
    entries = []
    for g in grains:
        cutoff = as_of_epoch - lookbacks[g] * tb.SECONDS_PER_DAY
        entries.append(F.when(F.col("created_utc") >= F.lit(cutoff),
                              F.struct(F.lit(g).alias("grain"),
                                       tb.bucket_start_seconds("created_utc", g).alias("bucket_s"))))
    return F.filter(F.array(*entries), lambda e: e.isNotNull())


SUM_COLUMNS = tuple(f"sum_{c}" for c, _ in _SCORES) + tuple(f"cnt_{c}" for c, _ in _SCORES)


def post_sums(labelled: DataFrame, grain_rows, bucket: str = "bucket_s") -> DataFrame:
    """Additive sums per (post, grain, bucket); ``grain_rows`` as in :func:`sentiment_sums`."""
    return (labelled.select("post_id", *[c for c, _ in _SCORES], F.inline(grain_rows))
            .groupBy("post_id", "grain", bucket)
            .agg(F.count(F.lit(1)).alias("n_comments"),
                 *[F.sum(c).alias(f"sum_{c}") for c, _ in _SCORES],
                 *[F.count(c).alias(f"cnt_{c}") for c, _ in _SCORES]))


def sentiment_sums(labelled: DataFrame, posts: DataFrame, grain_rows) -> DataFrame:
    """Additive sums per (community, grain, bucket): n_comments, the score sums
    and their non-null counts. ``grain_rows`` is an array of (grain, bucket_s)
    structs per comment. Comments are aggregated per post first, so the join
    sees one row per post and bucket whatever the skew of busy posts."""
    return (
        post_sums(labelled, grain_rows).join(posts.select("post_id", "subreddit_name"), "post_id")
        .groupBy("subreddit_name", "grain", "bucket_s")
        .agg(F.sum("n_comments").alias("n_comments"), *[F.sum(c).alias(c) for c in SUM_COLUMNS])
    )


def means_from_sums(sums: DataFrame, *keys: str) -> DataFrame:
    """The three plain means from :func:`sentiment_sums` columns (null scores skipped), after any further ``keys``."""
    return sums.select(*keys, "subreddit_name", "grain", "bucket_s", "n_comments",
                       *[mean_of(f"sum_{c}", f"cnt_{c}").alias(m) for c, m in _SCORES])


def all_grain_rows(grains: Iterable[str] = tb.GRAINS, time: str = "created_utc"):
    """(grain, bucket_s) of every grain for each row's ``time``, with no lookback."""
    return F.array(*[F.struct(F.lit(g).alias("grain"),
                              tb.bucket_start_seconds(time, g).alias("bucket_s"))
                     for g in grains])


def sentiment_buckets(comments: DataFrame, posts: DataFrame, as_of,
                      grains: Iterable[str] = tb.GRAINS,
                      lookback_days: dict | None = None) -> DataFrame:
    """Mean sentiment per (community, grain, bucket) over each grain's lookback.

    Means skip null scores, as SQL ``avg`` does; ``n_comments`` counts every
    labelled comment in the bucket.

    Columns: subreddit_name, grain, bucket_s (epoch second of the bucket start),
    n_comments, avg_negative, avg_neutral, avg_positive. Empty buckets are absent;
    the earliest bucket is partial because the cutoff applies to comments.
    """
    grains = tuple(grains)
    lookbacks = {**TREND_LOOKBACK_DAYS, **(lookback_days or {})}
    as_of_epoch = to_epoch_seconds(as_of)
    earliest = as_of_epoch - max(lookbacks[g] for g in grains) * tb.SECONDS_PER_DAY
    labelled = recent_labelled(comments, earliest)
    return means_from_sums(sentiment_sums(labelled, posts, _grain_rows(grains, as_of_epoch, lookbacks)))


def mean_of(total, count) -> F.Column:
    """``total / count`` as a plain mean over non-null values; null when nothing counted."""
    return F.when(F.col(count) > 0, F.col(total) / F.col(count))


def sentiment_trend(comments: DataFrame, posts: DataFrame, grain: str, as_of,
                    lookback_days: int | None = None) -> DataFrame:
    """One grain's trend: subreddit_name, bucket, bucket_label, n_comments and the three means."""
    lookback = {grain: lookback_days} if lookback_days is not None else None
    return (
        sentiment_buckets(comments, posts, as_of, [grain], lookback)
        .select("subreddit_name",
                F.timestamp_seconds("bucket_s").alias("bucket"),
                tb.bucket_label("bucket_s", grain).alias("bucket_label"),
                "n_comments", *MEAN_COLUMNS)
    )


def with_moving_average(trend: DataFrame, width: int | Mapping[str, int], partition_cols=("subreddit_name",),
                        order_col: str = "bucket", width_col: str = "grain") -> DataFrame:
    """Trailing mean of each bucket mean over this row and up to ``width - 1``
    preceding rows of the same series (``*_ma``). The frame counts rows, not
    time, so gaps are skipped; the first rows average what exists; bucket sizes
    carry no weight; null means are skipped, as SQL ``avg`` does. ``width`` is
    an int, or the width for each value of ``width_col``; the frames of
    several widths share one partitioning and one sort.
    """
    series = Window.partitionBy(*partition_cols).orderBy(order_col)

    def average(mean: str, rows: int):
        return F.avg(mean).over(series.rowsBetween(-(rows - 1), 0))

    if isinstance(width, int):
        return trend.withColumns({f"{m}_ma": average(m, width) for m in MEAN_COLUMNS})
    return trend.withColumns({
        f"{m}_ma": F.coalesce(*(F.when(F.col(width_col) == key, average(m, rows)) for key, rows in width.items()))
        for m in MEAN_COLUMNS})


def sentiment_trend_ma(comments: DataFrame, posts: DataFrame, grain: str, as_of,
                       lookback_days: int | None = None, width: int | None = None) -> DataFrame:
    """A grain's trend with trailing moving averages, as the trend page draws it."""
    width = width or TREND_MA_WIDTH[grain]
    trend = sentiment_trend(comments, posts, grain, as_of, lookback_days)
    return with_moving_average(trend, width).select(
        "subreddit_name", "bucket", *MEAN_COLUMNS, *[f"{m}_ma" for m in MEAN_COLUMNS])


def trend_report(comments: DataFrame, posts: DataFrame, as_of,
                 grains: Iterable[str] = tb.GRAINS) -> DataFrame:
    """All grains for every community with labels, means and moving averages.

    One scan and one window: the series of every grain share a window
    partitioned by (community, grain), each row averaging its grain's width.
    """
    grains = tuple(grains)
    buckets = sentiment_buckets(comments, posts, as_of, grains)
    label = tb.bucket_label("bucket_s", grains[0])
    for g in grains[1:]:
        label = F.when(F.col("grain") == g, tb.bucket_label("bucket_s", g)).otherwise(label)
    report = buckets.select("subreddit_name", "grain", "bucket_s",
                            F.timestamp_seconds("bucket_s").alias("bucket"),
                            label.alias("bucket_label"), *MEAN_COLUMNS)
    report = with_moving_average(report, {g: TREND_MA_WIDTH[g] for g in grains}, ("subreddit_name", "grain"), "bucket_s")
    return report.select("subreddit_name", "grain", "bucket", "bucket_label",
                         "avg_positive", "avg_neutral", "avg_negative",
                         "avg_positive_ma", "avg_neutral_ma", "avg_negative_ma")


def trend_long(trend: DataFrame) -> DataFrame:
    """One row per (community, bucket, sentiment) with that bucket mean as ``score``."""
    return (
        trend.select("subreddit_name", "bucket", "bucket_label",
                     F.col("avg_positive").alias("positive"),
                     F.col("avg_neutral").alias("neutral"),
                     F.col("avg_negative").alias("negative"))
        .unpivot(["subreddit_name", "bucket", "bucket_label"],
                 ["positive", "neutral", "negative"], "sentiment", "score")
    )


def in_chronological_order(trend: DataFrame, series_cols=("subreddit_name",),
                           order_col: str = "bucket") -> DataFrame:
    """Rows of each series in time order inside every partition.

    A local sort after hash-partitioning on the series keys: each series is
    contiguous and chronological in whatever is written next, without the
    range shuffle a total ``orderBy`` would need.
    """
    return (trend.repartition(*series_cols)
            .sortWithinPartitions(*series_cols, order_col))
