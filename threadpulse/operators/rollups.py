"""Trends from a stored rollup: additive sentiment sums per community and hour.

Every longer bucket is made of whole UTC hours, so the hours answer all grains.
A lookback starts, and a past day's report ends, inside an hour; only the
comments of those few hours are read again. The rollup's other hours and the
parts of these are *pieces*: each lies wholly inside or outside of every range.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadpulse.config import TREND_LOOKBACK_DAYS
from threadpulse.functions import timebuckets as tb
from threadpulse.operators.trends import SUM_COLUMNS, means_from_sums, sentiment_sums
from threadpulse.timeutil import to_epoch_seconds

TOTALS = ("n_comments", *SUM_COLUMNS)


def hourly_rollup(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """``subreddit_name, hour_s`` and the additive sums of all labelled comments of that hour."""
    hour = F.array(F.struct(F.lit("hour").alias("grain"), tb.bucket_start_seconds("created_utc", "hour").alias("bucket_s")))
    return (sentiment_sums(comments.filter(F.col("pred_label").isNotNull()), posts, hour)
            .select("subreddit_name", F.col("bucket_s").alias("hour_s"), *TOTALS))


def add_up(rows: DataFrame, *keys: str) -> DataFrame:
    """The sums of all rows with equal ``keys``."""
    return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in TOTALS])


def _any_of(conditions: list[Column]) -> Column:
    """Or over many conditions, as a balanced tree."""
    if len(conditions) < 3:
        return conditions[0] | conditions[-1]
    half = len(conditions) // 2
    return _any_of(conditions[:half]) | _any_of(conditions[half:])


def _last_cut(cuts: list[int], time: str) -> Column:
    return F.array_max(F.filter(F.array(*[F.lit(c).cast("long") for c in cuts]), lambda c: c <= F.col(time)))


def _pieces(rollup: DataFrame, comments: DataFrame, posts: DataFrame, cuts: list[int]) -> DataFrame:
    """``subreddit_name, from_s`` and sums; no piece holds comments of both sides of a cut."""
    inside = [c for c in cuts if c % tb.SECONDS_PER_HOUR]
    whole = rollup.withColumnRenamed("hour_s", "from_s")
    if not inside:
        return whole
    hours = sorted({c - c % tb.SECONDS_PER_HOUR for c in inside})
    near = comments.filter(F.col("pred_label").isNotNull() & _any_of(
        [(F.col("created_utc") >= h) & (F.col("created_utc") < h + tb.SECONDS_PER_HOUR) for h in hours]))
    start = F.greatest(tb.bucket_start_seconds("created_utc", "hour"), _last_cut(inside, "created_utc"))
    parts = sentiment_sums(near, posts, F.array(F.struct(F.lit("part").alias("grain"), start.alias("bucket_s"))))
    return whole.filter(~F.col("from_s").isin(hours)).unionByName(
        parts.select("subreddit_name", F.col("bucket_s").alias("from_s"), *TOTALS))


def trends_from_rollup(rollup: DataFrame, comments: DataFrame, posts: DataFrame, as_of: Iterable,
                       grains: Iterable[str] = tb.GRAINS, up_to_as_of: bool = False) -> DataFrame:
    """The trends of each time in ``as_of``, as :func:`threadpulse.operators.trends.sentiment_buckets` gives them.

    With ``up_to_as_of``, comments written after a time are left out of its trends,
    so they are those of that moment (with today's labels). Columns: as_of_s,
    subreddit_name, grain, bucket_s, n_comments and the three means.
    """
    ranges = [(at, grain, at - TREND_LOOKBACK_DAYS[grain] * tb.SECONDS_PER_DAY, at + 1 if up_to_as_of else None)
              for at in sorted({to_epoch_seconds(a) for a in as_of}) for grain in grains]
    if not ranges:
        raise ValueError("as_of and grains must not be empty")
    cuts = sorted({cut for _, _, *bounds in ranges for cut in bounds if cut is not None})
    pieces = _pieces(rollup, comments, posts, cuts)
    # All pieces of a day between two cuts lie in the same ranges, so longer buckets are made from their sum.
    days = (add_up(pieces.withColumn("day_s", tb.bucket_start_seconds("from_s", "day")).withColumn("cut", _last_cut(cuts, "from_s")),
                   "subreddit_name", "day_s", "cut")
            .withColumn("from_s", F.greatest("day_s", "cut")).drop("day_s", "cut"))

    def buckets(rows: DataFrame, wanted: list[tuple]) -> DataFrame:
        held = F.array(*[F.struct(F.lit(at).cast("long").alias("as_of_s"), F.lit(grain).alias("grain"), F.lit(low).cast("long").alias("low"),
                                  F.lit(high).cast("long").alias("high")) for at, grain, low, high in wanted])
        held = F.filter(held, lambda r: (F.col("from_s") >= r.low) & (r.high.isNull() | (F.col("from_s") < r.high)))
        rows = rows.select("*", F.inline(held)).drop("low", "high")
        bucket = F.coalesce(*[F.when(F.col("grain") == g, tb.bucket_start_seconds("from_s", g)) for g in tb.GRAINS])
        return add_up(rows.withColumn("bucket_s", bucket), "as_of_s", "subreddit_name", "grain", "bucket_s")

    parts = [buckets(rows, wanted) for rows, wanted in
             ((pieces, [r for r in ranges if r[1] == "hour"]), (days, [r for r in ranges if r[1] != "hour"])) if wanted]
    sums = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return means_from_sums(sums, "as_of_s")
