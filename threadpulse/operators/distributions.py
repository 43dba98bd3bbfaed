"""Distributions of sentiment probabilities: histograms, densities and KDEs.

Every distribution is reduced to a bounded table of bins by partial and final
hash aggregation before anything else happens, so the work after the scan is
independent of the number of comments.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadpulse.config import SCORE_COLUMNS
from threadpulse.functions.binning import bin_high, bin_low, unit_bin

POST_MEAN_COLUMNS = ("avg_negative", "avg_neutral", "avg_positive")

# Fine bins for each bandwidth, which summarise a series before its Gaussian density is evaluated.
KDE_BINS_PER_BANDWIDTH = 16
# Density grid 0.00, 0.01, ..., 1.00.
KDE_GRID_STEPS = 100


def _long(df: DataFrame, ids: list[str], series: tuple[str, ...]) -> DataFrame:
    return df.select(*ids, *series).unpivot(ids, list(series), "sentiment", "value")


def score_histogram(comments: DataFrame, posts: DataFrame, n_bins: int = 25) -> DataFrame:
    """Per community and probability column, equal bins on [0, 1] with 1.0 in
    the last bin, as percent of that community's labelled comments."""
    labelled = comments.filter(F.col("pred_label").isNotNull())
    per_post = (_long(labelled, ["post_id"], SCORE_COLUMNS)
                .withColumn("bin", unit_bin("value", n_bins))
                .groupBy("post_id", "sentiment", "bin").agg(F.count(F.lit(1)).alias("n")))
    per_community = (per_post.join(posts.select("post_id", "subreddit_name"), "post_id")
                     .groupBy("subreddit_name", "sentiment", "bin").agg(F.sum("n").alias("n")))
    total = F.sum("n").over(Window.partitionBy("subreddit_name", "sentiment"))
    return (per_community.withColumn("percent", F.lit(100.0) * F.col("n") / total)
            .filter(F.col("bin").isNotNull())
            .select("subreddit_name", "sentiment", "bin",
                    bin_low("bin", n_bins).alias("bin_low"), bin_high("bin", n_bins).alias("bin_high"),
                    "n", "percent"))


def post_score_histogram(scored_posts: DataFrame, n_bins: int = 25) -> DataFrame:
    """Per community, bins of each per-post mean, as percent of the community's
    posts that have that mean."""
    binned = (_long(scored_posts, ["post_id", "subreddit_name"], POST_MEAN_COLUMNS)
              .filter(F.col("value").isNotNull())
              .withColumn("bin", unit_bin("value", n_bins))
              .groupBy("subreddit_name", "sentiment", "bin").agg(F.count(F.lit(1)).alias("n")))
    total = F.sum("n").over(Window.partitionBy("subreddit_name", "sentiment"))
    return (binned.withColumn("percent", F.lit(100.0) * F.col("n") / total)
            .select("subreddit_name", "sentiment", "bin", "n", "percent"))


def score_density(comments: DataFrame, n_bins: int = 50) -> DataFrame:
    """Density histogram of each probability column over all labelled comments:
    every (sentiment, bin) row, ``density = n / (N * width)``, each series
    normalised on its own; null densities when nothing is labelled."""
    labelled = comments.filter(F.col("pred_label").isNotNull())
    counts = (_long(labelled, [], SCORE_COLUMNS)
              .filter(F.col("value").isNotNull())
              .withColumn("bin", unit_bin("value", n_bins))
              .groupBy("sentiment", "bin").agg(F.count(F.lit(1)).alias("n")))
    grid = (comments.sparkSession.range(1)
            .select(F.explode(F.array(*[F.lit(c) for c in SCORE_COLUMNS])).alias("sentiment"))
            .select("sentiment", F.explode(F.sequence(F.lit(1), F.lit(n_bins))).alias("bin")))
    width = 1.0 / n_bins
    full = grid.join(counts, ["sentiment", "bin"], "left").withColumn(
        "n", F.coalesce(F.col("n"), F.lit(0)).cast("long"))
    series_n = F.sum("n").over(Window.partitionBy("sentiment"))
    return full.select("sentiment", "bin", "n",
                       F.when(series_n > 0, F.col("n") / (series_n * F.lit(width))).alias("density"))


def gaussian_kde(values: DataFrame, series: tuple[str, ...] | None = None,
                 grid_steps: int = KDE_GRID_STEPS, bins_per_bandwidth: int = KDE_BINS_PER_BANDWIDTH) -> DataFrame:
    """Gaussian kernel density of each ``sentiment`` series of ``value`` on the
    grid 0, 1/steps, ..., 1, with Scott's bandwidth ``h = s * n^(-1/5)``.

    A first pass finds each series' exact ``n`` and ``h``. A second one
    summarises the values into bins (count, mean, variance) that are a fixed
    fraction of ``h`` wide, so the density is as accurate for a narrow series as
    for a wide one, and the work after the scan depends on the number of bins.
    Each bin enters the kernel sum at its exact mean with a second-order
    correction for its spread, so the error is far below a part in a thousand.
    Density is null when ``n < 2`` or ``h = 0``. With ``series`` given, every
    series has its full grid even without values (``n`` 0, null bandwidth).
    """
    vals = values.filter(F.col("value").isNotNull())
    stats = vals.groupBy("sentiment").agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("value").alias("s")).select(
        "sentiment", "n", F.when(F.col("n") >= 2, F.col("s") * F.pow(F.col("n"), F.lit(-0.2))).alias("bandwidth"))
    # One row per series: a handful, however many values there are.
    fine = F.floor(F.col("value") * bins_per_bandwidth / F.when(F.col("bandwidth") > 0, F.col("bandwidth")))
    with_h = (vals.join(F.broadcast(stats), "sentiment")
              .groupBy("sentiment", "n", "bandwidth", fine.alias("b"))
              .agg(F.count(F.lit(1)).alias("nb"), F.avg("value").alias("mb"), F.var_pop("value").alias("vb")))
    points = with_h.select("sentiment", "n", "bandwidth", "nb", "mb", "vb",
                           F.explode(F.sequence(F.lit(0), F.lit(grid_steps))).alias("i"))
    h = F.col("bandwidth")
    u = (F.col("i") / F.lit(float(grid_steps)) - F.col("mb")) / h
    term = F.col("nb") * F.exp(-u * u / 2) * (1 + 0.5 * F.col("vb") * (u * u - 1) / (h * h))
    norm = F.col("n") * h * F.lit(math.sqrt(2 * math.pi))
    sums = (points.groupBy("sentiment", "i")
            .agg(F.first("n").alias("n"), F.first("bandwidth").alias("bandwidth"),
                 F.sum(F.when(h > 0, term)).alias("kernel_sum")))
    if series is not None:
        grid = (values.sparkSession.range(1)
                .select(F.explode(F.array(*[F.lit(s) for s in series])).alias("sentiment"))
                .select("sentiment", F.explode(F.sequence(F.lit(0), F.lit(grid_steps))).alias("i")))
        sums = (grid.join(sums, ["sentiment", "i"], "left")
                .withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("long")))
    return sums.select("sentiment", (F.col("i") / F.lit(float(grid_steps))).alias("x"), "n", "bandwidth",
                       F.when((F.col("n") >= 2) & (F.col("bandwidth") > 0),
                              F.col("kernel_sum") / norm).alias("density"))


def score_kde(comments: DataFrame) -> DataFrame:
    """Gaussian density of each probability column over all labelled comments."""
    labelled = comments.filter(F.col("pred_label").isNotNull())
    return gaussian_kde(_long(labelled, [], SCORE_COLUMNS), SCORE_COLUMNS)


def post_mean_kde(scored_posts: DataFrame) -> DataFrame:
    """Gaussian density of each per-post mean over posts that have all three means."""
    return gaussian_kde(_long(scored_posts.dropna(subset=list(POST_MEAN_COLUMNS)), [], POST_MEAN_COLUMNS), POST_MEAN_COLUMNS)
