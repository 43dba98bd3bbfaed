"""Distribution jobs: histograms, densities and smooth densities of sentiment
probabilities and of per-post mean probabilities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadpulse.operators import distributions as op
from threadpulse.operators import summaries
from threadpulse.sources import tables


def _scored_posts(spark, tables_dir):
    features = summaries.post_features(tables.posts(spark, tables_dir),
                                       tables.comments(spark, tables_dir))
    return summaries.scored_posts(features)


def score_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per community, a 25-bin histogram of each probability, in percent."""
    return op.score_histogram(tables.comments(spark, tables_dir), tables.posts(spark, tables_dir))


def post_score_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per community, a 25-bin histogram of each per-post mean, in percent."""
    return op.post_score_histogram(_scored_posts(spark, tables_dir))


def score_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A 50-bin density of each probability over all labelled comments."""
    return op.score_density(tables.comments(spark, tables_dir))


def score_kde(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian density of each probability over all labelled comments."""
    return op.score_kde(tables.comments(spark, tables_dir))


def post_mean_kde(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian density of each per-post mean over posts with labelled comments."""
    return op.post_mean_kde(_scored_posts(spark, tables_dir))
