"""Report jobs over the stored tables: counts, per-post rollups, headline
figures, top posts, work lists and the analysis page's base rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadpulse.operators import summaries as op
from threadpulse.sources import tables


def post_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored posts per community."""
    return op.post_counts(tables.posts(spark, tables_dir))


def total_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored posts over all communities."""
    return op.total_posts(tables.posts(spark, tables_dir))


def fetch_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored posts per community and listing type."""
    return op.fetch_type_counts(tables.posts(spark, tables_dir))


def post_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-post sentiment rollup over labelled comments."""
    return op.post_features(tables.posts(spark, tables_dir), tables.comments(spark, tables_dir))


def most_commented_posts(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Each community's top posts by labelled comments."""
    return op.most_commented_posts(post_features(spark, tables_dir), k)


def diverging_counts(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Positive and negated negative counts of each community's top posts."""
    return op.diverging_counts(post_features(spark, tables_dir), k)


def posts_without_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored posts with no stored comment: the thread-fetch work list."""
    return op.posts_without_comments(tables.posts(spark, tables_dir),
                                     tables.comments(spark, tables_dir))


def pending_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scoring backlog with raw bodies."""
    return op.pending_comments(tables.comments(spark, tables_dir))


def community_post_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored post ids per community, the list a collector checks before admitting."""
    return op.community_post_ids(tables.posts(spark, tables_dir))


def comment_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled comments with their community, label, scores and time."""
    return op.comment_sentiment(tables.comments(spark, tables_dir), tables.posts(spark, tables_dir))


def scores_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every comment's three probabilities in long form, nulls kept."""
    return op.scores_long(tables.comments(spark, tables_dir))


def sentiment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures per registered community."""
    return op.sentiment_summary(tables.communities(spark, tables_dir),
                                tables.posts(spark, tables_dir), tables.comments(spark, tables_dir))


def community_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One dashboard row per registered community."""
    return op.community_overview(tables.communities(spark, tables_dir),
                                 tables.posts(spark, tables_dir), tables.comments(spark, tables_dir))
