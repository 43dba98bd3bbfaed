"""Analysis jobs: authors, scorer confidence and comparison, weekly movers,
responses to events, topics, and the dashboard of one community."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from threadpulse.operators import analysis as op
from threadpulse.operators import distributions, keywords, summaries
from threadpulse.plans.common import REPORT_AS_OF
from threadpulse.session import work_dir
from threadpulse.sources import tables


def _inputs(spark, tables_dir):
    return tables.comments(spark, tables_dir), tables.posts(spark, tables_dir)


def comment_sentiment_by_author(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts that dominate a community: labelled comments and label shares per author."""
    return op.comment_sentiment_by_author(*_inputs(spark, tables_dir))


def community_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which registered communities are talked about in which others, and in what mood."""
    names = [r["name"] for r in tables.communities(spark, tables_dir).select("name").collect()]
    return keywords.community_mentions(*_inputs(spark, tables_dir), names)


def score_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of the winning probability per community and label."""
    return op.score_calibration(*_inputs(spark, tables_dir))


def scorer_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Waiting predictions against the stored labels, before they are merged."""
    return op.scorer_comparison(*_inputs(spark, tables_dir), tables.predictions(spark, tables_dir))


def community_trend_change(spark: SparkSession, tables_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Communities whose sentiment moved between the last two complete weeks."""
    return op.community_trend_change(*_inputs(spark, tables_dir), as_of)


def event_response(spark: SparkSession, tables_dir: str, events: Iterable[tuple[str, object]],
                   span_days: int = 7) -> DataFrame:
    """Each community's mood before and after the given events (name, UTC time)."""
    return op.event_response(*_inputs(spark, tables_dir), events, span_days)


def topic_sentiment_trend(spark: SparkSession, tables_dir: str, topics: Mapping[str, Iterable[str]]) -> DataFrame:
    """Weekly opinion on the given topics (name to terms) in each community."""
    return op.topic_sentiment_trend(*_inputs(spark, tables_dir), topics)


def community_dashboard(spark: SparkSession, tables_dir: str, community: str, as_of=REPORT_AS_OF,
                        output_path: str | None = None) -> DataFrame:
    """One community's trends with every moving average; its headline figures
    and score histogram are written to ``summary`` and ``histogram`` under the
    output folder. An unknown community gives no rows."""
    out = output_path or work_dir(spark, "community_dashboard")
    communities, posts, comments = op.of_community(
        tables.communities(spark, tables_dir), tables.posts(spark, tables_dir), tables.comments(spark, tables_dir), community)
    tables.write_table(summaries.sentiment_summary(communities, posts, comments), f"{out}/summary")
    tables.write_table(distributions.score_histogram(comments, posts), f"{out}/histogram")
    return op.dashboard_trends(comments, posts, as_of)
