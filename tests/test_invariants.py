"""Results do not depend on how the input is partitioned or ordered."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from threadpulse.operators import cleaning, curation, distributions, summaries, trends
from threadpulse.sources import tables

AS_OF = "2026-01-01 00:30:00"


def _rows(df):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())


OPERATORS = {
    "daily_trend": lambda c, p, cm, raw: trends.sentiment_trend(c, p, "day", AS_OF),
    "trend_report": lambda c, p, cm, raw: trends.trend_report(c, p, AS_OF),
    "post_features": lambda c, p, cm, raw: summaries.post_features(p, c),
    "community_overview": lambda c, p, cm, raw: summaries.community_overview(cm, p, c),
    "score_histogram": lambda c, p, cm, raw: distributions.score_histogram(c, p),
    "score_kde": lambda c, p, cm, raw: distributions.score_kde(c),
    "priorities": lambda c, p, cm, raw: curation.community_priorities(cm, p),
    "normalize_posts": lambda c, p, cm, raw: cleaning.normalize_posts(raw),
}


@pytest.mark.parametrize("name", sorted(OPERATORS))
def test_same_result_for_any_partitioning(spark, sf0001, name):
    comments, posts = tables.comments(spark, sf0001), tables.posts(spark, sf0001)
    communities, raw = tables.communities(spark, sf0001), tables.raw_posts(spark, sf0001)
    one = OPERATORS[name](comments.coalesce(1), posts.coalesce(1), communities.coalesce(1), raw.coalesce(1))
    shuffled = OPERATORS[name](
        comments.repartition(7).orderBy(F.rand(3)), posts.repartition(5).orderBy(F.rand(4)),
        communities.repartition(3), raw.repartition(6).orderBy(F.rand(5)))
    assert _rows(one) == _rows(shuffled)
