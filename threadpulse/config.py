"""Domain constants shared by operators and jobs."""

from __future__ import annotations

# Sentiment classes in the order the scorer emits its three logits.
SENTIMENT_LABELS = ("negative", "neutral", "positive")

# Stored probability column for each class, in the same order.
SCORE_COLUMNS = ("negative_score", "neutral_score", "positive_score")

# Listing types the collector rotates through; "new" exists but is not rotated.
ROTATION_TYPES = ("rising", "hot", "controversial", "top")

# Listing types whose items are limited to the past year before the head cut.
YEAR_LIMITED_TYPES = ("top", "controversial")

# Trend grains: lookback in days and trailing moving-average width in rows.
TREND_LOOKBACK_DAYS = {"hour": 4, "day": 30, "week": 90, "month": 365}
TREND_MA_WIDTH = {"hour": 12, "day": 7, "week": 4, "month": 3}

# Collector quotas.
POSTS_PER_COMMUNITY_PER_CYCLE = 2
TOP_LEVEL_COMMENTS_PER_THREAD = 100
LISTING_HEAD_SIZE = 10

# Priority tiers: fewer posts than this is tier 0 ("still collecting").
MIN_POSTS_FOR_TIER_1 = 10
# Tier 1 below this fraction of the busiest community, tier 2 at or above it.
TIER_2_FRACTION = 0.5

# Status notice shown for each stored priority tier.
STATUS_BY_PRIORITY = {0: "collecting", 1: "limited"}

# Outcomes reported by the insert-only table operators.
INSERTED = "inserted"
DUPLICATE_KEY = "duplicate_key"
MISSING_PARENT = "missing_parent"
NULL_FIELD = "null_field"
