"""Collector decisions: which communities to visit, which listings to walk,
and which posts to admit under the per-cycle quota.

Maxima are scalar subqueries (evaluated once, then a literal in the plan),
never an unpartitioned window. Per-cycle walks are windows partitioned by
(cycle, community), whose size is bounded by the listing lengths.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadpulse.config import (
    LISTING_HEAD_SIZE,
    MIN_POSTS_FOR_TIER_1,
    POSTS_PER_COMMUNITY_PER_CYCLE,
    ROTATION_TYPES,
    STATUS_BY_PRIORITY,
    TIER_2_FRACTION,
    YEAR_LIMITED_TYPES,
)
from threadpulse.sources.snapshots import distinct_snapshots

SECONDS_PER_YEAR = 365 * 86400


def top_priority_communities(communities: DataFrame, prefer: str = "highest") -> DataFrame:
    """Every community tied at the highest stored priority; empty in, empty out.

    ``prefer="lowest"`` visits the communities tied at the lowest tier instead,
    which puts the communities that are still collecting first.
    """
    if prefer not in ("highest", "lowest"):
        raise ValueError("prefer must be 'highest' or 'lowest'")
    extreme = F.max("priority") if prefer == "highest" else F.min("priority")
    target = communities.select(extreme).scalar()
    return communities.filter(F.col("priority") == target).select("name", "priority")


def community_status(communities: DataFrame) -> DataFrame:
    """Data-sufficiency notice per community from its stored priority."""
    status = F.lit(None).cast("string")
    for tier, notice in sorted(STATUS_BY_PRIORITY.items(), reverse=True):
        status = F.when(F.col("priority") == tier, F.lit(notice)).otherwise(status)
    return communities.select("name", "priority", status.alias("status"))


def community_priorities(communities: DataFrame, posts: DataFrame) -> DataFrame:
    """Recomputed tiers: 0 below 10 posts, else 1 below half of the busiest
    community's count, else 2. Communities without posts keep their tier.
    Columns: name, post_count, priority (new), old_priority."""
    counts = posts.groupBy("subreddit_name").agg(F.count(F.lit(1)).alias("n"))
    joined = (communities.select("name", F.col("priority").alias("old_priority"),
                                 F.lower("name").alias("subreddit_name"))
              .join(counts, "subreddit_name", "left")
              .withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("long")))
    busiest = joined.filter(F.col("n") > 0).select(F.max("n")).scalar()
    tier = (F.when(F.col("n") < MIN_POSTS_FOR_TIER_1, F.lit(0))
            .when(F.col("n") < F.lit(TIER_2_FRACTION) * busiest, F.lit(1))
            .otherwise(F.lit(2)))
    return joined.select(
        "name", F.col("n").alias("post_count"),
        F.when(F.col("n") > 0, tier).otherwise(F.col("old_priority")).cast("long").alias("priority"),
        "old_priority")


def _rotation_grid(communities: DataFrame, types: Iterable[str]) -> DataFrame:
    """Every registered community (lower-cased) with every rotation type."""
    return communities.select(
        F.lower("name").alias("subreddit_name"),
        F.explode(F.array(*[F.lit(t) for t in types])).alias("fetch_type"))


def fetch_type_order(communities: DataFrame, posts: DataFrame,
                     types: Iterable[str] = ROTATION_TYPES) -> DataFrame:
    """Per community, rotation types ranked by ascending stored count, ties by
    name, so types with no stored post come first. Four rows per community."""
    types = tuple(types)
    counts = (posts.filter(F.col("fetch_type").isin(*types))
              .groupBy("subreddit_name", "fetch_type").agg(F.count(F.lit(1)).alias("stored_count")))
    w = Window.partitionBy("subreddit_name").orderBy("stored_count", "fetch_type")
    return (_rotation_grid(communities, types)
            .join(counts, ["subreddit_name", "fetch_type"], "left")
            .withColumn("stored_count", F.coalesce(F.col("stored_count"), F.lit(0)).cast("long"))
            .withColumn("type_rank", F.row_number().over(w))
            .select("subreddit_name", "fetch_type", "stored_count", "type_rank"))


def missing_fetch_types(communities: DataFrame, posts: DataFrame,
                        types: Iterable[str] = ROTATION_TYPES) -> DataFrame:
    """Per registered community, the rotation types with no stored post."""
    return _rotation_grid(communities, types).join(
        posts.select("subreddit_name", "fetch_type"), ["subreddit_name", "fetch_type"], "left_anti")


def _year_limited_items(items, fetch_type, fetched_at):
    """Items of ``top`` and ``controversial`` listings younger than a year at
    fetch time (null times dropped); other listings unchanged."""
    cutoff = F.unix_seconds(fetched_at) - SECONDS_PER_YEAR
    limited = F.filter(items, lambda x: F.coalesce(x["created_utc"] >= cutoff, F.lit(False)))
    return F.when(fetch_type.isin(*YEAR_LIMITED_TYPES), limited).otherwise(items)


def _with_ranked_items(listing_snapshots: DataFrame) -> DataFrame:
    """Snapshots with items numbered by listing rank, then year-limited."""
    numbered = F.transform(F.col("posts"),
                           lambda x, i: x.withField("listing_rank", (i + 1).cast("long")))
    return listing_snapshots.withColumn(
        "items", _year_limited_items(numbered, F.col("fetch_type"), F.col("fetched_at")))


def listing_head(listing_snapshots: DataFrame, n: int = LISTING_HEAD_SIZE) -> DataFrame:
    """The first ``n`` posts of each snapshot after the one-year limit of
    ``top`` and ``controversial`` listings; ``head_rank`` numbers them."""
    ids = F.transform(F.slice("items", 1, n), lambda x: F.struct(x["listing_rank"].alias("listing_rank"), x["id"].alias("id")))
    heads = _with_ranked_items(listing_snapshots).select("snapshot_id", "subreddit", "fetch_type", ids.alias("items"))
    return (distinct_snapshots(heads)  # only the heads are compared, without titles
            .select("snapshot_id", "subreddit", "fetch_type", F.posexplode("items").alias("pos", "item"))
            .select("snapshot_id", "subreddit", "fetch_type",
                    (F.col("pos") + 1).cast("long").alias("head_rank"),
                    F.col("item.listing_rank").alias("listing_rank"),
                    F.col("item.id").alias("post_id")))


def unseen_posts(listing_snapshots: DataFrame, posts: DataFrame) -> DataFrame:
    """Distinct (community, post) pairs listed but not stored under that
    community, with the first fetch time and the number of listing snapshots.
    Pairs are aggregated before the anti-join, so a post listed in many
    snapshots is one row there. A snapshot that arrived twice changes neither
    figure, so listings need no shuffle of their own."""
    items = listing_snapshots.select(
        F.lower("subreddit").alias("subreddit_name"), "fetched_at", "snapshot_id", F.explode("posts.id").alias("post_id")
    ).withColumn("post_id", F.lower("post_id"))
    pairs = (items.groupBy("subreddit_name", "post_id")
             .agg(F.min("fetched_at").alias("first_seen"),
                  F.countDistinct("snapshot_id").alias("n_listings")))
    return pairs.join(posts.select("subreddit_name", "post_id"),
                      ["subreddit_name", "post_id"], "left_anti")


def balanced_walk(listing_snapshots: DataFrame, communities: DataFrame, posts: DataFrame,
                  quota: int = POSTS_PER_COMMUNITY_PER_CYCLE,
                  types: Iterable[str] = ROTATION_TYPES) -> DataFrame:
    """The admitted posts of :func:`balanced_post_sample` with the
    ``snapshot_id`` each was taken from and the listed ``item`` itself."""
    types = tuple(types)
    order = fetch_type_order(communities, posts, types).select(
        "subreddit_name", "fetch_type", "type_rank")
    snaps = (_with_ranked_items(distinct_snapshots(listing_snapshots.filter(F.col("fetch_type").isin(*types))))
             .withColumn("subreddit_name", F.lower("subreddit"))
             .groupBy("fetched_at", "subreddit_name", "fetch_type")
             .agg(F.min_by(F.struct("snapshot_id", "items"), "snapshot_id").alias("first")))
    items = (snaps.join(order, ["subreddit_name", "fetch_type"])
             .select("fetched_at", "subreddit_name", "fetch_type", "type_rank",
                     F.col("first.snapshot_id").alias("snapshot_id"),
                     F.explode("first.items").alias("item"))
             .select("fetched_at", "subreddit_name", "fetch_type", "type_rank", "snapshot_id",
                     F.col("item.listing_rank").alias("listing_rank"),
                     F.lower("item.id").alias("post_id"), "item"))
    unseen = items.join(posts.select("subreddit_name", "post_id"),
                        ["subreddit_name", "post_id"], "left_anti")
    walk = Window.partitionBy("fetched_at", "subreddit_name").orderBy("type_rank", "listing_rank")
    first_hit = Window.partitionBy("fetched_at", "subreddit_name", "post_id").orderBy(
        "type_rank", "listing_rank")
    return (unseen.withColumn("hit", F.row_number().over(first_hit)).filter(F.col("hit") == 1)
            .withColumn("pick", F.row_number().over(walk)).filter(F.col("pick") <= quota)
            .select("fetched_at", "subreddit_name", F.col("pick").cast("int").alias("pick"),
                    "post_id", "fetch_type", "listing_rank", "snapshot_id", "item"))


def balanced_post_sample(listing_snapshots: DataFrame, communities: DataFrame, posts: DataFrame,
                         quota: int = POSTS_PER_COMMUNITY_PER_CYCLE,
                         types: Iterable[str] = ROTATION_TYPES) -> DataFrame:
    """The collector's quota sampling, for every cycle and community at once.

    Per cycle (one ``fetched_at``) and registered community, the cycle's first
    snapshot of each rotation type is walked in balancing order
    (``fetch_type_order``), each listing by rank after the one-year limit.
    Posts already stored for the community, and posts admitted earlier in the
    same walk, are skipped without using quota; the first ``quota`` others are
    admitted. Columns: fetched_at, subreddit_name, pick, post_id, fetch_type,
    listing_rank.
    """
    return balanced_walk(listing_snapshots, communities, posts, quota, types).drop("snapshot_id", "item")


def keyword_posts(posts: DataFrame, keywords: Iterable[str]) -> DataFrame:
    """Posts whose lower-cased title contains any keyword (trimmed, lower-cased,
    de-duplicated), with the matched keywords in ascending order."""
    words = sorted({k.strip().lower() for k in keywords if k and k.strip()})
    if not words:
        return posts.select("post_id", "subreddit_name",
                            F.array().cast("array<string>").alias("matched")).filter(F.lit(False))
    title = F.lower(F.col("title"))
    matched = F.filter(F.array(*[F.lit(w) for w in words]), lambda k: title.contains(k))
    return (posts.select("post_id", "subreddit_name", matched.alias("matched"))
            .filter(F.size("matched") > 0))
