"""One collection cycle over landed snapshots, as set operations.

Visit the top-priority communities; from each one's latest landed listing
cycle admit up to the quota of unseen posts in balancing order; take the
stored posts (old and new) that still have no comment, read each one's
latest landed thread, and admit its capped valid comments, insert-only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadpulse.config import DUPLICATE_KEY, INSERTED, NULL_FIELD
from threadpulse.operators import curation, maintenance, summaries
from threadpulse.operators.threads import top_level_comments


def latest_cycle_snapshots(listing_snapshots: DataFrame, visited: DataFrame) -> DataFrame:
    """Snapshots of each visited community's most recent landed cycle."""
    snaps = listing_snapshots.withColumn("_sub", F.lower("subreddit")).join(
        visited.select(F.lower("name").alias("_sub")).distinct(), "_sub", "left_semi")
    latest = snaps.groupBy("_sub").agg(F.max("fetched_at").alias("fetched_at"))
    return snaps.join(latest, ["_sub", "fetched_at"], "left_semi").drop("_sub")


def admit_posts(listing_snapshots: DataFrame, communities: DataFrame, posts: DataFrame) -> DataFrame:
    """Posts admitted this cycle, with outcome: stored-post columns plus ``outcome``.

    A post that two communities list goes to the first by name; the other
    listing is a ``duplicate_key``. A post without an id is a ``null_field``.
    """
    visited = curation.top_priority_communities(communities)
    snaps = latest_cycle_snapshots(listing_snapshots, visited)
    rows = maintenance.walked_posts(curation.balanced_walk(snaps, communities, posts))
    taken = posts.select("post_id").distinct().withColumn("_taken", F.lit(True))
    first_claim = Window.partitionBy("post_id").orderBy("subreddit_name", "fetch_type", "created_utc", "title")
    rows = rows.join(taken, "post_id", "left").withColumn("_claim", F.row_number().over(first_claim))
    outcome = (F.when(F.col("post_id").isNull() | F.col("title").isNull() | F.col("score").isNull() | F.col("created_utc").isNull(),
                      F.lit(NULL_FIELD))
               .when(F.col("_taken").isNotNull() | (F.col("_claim") > 1), F.lit(DUPLICATE_KEY))
               .otherwise(F.lit(INSERTED)))
    return rows.select("post_id", "title", "author", "score", "created_utc", "created_datetime",
                       "fetch_type", "subreddit_name", outcome.alias("outcome"))


def latest_threads(thread_snapshots: DataFrame, post_ids: DataFrame) -> DataFrame:
    """Each listed post's most recently fetched thread (ties by snapshot id).

    Threads are reduced to the latest before they meet the list. ``max_by``
    combines map-side, so a thread fetched many times contributes one candidate
    per map task to the shuffle, not every copy of its array.
    """
    rest = [c for c in thread_snapshots.columns if c != "post_id"]
    latest = thread_snapshots.groupBy("post_id").agg(F.max_by(F.struct(*rest), F.struct("fetched_at", "snapshot_id")).alias("_t"))
    return (latest.join(post_ids.select("post_id").distinct(), "post_id", "left_semi")
            .select("post_id", "_t.*")
            .select(*thread_snapshots.columns))


def admit_comments(thread_snapshots: DataFrame, posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Comments admitted this cycle for posts without comments: stored-comment
    columns (sentiment unset) plus ``outcome``. Threads are cut to the comments
    that can be admitted before they are compared."""
    work = summaries.posts_without_comments(posts, comments)
    threads = latest_threads(thread_snapshots.withColumn("comments", top_level_comments()), work)
    known = posts.select("post_id")
    report = maintenance.insert_thread_comments(threads, comments, known)
    return report.select("comment_id", "post_id", "author", "body", "score", "created_utc",
                         "created_datetime", "outcome")


