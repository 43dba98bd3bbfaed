"""Streaming comment admission from landed thread snapshots.

A thread may land before its post: it waits in a table until the posts
stream brings it (see :mod:`threadpulse.streaming.waiting_room`), also across
restarts. Each thread's admitted items (first 100 top-level comments, then valid
authors) are then inserted once per comment id: ids already stored -- in the base
table or by an earlier batch -- are skipped, and within a batch the first
appearance (fetched_at, snapshot_id, position) wins. Threads whose post does not
come in time and items without id, body or time are quarantined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadpulse import schemas
from threadpulse.config import MISSING_PARENT, NULL_FIELD
from threadpulse.functions.text import is_moderator_name
from threadpulse.streaming import common
from threadpulse.streaming.waiting_room import DAY_SECONDS, GIVE_UP, PASS, arrivals, meet_posts


def inserted_comments(spark: SparkSession, inserted_root: str) -> DataFrame:
    """Every comment the stream has inserted so far."""
    return common.read_batches(spark, inserted_root, schemas.COMMENTS).drop(common.BATCH_COL)


def comments_table(spark: SparkSession, base: DataFrame, inserted_root: str) -> DataFrame:
    """Stored comments: the base table plus every streamed insert."""
    return base.select(*[f.name for f in schemas.COMMENTS.fields]).unionByName(
        inserted_comments(spark, inserted_root))


def run(spark: SparkSession, landing: str, base_comments: DataFrame, posts_landing: str,
        output_root: str, checkpoint: str, fmt: str = "parquet",
        max_files_per_trigger: int | None = None, available_now: bool = True,
        patience_seconds: float = 7 * DAY_SECONDS, every: str = "1 minute"):
    """Insert comments of landed threads; ``posts_landing`` is the posts table, whose new files are followed."""
    inserted_root = f"{output_root}/comments"
    quarantine_root = f"{output_root}/quarantine"
    landed = common.read_landing(spark, landing, schemas.THREAD_SNAPSHOTS, fmt, max_files_per_trigger)
    posts = common.read_landing(spark, posts_landing, schemas.POSTS, "parquet", max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        threads, decisions = meet_posts(batch, f"{output_root}/arrivals", batch_id, patience_seconds)
        passed, given_up = (decisions.where(F.col("decision") == d).select("post_id") for d in (PASS, GIVE_UP))
        items = (threads.select("snapshot_id", "fetched_at", "post_id", F.inline("comments"))
                 .filter(F.col("author").isNotNull() & ~is_moderator_name(F.col("author")))
                 .withColumnRenamed("id", "comment_id")
                 .withColumn("created_utc", F.col("created_utc").cast("long")))
        complete = F.col("comment_id").isNotNull() & F.col("body").isNotNull() & F.col("created_utc").isNotNull()

        def rejects(rows: DataFrame, posts: DataFrame, reason: str) -> DataFrame:
            return rows.select("snapshot_id", "post_id", "position", "comment_id", F.lit(reason).alias("reason")).join(posts, "post_id", "left_semi")

        common.write_batch(rejects(items, given_up, MISSING_PARENT).unionByName(rejects(items.filter(~complete), passed, NULL_FIELD))
                           .select("snapshot_id", "post_id", "position", "comment_id", "reason"), quarantine_root, batch_id)
        # A comment of a thread fetched very often is one row for each task before it meets its post.
        order = F.struct("fetched_at", "snapshot_id", "position")
        first = (items.filter(complete).groupBy("comment_id", "post_id")
                 .agg(F.min_by(F.struct("author", "body", "score", "created_utc"), order).alias("r"), F.min(order).alias("order"))
                 .join(passed, "post_id", "left_semi")
                 .groupBy("comment_id").agg(F.min_by(F.struct("post_id", "r"), "order").alias("f"))
                 .select("comment_id", "f.post_id", "f.r.*")
                 .withColumn("created_datetime", F.timestamp_seconds("created_utc")).persist())
        earlier = common.before_batch(common.read_batches(spark, inserted_root, schemas.COMMENTS), batch_id)
        # Only stored ids that come again leave the scan of the stored tables.
        stored = (base_comments.select("comment_id").unionByName(earlier.select("comment_id"))
                  .join(first.select("comment_id"), "comment_id", "left_semi"))
        unset = {c: F.lit(None).cast(t) for c, t in
                 (("negative_score", "double"), ("neutral_score", "double"),
                  ("positive_score", "double"), ("pred_label", "string"))}
        common.write_batch(first.join(stored, "comment_id", "left_anti").withColumns(unset)
                           .select(*[f.name for f in schemas.COMMENTS.fields]), inserted_root, batch_id)
        first.unpersist()
        batch.unpersist()

    return common.run_to_completion(arrivals(landed, posts), handle, checkpoint, available_now, every=every)
