"""Threads wait for their post in tables beside the stream's output.

Posts and threads arrive as one stream. Each batch adds its post ids to a log,
then decides for every post with threads whether these pass, wait on, or are
given up: by the first batch after ``patience_seconds``. Decisions are written
before anything follows from them, so a batch that is repeated after a failure
comes to the same end. Only ids meet the log, and ids combine on the map side, so
a post with very many threads is one row for each task there.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadpulse import schemas
from threadpulse.operators.threads import top_level_comments
from threadpulse.streaming import common

DAY_SECONDS = 86_400
PASS, WAIT, GIVE_UP = "pass", "wait", "give_up"

ITEMS = T.ArrayType(T.StructType([*schemas.THREAD_ITEM.fields, T.StructField("position", T.LongType())]))
POST_LOG = T.StructType([T.StructField("post_id", T.StringType())])
DECISIONS = T.StructType([*POST_LOG.fields, T.StructField("since", T.TimestampType()), T.StructField("decision", T.StringType())])
WAITING = T.StructType([*POST_LOG.fields, T.StructField("snapshot_id", T.LongType()), T.StructField("fetched_at", T.TimestampType()),
                        T.StructField("comments", ITEMS), T.StructField("since", T.TimestampType())])


def arrivals(threads: DataFrame, posts: DataFrame) -> DataFrame:
    """Streamed posts, and thread snapshots cut to their first top-level comments, as one stream; a post has no ``snapshot_id``."""
    landed = threads.where("snapshot_id is not null").select(
        F.coalesce("post_id", F.lit("")).alias("post_id"), "snapshot_id", "fetched_at", top_level_comments().cast(ITEMS).alias("comments"))
    return posts.where("post_id is not null").select("post_id").unionByName(landed, allowMissingColumns=True)


def meet_posts(batch: DataFrame, root: str, batch_id: int, patience_seconds: float) -> tuple[DataFrame, DataFrame]:
    """Let the threads of a batch of :func:`arrivals`, and those that wait, meet all posts that have come.

    Returns the threads, and one ``decision`` for each post that they belong to.
    Those that wait on are kept under ``root`` for the next batch.
    """
    spark = batch.sparkSession
    common.write_batch(batch.where("snapshot_id is null").select("post_id"), f"{root}/posts", batch_id)
    now = datetime.now(timezone.utc)
    threads = batch.where("snapshot_id is not null").withColumn("since", F.lit(now)).unionByName(
        common.read_latest_batch(spark, f"{root}/waiting", WAITING, before=batch_id))

    asked = threads.groupBy("post_id").agg(F.min("since").alias("since"))
    come = common.read_batches(spark, f"{root}/posts", POST_LOG).join(asked, "post_id", "left_semi").select("post_id", F.lit(True).alias("known"))
    decision = (F.when(F.col("known"), PASS)
                .when(F.col("since") <= F.lit(now - timedelta(seconds=patience_seconds)), GIVE_UP).otherwise(WAIT))
    common.write_batch(asked.join(come.distinct(), "post_id", "left").select("post_id", "since", decision.alias("decision")),
                       f"{root}/decisions", batch_id)
    decisions = common.read_latest_batch(spark, f"{root}/decisions", DECISIONS, before=batch_id + 1)

    waiting = decisions.where(F.col("decision") == WAIT).select("post_id", "since")
    common.write_batch(threads.drop("since").join(waiting, "post_id").select(*WAITING.fieldNames()), f"{root}/waiting", batch_id)
    return threads.drop("since"), decisions
