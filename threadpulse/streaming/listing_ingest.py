"""Streaming post admission from landed listing snapshots.

Each batch runs the collector's balanced walk over its snapshots against the
posts stored so far (the base table plus posts admitted by earlier batches),
so a cycle whose snapshots land in several batches still admits at most the
quota: every pick is logged per (cycle, community), and a later batch walks
only the quota that earlier batches left (a rejected pick uses quota too).
Admitted items become stored posts unless their id is already stored under
another community or a required field is missing; every pick, rejected or
not, is recorded with its outcome in the admissions log.
Cycles inside one micro-batch are walked side by side, so when two walks
pick the same post the earliest cycle keeps it and the later walk records a
duplicate (it admits one post fewer rather than admitting a post twice).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadpulse import schemas
from threadpulse.config import DUPLICATE_KEY, INSERTED, NULL_FIELD, POSTS_PER_COMMUNITY_PER_CYCLE
from threadpulse.operators import curation, maintenance
from threadpulse.streaming import common

ADMISSIONS = T.StructType([
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("subreddit_name", T.StringType()),
    T.StructField("pick", T.IntegerType()),
    T.StructField("post_id", T.StringType()),
    T.StructField("outcome", T.StringType()),
])


def admitted_posts(spark: SparkSession, admitted_root: str) -> DataFrame:
    """Every post the stream has admitted so far."""
    return common.read_batches(spark, admitted_root, schemas.POSTS).drop(common.BATCH_COL)


def posts_table(spark: SparkSession, base: DataFrame, admitted_root: str) -> DataFrame:
    """Stored posts: the base table plus every streamed admission."""
    return base.select(*[f.name for f in schemas.POSTS.fields]).unionByName(
        admitted_posts(spark, admitted_root))


def run(spark: SparkSession, landing: str, communities: DataFrame, base_posts: DataFrame,
        output_root: str, checkpoint: str, fmt: str = "parquet",
        quota: int = POSTS_PER_COMMUNITY_PER_CYCLE, max_files_per_trigger: int | None = None,
        available_now: bool = True):
    admitted_root = f"{output_root}/posts"
    log_root = f"{output_root}/admissions"
    stream = common.read_landing(spark, landing, schemas.LISTING_SNAPSHOTS, fmt, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        earlier = common.before_batch(common.read_batches(spark, admitted_root, schemas.POSTS), batch_id)
        stored = base_posts.select(*[f.name for f in schemas.POSTS.fields]).unionByName(
            earlier.drop(common.BATCH_COL))
        used = (common.before_batch(common.read_batches(spark, log_root, ADMISSIONS), batch_id)
                .groupBy("fetched_at", "subreddit_name").agg(F.count(F.lit(1)).alias("_used")))
        batch = batch.persist()
        picks = (curation.balanced_walk(batch, communities, stored, quota)
                 .join(used, ["fetched_at", "subreddit_name"], "left")
                 .filter(F.col("pick") <= F.lit(quota) - F.coalesce(F.col("_used"), F.lit(0)))
                 .drop("_used"))
        rows = maintenance.walked_posts(picks)
        taken = stored.select("post_id").distinct().withColumn("_taken", F.lit(True))
        first_claim = Window.partitionBy("post_id").orderBy("fetched_at", "subreddit_name", "pick")
        rows = (rows.join(taken, "post_id", "left")
                .withColumn("_claim", F.row_number().over(first_claim)))
        outcome = (F.when(F.col("post_id").isNull() | F.col("title").isNull() | F.col("score").isNull() | F.col("created_utc").isNull(),
                          F.lit(NULL_FIELD))
                   .when(F.col("_taken").isNotNull() | (F.col("_claim") > 1), F.lit(DUPLICATE_KEY))
                   .otherwise(F.lit(INSERTED)))
        decided = rows.withColumn("outcome", outcome).persist()
        common.write_batch(decided.select(*[f.name for f in ADMISSIONS.fields]), log_root, batch_id)
        common.write_batch(decided.filter(F.col("outcome") == INSERTED)
                           .select(*[f.name for f in schemas.POSTS.fields]), admitted_root, batch_id)
        decided.unpersist()
        batch.unpersist()

    return common.run_to_completion(stream, handle, checkpoint, available_now)
