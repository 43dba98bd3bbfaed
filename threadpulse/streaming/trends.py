"""Streaming sentiment trends at every grain, current after each batch.

The state is one table of additive sums per community and hour, which answers
all grains. A batch adds its own sums to the last version and writes the next
one, so reading the current table and keeping it cost the same however many
batches there were. Comments whose post is not stored yet are kept in the same
version as sums per post and hour, and join their community once the post is
there; the posts table is looked up anew in each batch.

A comment counts once: ids are remembered for ``REMEMBERED`` of landing time.
There is no watermark on the comment's own time, so a late comment still updates
its old bucket. A replayed batch starts from the version before it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadpulse import schemas
from threadpulse.functions import timebuckets as tb
from threadpulse.operators.rollups import TOTALS, add_up
from threadpulse.operators.trends import all_grain_rows, means_from_sums, post_sums
from threadpulse.streaming import common

#: How long after its first landing a comment that lands again is recognised.
REMEMBERED = "30 days"

SUMS = T.StructType([
    T.StructField("subreddit_name", T.StringType()),
    T.StructField("post_id", T.StringType()),
    T.StructField("hour_s", T.LongType()),
    *[T.StructField(c, T.DoubleType() if c.startswith("sum_") else T.LongType()) for c in TOTALS],
])


def hourly_sums(spark: SparkSession, output_root: str) -> DataFrame:
    """The current rollup: additive sums per community and hour."""
    current = common.read_latest_batch(spark, output_root, SUMS)
    return current.filter(F.col("post_id").isNull()).select("subreddit_name", "hour_s", *TOTALS)


def bucket_table(spark: SparkSession, output_root: str) -> DataFrame:
    """Current means per (community, grain, bucket)."""
    rows = hourly_sums(spark, output_root).select("subreddit_name", *TOTALS, F.inline(all_grain_rows(time="hour_s")))
    return means_from_sums(add_up(rows, "subreddit_name", "grain", "bucket_s")).select(
        "subreddit_name", "grain", F.timestamp_seconds("bucket_s").alias("bucket"),
        "n_comments", "avg_negative", "avg_neutral", "avg_positive")


def run(spark: SparkSession, landing: str, posts: Callable[[], DataFrame], output_root: str, checkpoint: str,
        fmt: str = "parquet", max_files_per_trigger: int | None = None, available_now: bool = True,
        every: str = "1 minute"):
    """Keep the trends of landed comments; ``posts()`` reads the posts table as it is now."""
    landed = common.read_landing(spark, landing, schemas.COMMENTS, fmt, max_files_per_trigger)
    once = (landed.filter(F.col("pred_label").isNotNull())
            .select("*", F.col("_metadata.file_modification_time").alias("landed_at"))
            .withWatermark("landed_at", REMEMBERED).dropDuplicatesWithinWatermark(["comment_id"]))
    hour = F.array(F.struct(F.lit("hour").alias("grain"), tb.bucket_start_seconds("created_utc", "hour").alias("hour_s")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        before = common.read_latest_batch(spark, output_root, SUMS, before=batch_id)
        waiting = before.filter(F.col("post_id").isNotNull()).select("post_id", "hour_s", *TOTALS)
        new = add_up(post_sums(batch, hour, "hour_s").select("post_id", "hour_s", *TOTALS).unionByName(waiting), "post_id", "hour_s")
        found = new.join(posts().select("post_id", "subreddit_name"), "post_id", "left")
        found = found.withColumn("post_id", F.when(F.col("subreddit_name").isNull(), F.col("post_id")))
        kept = before.filter(F.col("post_id").isNull()).unionByName(found.select(before.columns))
        common.write_batch(add_up(kept, "subreddit_name", "post_id", "hour_s").select(*SUMS.fieldNames()), output_root, batch_id)

    return common.run_to_completion(once, handle, checkpoint, available_now, every=every)
