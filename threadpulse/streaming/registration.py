"""Streaming community registration from landed listing snapshots.

Each batch registers the snapshot communities (trimmed, lower-cased) that no
registered name matches in any case -- neither the base table nor a name
registered by an earlier batch. New names are appended at priority 0 to the
batch-partitioned ``registered`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadpulse import schemas
from threadpulse.config import INSERTED
from threadpulse.operators import maintenance
from threadpulse.streaming import common


def communities_table(spark: SparkSession, base: DataFrame, registered_root: str) -> DataFrame:
    """The current communities table: the base rows plus every streamed registration."""
    added = common.read_batches(spark, registered_root, schemas.COMMUNITIES).drop(common.BATCH_COL)
    return base.select("name", "priority").unionByName(added)


def run(spark: SparkSession, landing: str, base: DataFrame, registered_root: str,
        checkpoint: str, fmt: str = "parquet", max_files_per_trigger: int | None = None,
        available_now: bool = True):
    stream = common.read_landing(spark, landing, schemas.LISTING_SNAPSHOTS, fmt, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        earlier = common.before_batch(
            common.read_batches(spark, registered_root, schemas.COMMUNITIES), batch_id)
        current = base.select("name", "priority").unionByName(earlier.drop(common.BATCH_COL))
        _, report = maintenance.insert_communities(current, batch.select(F.col("subreddit").alias("name")))
        new = report.filter(F.col("outcome") == INSERTED).select(
            "name", F.lit(0).cast("long").alias("priority"))
        common.write_batch(new, registered_root, batch_id)

    return common.run_to_completion(stream.select("subreddit"), handle, checkpoint, available_now)
