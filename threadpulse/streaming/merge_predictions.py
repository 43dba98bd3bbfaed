"""Streaming merge of landed scorer output into the stored comments.

A stateful aggregation keeps, per comment id, the logits of the greatest
``seq`` seen so far (Spark's state store, checkpointed), so a newer
prediction wins even if it lands before an older one. Each batch's updated
keys are written to their batch partition; the current comments table is
the stored comments with the latest prediction per id merged in. Predictions
that no stored comment has the id of are also written to a folder of their own
in each batch. Rows with null logits are set aside by a second, stateless
file-sink query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadpulse import schemas
from threadpulse.functions.sentiment import score_columns_from_logits
from threadpulse.operators import scoring
from threadpulse.streaming import common

LATEST = T.StructType([
    T.StructField("comment_id", T.StringType()),
    T.StructField("logits", T.ArrayType(T.DoubleType())),
    T.StructField("seq", T.LongType()),
])


def current_comments(spark: SparkSession, base_comments: DataFrame, output_root: str) -> DataFrame:
    """Stored comments with the latest streamed prediction per id merged in."""
    latest = common.latest_by_key(
        common.read_batches(spark, f"{output_root}/latest", LATEST), ["comment_id"], "seq")
    scores = latest.select("comment_id", *score_columns_from_logits("logits"))
    return scoring.merge_scores(base_comments, scores)


def unknown_predictions(spark: SparkSession, base_comments: DataFrame, output_root: str) -> DataFrame:
    """Predictions set aside for their id that still name no stored comment (they change nothing)."""
    unknown = common.read_batches(spark, f"{output_root}/unknown_ids", LATEST)
    return unknown.join(base_comments.select("comment_id"), "comment_id", "left_anti")


def run(spark: SparkSession, landing: str, base_comments: DataFrame, output_root: str, checkpoint: str,
        fmt: str = "parquet", max_files_per_trigger: int | None = None, available_now: bool = True):
    stream = common.read_landing(spark, landing, schemas.PREDICTIONS, fmt, max_files_per_trigger)
    set_aside = (stream.filter(F.col("logits").isNull()).writeStream.format("parquet")
                 .option("path", f"{output_root}/null_logits")
                 .option("checkpointLocation", f"{checkpoint}/null_logits"))
    set_aside = set_aside.trigger(availableNow=True) if available_now else set_aside
    aside_query = set_aside.start()
    latest = (stream.filter(F.col("logits").isNotNull())
              .groupBy("comment_id")
              .agg(F.max_by("logits", "seq").alias("logits"), F.max("seq").alias("seq")))

    def handle(updated: DataFrame, batch_id: int) -> None:
        common.write_batch(updated.select("comment_id", "logits", "seq"),
                           f"{output_root}/latest", batch_id)
        stored = common.read_batches(spark, f"{output_root}/latest", LATEST).filter(F.col(common.BATCH_COL) == batch_id)
        unknown = stored.drop(common.BATCH_COL).join(base_comments.select("comment_id"), "comment_id", "left_anti")
        common.write_batch(unknown, f"{output_root}/unknown_ids", batch_id)

    writer = (latest.writeStream.outputMode("update").foreachBatch(handle)
              .option("checkpointLocation", f"{checkpoint}/latest"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
        aside_query.awaitTermination()
    return query
