"""Streaming scoring of newly stored comments.

Stateless: each landed comment without a label is scored by the pluggable
scorer (Arrow batches, one scorer per task) and its probabilities and label
are appended through Spark's checkpointed file sink, which commits each
batch exactly once, so a restart resumes where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from threadpulse import schemas
from threadpulse.functions.scorers import LexiconSentimentScorer
from threadpulse.operators import scoring
from threadpulse.streaming import common


def run(spark: SparkSession, landing: str, output_path: str, checkpoint: str,
        scorer_factory: Callable = LexiconSentimentScorer, fmt: str = "parquet",
        max_files_per_trigger: int | None = None, available_now: bool = True):
    stream = common.read_landing(spark, landing, schemas.COMMENTS, fmt, max_files_per_trigger)
    scored = scoring.score_pending(stream.filter(F.col("pred_label").isNull()), scorer_factory)
    writer = (scored.writeStream.format("parquet").option("path", output_path)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
