"""Scoring: run a text scorer over comments, turn logits into probabilities
and labels, and merge predictions back into the stored comments.

The scorer runs in ``mapInPandas`` on Arrow batches, built once per task; all
other steps are JVM expressions. The merge keeps, per comment, the prediction
with the greatest ``seq`` via ``max_by`` in a hash aggregate (partial per map
task, so re-scored hot ids cost one row per task), then a single left join.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadpulse.config import SCORE_COLUMNS
from threadpulse.functions.lexicon import lexicon_logits
from threadpulse.functions.sentiment import score_columns_from_logits, softmax

SCORED_COLUMNS = (*SCORE_COLUMNS, "pred_label")


def label_predictions(predictions: DataFrame) -> DataFrame:
    """Each prediction with logits as probabilities and a label, keyed by seq."""
    return (predictions.filter(F.col("logits").isNotNull())
            .select("seq", "comment_id", *score_columns_from_logits("logits")))


def latest_predictions(predictions: DataFrame) -> DataFrame:
    """Per comment, the prediction with the greatest ``seq`` (null logits set aside)."""
    return (predictions.filter(F.col("logits").isNotNull())
            .groupBy("comment_id")
            .agg(F.max_by("logits", "seq").alias("logits"), F.max("seq").alias("seq")))


def rejected_predictions(comments: DataFrame, predictions: DataFrame) -> DataFrame:
    """Predictions that change nothing, with a reason: null logits, or an id
    that names no stored comment."""
    null_logits = predictions.filter(F.col("logits").isNull()).withColumn(
        "reason", F.lit("null_logits"))
    unknown = (predictions.filter(F.col("logits").isNotNull())
               .join(comments.select("comment_id"), "comment_id", "left_anti")
               .withColumn("reason", F.lit("unknown_comment")))
    return null_logits.unionByName(unknown)


def merge_scores(comments: DataFrame, scores: DataFrame) -> DataFrame:
    """Replace the four sentiment columns of comments that have a row in
    ``scores`` (comment_id plus the four columns, one row per id); every
    other column and every other comment is unchanged."""
    s = scores.select("comment_id", *[F.col(c).alias(f"_new_{c}") for c in SCORED_COLUMNS],
                      F.lit(True).alias("_matched"))
    merged = comments.join(s, "comment_id", "left")
    hit = F.coalesce(F.col("_matched"), F.lit(False))
    return merged.select(*[
        F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in SCORED_COLUMNS else F.col(c)
        for c in comments.columns])


def merge_predictions(comments: DataFrame, predictions: DataFrame) -> DataFrame:
    """The next comments table: the latest prediction per comment, as
    probabilities and a label, replaces its sentiment columns. Applying the
    same predictions twice gives the same table."""
    latest = latest_predictions(predictions).select(
        "comment_id", *score_columns_from_logits("logits"))
    return merge_scores(comments, latest)


def score_texts(df: DataFrame, scorer_factory: Callable, id_col: str = "comment_id",
                text_col: str = "body", batch_size: int = 32) -> DataFrame:
    """Logits for every row's text: (id, logits array) via Arrow batches.

    ``scorer_factory()`` is called once per task and must return a callable
    mapping a list of texts to an (n, labels) array. Scoring is CPU-bound, so
    an input with fewer partitions than cores is spread over all of them first.
    """
    schema = T.StructType([T.StructField(id_col, T.StringType()),
                           T.StructField("logits", T.ArrayType(T.DoubleType()))])

    def run(batches):
        scorer = scorer_factory()
        for pdf in batches:
            texts = pdf[text_col].tolist()
            chunks = [np.asarray(scorer(texts[i:i + batch_size]), dtype=float)
                      for i in range(0, len(texts), batch_size)]
            logits = np.concatenate(chunks) if chunks else np.zeros((0, 0))
            yield pd.DataFrame({id_col: pdf[id_col].to_numpy(), "logits": list(logits)})

    return df.select(id_col, text_col).mapInPandas(run, schema)


def score_sentiment(comments: DataFrame, scorer_factory: Callable, batch_size: int = 32) -> DataFrame:
    """Raw logits, probabilities and label for every comment's raw body."""
    return score_texts(comments, scorer_factory, batch_size=batch_size).select(
        "comment_id", "logits", *score_columns_from_logits("logits"))


def rescore_comments(comments: DataFrame, scorer_factory: Callable) -> DataFrame:
    """``comments`` with all four sentiment columns made anew from the raw body.

    Rows pass through the scorer whole, one Arrow batch at a time, so scores need
    no join to find their comment; nothing else changes.
    """
    def run(batches):
        scorer = scorer_factory()
        for batch in batches:
            logits = np.asarray(scorer(batch["body"].to_pylist()), dtype=float) if batch.num_rows else np.zeros((0, 3))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(logits), pa.list_(pa.float64()))],
                                             [*batch.schema.names, "_logits"])

    others = [c for c in comments.columns if c not in SCORED_COLUMNS]
    fields = [T.StructField(f.name, f.dataType, True) for f in comments.select(*others).schema]
    schema = T.StructType([*fields, T.StructField("_logits", T.ArrayType(T.DoubleType()))])
    return (comments.select(*others).mapInArrow(run, schema)
            .select(*others, *score_columns_from_logits("_logits")).select(*comments.columns))


def lexicon_sentiment(comments: DataFrame) -> DataFrame:
    """The lexicon stand-in scorer evaluated as column expressions: logits,
    probabilities and label for every comment's raw body, with no Python."""
    return comments.select("comment_id", "body").select(
        "comment_id", lexicon_logits("body").alias("logits")).select(
        "comment_id", "logits", *score_columns_from_logits("logits"))


def score_pending(comments: DataFrame, scorer_factory: Callable, batch_size: int = 32) -> DataFrame:
    """Scores for the comments that have no label yet (the backlog only)."""
    pending = comments.filter(F.col("pred_label").isNull())
    return score_sentiment(pending, scorer_factory, batch_size).drop("logits")


def score_emotions(comments: DataFrame, scorer_factory: Callable, labels, batch_size: int = 32) -> DataFrame:
    """One row per comment and one probability column per emotion label,
    from a many-label scorer's logits (softmax over the labels)."""
    scored = score_texts(comments, scorer_factory, batch_size=batch_size)
    probs = softmax("logits")
    return scored.select("comment_id", *[F.element_at(probs, i + 1).alias(label)
                                         for i, label in enumerate(labels)])
