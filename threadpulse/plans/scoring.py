"""Scoring jobs: label landed logits, merge predictions into the stored
comments, and score comments with a pluggable text scorer."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from threadpulse.functions.model_files import ModelFileScorer, send_model, utf8_bytes
from threadpulse.functions.scorers import LexiconEmotionScorer, LexiconSentimentScorer
from threadpulse.operators import scoring as op
from threadpulse.session import work_dir
from threadpulse.sources import tables


def label_from_logits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probabilities and label for every landed prediction with logits."""
    return op.label_predictions(tables.predictions(spark, tables_dir))


def _write_next_comments(spark, comments_next: DataFrame, out: str) -> DataFrame:
    tables.write_table(comments_next, f"{out}/comments")
    return tables.conform(spark.read.parquet(f"{out}/comments"), comments_next.schema)


def merge_predictions(spark: SparkSession, tables_dir: str,
                      output_path: str | None = None) -> DataFrame:
    """Merge landed logits into the stored comments (latest ``seq`` wins),
    quarantine predictions that change nothing, and write the next comments
    table to a new folder; returns that table read back."""
    out = output_path or work_dir(spark, "merge_predictions")
    comments = tables.comments(spark, tables_dir)
    predictions = tables.predictions(spark, tables_dir)
    tables.write_table(op.rejected_predictions(comments, predictions), f"{out}/quarantine")
    return _write_next_comments(spark, op.merge_predictions(comments, predictions), out)


def score_sentiment(spark: SparkSession, tables_dir: str,
                    scorer_factory: Callable = LexiconSentimentScorer) -> DataFrame:
    """Logits, probabilities and label for every stored comment's raw body."""
    return op.score_sentiment(tables.comments(spark, tables_dir), scorer_factory)


def lexicon_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored comment scored by the lexicon stand-in, entirely in the JVM."""
    return op.lexicon_sentiment(tables.comments(spark, tables_dir))


def score_pending(spark: SparkSession, tables_dir: str,
                  scorer_factory: Callable = LexiconSentimentScorer,
                  output_path: str | None = None) -> DataFrame:
    """Score the unlabelled backlog and write the next comments table with
    those scores merged in; labelled comments are left alone, so a rerun on
    the result changes nothing. Returns the next comments table."""
    out = output_path or work_dir(spark, "score_pending")
    comments = tables.comments(spark, tables_dir)
    scores = op.score_pending(comments, scorer_factory)
    tables.write_table(scores, f"{out}/scores")
    merged = op.merge_scores(comments, spark.read.parquet(f"{out}/scores"))
    return _write_next_comments(spark, merged, out)


def rescore_with_model_file(spark: SparkSession, tables_dir: str, model_path: str,
                            tokenize: Callable[[str], list[int]] = utf8_bytes, max_tokens: int = 512,
                            output_path: str | None = None) -> DataFrame:
    """Run a model file over every stored comment, labelled or not, and write the
    comments table it would give to a new folder; returns that table read back."""
    out = output_path or work_dir(spark, "rescore_with_model_file")
    scorer = ModelFileScorer(send_model(spark, model_path), tokenize, max_tokens)
    return _write_next_comments(spark, op.rescore_comments(tables.comments(spark, tables_dir), lambda: scorer), out)


def score_emotions(spark: SparkSession, tables_dir: str,
                   scorer_factory: Callable = LexiconEmotionScorer) -> DataFrame:
    """One column per emotion label for every stored comment."""
    labels = scorer_factory().labels
    return op.score_emotions(tables.comments(spark, tables_dir), scorer_factory, labels)
