"""The collection cycle and the collect-and-score main loop.

Each cycle is a fresh run over the current tables: admit posts, admit
comments, then score the backlog. Its appended rows and scores are written
to partitions named by the cycle number, and the next cycle reads the base
tables together with everything earlier cycles wrote, so data keeps growing
and trends computed on the current tables stay current.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadpulse import schemas
from threadpulse.functions.scorers import LexiconSentimentScorer
from threadpulse.operators import cycle as op
from threadpulse.operators import maintenance, scoring
from threadpulse.session import work_dir
from threadpulse.sources import tables
from threadpulse.streaming import common


def current_posts(spark, base: DataFrame, root: str) -> DataFrame:
    """Base posts plus the posts earlier cycles admitted."""
    added = common.read_batches(spark, f"{root}/posts", schemas.POSTS).drop(common.BATCH_COL)
    return base.select(*[f.name for f in schemas.POSTS.fields]).unionByName(added)


def stored_comments(spark, base: DataFrame, root: str) -> DataFrame:
    """Base comments plus the comments earlier cycles inserted (scores as stored)."""
    added = common.read_batches(spark, f"{root}/comments", schemas.COMMENTS).drop(common.BATCH_COL)
    return base.select(*[f.name for f in schemas.COMMENTS.fields]).unionByName(added)


def current_comments(spark, base: DataFrame, root: str) -> DataFrame:
    """Stored comments with every cycle's scores merged in."""
    stored = stored_comments(spark, base, root)
    scores = common.read_batches(spark, f"{root}/scores", scoring_schema())
    latest = common.latest_by_key(scores, ["comment_id"]).drop(common.BATCH_COL)
    return scoring.merge_scores(stored, latest)


def scoring_schema():
    """Columns of a cycle's score partitions: the id and the four sentiment columns."""
    return T.StructType([T.StructField("comment_id", T.StringType())] +
                        [f for f in schemas.COMMENTS.fields if f.name in scoring.SCORED_COLUMNS])


def run_cycle(spark: SparkSession, tables_dir: str, root: str, cycle: int,
              scorer_factory: Callable | None = None) -> DataFrame:
    """Run collection cycle ``cycle`` (and scoring when a scorer is given);
    returns its report (cycle, target, id, outcome)."""
    communities = tables.communities(spark, tables_dir)
    posts = current_posts(spark, tables.posts(spark, tables_dir), root)
    comments = stored_comments(spark, tables.comments(spark, tables_dir), root)
    post_report = op.admit_posts(tables.listing_snapshots(spark, tables_dir), communities, posts)
    common.write_batch(post_report, f"{root}/post_report", cycle)
    post_report = common.read_batches(spark, f"{root}/post_report", post_report.schema).filter(
        F.col(common.BATCH_COL) == cycle)
    common.write_batch(maintenance.inserted_posts(post_report), f"{root}/posts", cycle)

    posts = current_posts(spark, tables.posts(spark, tables_dir), root)
    comment_report = op.admit_comments(tables.thread_snapshots(spark, tables_dir), posts, comments)
    common.write_batch(comment_report, f"{root}/comment_report", cycle)
    comment_report = common.read_batches(spark, f"{root}/comment_report", comment_report.schema).filter(
        F.col(common.BATCH_COL) == cycle)
    common.write_batch(maintenance.inserted_comments(comment_report.drop(common.BATCH_COL)),
                       f"{root}/comments", cycle)
    if scorer_factory is not None:
        comments = current_comments(spark, tables.comments(spark, tables_dir), root)
        common.write_batch(scoring.score_pending(comments, scorer_factory), f"{root}/scores", cycle)
    return (post_report.select(F.lit(cycle).cast("long").alias("cycle"), F.lit("posts").alias("target"),
                               F.col("post_id").alias("id"), "outcome")
            .unionByName(comment_report.select(F.lit(cycle).cast("long").alias("cycle"),
                                               F.lit("comments").alias("target"),
                                               F.col("comment_id").alias("id"), "outcome")))


def collect_cycle(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """One collection cycle: visit top-priority communities, admit two unseen
    posts each from their latest balanced listings, then admit the capped
    valid comments of posts that have none. Returns the admission report."""
    root = output_path or work_dir(spark, "collect_cycle")
    return run_cycle(spark, tables_dir, root, 0)


def collect_and_score_loop(spark: SparkSession, tables_dir: str, cycles: int | None = 2,
                           scorer_factory: Callable = LexiconSentimentScorer,
                           output_path: str | None = None) -> DataFrame:
    """The main loop: collection then scoring, cycle after cycle, each over the
    tables as the previous cycles left them. ``cycles=None`` runs forever.
    Returns the current comments table after the last cycle."""
    root = output_path or work_dir(spark, "collect_and_score_loop")
    cycle = 0
    while cycles is None or cycle < cycles:
        run_cycle(spark, tables_dir, root, cycle, scorer_factory)
        cycle += 1
    return current_comments(spark, tables.comments(spark, tables_dir), root)


