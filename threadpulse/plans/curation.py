"""Collector jobs: community tiers and visits, listing order, quota sampling,
landed snapshot flattening and thread admission."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from threadpulse.operators import curation as op
from threadpulse.operators import threads
from threadpulse.session import work_dir
from threadpulse.sources import snapshots, tables


def top_priority_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The communities a collection cycle visits."""
    return op.top_priority_communities(tables.communities(spark, tables_dir))


def community_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each community's data-sufficiency notice."""
    return op.community_status(tables.communities(spark, tables_dir))


def community_priorities(spark: SparkSession, tables_dir: str,
                         output_path: str | None = None) -> DataFrame:
    """Recompute tiers and write the next communities table (name, priority)
    to ``output_path``; returns the tier report read back from what was written."""
    out = output_path or work_dir(spark, "community_priorities")
    report = op.community_priorities(tables.communities(spark, tables_dir),
                                     tables.posts(spark, tables_dir))
    tables.write_table(report, f"{out}/report")
    written = spark.read.parquet(f"{out}/report")
    tables.write_table(written.select("name", "priority"), f"{out}/communities")
    return written


def fetch_type_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rotation listings per community in balancing order."""
    return op.fetch_type_order(tables.communities(spark, tables_dir), tables.posts(spark, tables_dir))


def missing_fetch_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rotation types with no stored post, per registered community."""
    return op.missing_fetch_types(tables.communities(spark, tables_dir),
                                  tables.posts(spark, tables_dir))


def read_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed listing snapshots flattened to one row per listed post; files that do not fit are quarantined."""
    landed = snapshots.read_landed_listings(spark, tables.table_path(tables_dir, "listing_snapshots"), "parquet",
                                            f"{work_dir(spark, 'read_listings')}/quarantine")
    return snapshots.flatten_listings(landed)


def read_threads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed thread snapshots flattened to one row per comment item; files that do not fit are quarantined."""
    landed = snapshots.read_landed_threads(spark, tables.table_path(tables_dir, "thread_snapshots"), "parquet",
                                           f"{work_dir(spark, 'read_threads')}/quarantine")
    return snapshots.flatten_threads(landed)


def listing_head(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` posts of each listing snapshot after the one-year limit."""
    return op.listing_head(tables.listing_snapshots(spark, tables_dir), n)


def unseen_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed posts not yet stored under their community."""
    return op.unseen_posts(tables.listing_snapshots(spark, tables_dir),
                           tables.posts(spark, tables_dir))


def balanced_post_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts each cycle admits per community under the quota."""
    return op.balanced_post_sample(tables.listing_snapshots(spark, tables_dir),
                                   tables.communities(spark, tables_dir),
                                   tables.posts(spark, tables_dir))


def thread_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comments, top-level comments and placeholders per fetched thread."""
    return threads.thread_shape(tables.thread_snapshots(spark, tables_dir))


def admitted_thread_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each thread's admissible comments under the top-level cap."""
    return threads.admitted_thread_comments(tables.thread_snapshots(spark, tables_dir))


def keyword_posts(spark: SparkSession, tables_dir: str, keywords: Iterable[str]) -> DataFrame:
    """Posts whose title mentions any of ``keywords``."""
    return op.keyword_posts(tables.posts(spark, tables_dir), keywords)
