"""Insert-only table maintenance jobs: register communities, insert listed
posts and admitted thread comments, delete communities, and load the
processed legacy exports. Each writes its report, the rows to append and the
quarantined rejects to fresh folders, never over a table being read."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadpulse.config import INSERTED
from threadpulse.operators import maintenance as op
from threadpulse.plans.cleaning import normalize_raw_comments, normalize_raw_posts
from threadpulse.session import work_dir
from threadpulse.sources import tables


def _persist(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` and continue from the written copy (cuts lineage, and makes
    every later step see exactly the decisions that were recorded)."""
    tables.write_table(df, path)
    return tables.conform(spark.read.parquet(path), df.schema)


def _append_and_quarantine(report: DataFrame, rows: DataFrame, out: str, table: str) -> None:
    rows.write.mode("append").parquet(f"{out}/{table}")
    report.filter(F.col("outcome") != INSERTED).write.mode("append").parquet(f"{out}/quarantine/{table}")


def insert_communities(spark: SparkSession, tables_dir: str,
                       output_path: str | None = None) -> DataFrame:
    """Register every community seen in listing snapshots that is not yet
    registered (lower case, priority 0); returns the next communities table."""
    out = output_path or work_dir(spark, "insert_communities")
    candidates = tables.listing_snapshots(spark, tables_dir).select(F.col("subreddit").alias("name"))
    nxt, report = op.insert_communities(tables.communities(spark, tables_dir), candidates)
    report = _persist(spark, report, f"{out}/report")
    report.filter(F.col("outcome") != INSERTED).write.parquet(f"{out}/quarantine")
    return _persist(spark, nxt, f"{out}/communities")


def _listing_report(spark, tables_dir, out) -> DataFrame:
    report = op.insert_listing_posts(tables.listing_snapshots(spark, tables_dir),
                                     tables.communities(spark, tables_dir),
                                     tables.posts(spark, tables_dir))
    return _persist(spark, report, f"{out}/listing_report")


def insert_listing_posts(spark: SparkSession, tables_dir: str,
                         output_path: str | None = None) -> DataFrame:
    """Insert every listed post, insert-only; appends inserted posts, quarantines
    the rest with their reason, and returns the per-item report."""
    out = output_path or work_dir(spark, "insert_listing_posts")
    report = _listing_report(spark, tables_dir, out)
    _append_and_quarantine(report, op.inserted_posts(report), out, "posts")
    return report


def insert_thread_comments(spark: SparkSession, tables_dir: str,
                           output_path: str | None = None) -> DataFrame:
    """Insert the admitted comments of every thread snapshot, insert-only, with
    unset sentiment; a comment's post may be stored or inserted from the
    listings in the same run. Returns the per-item report."""
    out = output_path or work_dir(spark, "insert_thread_comments")
    listing = _listing_report(spark, tables_dir, out)
    _append_and_quarantine(listing, op.inserted_posts(listing), out, "posts")
    known = tables.posts(spark, tables_dir).select("post_id").unionByName(
        listing.filter(F.col("outcome") == INSERTED).select("post_id"))
    report = op.insert_thread_comments(tables.thread_snapshots(spark, tables_dir),
                                       tables.comments(spark, tables_dir), known)
    report = _persist(spark, report, f"{out}/thread_report")
    _append_and_quarantine(report, op.inserted_comments(report), out, "comments")
    return report


def ingest_snapshots(spark: SparkSession, tables_dir: str, output_path: str | None = None,
                     stored_dir: str | None = None) -> DataFrame:
    """Ingest all landed snapshots and write the complete next ``posts`` and
    ``comments`` tables, with rejects in ``quarantine`` beside them.

    Returns the next posts, each with its number of stored comments and whether
    this run inserted it. The output folder is the ``stored_dir`` of the next
    run; by default the stored tables are those in ``tables_dir``.
    """
    out, stored = output_path or work_dir(spark, "ingest_snapshots"), stored_dir or tables_dir
    posts, comments = tables.posts(spark, stored), tables.comments(spark, stored)
    listed = _persist(spark, op.insert_listing_posts(tables.listing_snapshots(spark, tables_dir),
                                                     tables.communities(spark, tables_dir), posts), f"{out}/listing_report")
    new_posts = op.inserted_posts(listed)
    next_posts = _persist(spark, posts.unionByName(new_posts), tables.table_path(out, "posts"))
    threads = _persist(spark, op.insert_thread_comments(tables.thread_snapshots(spark, tables_dir), comments, next_posts),
                       f"{out}/thread_report")
    next_comments = _persist(spark, comments.unionByName(op.inserted_comments(threads)), tables.table_path(out, "comments"))
    for name, report in (("posts", listed), ("comments", threads)):
        tables.write_table(report.filter(F.col("outcome") != INSERTED), f"{out}/quarantine/{name}")
    counts = next_comments.groupBy("post_id").agg(F.count(F.lit(1)).alias("n_comments"))
    return (next_posts.join(counts, "post_id", "left")
            .join(new_posts.select("post_id", F.lit(True).alias("is_new")), "post_id", "left")
            .select(*next_posts.columns, F.coalesce("n_comments", F.lit(0).cast("long")).alias("n_comments"),
                    F.coalesce("is_new", F.lit(False)).alias("is_new")))


def delete_communities(spark: SparkSession, tables_dir: str, names: Iterable[str] | DataFrame,
                       cascade: bool = False, output_path: str | None = None) -> DataFrame:
    """Delete the named communities; blocked while they have posts unless
    ``cascade``. Writes the next communities table (and, under cascade, the
    next posts and comments tables); returns the per-name report."""
    out = output_path or work_dir(spark, "delete_communities")
    if not isinstance(names, DataFrame):
        names = spark.createDataFrame([(n,) for n in names], "name string")
    report, communities, posts, comments = op.delete_communities(
        tables.communities(spark, tables_dir), tables.posts(spark, tables_dir),
        tables.comments(spark, tables_dir), names, cascade)
    report = _persist(spark, report, f"{out}/report")
    deleted = report.filter(F.col("outcome") == "deleted").select("name")
    tables.write_table(tables.communities(spark, tables_dir).join(deleted, "name", "left_anti"),
                       f"{out}/communities")
    if cascade:
        gone = deleted.select(F.lower("name").alias("subreddit_name"))
        stored_posts = tables.posts(spark, tables_dir)
        tables.write_table(stored_posts.join(gone, "subreddit_name", "left_anti"), f"{out}/posts")
        gone_posts = stored_posts.join(gone, "subreddit_name", "left_semi").select("post_id")
        tables.write_table(tables.comments(spark, tables_dir).join(gone_posts, "post_id", "left_anti"),
                           f"{out}/comments")
    return report


def load_processed_tables(spark: SparkSession, tables_dir: str,
                          output_path: str | None = None) -> DataFrame:
    """Clean both legacy exports, then load them insert-only: posts first,
    comments after (their post may be one just loaded), rejects quarantined.
    Returns one row per processed row with its target table and outcome."""
    out = output_path or work_dir(spark, "load_processed_tables")
    processed_posts = normalize_raw_posts(spark, tables_dir, f"{out}/processed_posts")
    processed_comments = normalize_raw_comments(spark, tables_dir, f"{out}/processed_comments")
    post_report, comment_report = op.load_processed(
        processed_posts, processed_comments, tables.communities(spark, tables_dir),
        tables.posts(spark, tables_dir), tables.comments(spark, tables_dir))
    post_report = _persist(spark, post_report, f"{out}/post_report")
    _append_and_quarantine(post_report, op.inserted_posts(post_report), out, "posts")
    comment_report = _persist(spark, comment_report, f"{out}/comment_report")
    _append_and_quarantine(comment_report, op.inserted_comments(comment_report), out, "comments")
    return op.load_report(post_report, comment_report)


