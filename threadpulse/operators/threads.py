"""Comment-thread operators: thread shape and the admission of comments.

Both work inside each snapshot row with array functions (filter, slice), so
the per-thread cap needs neither a shuffle nor a window: a thread is already
one row, however large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadpulse.config import TOP_LEVEL_COMMENTS_PER_THREAD
from threadpulse.functions.text import is_moderator_name
from threadpulse.sources.snapshots import distinct_snapshots, top_level_parent


def _is_top_level_comment(item, post_id_col="post_id") -> F.Column:
    return (item["kind"] == "comment") & (item["parent_id"] == top_level_parent(post_id_col))


def thread_shape(thread_snapshots: DataFrame) -> DataFrame:
    """Per distinct snapshot: comments, top-level comments and placeholders."""
    items = F.col("comments")
    return distinct_snapshots(thread_snapshots.select(  # counts, not comments, go through the shuffle
        "snapshot_id", "post_id",
        F.size(F.filter(items, lambda x: x["kind"] == "comment")).cast("long").alias("n_comments"),
        F.size(F.filter(items, lambda x: F.coalesce(_is_top_level_comment(x), F.lit(False))))
        .cast("long").alias("n_top_level"),
        F.size(F.filter(items, lambda x: x["kind"] == "more")).cast("long").alias("n_more"),
    ))


def top_level_comments(cap: int = TOP_LEVEL_COMMENTS_PER_THREAD) -> F.Column:
    """The first ``cap`` top-level comments of a thread row, each with its 1-based ``position``."""
    numbered = F.transform(F.col("comments"),
                           lambda x, i: x.withField("position", (i + 1).cast("long")))
    return F.slice(F.filter(numbered, lambda x: F.coalesce(_is_top_level_comment(x), F.lit(False))), 1, cap)


def admitted_items(thread_snapshots: DataFrame, cap: int = TOP_LEVEL_COMMENTS_PER_THREAD,
                   fields: tuple[str, ...] = ("author", "body", "score", "created_utc")) -> DataFrame:
    """Each thread's admissible comments, one row per item.

    Placeholders and replies go first; the first ``cap`` top-level comments by
    display position are kept; only then are deleted authors and names
    containing ``moderator`` dropped, so a thread can yield fewer than ``cap``.
    Columns: snapshot_id, fetched_at, post_id, position, comment_id and ``fields``.
    Snapshots are cut to these before copies are removed.
    """
    def slim(item):
        return F.struct(item["position"].alias("position"), item["id"].alias("comment_id"), *[item[f].alias(f) for f in fields])

    admitted = F.filter(top_level_comments(cap), lambda x: x["author"].isNotNull() & ~is_moderator_name(x["author"]))
    return (
        distinct_snapshots(thread_snapshots.select("snapshot_id", "fetched_at", "post_id", F.transform(admitted, slim).alias("items")))
        .select("snapshot_id", "fetched_at", "post_id", F.inline("items"))
    )


def admitted_thread_comments(thread_snapshots: DataFrame,
                             cap: int = TOP_LEVEL_COMMENTS_PER_THREAD) -> DataFrame:
    """The admission report: snapshot_id, post_id, position, comment_id, author."""
    return admitted_items(thread_snapshots, cap, ("author",)).select(
        "snapshot_id", "post_id", "position", "comment_id", "author")
