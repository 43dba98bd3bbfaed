"""Insert-only maintenance of the stored tables, as set operations.

Each insert takes the current table and the candidate rows and returns a
report with one outcome per candidate -- ``inserted``, ``duplicate_key``,
``missing_parent`` or ``null_field`` -- from which the rows to append and the
rows to quarantine are selected. Key checks are joins against one row per key,
never per-row lookups. "First insertable appearance wins" is decided by a per-key minimum
(a partial aggregate), so a post listed in thousands of snapshots costs one
row per map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadpulse import schemas
from threadpulse.config import DUPLICATE_KEY, INSERTED, MISSING_PARENT, NULL_FIELD, SCORE_COLUMNS
from threadpulse.operators.threads import admitted_items
from threadpulse.sources.snapshots import flatten_listings


def _any_null(cols) -> F.Column:
    out = F.lit(False)
    for c in cols:
        out = out | F.col(c).isNull()
    return out


def _flag(keys: DataFrame, key_cols, name: str) -> DataFrame:
    return keys.select(*key_cols).distinct().withColumn(name, F.lit(True))


def _with_outcome(items: DataFrame, key: str, parent: str, required: list[str], order_cols: list[str],
                  stored: DataFrame, parents: DataFrame) -> DataFrame:
    """``items`` with their ``outcome`` when inserted one by one in ``order_cols`` order.

    Only an insertable item takes its key: one that is complete and whose
    ``parent`` exists. The first of them is found from ids alone, so text
    columns stay out of that shuffle.
    """
    order = F.struct(*order_cols)
    first = (items.filter(~_any_null(required)).select(*{key, parent, *order_cols})
             .join(parents, parent, "left_semi")
             .groupBy(key).agg(F.min(order).alias("_first")))
    outcome = (F.when(_any_null(required), F.lit(NULL_FIELD))
               .when(F.coalesce(F.col("_stored"), F.lit(False)) | (order > F.col("_first")), F.lit(DUPLICATE_KEY))
               .when(F.col("_parent").isNull(), F.lit(MISSING_PARENT))
               .otherwise(F.lit(INSERTED)))
    return (items.join(first, key, "left")
            .join(_flag(stored, [key], "_stored"), key, "left")
            .join(_flag(parents, [parent], "_parent"), parent, "left")
            .withColumn("outcome", outcome))


def insert_communities(communities: DataFrame, candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Register candidate names (trimmed, lower-cased) not yet registered under
    any case. Returns (next communities table, report of candidate outcomes)."""
    cand = (candidates.select(F.lower(F.trim(F.col("name"))).alias("name"))
            .filter(F.col("name").isNotNull()).distinct())
    registered = _flag(communities.select(F.lower("name").alias("name")), ["name"], "_known")
    report = (cand.join(registered, "name", "left")
              .select("name", F.when(F.col("_known"), F.lit(DUPLICATE_KEY))
                      .otherwise(F.lit(INSERTED)).alias("outcome")))
    new_rows = report.filter(F.col("outcome") == INSERTED).select(
        "name", F.lit(0).cast("long").alias("priority"))
    return communities.select("name", "priority").unionByName(new_rows), report


def post_columns(post_id, title, author, score, created_utc, fetch_type, subreddit) -> list:
    """A listed item as stored-post columns: ids, text, community and type
    lower-cased, a missing author as ``none``, time truncated to seconds."""
    epoch = created_utc.cast("long")
    return [F.lower(post_id).alias("post_id"), F.lower(title).alias("title"),
            F.lower(F.coalesce(author, F.lit("none"))).alias("author"),
            score.alias("score"), epoch.alias("created_utc"),
            F.timestamp_seconds(epoch).alias("created_datetime"),
            F.lower(fetch_type).alias("fetch_type"), F.lower(subreddit).alias("subreddit_name")]


def listing_post_candidates(listing_snapshots: DataFrame) -> DataFrame:
    """Every listed item projected to stored-post columns (see :func:`post_columns`)."""
    return flatten_listings(listing_snapshots).select(
        "snapshot_id", "fetched_at", "listing_rank",
        *post_columns(F.col("post_id"), F.col("title"), F.col("author"), F.col("score"),
                      F.col("created_utc"), F.col("fetch_type"), F.col("subreddit")))


def walked_posts(picks: DataFrame) -> DataFrame:
    """Posts picked by a balanced walk, as stored-post columns plus the walk's
    fetched_at and pick."""
    item = F.col("item")
    return picks.select(
        "fetched_at", "pick",
        *post_columns(F.col("post_id"), item["title"], item["author"], item["score"],
                      item["created_utc"], F.col("fetch_type"), F.col("subreddit_name")))


def insert_listing_posts(listing_snapshots: DataFrame, communities: DataFrame,
                         posts: DataFrame) -> DataFrame:
    """Outcome of inserting every listed item, taken in (fetched_at,
    snapshot_id, listing_rank) order; the first insertable appearance of an id wins."""
    return _with_outcome(
        listing_post_candidates(listing_snapshots), "post_id", "subreddit_name",
        ["post_id", "title", "score", "created_utc"], ["fetched_at", "snapshot_id", "listing_rank"],
        posts, communities.select(F.lower("name").alias("subreddit_name")),
    ).select("snapshot_id", "listing_rank", "post_id", "title", "author", "score",
             "created_utc", "created_datetime", "fetch_type", "subreddit_name", "outcome")


def inserted_posts(report: DataFrame) -> DataFrame:
    """Rows of an insert report that become stored posts."""
    return report.filter(F.col("outcome") == INSERTED).select(
        *[f.name for f in schemas.POSTS.fields])


def thread_comment_candidates(thread_snapshots: DataFrame) -> DataFrame:
    """Admitted thread items projected to stored-comment columns, text as landed."""
    epoch = F.col("created_utc").cast("long")
    return admitted_items(thread_snapshots).select(
        "snapshot_id", "fetched_at", "position", "comment_id", "post_id", "author", "body",
        "score", epoch.alias("created_utc"), F.timestamp_seconds(epoch).alias("created_datetime"))


def insert_thread_comments(thread_snapshots: DataFrame, comments: DataFrame,
                           known_posts: DataFrame) -> DataFrame:
    """Outcome of inserting every admitted thread comment, taken in
    (fetched_at, snapshot_id, position) order. ``known_posts`` holds the ids of
    stored posts plus posts inserted in the same run."""
    return _with_outcome(
        thread_comment_candidates(thread_snapshots), "comment_id", "post_id",
        ["comment_id", "post_id", "body", "score", "created_utc"], ["fetched_at", "snapshot_id", "position"],
        comments, known_posts.select("post_id"),
    ).select("snapshot_id", "position", "comment_id", "post_id", "author", "body",
             "score", "created_utc", "created_datetime", "outcome")


def inserted_comments(report: DataFrame) -> DataFrame:
    """Rows of an insert report that become stored comments, sentiment unset."""
    unset = {c: F.lit(None).cast("double") for c in SCORE_COLUMNS}
    return (report.filter(F.col("outcome") == INSERTED)
            .withColumns({**unset, "pred_label": F.lit(None).cast("string")})
            .select(*[f.name for f in schemas.COMMENTS.fields]))


def delete_communities(communities: DataFrame, posts: DataFrame, comments: DataFrame,
                       names: DataFrame, cascade: bool = False):
    """Delete the requested names (column ``name``, matched exactly).

    A community that still has posts is blocked unless ``cascade``, which also
    removes its posts and their comments. Returns (report, next communities,
    next posts, next comments); posts and comments change only under cascade.
    Comments are counted per post (combined map-side) and only the requested
    communities' posts are joined, so a busy thread is one row in the join.
    """
    requested = names.select("name").distinct()
    wanted = requested.select(F.lower("name").alias("subreddit_name")).distinct()
    wanted_posts = posts.select("post_id", "subreddit_name").join(wanted, "subreddit_name", "left_semi")
    counts = wanted_posts.groupBy("subreddit_name").agg(F.count(F.lit(1)).alias("n_posts"))
    per_post = comments.groupBy("post_id").agg(F.count(F.lit(1)).alias("n"))
    comment_counts = (per_post.join(wanted_posts, "post_id")
                      .groupBy("subreddit_name").agg(F.sum("n").alias("n_comments")))
    reg = _flag(communities, ["name"], "_registered")
    status = (requested.join(reg, "name", "left")
              .withColumn("subreddit_name", F.lower("name"))
              .join(counts, "subreddit_name", "left")
              .join(comment_counts, "subreddit_name", "left"))
    has_posts = F.coalesce(F.col("n_posts"), F.lit(0)) > 0
    outcome = (F.when(F.col("_registered").isNull(), F.lit("absent"))
               .when(has_posts & F.lit(not cascade), F.lit("blocked"))
               .otherwise(F.lit("deleted")))
    removed = F.lit(cascade) & (outcome == "deleted")
    report = status.select(
        "name", outcome.alias("outcome"),
        F.when(removed, F.coalesce(F.col("n_posts"), F.lit(0))).otherwise(0).cast("long").alias("posts_removed"),
        F.when(removed, F.coalesce(F.col("n_comments"), F.lit(0))).otherwise(0).cast("long")
        .alias("comments_removed"))
    deleted = report.filter(F.col("outcome") == "deleted").select("name")
    next_communities = communities.join(deleted, "name", "left_anti")
    if not cascade:
        return report, next_communities, posts, comments
    gone = deleted.select(F.lower("name").alias("subreddit_name")).distinct()
    next_posts = posts.join(gone, "subreddit_name", "left_anti")
    gone_posts = posts.join(gone, "subreddit_name", "left_semi").select("post_id")
    next_comments = comments.join(gone_posts, "post_id", "left_anti")
    return report, next_communities, next_posts, next_comments


def processed_post_rows(processed_posts: DataFrame) -> DataFrame:
    """Processed posts mapped to stored-post columns."""
    return processed_posts.select(
        "post_id", "title", "author", "score", "created_utc",
        F.col("created_ts").alias("created_datetime"), "fetch_type",
        F.col("subreddit").alias("subreddit_name"))


def processed_comment_rows(processed_comments: DataFrame) -> DataFrame:
    """Processed comments mapped to stored-comment columns, sentiment unset."""
    return processed_comments.select(
        "comment_id", "post_id", "author", "body", "score", "created_utc",
        F.col("created_ts").alias("created_datetime"))


def load_processed(processed_posts: DataFrame, processed_comments: DataFrame,
                   communities: DataFrame, posts: DataFrame, comments: DataFrame):
    """Outcomes of loading processed exports, posts first. Returns
    (post report, comment report); each has the stored columns and ``outcome``."""
    p = processed_post_rows(processed_posts)
    p_required = ["post_id", "title", "author", "score", "created_utc", "fetch_type", "subreddit_name"]
    p = (p.join(_flag(posts, ["post_id"], "_stored"), "post_id", "left")
         .join(_flag(communities.select(F.lower("name").alias("_community")), ["_community"], "_registered"),
               F.lower(F.col("subreddit_name")) == F.col("_community"), "left"))
    p_outcome = (F.when(_any_null(p_required), F.lit(NULL_FIELD))
                 .when(F.col("_stored").isNotNull(), F.lit(DUPLICATE_KEY))
                 .when(F.col("_registered").isNull(), F.lit(MISSING_PARENT))
                 .otherwise(F.lit(INSERTED)))
    post_report = p.select(*[f.name for f in schemas.POSTS.fields], p_outcome.alias("outcome"))

    known = posts.select("post_id").unionByName(
        post_report.filter(F.col("outcome") == INSERTED).select("post_id"))
    c = processed_comment_rows(processed_comments)
    c_required = ["comment_id", "post_id", "author", "body", "score", "created_utc"]
    c = (c.join(_flag(comments, ["comment_id"], "_stored"), "comment_id", "left")
         .join(_flag(known, ["post_id"], "_parent"), "post_id", "left"))
    c_outcome = (F.when(_any_null(c_required), F.lit(NULL_FIELD))
                 .when(F.col("_stored").isNotNull(), F.lit(DUPLICATE_KEY))
                 .when(F.col("_parent").isNull(), F.lit(MISSING_PARENT))
                 .otherwise(F.lit(INSERTED)))
    comment_report = c.select("comment_id", "post_id", "author", "body", "score", "created_utc",
                              "created_datetime", c_outcome.alias("outcome"))
    return post_report, comment_report


def load_report(post_report: DataFrame, comment_report: DataFrame) -> DataFrame:
    """One row per processed row: target table, id, outcome."""
    return (post_report.select(F.lit("posts").alias("target"), F.col("post_id").alias("id"), "outcome")
            .unionByName(comment_report.select(F.lit("comments").alias("target"),
                                               F.col("comment_id").alias("id"), "outcome")))
