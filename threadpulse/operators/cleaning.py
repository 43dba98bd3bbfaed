"""Legacy cleaning: normalise raw post and comment exports, one row per id.

Each job is one projection pass and one aggregation. De-duplication keeps, per
id, the row that is smallest under a total order (earliest time, lowest score,
then the remaining columns, nulls last) using ``min_by`` in a hash aggregate:
each map task reduces its copies of an id to one row before the shuffle, so
an id repeated millions of times costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadpulse import schemas
from threadpulse.functions import text as tx
from threadpulse.functions import timebuckets as tb
from threadpulse.timeutil import to_epoch_seconds


def _time_columns(epoch="created_utc") -> dict:
    t = F.col(epoch)
    return {
        "created_ts": F.timestamp_seconds(t),
        "created_date": tb.utc_date(t),
        "created_time": tb.utc_hh_mm(t),
    }


def _nulls_last_key(cols) -> F.Column:
    parts = []
    for c in cols:
        parts += [F.col(c).isNull(), F.col(c)]
    return F.struct(*[p.alias(f"k{i}") for i, p in enumerate(parts)])


def keep_first_per_id(df: DataFrame, id_col: str, order_cols) -> DataFrame:
    """One row per non-null ``id_col``: the smallest under ``order_cols`` (nulls
    last), then under every other column, so the survivor is deterministic."""
    rest = [c for c in df.columns if c != id_col and c not in order_cols]
    key = _nulls_last_key(list(order_cols) + rest)
    return (df.filter(F.col(id_col).isNotNull())
            .groupBy(id_col)
            .agg(F.min_by(F.struct(*[c for c in df.columns if c != id_col]), key).alias("_row"))
            .select(id_col, "_row.*")
            .select(*df.columns))


def normalize_posts(raw_posts: DataFrame) -> DataFrame:
    """Processed posts: trimmed ids and author, lower-cased community, bigint
    numbers, UTC time columns, cleaned title and selftext, one row per id."""
    cleaned = raw_posts.select(
        tx.trim_spaces("post_id").alias("post_id"),
        F.lower(tx.trim_spaces("subreddit")).alias("subreddit"),
        tx.clean_text("title").alias("title"),
        tx.trim_spaces("author").alias("author"),
        F.col("score").cast("long").alias("score"),
        F.col("num_comments").cast("long").alias("num_comments"),
        F.col("created_utc").cast("long").alias("created_utc"),
        tx.clean_text("selftext").alias("selftext"),
        F.col("fetch_type"),
        F.col("author_comment_karma").cast("long").alias("author_comment_karma"),
        F.col("author_link_karma").cast("long").alias("author_link_karma"),
    )
    deduped = keep_first_per_id(cleaned, "post_id",
                                ["created_utc", "score", "title", "selftext", "author"])
    return deduped.withColumns(_time_columns()).select(
        *[f.name for f in schemas.PROCESSED_POSTS.fields])


def normalize_comments(raw_comments: DataFrame) -> DataFrame:
    """Processed comments: trimmed ids and author, bigint numbers, cleaned
    body with length, word and link counts, UTC time columns and weekday
    (Sunday = 1), one row per id."""
    cleaned = raw_comments.select(
        tx.trim_spaces("comment_id").alias("comment_id"),
        tx.trim_spaces("post_id").alias("post_id"),
        tx.trim_spaces("parent_id").alias("parent_id"),
        tx.trim_spaces("author").alias("author"),
        tx.clean_text("body").alias("body"),
        F.col("score").cast("long").alias("score"),
        F.col("created_utc").cast("long").alias("created_utc"),
        F.col("author_comment_karma").cast("long").alias("author_comment_karma"),
        F.col("author_link_karma").cast("long").alias("author_link_karma"),
    )
    deduped = keep_first_per_id(cleaned, "comment_id", ["created_utc", "score", "body"])
    return deduped.withColumns({
        **_time_columns(),
        "body_len_chars": F.length("body").cast("int"),
        "body_len_words": tx.word_count("body"),
        "num_urls": tx.url_count("body"),
        "created_dayofweek": tb.utc_day_of_week("created_utc").cast("int"),
    }).select(*[f.name for f in schemas.PROCESSED_COMMENTS.fields])


def post_preview(raw_posts: DataFrame, as_of, n_chars: int = 100) -> DataFrame:
    """Per distinct raw post row with an id: trimmed id, age at ``as_of`` in
    seconds, and the first ``n_chars`` characters of the raw selftext."""
    as_of_epoch = to_epoch_seconds(as_of)
    return (raw_posts.filter(F.col("post_id").isNotNull()).distinct()
            .select(tx.trim_spaces("post_id").alias("post_id"),
                    F.col("created_utc").cast("long").alias("created_utc"),
                    (F.lit(as_of_epoch) - F.col("created_utc")).cast("long").alias("age_seconds"),
                    tx.preview("selftext", n_chars).alias("preview")))


def caps_word_counts(comments: DataFrame) -> DataFrame:
    """Shouted words in each stored comment's raw body."""
    return comments.select("comment_id", "body").select(
        "comment_id", tx.caps_word_count("body").alias("caps_words"))
