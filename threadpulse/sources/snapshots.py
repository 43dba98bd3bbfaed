"""Landed snapshots from the collector: ranked post listings and comment threads.

A snapshot row holds an array whose order is the listing rank or the display
position. Flattening uses ``posexplode`` so the order becomes data, and runs
after de-duplicating verbatim re-deliveries by ``snapshot_id``. Reading landed
files always uses the declared schema; records or files that do not fit it are
set aside in a quarantine folder instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadpulse import schemas

CORRUPT = "_corrupt_record"

LISTING_REQUIRED = ("snapshot_id", "fetched_at", "subreddit", "fetch_type", "posts")
THREAD_REQUIRED = ("snapshot_id", "fetched_at", "post_id", "comments")


def _fits(required) -> F.Column:
    ok = F.col(CORRUPT).isNull()
    for c in required:
        ok = ok & F.col(c).isNotNull()
    return ok


def read_landed(spark: SparkSession, path: str, schema: T.StructType, required,
                fmt: str = "json", quarantine_path: str | None = None) -> DataFrame:
    """Read landed files with ``schema``; rows of files holding a record that
    does not parse, or lacks a required field, go to ``quarantine_path``
    (with the file name) and are left out of the result.

    JSON is read in permissive mode with a corrupt-record column; for single
    records see :mod:`threadpulse.sources.landed_records`. Parquet files are checked by
    :func:`read_landed_parquet`.
    """
    if fmt == "parquet":
        return read_landed_parquet(spark, path, schema, required, quarantine_path)
    with_corrupt = T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType(), True)])
    raw = (spark.read.schema(with_corrupt).option("mode", "PERMISSIVE")
           .option("columnNameOfCorruptRecord", CORRUPT).json(path))
    raw = raw.withColumn("_source_file", F.input_file_name())
    bad_files = raw.filter(~_fits(required)).select("_source_file").distinct()
    if quarantine_path is not None:
        (raw.join(bad_files, "_source_file", "left_semi")
         .write.mode("append").json(quarantine_path))
    return (raw.join(bad_files, "_source_file", "left_anti")
            .select(*[f.name for f in schema.fields]))


def read_landed_listings(spark: SparkSession, path: str, fmt: str = "json",
                         quarantine_path: str | None = None) -> DataFrame:
    return read_landed(spark, path, schemas.LISTING_SNAPSHOTS, LISTING_REQUIRED, fmt, quarantine_path)


def read_landed_threads(spark: SparkSession, path: str, fmt: str = "json",
                        quarantine_path: str | None = None) -> DataFrame:
    return read_landed(spark, path, schemas.THREAD_SNAPSHOTS, THREAD_REQUIRED, fmt, quarantine_path)


def distinct_snapshots(snapshots: DataFrame) -> DataFrame:
    """One row per ``snapshot_id``; re-delivered copies are identical."""
    return snapshots.dropDuplicates(["snapshot_id"])


def flatten_listings(listing_snapshots: DataFrame) -> DataFrame:
    """One row per listed post with its 1-based ``listing_rank``; fields as landed."""
    return (
        distinct_snapshots(listing_snapshots)
        .select("snapshot_id", "fetched_at", "subreddit", "fetch_type",
                F.posexplode("posts").alias("pos", "item"))
        .select("snapshot_id", "fetched_at", "subreddit", "fetch_type",
                (F.col("pos") + 1).cast("long").alias("listing_rank"),
                F.col("item.id").alias("post_id"), F.col("item.title").alias("title"),
                F.col("item.author").alias("author"), F.col("item.score").alias("score"),
                F.col("item.created_utc").alias("created_utc"))
    )


def top_level_parent(post_id) -> F.Column:
    """Parent id of a top-level comment of the post: ``t3_<post_id>``."""
    p = F.col(post_id) if isinstance(post_id, str) else post_id
    return F.concat(F.lit("t3_"), p)


def flatten_threads(thread_snapshots: DataFrame) -> DataFrame:
    """One row per comment item with its 1-based display ``position`` and
    ``is_top_level``; placeholders are kept."""
    return (
        distinct_snapshots(thread_snapshots)
        .select("snapshot_id", "fetched_at", "post_id",
                F.posexplode("comments").alias("pos", "item"))
        .select("snapshot_id", "fetched_at", "post_id",
                (F.col("pos") + 1).cast("long").alias("position"),
                F.col("item.id").alias("comment_id"), F.col("item.kind").alias("kind"),
                F.col("item.parent_id").alias("parent_id"), F.col("item.author").alias("author"),
                F.col("item.body").alias("body"), F.col("item.score").alias("score"),
                F.col("item.created_utc").alias("created_utc"),
                F.coalesce(F.col("item.parent_id") == top_level_parent("post_id"),
                           F.lit(False)).alias("is_top_level"))
    )


def _file_counts(spark: SparkSession, path: str, schema: T.StructType, required) -> DataFrame:
    """Per landed Parquet file, its rows by the file's own account and those that could be read and are complete."""
    def scan():
        reader = spark.read.schema(schema).option("ignoreCorruptFiles", "true").option("recursiveFileLookup", "true")
        return reader.parquet(path)

    file = F.col("_metadata.file_path").alias("file")
    complete = F.lit(True)
    for c in required:
        complete = complete & F.col(c).isNotNull()
    counted = scan().select(file).groupBy("file").agg(F.count(F.lit(1)).alias("n_rows"))
    read = scan().select(file, complete.alias("complete")).groupBy("file").agg(F.count_if("complete").alias("n_complete"))
    return counted.join(read, "file", "left")


def read_landed_parquet(spark: SparkSession, path: str, schema: T.StructType, required,
                        quarantine_path: str | None = None) -> DataFrame:
    """Rows of the landed Parquet files that fit ``schema``.

    Spark checks each file on the executors: one whose columns have other types,
    that is damaged, or that holds a row without a required field does not fit.
    No row of such a file is returned. ``quarantine_path`` gets its name and the
    reason, with its rows where they can be read; the file stays where it landed.
    """
    landed = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
              .load(path).select(F.col("_metadata.file_path").alias("file")))
    fits = F.coalesce(F.col("n_rows") == F.col("n_complete"), F.lit(False))
    reason = F.when(F.col("n_complete").isNull(), "unreadable").when(~fits, "missing_field")
    # One row for each file; the paths are needed on the driver to plan the next scan anyway.
    files = landed.join(_file_counts(spark, path, schema, required), "file", "left").withColumn("reason", reason).collect()
    bad = [(f["file"], f["reason"]) for f in files if f["reason"]]
    if bad and quarantine_path is not None:
        unread = [b for b in bad if b[1] == "unreadable"]
        spark.createDataFrame(unread, "file string, reason string").write.mode("append").json(quarantine_path)
        readable = [file for file, why in bad if why != "unreadable"]
        if readable:
            (spark.read.schema(schema).parquet(*readable)
             .select("*", F.col("_metadata.file_path").alias("file"), F.lit("missing_field").alias("reason"))
             .write.mode("append").json(quarantine_path))
    good = [f["file"] for f in files if not f["reason"]]
    if not bad:
        return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)
    return spark.read.schema(schema).parquet(*good) if good else spark.createDataFrame([], schema)
