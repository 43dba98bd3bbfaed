"""Shared plumbing of the streaming jobs: batch-partitioned tables and runners."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadpulse.sources import landed_records

BATCH_COL = "batch_id"
ATTEMPT_COL = "attempt"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{BATCH_COL}={batch_id}"


def _complete_attempts(spark: SparkSession, pattern: str) -> list[str]:
    """Attempt folders under ``pattern`` that were written to the end."""
    fs, p = _fs_path(spark, f"{pattern}/{ATTEMPT_COL}=*/_SUCCESS")
    return [str(status.getPath().getParent()) for status in (fs.globStatus(p) or [])]


def write_batch(df: DataFrame, root: str, batch_id: int) -> bool:
    """Write one micro-batch's rows to its own partition of ``root``.

    Every attempt has a folder of its own, and readers only see complete ones.
    What a failed attempt left behind therefore neither stops a restart nor
    shows up twice, and a batch that is already complete is left as it is.
    Returns True when rows were written.
    """
    path = batch_path(root, batch_id)
    if _complete_attempts(df.sparkSession, path):
        return False
    df.write.mode("errorifexists").parquet(f"{path}/{ATTEMPT_COL}={uuid.uuid4().hex}")
    return True


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All complete partitions of a batch-partitioned table (with ``batch_id``),
    or an empty frame when nothing was written yet."""
    full = T.StructType(schema.fields + [T.StructField(BATCH_COL, T.LongType(), True)])
    paths = _complete_attempts(spark, f"{root.rstrip('/')}/{BATCH_COL}=*")
    if not paths:
        return spark.createDataFrame([], full)
    return spark.read.schema(full).option("basePath", root).parquet(*paths).select(*full.fieldNames())


def read_latest_batch(spark: SparkSession, root: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """The newest complete partition of a table whose partitions are whole versions,
    of those before batch ``before`` if given; an empty frame when there is none."""
    found = {int(path.rsplit(f"{BATCH_COL}=", 1)[1].split("/")[0]): path
             for path in _complete_attempts(spark, f"{root.rstrip('/')}/{BATCH_COL}=*")}
    usable = [b for b in found if before is None or b < before]
    return spark.read.schema(schema).parquet(found[max(usable)]) if usable else spark.createDataFrame([], schema)


def before_batch(df: DataFrame, batch_id: int) -> DataFrame:
    """Rows written by earlier batches only (replays of this batch excluded)."""
    return df.filter(F.col(BATCH_COL) < F.lit(batch_id))


def latest_by_key(df: DataFrame, keys, order_col: str = BATCH_COL) -> DataFrame:
    """Per key, the row with the greatest ``order_col`` (a partial aggregate)."""
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    return (df.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.col(order_col)).alias("_r"))
            .select(*keys, "_r.*"))


def run_to_completion(stream: DataFrame, handle_batch: Callable[[DataFrame, int], None],
                      checkpoint: str, available_now: bool = True, query_name: str | None = None,
                      every: str = "1 minute"):
    """Start ``stream`` with ``foreachBatch(handle_batch)``; with ``available_now``
    process everything that has landed, then stop; otherwise look for new files
    as often as ``every`` says. Returns the query."""
    writer = stream.writeStream.foreachBatch(handle_batch).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_landing(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A landing folder as a stream with a declared schema.

    From JSON, only records that fit the schema are taken; :func:`landed_rejects`
    streams the others.
    """
    if fmt == "json":
        return landed_records.accepted(_landed_json(spark, path, schema, max_files_per_trigger))
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def _landed_json(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return landed_records.sort_records(reader.load(path).withColumnRenamed("value", "text"), schema)


def landed_rejects(spark: SparkSession, path: str, schema: T.StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed JSON records that do not fit, as a stream of ``text`` and ``outcome`` for a quarantine table."""
    return landed_records.quarantined(_landed_json(spark, path, schema, max_files_per_trigger))
