"""Legacy CSV exports: raw posts and comments in, processed tables out.

The reader binds the declared schema (integers as bigint), accepts quoted
multi-line fields with doubled quotes, and turns malformed numbers into null
without dropping the record. Raw exports may have blanks after a separator;
they are skipped, so `` 12`` is a number. The writer uses the same quoting rules, keeps
leading and trailing spaces, and writes null as a lone NUL character so that
an empty string and a null read back as they were written.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from threadpulse import schemas

NULL_TOKEN = "\u0000"

_QUOTING = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv(spark: SparkSession, path: str, schema, null_token: str | None = None,
             skip_leading_spaces: bool = False) -> DataFrame:
    """Read headed CSV files with a declared schema (no inference)."""
    reader = (spark.read.schema(schema).options(**_QUOTING)
              .option("multiLine", "true").option("mode", "PERMISSIVE"))
    if skip_leading_spaces:
        reader = reader.option("ignoreLeadingWhiteSpace", "true")
    if null_token is not None:
        reader = reader.option("nullValue", null_token)
    return reader.csv(path)


def read_raw_posts(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, schemas.RAW_POSTS, skip_leading_spaces=True)


def read_raw_comments(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, schemas.RAW_COMMENTS, skip_leading_spaces=True)


def write_csv(df: DataFrame, path: str) -> str:
    """Write headed CSV that :func:`read_processed` reads back value for value."""
    (df.write.mode("errorifexists").options(**_QUOTING)
     .option("nullValue", NULL_TOKEN).csv(path))
    return path


def new_run_path(output_root: str) -> str:
    """A fresh folder for this run's output under ``output_root``; names sort by time,
    so the newest run replaces earlier ones for readers without deleting them."""
    return f"{output_root.rstrip('/')}/run-{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def read_processed(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a processed table written by :func:`write_csv`."""
    return read_csv(spark, path, schema, null_token=NULL_TOKEN)


def read_processed_posts(spark: SparkSession, path: str) -> DataFrame:
    return read_processed(spark, path, schemas.PROCESSED_POSTS)


def read_processed_comments(spark: SparkSession, path: str) -> DataFrame:
    return read_processed(spark, path, schemas.PROCESSED_COMMENTS)
