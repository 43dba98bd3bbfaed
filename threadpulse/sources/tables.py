"""Stored tables kept as Parquet, one folder or file per table.

Reads are lazy and declarative so that Catalyst prunes columns and pushes
filters into the Parquet scan. Columns are cast to the declared types, which
keeps every operator's input stable whatever integer width a writer used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadpulse import schemas


def table_path(tables_dir: str, name: str) -> str:
    """Location of a stored table inside a table folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema) -> DataFrame:
    """Select the declared columns in order, cast to the declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table by name with its declared schema."""
    df = spark.read.parquet(table_path(tables_dir, name))
    schema = schemas.STORED.get(name)
    return conform(df, schema) if schema is not None else df


def communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "communities")


def posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "posts")


def comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "comments")


def predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "predictions")


def listing_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listing_snapshots")


def thread_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "thread_snapshots")


def raw_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_posts")


def raw_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_comments")


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write a table as Parquet. New versions go to new paths, never over a path being read."""
    df.write.mode(mode).parquet(path)
    return path
