"""Legacy cleaning jobs over the raw exports, and text features of comments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadpulse.operators import cleaning as op
from threadpulse.plans.common import REPORT_AS_OF
from threadpulse.session import work_dir
from threadpulse.sources import legacy_csv, tables


def normalize_raw_posts(spark: SparkSession, tables_dir: str,
                        output_root: str | None = None) -> DataFrame:
    """Clean the raw post export, write it as headed CSV in a new run folder
    (which supersedes earlier runs), and return the processed posts read back."""
    processed = op.normalize_posts(tables.raw_posts(spark, tables_dir))
    path = legacy_csv.new_run_path(output_root or work_dir(spark, "processed_posts"))
    legacy_csv.write_csv(processed, path)
    return legacy_csv.read_processed_posts(spark, path)


def normalize_raw_comments(spark: SparkSession, tables_dir: str,
                           output_root: str | None = None) -> DataFrame:
    """Clean the raw comment export, write it as headed CSV in a new run folder,
    and return the processed comments read back."""
    processed = op.normalize_comments(tables.raw_comments(spark, tables_dir))
    path = legacy_csv.new_run_path(output_root or work_dir(spark, "processed_comments"))
    legacy_csv.write_csv(processed, path)
    return legacy_csv.read_processed_comments(spark, path)


def post_preview(spark: SparkSession, tables_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Age and text preview of each exported post."""
    return op.post_preview(tables.raw_posts(spark, tables_dir), as_of)


def caps_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shouted words per stored comment."""
    return op.caps_word_counts(tables.comments(spark, tables_dir))
