"""Trend jobs: per-community sentiment means by hour, day, week and month,
their moving averages, the stacked-bar long form and the JSON trend export."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadpulse.functions.timebuckets import SECONDS_PER_DAY
from threadpulse.operators import rollups
from threadpulse.operators import trends as op
from threadpulse.plans.common import REPORT_AS_OF
from threadpulse.session import work_dir
from threadpulse.sources import exports, tables
from threadpulse.timeutil import to_epoch_seconds


def _inputs(spark, tables_dir):
    return tables.comments(spark, tables_dir), tables.posts(spark, tables_dir)


def hourly_sentiment(spark: SparkSession, tables_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Mean sentiment per community and UTC hour over the last 4 days."""
    return op.sentiment_trend(*_inputs(spark, tables_dir), "hour", as_of)


def daily_sentiment(spark: SparkSession, tables_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Mean sentiment per community and UTC day over the last 30 days."""
    return op.sentiment_trend(*_inputs(spark, tables_dir), "day", as_of)


def weekly_sentiment(spark: SparkSession, tables_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Mean sentiment per community and Monday-based UTC week over the last 90 days."""
    return op.sentiment_trend(*_inputs(spark, tables_dir), "week", as_of)


def monthly_sentiment(spark: SparkSession, tables_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Mean sentiment per community and UTC calendar month over the last 365 days."""
    return op.sentiment_trend(*_inputs(spark, tables_dir), "month", as_of)


def hourly_sentiment_ma(spark: SparkSession, tables_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Hourly means with a trailing 12-row moving average."""
    return op.sentiment_trend_ma(*_inputs(spark, tables_dir), "hour", as_of)


def daily_sentiment_ma(spark: SparkSession, tables_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Daily means with a trailing 7-row moving average."""
    return op.sentiment_trend_ma(*_inputs(spark, tables_dir), "day", as_of)


def weekly_sentiment_ma(spark: SparkSession, tables_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Weekly means with a trailing 4-row moving average."""
    return op.sentiment_trend_ma(*_inputs(spark, tables_dir), "week", as_of)


def monthly_sentiment_ma(spark: SparkSession, tables_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Monthly means with a trailing 3-row moving average."""
    return op.sentiment_trend_ma(*_inputs(spark, tables_dir), "month", as_of)


def trend_history(spark: SparkSession, tables_dir: str, as_of: Iterable | None = None,
                  rollup_path: str | None = None) -> DataFrame:
    """All grains as they stood at each time of ``as_of``, by default daily over the last 31 days.

    ``rollup_path`` names a stored hourly rollup; without one it is made first.
    """
    comments, posts = _inputs(spark, tables_dir)
    if as_of is None:
        last = to_epoch_seconds(REPORT_AS_OF)
        as_of = [last - days * SECONDS_PER_DAY for days in range(31)]
    if rollup_path is None:
        rollup_path = tables.write_table(rollups.hourly_rollup(comments, posts), work_dir(spark, "hourly_rollup"))
    found = rollups.trends_from_rollup(spark.read.parquet(rollup_path), comments, posts, as_of, up_to_as_of=True)
    return found.select(F.timestamp_seconds("as_of_s").alias("as_of"), "subreddit_name", "grain",
                        F.timestamp_seconds("bucket_s").alias("bucket"), "n_comments", *op.MEAN_COLUMNS)


def trend_long(spark: SparkSession, tables_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Daily means as one row per community, day and sentiment, for stacked bars."""
    return op.trend_long(daily_sentiment(spark, tables_dir, as_of))


def trend_report(spark: SparkSession, tables_dir: str, as_of=REPORT_AS_OF,
                 output_path: str | None = None) -> DataFrame:
    """Dashboard export: every grain of every community, with moving averages,
    written as JSON records that keep null fields; returns the records read back."""
    report = op.in_chronological_order(op.trend_report(*_inputs(spark, tables_dir), as_of),
                                       ("subreddit_name", "grain"))
    path = output_path or work_dir(spark, "trend_report")
    exports.write_json_records(report, path)
    return exports.read_json_records(spark, path, report.schema)
