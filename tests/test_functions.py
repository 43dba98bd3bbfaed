"""Column helpers: text cleaning and counts, softmax labels, UTC buckets, bins."""

from __future__ import annotations

import datetime as dt

import pytest

from threadpulse.functions import binning, sentiment, text, timebuckets


def _one(spark, col, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(col.alias("out")).first()["out"]


@pytest.mark.parametrize("raw, cleaned", [
    ('  Say "Hi"\n\tNOW ', "say 'hi' now"),
    ("a é b", "a  b"),
    ("", ""),
    (None, None),
    ("x\x0b\x0cy", "x y"),
])
def test_clean_text_order(spark, raw, cleaned):
    assert _one(spark, text.clean_text("v"), raw) == cleaned


@pytest.mark.parametrize("cleaned, words, urls", [
    ("a  b", 2, 0), ("", 0, 0), ("http://a b http://c", 3, 2), (None, None, None),
    ("see https://x.y/z?q=1, and http://", 4, 1),
])
def test_word_and_url_counts(spark, cleaned, words, urls):
    assert _one(spark, text.word_count("v"), cleaned) == words
    assert _one(spark, text.url_count("v"), cleaned) == urls


@pytest.mark.parametrize("raw", [
    "I AM OK", "U.S. A1 123 !!", "WOW!", "", None, "ǅX ABC　DEF​G",
    "NO WAY here", "ÉTÉ été ÆON",
])
def test_caps_words_match_python_isupper(spark, raw):
    expected = sum(1 for tok in (raw or "").split() if len(tok) > 1 and tok.isupper())
    assert _one(spark, text.caps_word_count("v"), raw) == expected


@pytest.mark.parametrize("author, flagged", [
    ("AutoModerator", True), ("not_a_moderator", True), ("ModeratorBot", True),
    ("mod", False), ("mod_tools_bot", False), (None, False),
])
def test_moderator_names(spark, author, flagged):
    assert _one(spark, text.is_moderator_name("v"), author) is flagged


def test_softmax_is_stable_and_labels_first_maximum(spark):
    df = spark.createDataFrame([([0.0, 0.0, 0.0],), ([0.0, 0.0, 1000.0],), ([-1000.0, 5.0, 5.0],),
                                (None,)], "l array<double>")
    rows = df.select(*sentiment.score_columns_from_logits("l")).collect()
    assert rows[0]["negative_score"] == pytest.approx(1 / 3) and rows[0]["pred_label"] == "negative"
    assert rows[1]["positive_score"] == 1.0 and rows[1]["negative_score"] == 0.0
    assert rows[1]["pred_label"] == "positive"
    assert rows[2]["pred_label"] == "neutral"
    assert rows[3]["pred_label"] is None and rows[3]["negative_score"] is None


def test_week_starts_monday_and_weekday_sunday_is_one(spark):
    sunday = int(dt.datetime(2024, 1, 7, 15, 0, tzinfo=dt.timezone.utc).timestamp())
    week = _one(spark, timebuckets.bucket_label(timebuckets.bucket_start_seconds("v", "week"), "week"),
                sunday, "v long")
    assert week == "2024-01-01"
    assert _one(spark, timebuckets.utc_day_of_week("v"), sunday, "v long") == 1


def test_buckets_ignore_session_time_zone(spark):
    t = int(dt.datetime(2025, 3, 31, 23, 30, tzinfo=dt.timezone.utc).timestamp())
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        month = _one(spark, timebuckets.bucket_label(timebuckets.bucket_start_seconds("v", "month"), "month"),
                     t, "v long")
        hour = _one(spark, timebuckets.bucket_label(timebuckets.bucket_start_seconds("v", "hour"), "hour"),
                    t, "v long")
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert month == "2025-03-01"
    assert hour == "2025-03-31 23:00:00"


def test_unit_bins_put_one_in_last_bin_and_keep_null(spark):
    df = spark.createDataFrame([(0.0,), (0.04,), (0.999,), (1.0,), (None,)], "v double")
    assert [r[0] for r in df.select(binning.unit_bin("v", 25)).collect()] == [1, 2, 25, 25, None]


def test_time_of_day_and_date(spark):
    t = int(dt.datetime(2024, 2, 29, 7, 5, 59, tzinfo=dt.timezone.utc).timestamp())
    row = spark.createDataFrame([(t,)], "v long").select(
        timebuckets.utc_hh_mm("v").alias("hm"), timebuckets.utc_date("v").alias("d")).first()
    assert row["hm"] == "07:05" and row["d"] == dt.date(2024, 2, 29)


@pytest.mark.parametrize("cleaned, words, urls", [
    ("a  b", 3, 1), ("", 1, 1), ("http://a b http://c", 3, 3),
])
def test_legacy_compatible_counts(spark, cleaned, words, urls):
    assert _one(spark, text.word_count("v", compat=True), cleaned) == words
    assert _one(spark, text.url_count("v", compat=True), cleaned) == urls
