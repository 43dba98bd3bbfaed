"""Legacy cleaning: de-duplication survivor, CSV round trip, malformed numbers."""

from __future__ import annotations

import os

from threadpulse import schemas
from threadpulse.operators import cleaning
from threadpulse.sources import legacy_csv


def _raw_posts(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW_POSTS)


def _post(pid, score=1, utc=100, title="t", selftext="s"):
    return (pid, " Sub ", title, "author ", score, 2, utc, selftext, "hot", 3, 4)


def test_ids_are_trimmed_before_keeping_one_row(spark):
    raw = _raw_posts(spark, [_post(" a", utc=200), _post("a", utc=100), _post(None), _post("a", utc=None)])
    rows = cleaning.normalize_posts(raw).collect()
    assert len(rows) == 1
    assert (rows[0]["post_id"], rows[0]["created_utc"], rows[0]["subreddit"], rows[0]["author"]) == (
        "a", 100, "sub", "author")
    assert rows[0]["created_time"] == "00:01"


def test_survivor_is_lowest_score_then_text_with_nulls_last(spark):
    raw = _raw_posts(spark, [_post("x", score=None), _post("x", score=5, title="b"),
                             _post("x", score=5, title="a")])
    row = cleaning.normalize_posts(raw).first()
    assert (row["score"], row["title"]) == (5, "a")


def test_processed_csv_reads_back_value_for_value(spark, scratch_dir):
    # Made-up text for the test: quotes, newlines, edge spaces, an empty string and a null.
    raw = spark.createDataFrame([
        ("c1", "p", "t3_p", "u", 'He said "hi",\nthen left', 1, 100, 0, 0),
        ("c2", "p", "t3_p", "u", "  ", 2, 200, 0, 0),
        ("c3", "p", None, None, None, None, None, None, None),
        ("c4", "p", "t3_p", "u", "café é", 3, 300, 1, 1),
    ], schemas.RAW_COMMENTS)
    processed = cleaning.normalize_comments(raw)
    path = legacy_csv.new_run_path(os.path.join(scratch_dir, "processed"))
    legacy_csv.write_csv(processed, path)
    back = legacy_csv.read_processed_comments(spark, path)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, processed.collect()))
    by_id = {r["comment_id"]: r for r in back.collect()}
    assert by_id["c1"]["body"] == "he said 'hi', then left"
    assert by_id["c2"]["body"] == "" and by_id["c2"]["body_len_words"] == 0
    assert by_id["c3"]["body"] is None and by_id["c3"]["num_urls"] is None
    assert by_id["c4"]["body"] == "caf " and by_id["c4"]["body_len_chars"] == 4


def test_raw_csv_keeps_quoted_newlines_and_nulls_malformed_numbers(spark, scratch_dir):
    path = os.path.join(scratch_dir, "raw.csv")
    with open(path, "w") as fh:
        fh.write("comment_id,post_id,parent_id,author,body,score,created_utc,author_comment_karma,"
                 "author_link_karma\n")
        fh.write('c1,p1,t3_p1,u,"line one\nline ""two""",oops,100,99999999999,1\n')
    row = legacy_csv.read_raw_comments(spark, path).first()
    assert row["body"] == 'line one\nline "two"'
    assert row["score"] is None and row["author_comment_karma"] == 99999999999


def test_preview_keeps_repeats_once(spark):
    raw = _raw_posts(spark, [_post(" p", selftext="é" * 150), _post(" p", selftext="é" * 150),
                             _post("q", utc=None, selftext=None)])
    rows = {r["post_id"]: r for r in cleaning.post_preview(raw, 1_000).collect()}
    assert len(rows) == 2 and len(rows["p"]["preview"]) == 100
    assert rows["p"]["age_seconds"] == 900 and rows["q"]["age_seconds"] is None


def test_raw_post_csv_to_processed_csv(spark, scratch_dir):
    path = os.path.join(scratch_dir, "raw_posts.csv")
    # Made-up export rows for the test: a padded duplicate id, a quoted title with a comma and a
    # newline, a malformed score and a row without an id.
    with open(path, "w") as fh:
        fh.write("post_id,subreddit,title,author,score,num_comments,created_utc,selftext,fetch_type,"
                 "author_comment_karma,author_link_karma\n")
        fh.write('" abc",  MyCom ,"Big ""News"", today\nreally",bob ,12,3,1700000000,,hot,1,2\n')
        fh.write('abc,mycom,Later copy,bob,5,3,1700000500,text,hot,1,2\n')
        fh.write('xyz,other,Title,amy,oops,1,1700000100,"café time",top,,\n')
        fh.write(',other,No id,amy,1,1,1700000100,,top,,\n')
    processed = cleaning.normalize_posts(legacy_csv.read_raw_posts(spark, path))
    out = legacy_csv.new_run_path(os.path.join(scratch_dir, "processed_posts"))
    legacy_csv.write_csv(processed, out)
    rows = {r["post_id"]: r for r in legacy_csv.read_processed_posts(spark, out).collect()}
    assert set(rows) == {"abc", "xyz"}
    assert rows["abc"]["title"] == "big 'news', today really" and rows["abc"]["subreddit"] == "mycom"
    assert rows["abc"]["selftext"] is None and rows["abc"]["author"] == "bob"
    assert rows["xyz"]["score"] is None and rows["xyz"]["selftext"] == "caf time"
    assert rows["xyz"]["created_time"] == "22:15"


def test_raw_numbers_may_follow_a_space(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "raw")
    os.makedirs(folder)
    names = legacy_csv.schemas.RAW_COMMENTS.fieldNames()
    with open(os.path.join(folder, "part.csv"), "w") as out:
        out.write(",".join(names) + "\n" + ", ".join("12" if n == "score" else '"x, y"' if n == "body" else "1" for n in names) + "\n")
    row = legacy_csv.read_raw_comments(spark, folder).first()
    assert row["score"] == 12 and row["body"] == "x, y"
