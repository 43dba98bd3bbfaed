"""Landed-file readers and the JSON export."""

from __future__ import annotations

import glob
import json
import os

from threadpulse.sources import exports, snapshots


def _write(path, lines):
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")


def test_landed_listings_quarantine_files_that_do_not_fit(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    good = {"snapshot_id": 1, "fetched_at": "2025-01-01T00:00:00Z", "subreddit": "Com",
            "fetch_type": "hot", "posts": [{"id": "a", "title": "t", "author": None, "score": 3,
                                            "created_utc": 1.5}]}
    _write(os.path.join(landing, "good.json"), [json.dumps(good), json.dumps({**good, "snapshot_id": 2})])
    # Made-up broken delivery for the test: one unparsable line and one record without its listing.
    _write(os.path.join(landing, "broken.json"), [json.dumps({**good, "snapshot_id": 3}), "{not json",
                                                  json.dumps({k: v for k, v in good.items() if k != "posts"})])
    quarantine = os.path.join(scratch_dir, "quarantine")
    df = snapshots.read_landed_listings(spark, landing, quarantine_path=quarantine)
    assert sorted(r["snapshot_id"] for r in df.collect()) == [1, 2]
    flat = snapshots.flatten_listings(df).collect()
    assert {(r["snapshot_id"], r["listing_rank"], r["post_id"]) for r in flat} == {(1, 1, "a"), (2, 1, "a")}
    bad = spark.read.json(quarantine).collect()
    assert len(bad) == 3 and {os.path.basename(r["_source_file"]) for r in bad} == {"broken.json"}


def test_landed_threads_read_with_declared_schema(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "threads")
    os.makedirs(landing)
    row = {"snapshot_id": 7, "fetched_at": "2025-01-01T00:00:00Z", "post_id": "p",
           "comments": [{"id": "c", "kind": "comment", "parent_id": "t3_p", "author": "u",
                         "body": "b", "score": 1, "created_utc": 2.0},
                        {"id": "m", "kind": "more", "parent_id": "t3_p"}]}
    _write(os.path.join(landing, "t.json"), [json.dumps(row), json.dumps(row)])
    flat = snapshots.flatten_threads(snapshots.read_landed_threads(spark, landing)).orderBy("position").collect()
    assert [(r["position"], r["kind"], r["is_top_level"]) for r in flat] == [(1, "comment", True), (2, "more", True)]
    assert flat[1]["author"] is None and flat[0]["created_utc"] == 2.0


def test_json_export_keeps_null_fields(spark, scratch_dir):
    df = spark.createDataFrame([("a", None), ("b", 1.5)], "k string, v double")
    path = exports.write_json_records(df, os.path.join(scratch_dir, "out"))
    lines = [json.loads(x) for f in glob.glob(os.path.join(path, "*.json")) for x in open(f)]
    assert sorted(lines, key=lambda r: r["k"]) == [{"k": "a", "v": None}, {"k": "b", "v": 1.5}]
    back = exports.read_json_records(spark, path, df.schema)
    assert sorted(map(tuple, back.collect())) == [("a", None), ("b", 1.5)]


def test_landed_parquet_sets_aside_files_with_missing_required_fields(spark, scratch_dir):
    from tests import frames

    landing = os.path.join(scratch_dir, "landed")
    item = [("p1", "t", None, 1, 1.0)]
    frames.listings(spark, [(1, 10, "Com", "hot", item)]).coalesce(1).write.parquet(f"{landing}/a")
    frames.listings(spark, [(2, 10, None, "hot", item)]).coalesce(1).write.parquet(f"{landing}/b")
    quarantine = os.path.join(scratch_dir, "quarantine")
    df = snapshots.read_landed_listings(spark, f"{landing}/*", fmt="parquet", quarantine_path=quarantine)
    assert [r["snapshot_id"] for r in df.collect()] == [1]
    assert [r["snapshot_id"] for r in spark.read.json(quarantine).collect()] == [2]
