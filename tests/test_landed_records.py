"""Landed records and files are taken as a whole or set aside with a reason. All records here are made up."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from tests import frames
from threadpulse import schemas
from threadpulse.sources import landed_records, snapshots
from threadpulse.streaming import common

ITEM = {"id": "a", "title": None, "author": "u", "score": 3, "created_utc": 1.5}
GOOD = {"snapshot_id": 1, "fetched_at": "2025-01-01T00:00:00Z", "subreddit": "Com", "fetch_type": "hot", "posts": [ITEM]}


def _changed(**fields):
    return json.dumps({**GOOD, **fields})


def test_each_record_has_its_outcome(spark, scratch_dir):
    cases = {
        _changed(): "accepted",
        _changed(posts=[]): "accepted",
        _changed(posts=[None, {"id": "b"}, {**ITEM, "created_utc": 7}]): "accepted",
        _changed(undeclared=[1]): "accepted",
        _changed(snapshot_id="1"): "misfit",
        _changed(snapshot_id=1.5): "misfit",
        _changed(subreddit=7): "misfit",
        _changed(fetched_at="soon"): "misfit",
        _changed(fetched_at=None): "misfit",
        _changed(posts=None): "misfit",
        _changed(posts="none"): "misfit",
        _changed(posts=[ITEM, 5]): "misfit",
        _changed(posts=[ITEM, {**ITEM, "score": "3"}]): "misfit",
        _changed(posts=[{**ITEM, "title": 5}]): "misfit",
        json.dumps({k: v for k, v in GOOD.items() if k != "fetch_type"}): "misfit",
        "[]": "misfit",
        _changed()[:40]: "unreadable",
        "": "unreadable",
    }
    records = spark.createDataFrame([(t,) for t in cases] + [(None,)], "text string")
    loaded = landed_records.load_records(spark, records, schemas.LISTING_SNAPSHOTS, os.path.join(scratch_dir, "loaded"))
    aside = {r["text"]: r["outcome"] for r in landed_records.quarantined(loaded).collect()}
    assert aside == {t: o for t, o in cases.items() if o != "accepted"} | {None: "unreadable"}
    rows = landed_records.accepted(loaded)
    assert [f.dataType for f in rows.schema] == [f.dataType for f in schemas.LISTING_SNAPSHOTS]
    assert sorted(len(r["posts"]) for r in rows.collect()) == [0, 1, 1, 3]
    full = rows.where("size(posts) = 3").first()
    assert full["posts"][0] is None and full["posts"][1]["score"] is None and full["posts"][2]["created_utc"] == 7.0


def test_values_survive_the_way_through_json(spark, sf0001, scratch_dir):
    landed = spark.read.schema(schemas.THREAD_SNAPSHOTS).parquet(os.path.join(sf0001, "thread_snapshots.parquet"))
    text = F.to_json(F.struct(*landed.columns), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
    loaded = landed_records.load_records(spark, landed.select(text.alias("text")), schemas.THREAD_SNAPSHOTS, os.path.join(scratch_dir, "loaded"))
    assert sorted(map(repr, landed_records.accepted(loaded).collect())) == sorted(map(repr, landed.collect()))


def test_parquet_files_that_do_not_fit_are_set_aside(spark, scratch_dir):
    landing, aside = os.path.join(scratch_dir, "landed"), os.path.join(scratch_dir, "aside")
    good = frames.listings(spark, [(1, 10, "Com", "hot", [("p1", "t", None, 1, 1.0)])])
    items = F.transform("posts", lambda x: x.withField("score", F.lit("many")))
    for name, rows in {"good": good, "array": good.withColumn("posts", F.lit("none")), "item": good.withColumn("posts", items),
                       "id": good.withColumn("snapshot_id", F.lit("x")), "missing": good.drop("fetched_at")}.items():
        rows.coalesce(1).write.parquet(f"{landing}/{name}")
    os.makedirs(f"{landing}/damaged")
    with open(f"{landing}/damaged/x.parquet", "wb") as file:
        file.write(b"PAR1 and then nothing")
    found = snapshots.read_landed_listings(spark, landing, "parquet", aside)
    assert [r["snapshot_id"] for r in found.collect()] == [1]
    reasons = {r["file"].split("/")[-2]: r["reason"] for r in spark.read.json(aside).collect()}
    assert reasons == {"array": "unreadable", "item": "unreadable", "id": "unreadable", "damaged": "unreadable", "missing": "missing_field"}


def test_streams_take_fitting_json_records_only(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "json")
    os.makedirs(landing)
    with open(f"{landing}/one.json", "w") as file:
        file.write("\n".join([_changed(), _changed(snapshot_id="2"), "{"]))
    for name, stream in {"taken": common.read_landing(spark, landing, schemas.LISTING_SNAPSHOTS, "json"),
                         "aside": common.landed_rejects(spark, landing, schemas.LISTING_SNAPSHOTS)}.items():
        stream.writeStream.trigger(availableNow=True).option("checkpointLocation", f"{scratch_dir}/{name}-c").start(f"{scratch_dir}/{name}").awaitTermination()
    assert [r["snapshot_id"] for r in spark.read.parquet(f"{scratch_dir}/taken").collect()] == [1]
    assert sorted(r["outcome"] for r in spark.read.parquet(f"{scratch_dir}/aside").collect()) == ["misfit", "unreadable"]
