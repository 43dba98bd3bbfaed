"""Collector decisions: tiers, visits, thread caps, listing heads and quota walks."""

from __future__ import annotations

from tests import frames
from threadpulse.operators import curation, threads

DAY = 86400


def test_priority_tiers(spark):
    sizes = {"a": 9, "b": 10, "c": 49, "d": 50, "e": 100}
    communities = frames.communities(spark, [(n, 1) for n in sizes] + [("Empty", 2)])
    posts = frames.posts(spark, [(f"{n}{i}", n, "hot") for n, k in sizes.items() for i in range(k)])
    got = {r["name"]: r["priority"] for r in curation.community_priorities(communities, posts).collect()}
    assert got == {"a": 0, "b": 1, "c": 1, "d": 2, "e": 2, "Empty": 2}


def test_top_priority_keeps_every_tie_and_empty_stays_empty(spark):
    communities = frames.communities(spark, [("x", 2), ("y", 2), ("z", 0)])
    assert sorted(r["name"] for r in curation.top_priority_communities(communities).collect()) == ["x", "y"]
    assert curation.top_priority_communities(communities.filter("false")).count() == 0


def test_thread_cap_applies_before_author_filter(spark):
    items = [(f"c{i}", "comment", "t3_p1", "AutoModerator" if i == 1 else f"u{i}", "b", 1, 1.0)
             for i in range(1, 102)]
    items.insert(5, ("m1", "more", None, None, None, None, None))
    items.insert(7, ("r1", "comment", "t1_c2", "u", "b", 1, 1.0))
    df = frames.threads(spark, [(1, 100, "p1", items), (1, 100, "p1", items)])
    rows = threads.admitted_thread_comments(df).orderBy("position").collect()
    assert len(rows) == 99
    assert "c101" not in {r["comment_id"] for r in rows}
    shape = threads.thread_shape(df).first()
    assert (shape["n_comments"], shape["n_top_level"], shape["n_more"]) == (102, 101, 1)


def test_listing_head_limits_year_for_top_and_controversial(spark):
    fetched = 400 * DAY
    items = [("old", "t", "a", 1, float(fetched - 366 * DAY)), ("new", "t", "a", 1, float(fetched - DAY)),
             ("none", "t", "a", 1, None)]
    df = frames.listings(spark, [(1, fetched, "C", "top", items), (2, fetched, "C", "hot", items)])
    got = {(r["snapshot_id"], r["head_rank"]): (r["post_id"], r["listing_rank"])
           for r in curation.listing_head(df, n=2).collect()}
    assert got == {(1, 1): ("new", 2), (2, 1): ("old", 1), (2, 2): ("new", 2)}


def test_balanced_walk_takes_missing_types_first(spark):
    communities = frames.communities(spark, [("Com", 0)])
    stored = ([(f"h{i}", "com", "hot") for i in range(5)] + [("t0", "com", "top")] +
              [(f"c{i}", "com", "controversial") for i in range(2)])
    posts = frames.posts(spark, stored)
    now = 10 * DAY

    def item(pid):
        return (pid, "t", "a", 1, float(now - DAY))

    listings = frames.listings(spark, [
        (1, now, "Com", "rising", [item("h0"), item("r1")]),
        (2, now, "Com", "top", [item("t0"), item("t1"), item("r1")]),
        (3, now, "Com", "hot", [item("h9")]),
    ])
    order = {r["fetch_type"]: r["type_rank"] for r in curation.fetch_type_order(communities, posts).collect()}
    assert order == {"rising": 1, "top": 2, "controversial": 3, "hot": 4}
    picks = curation.balanced_post_sample(listings, communities, posts).orderBy("pick").collect()
    assert [(r["post_id"], r["fetch_type"]) for r in picks] == [("r1", "rising"), ("t1", "top")]


def test_missing_types_and_keywords(spark):
    communities = frames.communities(spark, [("A", 0), ("b", 0)])
    posts = frames.posts(spark, [("p1", "a", "hot"), ("p2", "a", "new")])
    missing = {(r["subreddit_name"], r["fetch_type"])
               for r in curation.missing_fetch_types(communities, posts).collect()}
    assert ("a", "hot") not in missing and ("a", "new") not in missing
    assert len(missing) == 7
    titled = posts.withColumn("title", posts.title.substr(1, 0))
    assert curation.keyword_posts(titled, [" ", ""]).count() == 0


def test_prefer_lowest_visits_collecting_communities(spark):
    communities = frames.communities(spark, [("x", 2), ("y", 0), ("z", 0)])
    got = sorted(r["name"] for r in curation.top_priority_communities(communities, "lowest").collect())
    assert got == ["y", "z"]
