"""Many keywords are found as a plain search finds them. All texts and names here are made up."""

from __future__ import annotations

import random
import re
import time

from tests import frames
from threadpulse.operators import curation, keywords


def test_a_hundred_thousand_keywords_find_what_a_plain_search_finds(spark):
    draw = random.Random(4)
    names = ["".join(draw.choices("abcdefgh", k=draw.randrange(3, 7))) for _ in range(100_000)]
    texts = [" ".join(draw.choices(names + ["AB", "É", "x_y", "the"], k=8)) for _ in range(60)] + ["", None]
    table = spark.createDataFrame(list(enumerate(texts)), "id long, title string")
    for whole_words in (False, True):
        found = {(r["id"], r["keyword"]) for r in keywords.with_keywords(table, "title", names, whole_words).collect()}
        expected = set()
        for k, text in enumerate(t or "" for t in texts):
            text = text.lower()
            parts = set(re.findall(r"\w+", text)) if whole_words else {text[a:b] for a in range(len(text)) for b in range(a + 3, min(a + 7, len(text) + 1))}
            expected |= {(k, n) for n in parts & set(names)}
        assert found == expected


def test_time_for_a_text_does_not_grow_with_the_number_of_keywords():
    draw, text, spent = random.Random(5), "nothing of this is asked for " * 2000, {}
    for size in (100, 100_000):
        wanted = keywords.automaton(tuple({"".join(draw.choices("qxzjkv", k=9)) for _ in range(size)}))
        start = time.process_time()
        for _ in range(20):
            keywords.keywords_in(text, wanted, True)
        spent[size] = time.process_time() - start
    assert spent[100_000] < 20 * spent[100] + 0.5  # a plain search would take 1000 times as long


def test_matches_agree_with_the_keyword_filter(spark):
    posts = frames.posts(spark, [("a1", "c", "hot"), ("b2", "c", "hot")])
    few = curation.keyword_posts(posts, ["A1", "title", "zzz"]).collect()
    many = keywords.with_keywords(posts.select("post_id", "title"), "title", ["A1", "title", "zzz", ""]).collect()
    assert {(r["post_id"], m) for r in few for m in r["matched"]} == {(r["post_id"], r["keyword"]) for r in many}
    assert keywords.with_keywords(posts, "title", [""]).count() == 0


def test_names_count_as_whole_words_once_for_each_comment(spark, monkeypatch):
    monkeypatch.setattr(keywords, "KEYWORDS_AT_ONCE", 1)  # several passes give the same
    bodies = ["r/Cats and (dogs)! cats", "catsup, dogs_ and dogs2", "dogs\u0301 cats.", "CATS"]
    rows = [(f"c{k}", "p1", 1, *((0.2, 0.2, 0.6, "positive") if k else (None, None, None, None)), b) for k, b in enumerate(bodies)]
    found = keywords.community_mentions(frames.comments(spark, rows), frames.posts(spark, [("p1", "pets", "hot")]), ["cats", "Cats", "dogs"])
    assert {r["mentioned"]: (r["subreddit_name"], r["n_comments"], r["n_labelled"]) for r in found.collect()} == {
        "cats": ("pets", 3, 2), "dogs": ("pets", 1, 0)}
