"""Search for any number of keywords at once with an Aho-Corasick automaton.

A text is read once, however many keywords there are. The automaton is built in
each Python worker from the keyword list, which is small beside the texts.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadpulse.config import SCORE_COLUMNS
from threadpulse.operators.trends import mean_of

#: Keywords of one automaton; more are searched for in several passes over the texts.
KEYWORDS_AT_ONCE = 500_000


@lru_cache(maxsize=1)
def automaton(keywords: tuple[str, ...]) -> ahocorasick.Automaton:
    """An automaton that reports the length of each keyword it finds."""
    found = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for keyword in keywords:
        found.add_word(keyword)
    found.make_automaton()
    return found


@lru_cache(maxsize=65_536)
def in_word(sign: str) -> bool:
    """Whether a letter, combining mark, digit or underscore."""
    kind = unicodedata.category(sign)
    return kind[0] in "LM" or kind == "Nd" or sign == "_"


def keywords_in(text: str, keywords: ahocorasick.Automaton, whole_words: bool) -> list[str]:
    """The keywords that ``text`` contains, each once, in the order of their first match."""
    found = {}
    for last, length in keywords.iter(text):
        start, end = last - length + 1, last + 1
        if not whole_words or not (start and in_word(text[start - 1]) or end < len(text) and in_word(text[end])):
            found[text[start:end]] = None
    return list(found)


def with_keywords(texts: DataFrame, text: str, keywords: Iterable[str], whole_words: bool = False) -> DataFrame:
    """One row for each text and keyword in it: all columns but ``text``, then ``keyword``.

    Case is ignored, as far as lower-casing goes. With ``whole_words``, no letter,
    digit, combining mark or underscore may stand next to a match. Empty keywords and
    null texts match nothing.
    """
    spark = texts.sparkSession
    asked = spark.createDataFrame([(k,) for k in set(keywords) if k], "keyword string")
    names = sorted(r[0] for r in asked.select(F.lower("keyword")).distinct().collect())  # lower-cased as the texts are
    others = [c for c in texts.columns if c != text]
    schema = T.StructType([*texts.select(*others).schema.fields, T.StructField("keyword", T.StringType())])

    def search(part: tuple[str, ...]) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            wanted = automaton(part)
            for batch in batches:
                rows, found = [], []
                for k, value in enumerate(batch["_text"]):
                    for keyword in keywords_in(value.as_py() or "", wanted, whole_words):
                        rows.append(k)
                        found.append(keyword)
                taken = batch.select(others).take(pa.array(rows, pa.int64()))
                yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(found, pa.string())], [*others, "keyword"])

        return texts.select(*others, F.lower(text).alias("_text")).mapInArrow(run, schema)

    parts = [search(tuple(names[at:at + KEYWORDS_AT_ONCE])) for at in range(0, len(names), KEYWORDS_AT_ONCE)]
    if not parts:
        return spark.createDataFrame([], schema)
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def community_mentions(comments: DataFrame, posts: DataFrame, names: Iterable[str]) -> DataFrame:
    """Which names the comments of each community mention, how often and in what mood.

    A comment counts once for each name in it, found as a whole word. Mentions are
    added up per post before they meet the posts table. Means are those of the
    labelled comments' non-null scores.
    """
    scores = [F.when(F.col("pred_label").isNotNull(), F.col(c)).alias(c) for c in SCORE_COLUMNS]
    slim = comments.select("post_id", "body", F.col("pred_label").isNotNull().alias("labelled"), *scores)
    per_post = with_keywords(slim, "body", names, whole_words=True).groupBy("post_id", "keyword").agg(
        F.count(F.lit(1)).alias("n_comments"), F.count_if("labelled").alias("n_labelled"),
        *[f(c).alias(f"{name}_{c}") for c in SCORE_COLUMNS for name, f in (("sum", F.sum), ("cnt", F.count))])
    totals = [c for c in per_post.columns if c not in ("post_id", "keyword")]
    return (per_post.join(posts.select("post_id", "subreddit_name"), "post_id")
            .groupBy(F.col("keyword").alias("mentioned"), "subreddit_name").agg(*[F.sum(c).alias(c) for c in totals])
            .select("mentioned", "subreddit_name", "n_comments", "n_labelled",
                    *[mean_of(f"sum_{c}", f"cnt_{c}").alias("avg_" + c.removesuffix("_score")) for c in SCORE_COLUMNS]))
