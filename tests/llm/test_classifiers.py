"""Languages, toxicity and quality, on held-out rows of small made-up corpora."""

from __future__ import annotations

import collections
import pickle
import random
import re

import numpy as np

from threadpulse.llm.language_id import identify_languages, learn_profiles, profile, suffix_automaton
from threadpulse.llm.quality_cotraining import score_quality
from threadpulse.llm.quality_rules import judge_quality
from threadpulse.llm.text_stats import text_counts
from threadpulse.llm.toxicity import fit_chain, learn_toxicity, score_toxicity

SYLLABLES = {"aa": ["ba", "ko", "ti", "ren"], "bb": ["sch", "ung", "eit", "ver"]}
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def _text(draw, lang, words=60):
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randrange(1, 4))) for _ in range(words))


def _corpus(spark, change, rows=400):
    draw = random.Random(7)
    docs = [(i, change(i, _text(draw, "aabb"[i % 2 * 2 :][:2], draw.randrange(30, 90))), "aabb"[i % 2 * 2 :][:2], "s", 100) for i in range(rows)]
    return spark.createDataFrame(docs, COLUMNS)


def test_automaton_accepts_exactly_the_substrings():
    text = [1, 2, 1, 1, 2, 3, 1, 2]
    moves = suffix_automaton(text)
    there = {tuple(text[i:j]) for i in range(8) for j in range(i + 1, 9)}
    for run in there | {(3, 3), (2, 2), (1, 1, 1)}:
        state = 0
        for symbol in run:
            state = moves[state].get(symbol) if state is not None else None
        assert (state is not None) == (run in there)


def test_profiles_travel_as_moves_and_not_as_tables():
    draw = random.Random(3)
    known = profile("aa", _text(draw, "aa", 3000).encode())
    sent = len(pickle.dumps(known))
    assert sent < 20 * known.steps.nbytes // 1000


def test_languages_of_unseen_texts(spark, odd_documents, no_documents):
    docs = _corpus(spark, lambda i, t: t)
    profiles = learn_profiles(docs.where("doc_id < 200"))
    found = identify_languages(docs.where("doc_id >= 200"), profiles)
    assert found.where("lang_pred = lang and score > 0.9").count() == 200
    odd = {r.doc_id: r for r in identify_languages(odd_documents, profiles).collect()}
    assert {i for i, r in odd.items() if r.lang_pred == "und"} == {0, 1, 2, 8}
    assert len(odd) == odd_documents.count() and all(0 <= r.score <= 1 for r in odd.values())
    assert identify_languages(no_documents, profiles).count() == 0
    assert {r.lang_pred for r in identify_languages(odd_documents, learn_profiles(no_documents)).collect()} == {"und"}


def test_counts_equal_a_plain_count(odd_documents):
    for row, doc in zip(sorted(text_counts(odd_documents, ["doc_id"]).collect()), sorted(odd_documents.collect()), strict=True):
        text = doc.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = collections.Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        again = {k + j for k in range(len(words) - 4) if runs[tuple(words[k : k + 5])] > 1 for j in range(5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))
        assert tuple(row)[:6] == (doc.doc_id, *expected)


def test_quality_rules_reject_outliers_and_keep_the_rest(spark, odd_documents, no_documents):
    docs = _corpus(spark, lambda i, t: t.replace(" ", "### ") if i % 9 == 0 else t)
    assert {r.doc_id for r in judge_quality(docs).where("not kept").collect()} == {i for i in range(400) if i % 9 == 0}
    odd = {r.doc_id: r for r in judge_quality(odd_documents).collect()}
    assert len(odd) == 10 and odd[0].base_failed and not odd[0].kept and odd[7].base_failed
    assert judge_quality(no_documents).count() == 0


def test_toxic_texts_are_found_by_words_and_their_beginnings(spark, odd_documents, no_documents):
    # "glorp..." is an insult made up for this test
    docs = _corpus(spark, lambda i, t: f"{t} glorp{SYLLABLES['aa'][i % 4]} {t}" if i % 5 == 0 else t)
    labels = docs.selectExpr("doc_id", "0 as poor", "int(doc_id % 5 = 0) as toxic").where("doc_id < 200")
    chain = learn_toxicity(docs, labels, ["poor", "toxic"])
    scores = {r.doc_id: r.toxic_score for r in score_toxicity(docs, chain, ["poor", "toxic"]).collect()}
    assert {i for i, p in scores.items() if p >= 0.5} == {i for i in range(400) if i % 5 == 0}
    assert score_toxicity(odd_documents, chain, ["poor", "toxic"]).count() == 10
    assert score_toxicity(no_documents, chain, ["poor", "toxic"]).count() == 0
    assert score_toxicity(docs, learn_toxicity(docs, labels.where("false"), ["toxic"]), ["toxic"]).count() == 400


def test_every_telling_term_is_used():
    toxic, fine = np.arange(400, dtype=np.uint64), np.arange(400, 500, dtype=np.uint64)
    chain = fit_chain([toxic, fine] * 20, np.array([[1.0], [0.0]] * 20))
    assert chain[0].terms.tolist() == list(range(500))


def test_co_training_scores_unlabelled_documents(spark, odd_documents, no_documents):
    docs = _corpus(spark, lambda i, t: t.upper() + "!!" if i % 6 == 0 else t)
    labels = docs.selectExpr("doc_id", "int(doc_id % 6 <> 0) as quality").where("doc_id < 150")
    found = {r.doc_id: r.kept for r in score_quality(docs, labels).collect()}
    assert {i for i, kept in found.items() if not kept} == {i for i in range(400) if i % 6 == 0}
    assert score_quality(odd_documents, labels.selectExpr("doc_id % 10 as doc_id", "quality").distinct()).count() >= 10
    assert score_quality(no_documents, labels).count() == 0
