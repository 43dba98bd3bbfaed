"""Components equal those of a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re
from fractions import Fraction

import numpy as np
import pyarrow as pa

from corpus_pipeline import keep_one_of_each_group
from threadpulse.llm.components import components
from threadpulse.llm.jaccard_join import COMMON_BITS, FEW, SETS, _sets, jaccard_groups, signatures


def _shingles(text):
    words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def _brute_force(texts):
    root, sets = {i: i for i in texts}, {i: _shingles(t) for i, t in texts.items()}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in texts:
        for j in texts:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return {i: (len(sets[i]), find(i)) for i in texts}


def _variants(seed=5):
    """Copies with a few changed words at all lengths, many of one text, and a passage that many others share."""
    draw = random.Random(seed)
    word = lambda: f"w{draw.randrange(3000)}"
    passage, texts = [word() for _ in range(40)], []
    for size in (3, 5, 6, 8, 10, 12, 30, 60, 200):
        for _ in range(6):
            base = [word() for _ in range(size)]
            texts.append(base)
            for changes in (0, 1, 2, 5):
                copy = list(base)
                for _ in range(changes):
                    copy[draw.randrange(len(copy))] = word()
                texts.append(copy + [word()] * draw.randrange(3))
    crowd = [word() for _ in range(120)]
    for k in range(60):
        copy = list(crowd)
        for _ in range(k % 9):
            copy[draw.randrange(len(copy))] = word()
        texts.append(copy)
        texts.append([word() for _ in range(20)] + passage + [word() for _ in range(10)])
    return {i: " ".join(t) for i, t in enumerate(texts)}


def test_components_equal_brute_force(spark):
    texts = _variants()
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_groups(docs).collect()}
    assert found == _brute_force(texts)


def test_odd_and_missing_documents(odd_documents, no_documents):
    texts = {r.doc_id: r.text for r in odd_documents.where("length(text) < 1000 or text is null").collect()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_groups(odd_documents).collect()}
    assert {i: found[i] for i in texts} == _brute_force(texts)
    assert found[3] == (1, 3) and found[4] == (1, 3)
    assert jaccard_groups(no_documents).count() == 0


def test_similar_sets_always_share_a_signature():
    draw, threshold = np.random.default_rng(3), Fraction(3, 4)
    half_avoided = draw.integers(0, 1 << 64, COMMON_BITS // 64, dtype=np.uint64)
    for size in [*range(1, 40), 100, 500, 3000]:
        for _ in range(20):
            a = np.unique(draw.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2))
            dropped = draw.integers(0, int(len(a) * 0.25) + 1)
            b = np.sort(draw.permutation(a)[: len(a) - dropped])
            if 4 * len(b) >= 3 * len(a):
                for common in (None, half_avoided):
                    assert np.intersect1d(signatures(a, threshold, common)[0], signatures(b, threshold, common)[0]).size


def test_sets_with_text_of_their_own_need_no_common_signatures():
    """A passage in many documents costs nothing once its signatures are known."""
    draw, threshold = np.random.default_rng(4), Fraction(3, 4)
    passage = draw.integers(0, 1 << 63, 60, dtype=np.uint64) * np.uint64(2)
    sets = [np.unique(np.concatenate((passage, draw.integers(0, 1 << 63, 140, dtype=np.uint64) * np.uint64(2)))) for _ in range(30)]

    def expensive(common):
        names, counts = np.unique(np.concatenate([signatures(s, threshold, common)[0] for s in sets]), return_counts=True)
        return names[counts > FEW]

    found = expensive(None)
    common = np.zeros(COMMON_BITS // 64, np.uint64)
    slot = found & np.uint64(COMMON_BITS - 1)
    np.bitwise_or.at(common, slot >> np.uint64(6), np.uint64(1) << (slot & np.uint64(63)))
    assert len(found) > 10 and not np.isin(expensive(common), found).any()


def test_a_large_group_of_near_copies_with_outsiders(spark):
    """Copies that differ more and more from their source, so that some are linked through others only."""
    draw = random.Random(9)
    word = lambda: f"w{draw.randrange(100_000)}"
    source = [word() for _ in range(80)]
    texts = {}
    for k in range(150):
        copy = list(source)
        for at in draw.sample(range(80), k % 7):
            copy[at] = word()
        texts[k] = " ".join(copy)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_groups(docs).collect()}
    assert found == _brute_force(texts)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(70, 60), (60, 60)], "a long, b long")
    found = {r.id: r.component_id for r in components(links).collect()}
    assert found == {**{i: 0 for i in range(51)}, 60: 60, 70: 60}


def test_a_document_that_arrives_twice_is_kept_once(spark):
    texts = [(1, "one two three four five six seven"), (1, "one two three four five six seven"), (2, "eight nine ten eleven twelve thirteen")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    assert sorted(r.doc_id for r in keep_one_of_each_group(spark, docs, "").collect()) == [1, 2]


def test_sets_leave_in_small_batches():
    texts = pa.array([f"word {k}" for k in range(2 * SETS + 5)])
    found = list(_sets(5)(iter([pa.RecordBatch.from_arrays([texts], ["text"])])))
    assert [len(b) for b in found] == [SETS, SETS, 5]
    assert len(set(pa.concat_arrays([b["set_id"] for b in found]).to_pylist())) == len(texts)
