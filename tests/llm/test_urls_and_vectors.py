"""URL verdicts and near-duplicate vectors against plain versions."""

from __future__ import annotations

import numpy as np

from threadpulse.llm.url_templates import judge_urls
from threadpulse.llm.vector_neighbours import near_duplicate_vectors

RULES = [("allow", "org", "/"), ("block", "example.org", "/en/1"), ("block", "bad.com", "/shop/a")]


def test_urls_follow_the_longest_rule(spark):
    urls = ["http://A.example.ORG/en/12?x", "http://example.org/EN/1", "https://xexample.org", "http://notorg/", None, "no scheme", "a://b.org#/en/1", "http://x.org/a://y.com/"]
    found = {r.page_id: r for r in judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), RULES).collect()}
    assert [(found[i].host, found[i].path, found[i].rule, found[i].verdict) for i in range(8)] == [
        ("a.example.org", "/en/12", "example.org/en/1", "block"), ("example.org", "/EN/1", "org/", "allow"), ("xexample.org", "", None, "allow"),
        ("notorg", "/", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("b.org", "", None, "allow"), ("x.org", "/a://y.com/", "org/", "allow"),
    ]


def test_templates_with_blocked_labels_are_rejected(spark):
    urls = [f"http://bad.com/shop/a{i}" for i in range(200)] + ["http://bad.com/shop/b7", "http://bad.com/news/x", "http://good.com/shop/b7"]
    urls += [f"http://good.org/{i}" for i in range(400)]
    found = {r.page_id: r.verdict for r in judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), RULES).collect()}
    assert found[200] == "block" and found[202] == "allow"
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), RULES).count() == 0


def test_vector_links_equal_brute_force(spark):
    draw = np.random.default_rng(2)
    base = draw.normal(size=(150, 16))
    rows = [(i, v.tolist(), int(i % 3)) for i, v in enumerate(np.vstack((base, base[:40] + draw.normal(size=(40, 16)) * 0.1, base[:1] + draw.normal(size=(60, 16)) * 0.05)))]
    rows += [(900, [0.0] * 16, 1), (901, None, 1), (902, base[0].tolist(), None), (903, [float("nan")] * 16, 0), (904, [None] * 16, 0), (905, [], 0)]
    found = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    good = [(i, np.array(v, "f4").astype(float), label) for i, v, label in rows if i < 900]
    links = {i: {j for j, w, other in good if j != i and other == label and v @ w >= 0.93 * np.linalg.norm(v) * np.linalg.norm(w)} for i, v, label in good}
    assert {i: found[i].n_links for i in links} == {i: len(x) for i, x in links.items()}
    for i, others in links.items():
        assert found[i].component_id <= min(others | {i}) and all(found[j].component_id == found[i].component_id for j in others)
        assert found[i].kept == (found[i].component_id == i)
    assert all(found[i].n_links == 0 and found[i].kept for i in range(900, 906))
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def _equal_brute_force(spark, vectors):
    """Whether links, components and kept rows of ``vectors``, all of one label, are those of all pairs."""
    rows = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.93
    component = np.arange(len(unit))
    while (least := np.where(linked, component, len(unit)).min(axis=1)).tolist() != component.tolist():
        component = least
    found = sorted(near_duplicate_vectors(rows).collect())
    return [tuple(r) for r in found] == [(i, n - 1, c, c == i) for i, (n, c) in enumerate(zip(linked.sum(axis=1).tolist(), component.tolist()))]


def _turned(draw, vectors, cosine):
    """Unit vectors at the given cosine to ``vectors``, in random directions."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    away = draw.normal(size=unit.shape)
    away -= (away * unit).sum(axis=1, keepdims=True) * unit
    return cosine * unit + np.sqrt(1 - cosine**2) * away / np.linalg.norm(away, axis=1, keepdims=True)


def test_lone_pairs_are_found_beside_a_large_group(spark):
    draw = np.random.default_rng(5)
    base = draw.normal(size=(2500, 64))
    assert _equal_brute_force(spark, np.vstack((base, _turned(draw, base[:2000], 0.935), base[-1:] + draw.normal(size=(100, 64)) * 0.05)))


def test_groups_that_fill_their_lists_are_linked_with_each_other(spark):
    draw = np.random.default_rng(9)
    heads = [draw.normal(size=(1, 64))]
    for _ in range(3):
        heads.append(_turned(draw, heads[-1], 0.95))
    near = [x / np.linalg.norm(x) + draw.normal(size=(12, 64)) * 0.001 for x in heads]
    assert _equal_brute_force(spark, np.vstack((*near, *(np.repeat(x, 9, axis=0) for x in heads[:2]), draw.normal(size=(50, 64)))))
