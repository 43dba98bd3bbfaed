"""Histograms, densities and the binned Gaussian KDE against brute force."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import frames
from threadpulse.operators import distributions


def test_histogram_edges_split_half_and_half(spark):
    posts = frames.posts(spark, [("p1", "c", "hot")])
    comments = frames.comments(spark, [("a", "p1", 1, 0.0, 0.5, 1.0, "positive"),
                                       ("b", "p1", 1, 1.0, 0.5, 0.0, "negative")])
    rows = distributions.score_histogram(comments, posts).filter(F.col("sentiment") == "negative_score")
    got = {r["bin"]: r["percent"] for r in rows.collect()}
    assert got == {1: 50.0, 25: 50.0}


def test_density_integrates_to_one_with_all_bins(spark):
    comments = frames.comments(spark, [(f"c{i}", "p", 1, i / 10, 0.5, 1 - i / 10, "neutral")
                                       for i in range(11)])
    rows = distributions.score_density(comments).collect()
    assert len(rows) == 150
    for s in ("negative_score", "neutral_score", "positive_score"):
        assert sum(r["density"] * 0.02 for r in rows if r["sentiment"] == s) == pytest.approx(1.0)


def _brute_kde(values, grid):
    v = np.asarray(values)
    h = v.std(ddof=1) * len(v) ** -0.2
    z = (grid[:, None] - v[None, :]) / h
    return len(v), h, np.exp(-z * z / 2).sum(axis=1) / (len(v) * h * math.sqrt(2 * math.pi))


@pytest.mark.parametrize("n", [2, 50, 3000])
def test_binned_kde_matches_brute_force(spark, n):
    rng = random.Random(n)
    values = [min(1.0, max(0.0, rng.gauss(0.3, 0.15))) for _ in range(n)] + [0.0, 1.0]
    df = spark.createDataFrame([("s", v) for v in values], "sentiment string, value double")
    got = sorted(distributions.gaussian_kde(df).collect(), key=lambda r: r["x"])
    grid = np.linspace(0, 1, 101)
    n_exp, h_exp, dens = _brute_kde(values, grid)
    assert all(r["n"] == n_exp for r in got)
    assert got[0]["bandwidth"] == pytest.approx(h_exp, rel=1e-9)
    for r, d in zip(got, dens):
        assert r["density"] == pytest.approx(d, rel=1e-2, abs=1e-6)


@pytest.mark.parametrize("spread, outlier", [(1e-3, None), (5e-5, None), (1e-3, 0.9)])
def test_kde_of_a_narrow_series_matches_brute_force(spark, spread, outlier):
    rng = random.Random(7)
    values = [rng.gauss(0.3, spread) for _ in range(3000)] + ([outlier] if outlier else [])
    df = spark.createDataFrame([("s", v) for v in values], "sentiment string, value double")
    got = sorted(distributions.gaussian_kde(df).collect(), key=lambda r: r["x"])
    for r, d in zip(got, _brute_kde(values, np.linspace(0, 1, 101))[2], strict=True):
        assert r["density"] == pytest.approx(d, rel=1e-2, abs=1e-6)


def test_kde_is_null_for_single_value(spark):
    df = spark.createDataFrame([("s", 0.4)], "sentiment string, value double")
    assert {r["density"] for r in distributions.gaussian_kde(df).collect()} == {None}


def test_kde_keeps_full_grid_without_labelled_comments(spark):
    comments = frames.comments(spark, [("a", "p", 1, None, None, None, None)])
    rows = distributions.score_kde(comments).collect()
    assert len(rows) == 303
    assert {(r["n"], r["density"], r["bandwidth"]) for r in rows} == {(0, None, None)}
