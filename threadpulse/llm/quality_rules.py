"""Quality rules: fixed limits on a text, then robust multivariate outliers.

What is usual differs between languages and sources, so each pair of them has
its own centre and covariance of a few transformed rates. They come from the
minimum covariance determinant: only the most central three quarters of the
rows count, chosen again after each estimate, so junk in a source does not
move what is usual there. A text is rejected when its squared Mahalanobis
distance is beyond the chi-squared limit.

All estimates use all rows. Each concentration step is two aggregations over a
slim table of numbers, combined before their shuffle, so a source that holds a
large part of all rows is no bottleneck.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadpulse.llm.tables import written
from threadpulse.llm.text_stats import text_counts

#: Transformed rates, and the least spread that each is taken to have anywhere.
RATES = {
    "word_chars / n_words": 0.1,
    "sqrt(n_symbols / n_words)": 0.1,
    "sqrt(n_dup_lines / n_lines)": 0.2,
    "sqrt(n_repeat_words / n_words)": 0.15,
    "sqrt(n_upper / word_chars)": 0.05,
    "sqrt(n_marks / n_words)": 0.1,
}
#: Share of a group's rows that its estimate rests on.
CENTRAL = 0.75
#: The central part of a normal sample has less spread than the whole; this makes up for it.
CORRECTION = 1.4
#: 0.999 quantile of the chi-squared distribution with a degree of freedom for each rate.
LIMIT = 22.46
#: Rates of short texts vary more: deviations of a text of n words count n / (n + this).
SHORT = 40
#: Smaller pairs of language and source share one estimate for their language.
LEAST_ROWS = 100
STEPS = 3

_SIZE = len(RATES)


def _distance() -> str:
    """Squared Mahalanobis distance of the columns ``x`` and ``w`` from ``centre`` under ``precision``."""
    deviation = [f"(x[{i}] - centre[{i}])" for i in range(_SIZE)]
    terms = (
        f"{1 if i == j else 2} * precision[{i * _SIZE + j}] * {deviation[i]} * {deviation[j]}"
        for i in range(_SIZE) for j in range(i, _SIZE)
    )
    return f"w * w * ({' + '.join(terms)})"


def _inverted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Centre and precision matrix of each group from its weighted sums."""
    least = np.diag(np.square(list(RATES.values())))
    for batch in batches:
        centres, precisions = [], []
        for row in batch.to_pylist():
            centre = np.array(row["sx"]) / row["sw"]
            first, second = np.array(row["swx"]), np.zeros((_SIZE, _SIZE))
            second[np.triu_indices(_SIZE)] = row["swxx"]
            second += np.triu(second, 1).T
            spread = second - np.outer(centre, first) - np.outer(first, centre) + row["sww"] * np.outer(centre, centre)
            centres.append(centre.tolist())
            precisions.append(np.linalg.inv(CORRECTION * spread / row["n"] + least).ravel().tolist())
        yield pa.RecordBatch.from_arrays(
            [batch["part"], pa.array(centres, pa.list_(pa.float64())), pa.array(precisions, pa.list_(pa.float64()))],
            ["part", "centre", "precision"],
        )


def usual_rates(rows: DataFrame) -> DataFrame:
    """``part, centre, precision`` for each ``part`` of the rows ``part, x, w``."""
    spots = rows.groupBy("part").agg(*(F.percentile_approx(F.col("x")[i], [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i in range(_SIZE)))
    scale = [f"pow(greatest((q{i}[2] - q{i}[0]) / 1.35, {least}), -2)" for i, least in enumerate(RATES.values())]
    precision = ", ".join(scale[i] if i == j else "0D" for i in range(_SIZE) for j in range(_SIZE))
    usual = written(
        spots.selectExpr("part", f"array({', '.join(f'q{i}[1]' for i in range(_SIZE))}) as centre", f"array({precision}) as precision"), "usual"
    )
    pairs = [(i, j) for i in range(_SIZE) for j in range(i, _SIZE)]
    for _ in range(STEPS):
        far = rows.join(usual, "part").selectExpr("part", "x", "w", f"{_distance()} as distance")
        limits = written(far.groupBy("part").agg(F.percentile_approx("distance", CENTRAL, 1000).alias("most")), "limits")
        sums = far.join(limits, "part").where("distance <= most").groupBy("part").agg(
            F.count("*").alias("n"), F.sum("w").alias("sw"), F.expr("sum(w * w)").alias("sww"),
            F.array(*(F.expr(f"sum(w * x[{i}])") for i in range(_SIZE))).alias("sx"),
            F.array(*(F.expr(f"sum(w * w * x[{i}])") for i in range(_SIZE))).alias("swx"),
            F.array(*(F.expr(f"sum(w * w * x[{i}] * x[{j}])") for i, j in pairs)).alias("swxx"),
        )
        usual = written(sums.mapInArrow(_inverted, "part string, centre array<double>, precision array<double>"), "usual")
    return usual


def judge_quality(docs: DataFrame) -> DataFrame:
    """One row for each of ``docs`` (``doc_id, text, lang, source``): counts, ``base_failed``, ``kept``, ``distance``.

    ``base_failed``: fewer than 10 words, or over a fifth of them in repeated
    runs of five. ``kept``: neither that nor an outlier. Null and empty texts
    fail and have no distance. Null languages and sources are values of their
    own. Other columns are ignored.
    """
    rates = ", ".join(RATES)
    rows = written(text_counts(docs, ["doc_id", "lang", "source"]), "counts").selectExpr(
        "*", "n_words < 10 or 100 * n_repeat_words > 20 * n_words as base_failed",
        f"if(n_words > 0, array({rates}), null) as x", f"n_words / (n_words + {SHORT}) as w",
        "coalesce(lang, '') as _lang", "coalesce(source, '') as _source",
    )
    groups = rows.where("not base_failed").groupBy("_lang", "_source").count().where(F.col("count") >= LEAST_ROWS)
    groups = written(groups.selectExpr("_lang", "_source", "to_json(array(_lang, _source)) as _own"), "groups")
    rows = rows.join(groups, ["_lang", "_source"], "left").withColumn("part", F.expr("coalesce(_own, to_json(array(_lang)))"))
    usual = usual_rates(rows.where("not base_failed").select("part", "x", "w"))
    judged = rows.join(usual, "part", "left").withColumn("distance", F.expr(_distance()))
    return judged.selectExpr(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        f"not base_failed and coalesce(distance <= {LIMIT}, true) as kept", "distance",
    )
