"""A quality classifier from two views that teach each other.

One view sees what a text is made of, the other only its metadata. Each is
fitted on labelled documents. Then, for some rounds, each gives the other the
unlabelled documents that it is sure about as further examples. How sure a
view must be follows from predictions for labelled documents that it has not
seen, so a view that knows little teaches nothing. In the end both views are
calibrated together on such predictions, and their combination scores all
documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadpulse.llm.linear import fit_logistic, log_odds, out_of_fold, probability, with_constant
from threadpulse.llm.tables import written
from threadpulse.llm.text_stats import COUNTS, text_counts

ROUNDS = 4
#: Documents that a view may teach in a round, and the share of them that must be right.
TAUGHT = 200
SURE = 0.97
#: Languages and sources are hashed to this many columns.
BUCKETS = 32


def text_view(rows: dict[str, np.ndarray]) -> np.ndarray:
    """Rates of characters, symbols, repetition, capitals and marks, and the length."""
    n = {k: np.asarray(rows[k], float) for k in COUNTS}
    words, lines, chars = (np.maximum(n[k], 1) for k in ("n_words", "n_lines", "word_chars"))
    return np.stack(
        [
            n["word_chars"] / words / 5, np.sqrt(n["n_symbols"] / words), np.sqrt(n["n_dup_lines"] / lines), np.sqrt(n["n_repeat_words"] / words),
            np.sqrt(n["n_upper"] / chars), np.sqrt(n["n_marks"] / words), np.log1p(n["n_words"]) / 5, (n["n_words"] < 10).astype(float),
        ],
        axis=1,
    )


def metadata_view(rows: dict[str, np.ndarray]) -> np.ndarray:
    """The stated length, language and source; null is a value of its own."""
    length = np.log1p(np.maximum(np.array([x or 0 for x in rows["n_chars"]], float), 0))
    out = [length[:, None] / 8, (length[:, None] / 8) ** 2]
    for column in ("lang", "source"):
        hot = np.zeros((len(length), BUCKETS))
        hot[np.arange(len(length)), [zlib.crc32(repr(x).encode()) % BUCKETS for x in rows[column]]] = 1
        out.append(hot)
    return np.hstack(out)


def _certain(p: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """The probabilities below and above which at least ``SURE`` of the labels are 0 and 1; outside 0 to 1 if there are none."""
    limits = []
    for found, right in ((p, 1 - y), (1 - p, y)):
        order = np.argsort(found, kind="stable")
        good = np.flatnonzero((np.cumsum(right[order]) / np.arange(1, len(p) + 1) >= SURE) & (np.arange(len(p)) >= 20))
        limits.append(found[order[good[-1]]] if len(good) else -1.0)
    return limits[0], 1 - limits[1]


def co_train(views: list[np.ndarray], y: np.ndarray, pool: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """Weights of both views, and those of the combination of their log-odds.

    ``views`` has the labelled rows in each view, ``pool`` unlabelled ones.
    """
    taught = [(np.zeros(0, int), np.zeros(0)) for _ in views]  # rows of the pool and their pseudo-labels

    def fit(k: int, rows: np.ndarray) -> np.ndarray:
        more, labels = taught[k]
        return fit_logistic(np.vstack((views[k][rows], pool[k][more])), np.concatenate((y[rows], labels)))

    def unseen(k: int) -> np.ndarray:
        return out_of_fold(len(y), lambda rows: fit(k, rows), lambda w, rows: probability(with_constant(views[k][rows]) @ w))

    for _ in range(ROUNDS):
        lessons = []
        for k in range(len(views)):
            low, high = _certain(unseen(k), y)
            p = probability(with_constant(pool[k]) @ fit(k, np.arange(len(y))))
            sure = np.flatnonzero((p <= low) | (p >= high))
            sure = np.setdiff1d(sure, taught[1 - k][0])
            sure = sure[np.argsort(-np.abs(p[sure] - 0.5), kind="stable")[:TAUGHT]]
            lessons.append((sure, (p[sure] >= 0.5).astype(float)))
        if not any(len(rows) for rows, _ in lessons):
            break
        taught = [tuple(np.concatenate(x) for x in zip(taught[k], lessons[1 - k])) for k in range(len(views))]
    combined = fit_logistic(np.stack([log_odds(unseen(k)) for k in range(len(views))], axis=1), y)
    return [fit(k, np.arange(len(y))) for k in range(len(views))], combined


def score_quality(docs: DataFrame, labels: DataFrame, documents: int = 4000) -> DataFrame:
    """``doc_id, quality_score, kept`` for every row of ``docs`` (``doc_id, text, lang, source, n_chars``).

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad, null ignored).
    ``kept`` from a score of 0.5. The models are fitted on bounded samples: at
    most ``documents`` labelled rows of each quality and as many unlabelled ones,
    chosen by a hash of their id. Without labels of both kinds all are kept.
    """
    metadata = ["doc_id", "lang", "source", "n_chars"]
    counts = written(text_counts(docs, metadata), "counts")
    known = labels.where("doc_id is not null and quality is not null").select("doc_id", F.col("quality").cast("double").alias("quality"))
    rows = written(counts.join(known, "doc_id", "left"), "labelled")
    kinds = ("quality = 1", "quality = 0", "quality is null")
    parts = [rows.where(kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents) for kind in kinds]
    sample = reduce(DataFrame.unionByName, parts).orderBy("doc_id").toArrow().to_pydict()
    y = np.array([np.nan if v is None else v for v in sample["quality"]], float)
    if len(np.unique(y[~np.isnan(y)])) < 2:
        return counts.selectExpr("doc_id", "cast(null as double) as quality_score", "true as kept")
    views = [text_view(sample), metadata_view(sample)]
    weights, combined = co_train([v[~np.isnan(y)] for v in views], y[~np.isnan(y)], [v[np.isnan(y)] for v in views])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pydict()
            found = [log_odds(probability(with_constant(v) @ w)) for v, w in zip((text_view(rows), metadata_view(rows)), weights)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(probability(with_constant(np.stack(found, axis=1)) @ combined))], ["doc_id", "quality_score"])

    return counts.mapInArrow(run, "doc_id long, quality_score double").withColumn("kept", F.col("quality_score") >= 0.5)
