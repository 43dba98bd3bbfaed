"""Toxicity by a classifier chain over the words of whole texts.

Categories are predicted one after the other. Each model is linear in the
presence of words and word beginnings and in the probabilities of the
categories before it. For training, those probabilities come from models that
did not see the document, so a later model learns how far to trust them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadpulse.llm.linear import fit_sparse_logistic, out_of_fold, probability
from threadpulse.llm.words import FOLDED, byte_blocks, mix, span_hashes

#: Words with this many bytes or more also count by their beginning, which endings do not change.
STEM = 5
#: Labelled documents that a term must be in.
LEAST_DOCUMENTS = 3
#: Standard errors by which a term's share must differ between the classes.
CLEAR = 3.0

_LETTERS = np.zeros(257, dtype=bool)
_LETTERS[97:123] = _LETTERS[65:91] = _LETTERS[128:256] = True


@dataclass
class Model:
    """Sorted terms, their weights, weights of the earlier categories, and the constant."""

    terms: np.ndarray
    weights: np.ndarray
    earlier: np.ndarray
    constant: float


def document_terms(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(number of documents, document of each term, terms) for blocks of whole texts; a term can come again."""
    for _, data, bounds in byte_blocks(texts):
        data = FOLDED[data]
        inside = np.concatenate(([False], _LETTERS[data], [False]))
        starts, ends = np.flatnonzero(inside[1:-1] & ~inside[:-2]), np.flatnonzero(inside[1:-1] & ~inside[2:]) + 1
        owner = np.searchsorted(bounds, starts, "right") - 1
        ends = np.minimum(ends, bounds[owner + 1])  # a word that touches the next text ends with its own
        long = ends - starts >= STEM
        stems = mix(span_hashes(data, starts[long], starts[long] + STEM) + np.uint64(1))
        yield len(bounds) - 1, np.concatenate((owner, owner[long])), np.concatenate((span_hashes(data, starts, ends), stems))


def _presence(found: list[np.ndarray], terms: np.ndarray) -> np.ndarray:
    """One row for each document's distinct terms, one column for each of the sorted ``terms``."""
    return np.stack([np.isin(terms, x, assume_unique=True) for x in found]).astype(float) if found else np.zeros((0, len(terms)))


def _telling(found: list[np.ndarray], y: np.ndarray) -> np.ndarray:
    """All terms whose share of documents clearly differs between the classes, sorted."""
    yes, no = (np.concatenate([np.zeros(0, np.uint64), *(x for x, label in zip(found, y) if label == k)]) for k in (1, 0))
    terms, place = np.unique(np.concatenate((yes, no)), return_inverse=True)
    a, b = np.bincount(place[: len(yes)], minlength=len(terms)), np.bincount(place[len(yes) :], minlength=len(terms))
    p, q, share = a / max(1, y.sum()), b / max(1, (1 - y).sum()), (a + b) / max(1, len(y))
    error = np.sqrt((share * (1 - share) + 1e-4) * (1 / max(1, y.sum()) + 1 / max(1, (1 - y).sum())))
    score = np.where(a + b >= LEAST_DOCUMENTS, np.abs(p - q) / error, 0)
    return terms[score > CLEAR]


def fit_chain(found: list[np.ndarray], labels: np.ndarray) -> list[Model]:
    """A model for each column of ``labels`` (0 or 1), in this order, from each document's distinct terms."""
    chain, earlier = [], np.zeros((len(found), 0))
    for y in labels.T:

        def fit(rows: np.ndarray, y=y, earlier=earlier) -> Model:
            some = [found[i] for i in rows]
            terms = _telling(some, y[rows])
            weights = fit_sparse_logistic(np.hstack((_presence(some, terms), earlier[rows])), y[rows], ridge=0.1)
            return Model(terms, weights[: len(terms)], weights[len(terms) : -1], float(weights[-1]))

        def predict(model: Model, rows: np.ndarray, earlier=earlier) -> np.ndarray:
            margin = _presence([found[i] for i in rows], model.terms) @ model.weights + earlier[rows] @ model.earlier
            return probability(margin + model.constant)

        chain.append(fit(np.arange(len(found))))
        earlier = np.hstack((earlier, out_of_fold(len(found), fit, predict)[:, None]))
    return chain


def learn_toxicity(docs: DataFrame, labels: DataFrame, categories: list[str], documents: int = 3000) -> list[Model]:
    """A chain for the columns ``categories`` (0 or 1) of ``labels``, joined to ``docs`` by ``doc_id``.

    Fitted on a bounded sample: at most ``documents`` rows, chosen by a hash of
    their id, for each value of the last category. Rows with a null label are
    left out.
    """
    some = labels.dropna(subset=["doc_id", *categories]).select("doc_id", *categories).selectExpr(
        "*", f"row_number() over (partition by {categories[-1]} order by xxhash64(doc_id), doc_id) as _place"
    ).where(F.col("_place") <= documents)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [
                np.unique(t[owner == k]).tobytes() for size, owner, t in document_terms(batch["text"]) for k in range(size)
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(terms, pa.binary())], [*batch.schema.names[:-1], "terms"])

    # the sample has at most ``documents`` rows for each label value, so it can be sent to all tasks
    rows = docs.select("doc_id", "text").join(F.broadcast(some), "doc_id").select("doc_id", *(F.col(c).cast("double") for c in categories), "text")
    schema = "doc_id long, " + ", ".join(f"`{c}` double" for c in categories) + ", terms binary"
    sample = rows.mapInArrow(run, schema).orderBy("doc_id").collect()
    found = [np.frombuffer(r.terms, np.uint64) for r in sample]
    return fit_chain(found, np.array([[r[c] for c in categories] for r in sample], float).reshape(len(sample), len(categories)))


def score_toxicity(docs: DataFrame, chain: list[Model], categories: list[str]) -> DataFrame:
    """``doc_id`` of every row of ``docs`` and, for each category, the probability ``<category>_score``.

    The whole text counts. A null or empty one has no words and gets what the
    models say for none.
    """
    sent = docs.sparkSession.sparkContext.broadcast(chain)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [np.zeros((0, len(categories)))]
            for size, owner, terms in document_terms(batch["text"]):
                scores = np.zeros((size, 0))
                for model in sent.value:
                    margin = np.full(size, model.constant) + scores @ model.earlier
                    if len(model.terms):
                        place = np.minimum(np.searchsorted(model.terms, terms), len(model.terms) - 1)
                        hit = model.terms[place] == terms
                        pairs = np.unique(owner[hit] * len(model.terms) + place[hit])
                        margin += np.bincount(pairs // len(model.terms), model.weights[pairs % len(model.terms)], size)
                    scores = np.hstack((scores, probability(margin)[:, None]))
                parts.append(scores)
            found = np.concatenate(parts)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(x) for x in found.T.copy())], ["doc_id", *(f"{c}_score" for c in categories)])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, " + ", ".join(f"`{c}_score` double" for c in categories))
