"""Softmax and labelling of three-class sentiment logits, as array expressions.

The softmax subtracts the largest logit before exponentiating, so extreme
logits (for example 0, 0, 1000) give exact 0 and 1 instead of overflowing.
The label is the first class holding the largest probability.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from threadpulse.config import SENTIMENT_LABELS, SCORE_COLUMNS


def softmax(logits) -> Column:
    """Array of probabilities from an array of logits; null stays null."""
    x = F.col(logits) if isinstance(logits, str) else logits
    shifted = F.transform(x, lambda v: F.exp(v - F.array_max(x)))
    total = F.aggregate(shifted, F.lit(0.0), lambda acc, v: acc + v)
    return F.transform(shifted, lambda v: v / total)


def argmax_label(probabilities, labels=SENTIMENT_LABELS) -> Column:
    """Name of the first position holding the largest value; null for null input."""
    p = F.col(probabilities) if isinstance(probabilities, str) else probabilities
    position = F.array_position(p, F.array_max(p))
    label = F.element_at(F.array(*[F.lit(label) for label in labels]), position.cast("int"))
    return F.when(p.isNotNull() & (position > 0), label)


def score_columns_from_logits(logits) -> list[Column]:
    """The three stored probability columns and ``pred_label`` from logits."""
    probs = softmax(logits)
    cols = [F.element_at(probs, i + 1).alias(name) for i, name in enumerate(SCORE_COLUMNS)]
    return cols + [argmax_label(probs).alias("pred_label")]
