"""The lexicon stand-in scorer as column expressions, evaluated in the JVM.

Same rule as :class:`threadpulse.functions.scorers.LexiconSentimentScorer`:
lower-case the text, take runs of ``a-z`` and apostrophes as tokens, count a
polarity word as positive or negative, flipped when the token before it is a
negation; logits are ``(neg - pos/2, 1 - (pos + neg)/2, pos - neg/2)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from threadpulse.functions.scorers import NEGATIONS, NEGATIVE_WORDS, POSITIVE_WORDS


def _word_pattern(words) -> str:
    """A whole token equal to one of ``words`` (token boundaries as look-arounds)."""
    return "(?<![a-z'])(?:" + "|".join(words) + ")(?![a-z'])"


def _negated_pattern(words) -> str:
    """A negation token directly followed (across non-token characters) by one of ``words``."""
    return "(?<![a-z'])(?:" + "|".join(NEGATIONS) + ")[^a-z']+(?:" + "|".join(words) + ")(?![a-z'])"


def polarity_counts(text) -> tuple[Column, Column]:
    """(positive, negative) word counts of a text, negations applied.

    Four linear scans: every positive and negative word, and the ones right
    after a negation, which count for the opposite side.
    """
    t = F.col(text) if isinstance(text, str) else text
    low = F.lower(F.coalesce(t, F.lit("")))
    pos_all = F.regexp_count(low, F.lit(_word_pattern(POSITIVE_WORDS)))
    neg_all = F.regexp_count(low, F.lit(_word_pattern(NEGATIVE_WORDS)))
    pos_negated = F.regexp_count(low, F.lit(_negated_pattern(POSITIVE_WORDS)))
    neg_negated = F.regexp_count(low, F.lit(_negated_pattern(NEGATIVE_WORDS)))
    return pos_all - pos_negated + neg_negated, neg_all - neg_negated + pos_negated


def lexicon_logits(text) -> Column:
    """Three logits (negative, neutral, positive) of a text."""
    pos, neg = polarity_counts(text)
    pos, neg = pos.cast("double"), neg.cast("double")
    return F.array(neg - 0.5 * pos, F.lit(1.0) - 0.5 * (pos + neg), pos - 0.5 * neg)
