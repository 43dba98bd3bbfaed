"""Equal-width bins on [0, 1] for probabilities, with 1.0 in the last bin."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def unit_bin(value, n_bins: int) -> Column:
    """1-based bin of a value in [0, 1]: ``min(n, 1 + floor(n * v))`` in doubles;
    null for null (``least`` alone would skip the null and answer ``n``)."""
    v = F.col(value) if isinstance(value, str) else value
    b = F.least(F.lit(n_bins), F.lit(1) + F.floor(F.lit(float(n_bins)) * v)).cast("int")
    return F.when(v.isNotNull(), b)


def bin_low(bin_col, n_bins: int) -> Column:
    return (F.col(bin_col) - 1) / F.lit(float(n_bins))


def bin_high(bin_col, n_bins: int) -> Column:
    return F.col(bin_col) / F.lit(float(n_bins))
