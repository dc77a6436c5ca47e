"""Plain-language verdicts for autocorrelation statistics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def durbin_watson_verdict(dw) -> Column:
    """'positive' below 1.5, 'negative' above 2.5, else 'mild'."""
    d = _col(dw)
    return F.when(d < 1.5, "positive").when(d > 2.5, "negative").otherwise("mild")


def icc_verdict(icc) -> Column:
    """'high' above 0.3, 'moderate' above 0.1, else 'low'."""
    v = _col(icc)
    return F.when(v > 0.3, "high").when(v > 0.1, "moderate").otherwise("low")


def moran_verdict(i, p) -> Column:
    """'not significant' when p >= 0.05, else strong / moderate / weak by I."""
    i, p = _col(i), _col(p)
    return (
        F.when(p >= 0.05, "not significant")
        .when(i > 0.3, "strong")
        .when(i > 0.1, "moderate")
        .otherwise("weak")
    )
