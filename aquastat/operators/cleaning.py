"""Interquartile outlier fences.

Fences are computed with exact quantiles, collected as a pair of numbers
per column (never rows), and applied as literal range predicates that
Spark pushes into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquastat.operators.melt import melt_measurements
from aquastat.operators.statistics import exact_quantiles


def drop_incomplete(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows with a value in every listed column."""
    return df.dropna(subset=cols)


def _fences(q1: float, q3: float, k: float) -> tuple[float, float]:
    iqr = q3 - q1
    return q1 - k * iqr, q3 + k * iqr


def iqr_filter_sequential(df: DataFrame, cols: list[str], k: float = 1.5) -> tuple[DataFrame, list[dict]]:
    """For each column in order, keeps [Q1 - k IQR, Q3 + k IQR] of the rows kept so far.

    A null fails at its own column's step. Returns the kept rows and the
    fences used, one dict per column.
    """
    kept = df
    used = []
    for c in cols:
        q = exact_quantiles(kept.select(F.lit(0).alias("_g"), F.col(c)), ["_g"], c, {"q1": 0.25, "q3": 0.75}).collect()
        if not q or q[0]["q1"] is None:
            kept = kept.where(F.lit(False))
            used.append({"column": c, "low": None, "high": None})
            continue
        lo, hi = _fences(q[0]["q1"], q[0]["q3"], k)
        kept = kept.where(F.col(c).between(F.lit(lo), F.lit(hi)))
        used.append({"column": c, "low": lo, "high": hi})
    return kept, used


def iqr_filter_joint(df: DataFrame, cols: list[str], k: float = 1.5) -> tuple[DataFrame, list[dict]]:
    """Keeps rows inside every column's fences, all quartiles taken from the input."""
    long = melt_measurements(df, [], cols)
    q = {r["measurement"]: r for r in exact_quantiles(long, ["measurement"], "value", {"q1": 0.25, "q3": 0.75}).collect()}
    cond = F.lit(True)
    used = []
    for c in cols:
        if c not in q:
            cond = F.lit(False)
            used.append({"column": c, "low": None, "high": None})
            continue
        lo, hi = _fences(q[c]["q1"], q[c]["q3"], k)
        cond = cond & F.col(c).between(F.lit(lo), F.lit(hi))
        used.append({"column": c, "low": lo, "high": hi})
    return df.where(cond), used
