"""Distribution statistics: exact quantiles, histograms, densities, rank correlation.

Exact quantiles work on counts of distinct values: lines are first reduced
to (group, value, count) with a map-side combined aggregate, then each
group's distinct values are sorted once to find the order statistics at
the interpolation positions. The sort can spill, so groups with very many
lines are no problem as long as measurement values repeat, as lab-rounded
measurements do.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType


def exact_quantiles(df: DataFrame, groups: list[str], value: str, qs: dict[str, float]) -> DataFrame:
    """Linearly interpolated quantiles at position (n - 1) q per group.

    Returns the group columns, n (values counted) and one column per entry
    of `qs` (name -> fraction). Nulls are skipped.
    """
    vals = df.where(F.col(value).isNotNull())
    counts = vals.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*groups).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.withColumn("_upto", F.sum("_c").over(w)).withColumn("_below", F.col("_upto") - F.col("_c"))
    sizes = counts.groupBy(*groups).agg(F.sum("_c").alias("_nn"))
    cum = cum.join(sizes, groups)
    aggs = []
    for name, q in qs.items():
        p = (F.col("_nn") - 1) * F.lit(q)
        lo, hi = F.floor(p), F.ceil(p)
        aggs += [
            F.max(F.when((F.col("_below") <= lo) & (lo < F.col("_upto")), F.col(value))).alias(f"_{name}_lo"),
            F.max(F.when((F.col("_below") <= hi) & (hi < F.col("_upto")), F.col(value))).alias(f"_{name}_hi"),
            F.max(p - lo).alias(f"_{name}_f"),
        ]
    out = cum.groupBy(*groups).agg(F.max("_nn").alias("n"), *aggs)
    return out.select(
        *groups,
        "n",
        *[
            (F.col(f"_{k}_lo") + (F.col(f"_{k}_hi") - F.col(f"_{k}_lo")) * F.col(f"_{k}_f")).alias(k)
            for k in qs
        ],
    )


def histogram(df: DataFrame, value: str, bins: int, groups: list[str] | None = None, count_name: str = "n") -> DataFrame:
    """Equal-width bins from each group's min to max, empty bins included.

    Bins are half-open [lower, upper) except the last, which holds the maximum.
    A constant group uses [v - 0.5, v + 0.5]. Without values there are no bins.
    """
    groups = groups or []
    vals = df.where(F.col(value).isNotNull())
    bounds = vals.groupBy(*groups).agg(F.min(value).alias("_mn"), F.max(value).alias("_mx"), F.count(F.lit(1)).alias("_n"))
    bounds = bounds.where("_n > 0").select(
        *groups,
        "_n",
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mn") - 0.5).otherwise(F.col("_mn")).alias("_lo"),
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mx") + 0.5).otherwise(F.col("_mx")).alias("_hi"),
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins)

    def lower(b):
        return F.col("_lo") + (b - 1) * F.col("_w")

    # One row per group: a small table, joined without moving the lines.
    placed = vals.join(F.broadcast(bounds), groups) if groups else vals.crossJoin(F.broadcast(bounds))
    b0 = F.least(F.greatest(F.floor((F.col(value) - F.col("_lo")) / F.col("_w")) + 1, F.lit(1)), F.lit(bins))
    placed = placed.withColumn("_b0", b0)
    b = (
        F.when((F.col("_b0") > 1) & (F.col(value) < lower(F.col("_b0"))), F.col("_b0") - 1)
        .when((F.col("_b0") < bins) & (F.col(value) >= lower(F.col("_b0") + 1)), F.col("_b0") + 1)
        .otherwise(F.col("_b0"))
    )
    counts = placed.groupBy(*groups, b.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("_cnt"))
    grid = bounds.select(*groups, "_n", "_lo", "_w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, [*groups, "bin"], "left")
    return out.select(
        *groups,
        F.col("bin").cast("int").alias("bin"),
        lower(F.col("bin")).alias("lower"),
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("upper"),
        F.coalesce(F.col("_cnt"), F.lit(0)).cast("long").alias(count_name),
        F.col("_n"),
        F.col("_w"),
    )


def kde_grid(df: DataFrame, groups: list[str], value: str, points: int = 100) -> DataFrame:
    """Gaussian kernel density on an even grid from each group's min to max.

    Bandwidth h = sample deviation * n^(-1/5); density is null when h is 0.
    Groups with under two values give no rows. Identical values are summed
    once with their multiplicity, so the grid work scales with the distinct
    values, not the lines.
    """
    vals = df.where(F.col(value).isNotNull())
    medians = exact_quantiles(vals, groups, value, {"median": 0.5}).drop("n")
    stats = vals.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("_n"),
        F.stddev_samp(value).alias("_sd"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
    ).where(F.col("_n") >= 2).join(medians, groups)
    stats = stats.withColumn("_h", F.col("_sd") * F.pow(F.col("_n"), F.lit(-0.2)))
    grid = stats.select(
        *groups, "_n", "_h", "min", "max", "median", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point")
    ).withColumn("x", F.col("min") + (F.col("point") - 1) * (F.col("max") - F.col("min")) / (points - 1))
    distinct = vals.groupBy(*groups, F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    pairs = distinct.join(grid, groups)
    kernel = F.exp(-F.pow((F.col("x") - F.col("_v")) / F.col("_h"), 2) / 2)
    sums = pairs.groupBy(*groups, "point").agg(F.sum(F.when(F.col("_h") > 0, F.col("_c") * kernel)).alias("_s"))
    out = grid.join(sums, [*groups, "point"])
    return out.select(
        *groups,
        F.col("point").cast("int").alias("point"),
        "x",
        F.when(F.col("_h") > 0, F.col("_s") / F.col("_n") / (F.col("_h") * math.sqrt(2 * math.pi))).alias("density"),
        "median",
        "min",
        "max",
    )


def average_ranks(df: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """Average rank of `value` within `group`: smaller values plus (ties + 1) / 2.

    Ranks are computed on the distinct values with their counts and joined
    back, so ties cost nothing and only distinct values are sorted.
    """
    counts = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select(
        group, value, (F.coalesce(F.sum("_c").over(w), F.lit(0)) + (F.col("_c") + 1) / 2.0).alias(name)
    )
    return df.join(ranks, [group, value])


def _betacf(a: float, b: float, x: float) -> float:
    tiny, eps = 1e-300, 3e-16
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 100000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        de = d * c
        h *= de
        if abs(de - 1.0) < eps:
            break
    return h


def regularized_beta(a: float, b: float, x: float) -> float:
    """I_x(a, b) by the continued fraction, using the symmetry for fast convergence."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln_front = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(ln_front) * _betacf(a, b, x) / a
    return 1.0 - math.exp(ln_front) * _betacf(b, a, 1.0 - x) / b


def t_test_p_value(r: float, n: int) -> float | None:
    """Two-sided p of t = r sqrt((n-2)/(1-r^2)) under Student's t with n-2 df."""
    if r is None or n is None or n < 3 or math.isnan(r):
        return None
    df = n - 2
    x = max(0.0, 1.0 - r * r)
    return regularized_beta(df / 2.0, 0.5, x)


@pandas_udf(DoubleType())
def correlation_p_value(r: pd.Series, n: pd.Series) -> pd.Series:
    """Vectorised wrapper; applied to one row per correlation, never per line."""
    return pd.Series([t_test_p_value(a, b) if pd.notna(a) and pd.notna(b) else None for a, b in zip(r, n)], dtype="float64")
