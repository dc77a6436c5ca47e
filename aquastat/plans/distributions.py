"""Distributions of the measurements and the score."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aquastat.config import LOW_IS_BAD, MEASUREMENTS, TARGET
from aquastat.operators.melt import melt_measurements
from aquastat.operators.statistics import (
    average_ranks,
    correlation_p_value,
    exact_quantiles,
    histogram,
    kde_grid,
)
from aquastat.operators.timeseries import safe_corr
from aquastat.session import ship_package
from aquastat.sources.tables import samples


def _rank_order(score_col: str, name_col: str, descending_abs: bool = True):
    key = F.abs(F.col(score_col)) if descending_abs else F.col(score_col)
    return F.row_number().over(Window.orderBy(key.desc_nulls_last(), F.col(name_col))).cast("int")


def spearman_with_target(spark: SparkSession, tables_dir: str, target: str = TARGET) -> DataFrame:
    """Rank correlation of each measurement with the target on uncleaned lines.

    Each measurement uses its own rows (both values present); the target is
    re-ranked per measurement. The p-value is the two-sided t-test of rho
    with n - 2 degrees of freedom, computed on the eight result rows only.
    """
    ship_package(spark)
    s = samples(spark, tables_dir)
    long = melt_measurements(s.where(F.col(target).isNotNull()), ["row_id", target], MEASUREMENTS)
    ranked = average_ranks(long, "measurement", "value", "_rx")
    ranked = average_ranks(ranked, "measurement", target, "_ry")
    stats = ranked.groupBy("measurement").agg(
        F.count(F.lit(1)).alias("n"), safe_corr(F.col("_ry"), F.col("_rx")).alias("_rho")
    )
    names = spark.createDataFrame([(m,) for m in MEASUREMENTS], "measurement string")
    stats = names.join(stats, "measurement", "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
    rho = F.when(F.col("n") >= 3, F.col("_rho"))
    out = stats.withColumn("rho", rho).withColumn(
        "p_value", F.when(F.col("rho").isNotNull(), correlation_p_value(F.col("rho"), F.col("n")))
    )
    return out.select("measurement", "n", "rho", "p_value", _rank_order("rho", "measurement").alias("order"))


def tail_failure_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent of all lines beyond the 95th percentile (5th for oxygen and pH)."""
    s = samples(spark, tables_dir)
    long = melt_measurements(s, ["row_id"], MEASUREMENTS)
    q = exact_quantiles(long, ["measurement"], "value", {"p05": 0.05, "p95": 0.95})
    low = F.col("measurement").isin(LOW_IS_BAD)
    names = spark.createDataFrame([(m,) for m in MEASUREMENTS], "measurement string")
    thresholds = names.join(q, "measurement", "left").select(
        "measurement",
        F.when(low, F.lit("below")).otherwise(F.lit("above")).alias("direction"),
        F.when(low, F.col("p05")).otherwise(F.col("p95")).alias("threshold"),
    )
    total = s.agg(F.count(F.lit(1)).alias("_total"))
    fails = long.join(F.broadcast(thresholds), "measurement").where(
        F.when(F.col("direction") == "below", F.col("value") < F.col("threshold")).otherwise(F.col("value") > F.col("threshold"))
    ).groupBy("measurement").agg(F.count(F.lit(1)).alias("_fail"))
    out = thresholds.join(fails, "measurement", "left").crossJoin(total).withColumn(
        "failure_pct", 100.0 * F.coalesce(F.col("_fail"), F.lit(0)) / F.col("_total")
    )
    return out.select(
        "measurement", "direction", "threshold", "failure_pct", _rank_order("failure_pct", "measurement", False).alias("order")
    )


def box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles and whisker ends of each measurement per quality class."""
    s = samples(spark, tables_dir).where(F.col("category").isNotNull())
    long = melt_measurements(s, ["category"], MEASUREMENTS)
    q = exact_quantiles(long, ["category", "measurement"], "value", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    fences = q.withColumn("_iqr", F.col("q3") - F.col("q1")).select(
        "*", (F.col("q1") - 1.5 * F.col("_iqr")).alias("_lo"), (F.col("q3") + 1.5 * F.col("_iqr")).alias("_hi")
    )
    keys = ["category", "measurement"]
    whiskers = long.join(F.broadcast(fences.select(*keys, "_lo", "_hi")), keys).groupBy(*keys).agg(
        F.min(F.when(F.col("value") >= F.col("_lo"), F.col("value"))).alias("_wl"),
        F.max(F.when(F.col("value") <= F.col("_hi"), F.col("value"))).alias("_wh"),
    )
    out = fences.join(whiskers, keys)
    return out.select(
        *keys, "n", "q1", "median", "q3",
        F.least(F.col("_wl"), F.col("q1")).alias("whisker_low"),
        F.greatest(F.col("_wh"), F.col("q3")).alias("whisker_high"),
    )


def score_histogram(spark: SparkSession, tables_dir: str, bins: int = 40) -> DataFrame:
    """Forty equal-width bins of the score from its minimum to its maximum."""
    h = histogram(samples(spark, tables_dir), TARGET, bins)
    return h.select("bin", "lower", "upper", "n")


def density_by_waterbody(spark: SparkSession, tables_dir: str, bins: int = 40) -> DataFrame:
    """Score density per waterbody type, each type binned over its own range."""
    s = samples(spark, tables_dir).where(F.col("waterbody_type").isNotNull())
    h = histogram(s, TARGET, bins, ["waterbody_type"], count_name="n_bin")
    return h.select(
        "waterbody_type", "bin", "lower", "upper", "n_bin", (F.col("n_bin") / (F.col("_n") * F.col("_w"))).alias("density")
    )


def kde_by_class(spark: SparkSession, tables_dir: str, region: str = "ireland", points: int = 100) -> DataFrame:
    """Gaussian kernel density of each measurement per quality class in one region."""
    s = samples(spark, tables_dir).where((F.col("region") == region) & F.col("category").isNotNull())
    long = melt_measurements(s, ["category"], MEASUREMENTS)
    return kde_grid(long, ["category", "measurement"], "value", points)


def class_feature_profile(spark: SparkSession, tables_dir: str, region: str = "ireland") -> DataFrame:
    """Per-class quartiles of each measurement, rescaled by the region's whole range."""
    s = samples(spark, tables_dir).where(F.col("region") == region)
    long = melt_measurements(s, ["category"], MEASUREMENTS)
    bounds = long.groupBy("measurement").agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    q = exact_quantiles(long.where(F.col("category").isNotNull()), ["category", "measurement"], "value",
                        {"q25": 0.25, "median": 0.5, "q75": 0.75})
    out = q.join(F.broadcast(bounds), "measurement")

    def scaled(c):
        return ((F.col(c) - F.col("_lo")) / (F.col("_hi") - F.col("_lo") + 1e-9)).alias(c)

    return out.select("category", "measurement", scaled("q25"), scaled("median"), scaled("q75"))
