"""Serial correlation, trends and per-station series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquastat.config import TARGET
from aquastat.functions import icc_verdict
from aquastat.operators import profile as P
from aquastat.operators import timeseries as T
from aquastat.sources.tables import samples


def serial_correlation_report(spark: SparkSession, tables_dir: str, min_obs: int = 30) -> DataFrame:
    """Lag-1 autocorrelation, centred Durbin-Watson and verdict per well-sampled station."""
    return T.serial_correlation(samples(spark, tables_dir), min_obs)


def autocorrelation_summary(spark: SparkSession, tables_dir: str, min_obs: int = 30) -> DataFrame:
    """Count, mean, median, spread and share above 0.1 of lag-1 autocorrelation."""
    return T.autocorrelation_summary(T.serial_correlation(samples(spark, tables_dir), min_obs))


def station_acf(spark: SparkSession, tables_dir: str, k: int = 6, max_lag: int = 20) -> DataFrame:
    """ACF at lags 0..max_lag with a 95% Bartlett band for the k busiest dated series."""
    s = samples(spark, tables_dir)
    top = P.top_dense_stations(s, k)
    return T.station_acf(s, top, max_lag)


def monthly_score_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean score per calendar month with a centred twelve-row rolling mean."""
    return T.monthly_trend(samples(spark, tables_dir))


def station_sequences(spark: SparkSession, tables_dir: str, length: int = 4) -> DataFrame:
    """Stride-one windows of four consecutive complete lines within each station."""
    return T.station_sequences(samples(spark, tables_dir), length)


def variance_partition(values: DataFrame, group: str = "station", value: str = TARGET) -> DataFrame:
    """Between- and within-group variance and the intraclass correlation.

    within: unweighted mean of group sample variances over groups with two or
    more values; between: sample variance of the group means.
    """
    groups = values.groupBy(group).agg(
        F.count(F.lit(1)).alias("_n"), F.avg(value).alias("_m"), F.var_samp(value).alias("_v")
    )
    parts = groups.agg(
        F.count(F.lit(1)).alias("n_stations"),
        F.avg(F.when(F.col("_n") >= 2, F.col("_v"))).alias("within_variance"),
        F.var_samp("_m").alias("between_variance"),
    )
    total = values.agg(F.count(F.lit(1)).alias("n_rows"), F.var_samp(value).alias("total_variance"))
    both = total.crossJoin(parts)
    s = F.col("between_variance") + F.col("within_variance")
    icc = F.when(s != 0, F.col("between_variance") / s)
    return both.select(
        "n_rows", "n_stations", "total_variance", "within_variance", "between_variance",
        icc.alias("icc"), icc_verdict(icc).alias("verdict"),
    )


def variance_partition_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score variance split by station, with the intraclass correlation and verdict."""
    s = samples(spark, tables_dir).where(F.col(TARGET).isNotNull())
    return variance_partition(s.select("station", TARGET))
