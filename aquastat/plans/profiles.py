"""Profiles and counts of the delivered sample lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquastat.config import MEASUREMENTS
from aquastat.operators import profile as P
from aquastat.operators.melt import melt_measurements
from aquastat.session import new_output_dir
from aquastat.sources.tables import samples
from aquastat.sources.writers import read_csv, write_csv


def dataset_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region and overall: lines, dated lines, date range, distinct stations."""
    return P.dataset_profile(samples(spark, tables_dir))


def target_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region and overall: count, mean, population deviation, min and max score."""
    return P.target_summary(samples(spark, tables_dir))


def waterbody_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per normalised waterbody type, missing or unrecognised types as null."""
    return P.value_counts(samples(spark, tables_dir), "waterbody_type")


def class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per region and normalised quality class, with the region share."""
    return P.class_counts(samples(spark, tables_dir))


def station_count_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines stations have: count, median, mean and maximum."""
    return P.station_count_summary(samples(spark, tables_dir))


def dense_stations(spark: SparkSession, tables_dir: str, min_obs: int = 30) -> DataFrame:
    """Stations with at least min_obs dated, scored lines."""
    return P.dense_stations(samples(spark, tables_dir), min_obs)


def top_dense_stations(spark: SparkSession, tables_dir: str, k: int = 6) -> DataFrame:
    """The k stations with most dated, scored lines, ranked."""
    return P.top_dense_stations(samples(spark, tables_dir), k).select(
        F.col("rank").cast("int"), "station", "n"
    )


def station_catalog(spark: SparkSession, tables_dir: str, output_dir: str | None = None, min_obs: int = 20) -> DataFrame:
    """Stations with at least min_obs lines, written as a headered CSV and read back."""
    cat = P.station_catalog(samples(spark, tables_dir), min_obs)
    path = output_dir or new_output_dir(spark, "station_catalog")
    write_csv(cat, path)
    return read_csv(spark, path, cat.schema)


def station_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated lines numbered within their station's series."""
    return P.station_timeline(samples(spark, tables_dir))


def approx_measurement_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """5th to 95th percentiles of each measurement per region, within 1/accuracy in rank.

    Uses Spark's mergeable quantile sketch, so memory per group is bounded
    whatever the number of lines; n is exact.
    """
    qs = [0.05, 0.25, 0.5, 0.75, 0.95]
    long = melt_measurements(samples(spark, tables_dir), ["region"], MEASUREMENTS)
    agg = long.groupBy("region", "measurement").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("value", qs, accuracy).alias("_q")
    )
    names = ["q05", "q25", "q50", "q75", "q95"]
    return agg.select("region", "measurement", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def approx_distinct_stations(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Distinct stations per region and sampling year by HyperLogLog++, lines exact."""
    s = samples(spark, tables_dir).where(F.col("obs_date").isNotNull())
    return s.groupBy("region", F.year("obs_date").alias("year")).agg(
        F.count(F.lit(1)).alias("n_lines"), F.approx_count_distinct("station", rsd).alias("n_stations")
    )
