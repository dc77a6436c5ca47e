"""Column selection and row filters used before models and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquastat.config import MEASUREMENTS, TARGET


def select_features(df: DataFrame, features: list[str] = MEASUREMENTS, target: str = TARGET, keep: list[str] | None = None) -> DataFrame:
    """The key columns, a feature subset and the target, all features as doubles."""
    return df.select(*(keep or ["row_id"]), *[F.col(f).cast("double").alias(f) for f in features], F.col(target).cast("double").alias(target))


def filter_groups(df: DataFrame, col: str, values: list) -> DataFrame:
    """Rows whose `col` is one of `values` (class, station or waterbody type)."""
    return df.where(F.col(col).isin(values))


def rows_for_stations(df: DataFrame, stations: DataFrame, keep: bool = True) -> DataFrame:
    """Rows whose station is in a computed list (left semi join), or in its complement (left anti join)."""
    return df.join(stations.select("station"), "station", "left_semi" if keep else "left_anti")


def valid_coordinates(stations: DataFrame) -> DataFrame:
    """Stations whose latitude and longitude both read as numbers."""
    from aquastat.functions import read_number

    typed = stations.withColumn("latitude", read_number(F.col("latitude").cast("string"))).withColumn(
        "longitude", read_number(F.col("longitude").cast("string"))
    )
    return typed.dropna(subset=["latitude", "longitude"])
