"""Explicit schemas and readers for the monitoring tables.

Every table is read with a fixed schema, so a delivery with extra columns or a
different column order cannot change the types the jobs see.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from aquastat.config import MEASUREMENTS, TARGET
from aquastat.functions import (
    nan_to_null,
    normalise_category,
    normalise_waterbody,
    parse_day_first,
    read_number,
)


def _schema(*fields) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


SAMPLES_SCHEMA = _schema(
    ("row_id", LongType()),
    ("station", StringType()),
    ("waterbody_type", StringType()),
    ("sample_date", StringType()),
    *[(m, DoubleType()) for m in MEASUREMENTS],
    (TARGET, DoubleType()),
    ("category", StringType()),
    ("region", StringType()),
    ("loaded_at", TimestampNTZType()),
)

PLACES_SCHEMA = _schema(
    ("place_id", LongType()),
    ("name", StringType()),
    ("country_code", StringType()),
    ("feature_class", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
)

SITE_COORDS_SCHEMA = _schema(
    ("line_no", LongType()),
    ("station", StringType()),
    ("waterbody_type", StringType()),
    ("query", StringType()),
    ("latitude", StringType()),
    ("longitude", StringType()),
)

MANUAL_COORDS_SCHEMA = _schema(
    ("entry_id", LongType()),
    ("station", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("entered_at", TimestampNTZType()),
)

CLASS_SCORES_SCHEMA = _schema(
    ("score_id", LongType()),
    ("row_id", LongType()),
    ("model", StringType()),
    ("probs", ArrayType(DoubleType())),
    ("scored_at", TimestampNTZType()),
)

SCHEMAS = {
    "samples": SAMPLES_SCHEMA,
    "places": PLACES_SCHEMA,
    "site_coords": SITE_COORDS_SCHEMA,
    "manual_coords": MANUAL_COORDS_SCHEMA,
    "class_scores": CLASS_SCORES_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the five monitoring tables, read as Parquet with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def typed_samples(raw: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Typed view of delivered sample lines.

    obs_date is the day-first sampling date (null when it does not parse),
    NaN measurements and scores become null, and waterbody_type and category
    are normalised to their canonical spelling (null when unrecognised).
    The delivered texts stay available as raw_waterbody_type and
    raw_category. Sentinels, outliers and repeated lines are kept. `extra`
    names further input columns to carry through unchanged.
    """
    return raw.select(
        "row_id",
        "station",
        normalise_waterbody("waterbody_type").alias("waterbody_type"),
        parse_day_first("sample_date").alias("obs_date"),
        *[nan_to_null(m).alias(m) for m in MEASUREMENTS],
        nan_to_null(TARGET).alias(TARGET),
        normalise_category("category").alias("category"),
        "region",
        "loaded_at",
        F.col("waterbody_type").alias("raw_waterbody_type"),
        F.col("sample_date").alias("sample_date"),
        F.col("category").alias("raw_category"),
        *(extra or []),
    )


def samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed_samples(read_table(spark, tables_dir, "samples"))


SAMPLE_COLUMNS = [
    "row_id",
    "station",
    "waterbody_type",
    "obs_date",
    *MEASUREMENTS,
    TARGET,
    "category",
    "region",
    "loaded_at",
]


def typed_site_coords(raw: DataFrame) -> DataFrame:
    """Coordinate lookup lines with their texts read as numbers.

    latitude and longitude are null unless the trimmed text is a finite
    decimal number; lat_text and lon_text keep the text as written.
    """
    return raw.select(
        "line_no",
        "station",
        "waterbody_type",
        "query",
        read_number("latitude").alias("latitude"),
        read_number("longitude").alias("longitude"),
        F.col("latitude").alias("lat_text"),
        F.col("longitude").alias("lon_text"),
    )


def site_coords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed_site_coords(read_table(spark, tables_dir, "site_coords"))
