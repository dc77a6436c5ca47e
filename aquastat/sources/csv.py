"""Readers for the laboratories' headered CSV deliveries.

Deliveries have descriptive headings, in any order and among others. Columns
are found by these headings, renamed to the table's names and typed with
try_cast, so junk in a numeric column becomes null instead of failing the read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from aquastat.config import MEASUREMENTS, TARGET
from aquastat.functions import nan_to_null, parse_day_first

# Delivered header -> column name of the samples table.
MEASUREMENT_HEADERS = {
    "Sample": "row_id",
    "Area": "station",
    "Waterbody Type": "waterbody_type",
    "Date": "sample_date",
    "Ammonia (mg/l)": "ammonia",
    "Biochemical Oxygen Demand (mg/l)": "bod",
    "Dissolved Oxygen (mg/l)": "dissolved_oxygen",
    "Orthophosphate (mg/l)": "orthophosphate",
    "pH (ph units)": "ph",
    "Temperature (cel)": "temperature",
    "Nitrogen (mg/l)": "nitrogen",
    "Nitrate (mg/l)": "nitrate",
    "CCME_Values": "score",
    "CCME_WQI": "category",
}

# Quoted values may hold line breaks, doubled quotes and outer white space.
_AS_WRITTEN = {"header": True, "multiLine": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def delivery_folders(spark: SparkSession, root: str) -> dict[str, str]:
    """The deliveries below `root`, one folder region=<name> each, by region."""
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)
    folders = {f.getPath().getName(): f.getPath().toString() for f in found if f.isDirectory()}
    return {name.removeprefix("region="): folder for name, folder in sorted(folders.items()) if name.startswith("region=")}


def read_delivery(spark: SparkSession, path: str) -> DataFrame:
    """One delivery of sample lines: a file, or a folder of files with equal headings.

    station, waterbody_type and category come as written, except that empty
    text in the last two is null. obs_date is null where no day can be read.
    Raises ValueError, naming them, if headings are missing.
    """
    headings = spark.read.options(**_AS_WRITTEN).csv(path).columns
    missing = [h for h in MEASUREMENT_HEADERS if h not in headings]
    if missing:
        raise ValueError(f"{path} lacks the headings {', '.join(missing)}")
    text = StructType([StructField(h, StringType()) for h in headings])
    lines = spark.read.schema(text).options(**_AS_WRITTEN).csv(path)
    lines = lines.select(*[F.col(f"`{h}`").alias(name) for h, name in MEASUREMENT_HEADERS.items()])
    return lines.select(
        F.col("row_id").try_cast("long").alias("row_id"),
        "station",
        F.nullif("waterbody_type", F.lit("")).alias("waterbody_type"),
        parse_day_first("sample_date").alias("obs_date"),
        *[nan_to_null(F.col(c).try_cast("double")).alias(c) for c in [*MEASUREMENTS, TARGET]],
        F.nullif("category", F.lit("")).alias("category"),
    )


def read_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """All deliveries below `root` as one table; the region is the one that a delivery's folder names."""
    folders = delivery_folders(spark, root)
    if not folders:
        raise FileNotFoundError(f"no folder region=<name> in {root}")
    return reduce(DataFrame.unionByName, [read_delivery(spark, path).withColumn("region", F.lit(region)) for region, path in folders.items()])


def read_first_existing(spark: SparkSession, paths: list[str], schema) -> DataFrame:
    """Headered CSV from the first of `paths` that exists."""
    for p in paths:
        try:
            return spark.read.schema(schema).option("header", True).csv(p)
        except AnalysisException as e:
            if "PATH_NOT_FOUND" not in str(e) and "Path does not exist" not in str(e):
                raise
    raise FileNotFoundError(", ".join(paths))
