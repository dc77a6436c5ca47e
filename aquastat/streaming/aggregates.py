"""Running aggregates over the sample and classifier-output feeds.

No watermark is set: late lines, even years late, update their group, so
state keeps one entry per group (station-day, station, or model-region).
The state store holds it on executors and checkpoints it with the query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from aquastat.functions import normalise_category, top_class_name
from aquastat.sources.tables import typed_samples
from aquastat.streaming.feeds import UpsertLog, run_available

DAILY_SCHEMA = StructType([
    StructField("station", StringType()), StructField("obs_date", DateType()),
    StructField("n_lines", LongType()), StructField("n_scored", LongType()), StructField("score_sum", DoubleType()),
])

CATALOG_SCHEMA = StructType([
    StructField("station", StringType()), StructField("n_lines", LongType()),
    StructField("first_row_id", LongType()), StructField("waterbody_type", StringType()),
    StructField("last_loaded_at", TimestampNTZType()),
])

ACCURACY_SCHEMA = StructType([
    StructField("model", StringType()), StructField("region", StringType()),
    StructField("n", LongType()), StructField("n_correct", LongType()),
])


def daily_station_means(lines: DataFrame) -> DataFrame:
    """Lines, scored lines and score sum per station and sampling day."""
    typed = typed_samples(lines).where(F.col("obs_date").isNotNull())
    return typed.groupBy("station", "obs_date").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count("score").alias("n_scored"), F.sum("score").alias("score_sum")
    )


def daily_means_view(table: DataFrame) -> DataFrame:
    return table.select(
        "station", "obs_date", "n_lines", "n_scored",
        F.when(F.col("n_scored") > 0, F.col("score_sum") / F.col("n_scored")).alias("mean_score"),
    )


def station_catalog(lines: DataFrame) -> DataFrame:
    """Per station: line count, type on the smallest row_id with a type, latest arrival."""
    return lines.groupBy("station").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.min(F.when(F.col("waterbody_type").isNotNull(), F.col("row_id"))).alias("first_row_id"),
        F.min_by("waterbody_type", F.when(F.col("waterbody_type").isNotNull(), F.col("row_id"))).alias("waterbody_type"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def catalog_view(table: DataFrame) -> DataFrame:
    return table.select("station", "n_lines", "waterbody_type", "last_loaded_at")


def class_score_accuracy(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Scored lines joined to their labelled sample lines; counts per model and region.

    `labels` is the static (row_id, region, true_class) table; the join is a
    stream-static equi-join on the unique row_id.
    """
    scored = scores.where(F.col("probs").isNotNull()).withColumn("predicted_class", top_class_name("probs"))
    joined = scored.join(labels, "row_id").where(F.col("true_class").isNotNull())
    return joined.groupBy("model", "region").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("predicted_class") == F.col("true_class")).alias("n_correct")
    )


def accuracy_view(table: DataFrame) -> DataFrame:
    return table.select("model", "region", "n", "n_correct", (F.col("n_correct") / F.col("n")).alias("accuracy"))


def sample_labels(samples_raw: DataFrame) -> DataFrame:
    return samples_raw.select("row_id", "region", normalise_category("category").alias("true_class"))


def run_daily_station_means(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    log = UpsertLog(f"{out_dir}/table", ["station", "obs_date"])
    run_available(daily_station_means(lines), log, f"{out_dir}/checkpoint")
    return daily_means_view(log.current(spark, DAILY_SCHEMA))


def run_station_catalog(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    log = UpsertLog(f"{out_dir}/table", ["station"])
    run_available(station_catalog(lines), log, f"{out_dir}/checkpoint")
    return catalog_view(log.current(spark, CATALOG_SCHEMA))


def run_class_score_accuracy(spark: SparkSession, scores: DataFrame, labels: DataFrame, out_dir: str) -> DataFrame:
    log = UpsertLog(f"{out_dir}/table", ["model", "region"])
    run_available(class_score_accuracy(scores, labels), log, f"{out_dir}/checkpoint")
    return accuracy_view(log.current(spark, ACCURACY_SCHEMA))
