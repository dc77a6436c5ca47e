"""Streaming jobs over the delivered feeds, run until everything available is processed.

Each job checkpoints to a folder of its own under the shared folder, so a
restart with the same folder neither loses nor repeats lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aquastat.session import new_output_dir
from aquastat.sources.tables import CLASS_SCORES_SCHEMA, SAMPLES_SCHEMA, read_table
from aquastat.streaming import aggregates as A
from aquastat.streaming.feeds import table_stream


def stream_daily_station_means(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lines, scored lines and mean score per station and day, late lines included."""
    out = out_dir or new_output_dir(spark, "stream_daily_station_means")
    return A.run_daily_station_means(spark, table_stream(spark, SAMPLES_SCHEMA, tables_dir, "samples"), out)


def stream_station_catalog(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-station line count, first recorded waterbody type and latest arrival."""
    out = out_dir or new_output_dir(spark, "stream_station_catalog")
    return A.run_station_catalog(spark, table_stream(spark, SAMPLES_SCHEMA, tables_dir, "samples"), out)


def stream_class_score_accuracy(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running accuracy per model and region of the classifier-output feed."""
    out = out_dir or new_output_dir(spark, "stream_class_score_accuracy")
    labels = A.sample_labels(read_table(spark, tables_dir, "samples"))
    scores = table_stream(spark, CLASS_SCORES_SCHEMA, tables_dir, "class_scores")
    return A.run_class_score_accuracy(spark, scores, labels, out)
