"""Reports on a saved category classifier's scores for one region."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquastat.operators import classification as C
from aquastat.operators.statistics import histogram
from aquastat.sources.tables import read_table, samples

MODEL = "wqi_net_v2"


def _scores(spark, tables_dir, model: str | None) -> DataFrame:
    cs = read_table(spark, tables_dir, "class_scores").where(F.col("probs").isNotNull())
    return cs.where(F.col("model") == model) if model else cs


def region_predictions(spark: SparkSession, tables_dir: str, region: str, model: str = MODEL) -> DataFrame:
    """One model's scored lines of one region that have a recognised true class."""
    lines = samples(spark, tables_dir).where(F.col("region") == region)
    return C.labelled_predictions(_scores(spark, tables_dir, model), lines)


def top_class_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scored line: predicted class, confidence, true class and correctness."""
    preds = C.with_predictions(_scores(spark, tables_dir, None))
    lines = samples(spark, tables_dir).select("row_id", F.col("category").alias("true_class"))
    out = preds.join(lines, "row_id", "left")
    return out.select(
        "score_id", "row_id", "model", "predicted_class", "confidence", "true_class",
        F.when(F.col("true_class").isNotNull(), F.col("predicted_class") == F.col("true_class")).alias("correct"),
    )


def confusion_matrix(spark: SparkSession, tables_dir: str, region: str = "china", model: str = MODEL) -> DataFrame:
    """Zero-filled 5 x 5 true-by-predicted counts."""
    return C.confusion_matrix(spark, region_predictions(spark, tables_dir, region, model))


def classification_report(spark: SparkSession, tables_dir: str, region: str = "china", model: str = MODEL) -> DataFrame:
    """Per-class precision, recall, F1 and support with micro, macro and weighted averages."""
    return C.classification_report(spark, region_predictions(spark, tables_dir, region, model))


def accuracy_and_loss(spark: SparkSession, tables_dir: str, region: str = "china", model: str = MODEL) -> DataFrame:
    """Accuracy and mean cross-entropy."""
    return C.accuracy_and_loss(region_predictions(spark, tables_dir, region, model))


def absent_class_predictions(spark: SparkSession, tables_dir: str, region: str = "china", model: str = MODEL) -> DataFrame:
    """Predictions of classes that never occur as true classes in the region."""
    return C.absent_class_predictions(spark, region_predictions(spark, tables_dir, region, model))


def true_class_confidence(spark: SparkSession, tables_dir: str, region: str = "china", model: str = MODEL, bins: int = 20) -> DataFrame:
    """Histogram of the true class's probability per true class and correctness."""
    p = region_predictions(spark, tables_dir, region, model).withColumn("_v", C.true_class_probability())
    h = histogram(p, "_v", bins, ["true_class", "correct"])
    return h.select("true_class", "correct", "bin", "lower", "upper", "n")


def top_class_confidence(
    spark: SparkSession, tables_dir: str, region: str = "ireland", model: str = MODEL, bins: int = 20,
    classes: tuple[str, ...] = ("Fair", "Marginal", "Poor"),
) -> DataFrame:
    """Histogram of the largest probability per minority true class and correctness."""
    p = region_predictions(spark, tables_dir, region, model).where(F.col("true_class").isin(list(classes)))
    h = histogram(p, "confidence", bins, ["true_class", "correct"])
    return h.select("true_class", "correct", "bin", "lower", "upper", "n")


def misclassification_targets(spark: SparkSession, tables_dir: str, region: str = "ireland", model: str = MODEL) -> DataFrame:
    """What each true class was predicted as when wrong."""
    return C.misclassification_targets(region_predictions(spark, tables_dir, region, model))


def region_transfer_report(spark: SparkSession, tables_dir: str, region: str = "china", model: str = MODEL) -> DataFrame:
    """Actual against predicted class counts, zero-filled over the five classes."""
    return C.class_distribution(spark, region_predictions(spark, tables_dir, region, model))


def minority_class_report(spark: SparkSession, tables_dir: str, region: str = "ireland", model: str = MODEL) -> DataFrame:
    """Correct, total and share correct per true class present."""
    return C.per_class_accuracy(region_predictions(spark, tables_dir, region, model))
