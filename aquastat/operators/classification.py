"""Diagnostics of a saved classifier's class probabilities against true classes.

Everything works on a predictions table (true_class, predicted_class,
probs, ...), so the same reports serve any model. Class lists are the five
known classes, a literal of bounded size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquastat.config import CLASS_ORDER
from aquastat.functions import top_class_name


def class_list(spark: SparkSession, name: str = "class") -> DataFrame:
    return spark.createDataFrame([(c,) for c in CLASS_ORDER], f"{name} string")


def with_predictions(scores: DataFrame) -> DataFrame:
    """Adds predicted_class (first largest probability) and confidence (that probability)."""
    return scores.withColumn("predicted_class", top_class_name("probs")).withColumn("confidence", F.array_max("probs"))


def true_class_probability(probs: str = "probs", true_class: str = "true_class"):
    """Probability the vector gives to the true class (alphabetical positions)."""
    idx = F.array_position(F.array(*[F.lit(c) for c in CLASS_ORDER]), F.col(true_class))
    return F.element_at(F.col(probs), idx.cast("int"))


def labelled_predictions(scores: DataFrame, lines: DataFrame) -> DataFrame:
    """Scored lines joined to their labelled sample lines (equi-join on the unique row_id)."""
    joined = with_predictions(scores).join(lines.select("row_id", "region", F.col("category").alias("true_class")), "row_id")
    joined = joined.where(F.col("true_class").isNotNull())
    return joined.withColumn("correct", F.col("predicted_class") == F.col("true_class"))


def confusion_matrix(spark: SparkSession, pred: DataFrame) -> DataFrame:
    """Zero-filled true-by-predicted counts over the five classes."""
    counts = pred.groupBy("true_class", "predicted_class").agg(F.count(F.lit(1)).alias("_n"))
    grid = class_list(spark, "true_class").crossJoin(class_list(spark, "predicted_class"))
    return grid.join(counts, ["true_class", "predicted_class"], "left").select(
        "true_class", "predicted_class", F.coalesce("_n", F.lit(0)).cast("long").alias("n")
    )


def _ratio(a, b):
    return F.when(b > 0, a / b).otherwise(F.lit(0.0))


def classification_report(spark: SparkSession, pred: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per true class present, plus micro, macro and weighted averages.

    A zero denominator gives 0. Predictions of a class that is not listed
    still count against recall.
    """
    support = pred.groupBy(F.col("true_class").alias("label")).agg(
        F.count(F.lit(1)).alias("support"), F.count_if(F.col("correct")).alias("_tp")
    )
    predicted = pred.groupBy(F.col("predicted_class").alias("label")).agg(F.count(F.lit(1)).alias("_pc"))
    per = support.join(predicted, "label", "left").withColumn("_pc", F.coalesce("_pc", F.lit(0)))
    per = per.withColumn("precision", _ratio(F.col("_tp"), F.col("_pc"))).withColumn("recall", _ratio(F.col("_tp"), F.col("support")))
    per = per.withColumn("f1", _ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))
    tot = per.agg(
        F.sum("_tp").alias("tp"), F.sum("_pc").alias("pc"), F.sum("support").alias("sup"),
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"), F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"),
    )
    micro_p, micro_r = _ratio(F.col("tp"), F.col("pc")), _ratio(F.col("tp"), F.col("sup"))
    micro = tot.select(
        F.lit("micro avg").alias("label"), micro_p.alias("precision"), micro_r.alias("recall"),
        _ratio(2 * micro_p * micro_r, micro_p + micro_r).alias("f1"), F.col("sup").alias("support"),
    )
    macro = tot.select(F.lit("macro avg").alias("label"), F.col("mp").alias("precision"), F.col("mr").alias("recall"),
                       F.col("mf").alias("f1"), F.col("sup").alias("support"))
    weighted = tot.select(
        F.lit("weighted avg").alias("label"), _ratio(F.col("wp"), F.col("sup")).alias("precision"),
        _ratio(F.col("wr"), F.col("sup")).alias("recall"), _ratio(F.col("wf"), F.col("sup")).alias("f1"), F.col("sup").alias("support"),
    )
    rows = per.select("label", "precision", "recall", "f1", F.col("support").cast("long"))
    avgs = micro.unionByName(macro).unionByName(weighted).where(F.col("support").isNotNull())
    return rows.unionByName(avgs.withColumn("support", F.col("support").cast("long")))


def accuracy_and_loss(pred: DataFrame, floor: float = 1e-7) -> DataFrame:
    """Rows, accuracy and mean cross-entropy -ln(max(p_true, floor))."""
    return pred.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col("correct").cast("double")).alias("accuracy"),
        F.avg(-F.log(F.greatest(true_class_probability(), F.lit(floor)))).alias("loss"),
    )


def absent_class_predictions(spark: SparkSession, pred: DataFrame) -> DataFrame:
    """For each known class never seen as a true class: rows predicted as it and their share."""
    present = pred.select(F.col("true_class").alias("class")).distinct()
    absent = class_list(spark).join(present, "class", "left_anti")
    counts = pred.groupBy(F.col("predicted_class").alias("class")).agg(F.count(F.lit(1)).alias("_n"))
    total = pred.agg(F.count(F.lit(1)).alias("_all"))
    out = absent.join(counts, "class", "left").crossJoin(total)
    return out.select(
        "class", F.coalesce("_n", F.lit(0)).cast("long").alias("n"),
        F.when(F.col("_all") > 0, F.coalesce("_n", F.lit(0)) / F.col("_all")).alias("share"),
    )


def per_class_accuracy(pred: DataFrame) -> DataFrame:
    """Correct, total and share correct per true class present."""
    out = pred.groupBy(F.col("true_class").alias("class")).agg(
        F.count_if(F.col("correct")).alias("correct"), F.count(F.lit(1)).alias("total")
    )
    return out.withColumn("share", F.col("correct") / F.col("total"))


def misclassification_targets(pred: DataFrame) -> DataFrame:
    """For wrong rows: counts per (true, predicted) and share of the true class's rows."""
    totals = pred.groupBy("true_class").agg(F.count(F.lit(1)).alias("_t"))
    wrong = pred.where(~F.col("correct")).groupBy("true_class", "predicted_class").agg(F.count(F.lit(1)).alias("n"))
    return wrong.join(totals, "true_class").select("true_class", "predicted_class", "n", (F.col("n") / F.col("_t")).alias("share"))


def class_distribution(spark: SparkSession, pred: DataFrame) -> DataFrame:
    """Actual and predicted count for each of the five classes, zero-filled."""
    actual = pred.groupBy(F.col("true_class").alias("class")).agg(F.count(F.lit(1)).alias("_a"))
    predicted = pred.groupBy(F.col("predicted_class").alias("class")).agg(F.count(F.lit(1)).alias("_p"))
    out = class_list(spark).join(actual, "class", "left").join(predicted, "class", "left")
    return out.select(
        "class", F.coalesce("_a", F.lit(0)).cast("long").alias("actual"), F.coalesce("_p", F.lit(0)).cast("long").alias("predicted")
    )
