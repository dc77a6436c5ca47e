"""Regression models, metrics and feature importance.

Single and boosted trees come from MLlib, forests from operators.forests; the linear fit is solved exactly from
sufficient statistics gathered in one aggregate; neural models use the
data-parallel trainer in operators.neural. Predictions are always a table of
(row_id, actual, predicted), so the metrics work for any model.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquastat.config import TARGET
from aquastat.operators.forests import grow_forest
from aquastat.operators.neural import NetworkSpec, TrainConfig, prediction_column, prediction_columns, train_network, train_networks
from aquastat.operators.scaling import MinMaxScale, StandardScale
from aquastat.operators.timeseries import station_sequences


def regression_metrics(pred: DataFrame, by: list[str] | None = None, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """MSE, RMSE, MAE and R^2 = 1 - MSE / population variance of actual.

    With a constant actual, R^2 is 1 for a perfect fit and 0 otherwise.
    """
    e = F.col(predicted) - F.col(actual)
    aggs = [
        F.count(F.lit(1)).alias("n_test"),
        F.avg(e * e).alias("mse"),
        F.avg(F.abs(e)).alias("mae"),
        F.var_pop(actual).alias("_var"),
    ]
    out = pred.groupBy(*(by or [])).agg(*aggs)
    r2 = F.when(F.col("_var") > 0, 1 - F.col("mse") / F.col("_var")).when(F.col("mse") == 0, F.lit(1.0)).otherwise(F.lit(0.0))
    return out.select(*(by or []), "n_test", "mse", F.sqrt("mse").alias("rmse"), "mae", r2.alias("r2"))


# Linear least squares ------------------------------------------------------


def fit_linear(df: DataFrame, features: list[str], target: str = TARGET) -> dict[str, float]:
    """Ordinary least squares with intercept, minimum-norm slopes if rank deficient.

    One aggregate returns means and the centred cross-product matrix
    (a few dozen numbers); the small normal equations are solved on the driver.
    """
    cols = [*features, target]
    n = len(cols)
    aggs = [F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)]
    aggs += [F.covar_pop(cols[i], cols[j]).alias(f"c{i}_{j}") for i in range(n) for j in range(i, n)]
    row = df.agg(*aggs).first()
    cov = np.zeros((n, n))
    for i in range(n):
        for j in range(i, n):
            cov[i, j] = cov[j, i] = row[f"c{i}_{j}"] or 0.0
    means = np.array([row[f"m{i}"] or 0.0 for i in range(n)])
    k = len(features)
    slopes = np.linalg.pinv(cov[:k, :k], rcond=1e-12) @ cov[:k, k]
    intercept = means[k] - slopes @ means[:k]
    return {"intercept": float(intercept), **{f: float(b) for f, b in zip(features, slopes)}}


def linear_prediction(coef: dict[str, float], features: list[str]):
    return F.lit(coef["intercept"]) + sum(F.col(f) * F.lit(coef[f]) for f in features)


# Tree models ---------------------------------------------------------------


def _assembled(df: DataFrame, features: list[str]) -> DataFrame:
    return VectorAssembler(inputCols=features, outputCol="_features").transform(df)


def _size_mb(text: str) -> float:
    text = text.strip().lower()
    units = {"k": 1 / 1024, "m": 1, "g": 1024, "t": 1024 * 1024}
    if text[-1] == "b":
        text = text[:-1]
    if text[-1] in units:
        return float(text[:-1]) * units[text[-1]]
    return float(text) / (1024 * 1024)


def tree_memory_mb(spark: SparkSession) -> int:
    """Split-statistics memory per task for MLlib trees, sized from the heap per core.

    MLlib's default (256 MB per task) exceeds a small heap shared by many
    concurrent tasks; a quarter of the heap per core keeps the fit in memory
    at the cost of more passes over the data for wide tree levels.
    """
    sc = spark.sparkContext
    conf = sc.getConf()
    if sc.master.startswith("local"):
        heap, cores = _size_mb(conf.get("spark.driver.memory", "1g")), max(1, sc.defaultParallelism)
    else:
        heap, cores = _size_mb(conf.get("spark.executor.memory", "1g")), int(conf.get("spark.executor.cores", "1"))
    return int(max(16, min(256, heap / (4 * cores))))


ROWS_PER_TREE_TASK = 20_000


def tree_estimator(kind: str, seed: int = 42, max_depth: int = 12, max_bins: int = 32, memory_mb: int = 256):
    """MLlib tree regressors with the study's settings set explicitly.

    tree: one deep squared-error tree; boosted: 100 rounds of depth-6 trees, rate 0.3.
    """
    common = dict(featuresCol="_features", labelCol="_label", predictionCol="predicted", seed=seed, maxBins=max_bins,
                  maxMemoryInMB=memory_mb)
    if kind == "tree":
        return DecisionTreeRegressor(maxDepth=max_depth, minInstancesPerNode=1, **common)
    if kind == "boosted":
        return GBTRegressor(maxIter=100, maxDepth=6, stepSize=0.3, lossType="squared",
                            cacheNodeIds=True, **common)
    raise ValueError(kind)


def fit_tree_model(train: DataFrame, features: list[str], kind: str, target: str = TARGET, seed: int = 42, **kw):
    if kind == "forest":
        return grow_forest(train, features, target, kw.get("trees", 100), kw.get("max_depth", 12), kw.get("max_bins", 32), seed)
    # Every task sends a full table of split statistics per level, so small inputs get few tasks.
    data = _assembled(train, features).withColumn("_label", F.col(target)).coalesce(max(1, -(-train.count() // ROWS_PER_TREE_TASK)))
    kw.setdefault("memory_mb", tree_memory_mb(train.sparkSession))
    return tree_estimator(kind, seed, **kw).fit(data)


def tree_predictions(model, df: DataFrame, features: list[str], target: str = TARGET, key: str = "row_id") -> DataFrame:
    out = model.transform(_assembled(df, features))
    return out.select(key, F.col(target).alias("actual"), "predicted")


# Neural models -------------------------------------------------------------

SHALLOW = dict(hidden=[64], batch_norm=[False], dropout=[0.0])
DEEP = dict(hidden=[128, 64, 32], batch_norm=[True, True, False], dropout=[0.3, 0.3, 0.2])


def shallow_config(seed: int = 42, epochs: int = 30) -> TrainConfig:
    return TrainConfig(epochs=epochs, batch_size=32, learning_rate=1e-3, seed=seed)


def deep_config(seed: int = 42, epochs: int = 100) -> TrainConfig:
    return TrainConfig(epochs=epochs, batch_size=256, learning_rate=1e-3, patience=10, lr_patience=5, min_lr=1e-6, seed=seed)


def sequence_config(seed: int = 42, epochs: int = 100) -> TrainConfig:
    return TrainConfig(epochs=epochs, batch_size=32, learning_rate=1e-3, patience=10, seed=seed)


def fit_network_regressor(
    spark: SparkSession,
    splits: DataFrame,
    features: list[str],
    layers: dict,
    cfg: TrainConfig,
    feature_scaling: str = "minmax",
    target_scaling: str | None = None,
    target: str = TARGET,
) -> tuple[DataFrame, list[dict], dict]:
    """Trains a dense network on split 'train', monitors 'val', scores 'test'.

    Scalers are fitted on the training rows only. Returns (test predictions
    in target units, history, fitted parts).
    """
    train = splits.where(F.col("split") == "train")
    scaler = (MinMaxScale if feature_scaling == "minmax" else StandardScale)(inputCols=features).fit(train)
    tscaler = MinMaxScale(inputCols=[target], outputCols=["_label"]).fit(train) if target_scaling == "minmax" else None
    data = scaler.transform(splits)
    data = tscaler.transform(data) if tscaler else data.withColumn("_label", F.col(target))
    data = data.withColumn("_x", F.array(*[F.col(f).cast("double") for f in features]))
    spec = NetworkSpec(n_inputs=len(features), **layers)
    weights, history = train_network(
        spark, data.where(F.col("split") == "train"), data.where(F.col("split") == "val"), spec, cfg, "_x", "_label"
    )
    raw = prediction_column(spark, spec, weights, "_x")
    pred = tscaler.inverse(target, raw) if tscaler else raw
    test = data.where(F.col("split") == "test").select("row_id", F.col(target).alias("actual"), pred.alias("predicted"))
    parts = {"spec": spec, "weights": weights, "scaler": scaler, "target_scaler": tscaler}
    return test, history, parts


def fit_sequence_regressor(
    spark: SparkSession,
    splits: DataFrame,
    features: list[str],
    cfg: TrainConfig,
    length: int = 4,
    units: int = 50,
    target: str = TARGET,
    rescale: bool = True,
) -> tuple[DataFrame, list[dict]]:
    """LSTM over windows of `length` consecutive lines of one station and one split.

    With `rescale`, features are standardised and the target is min-max scaled
    on training rows; without, both are used as they come. A window of one line
    needs no order, so undated lines take part. The label is the last line's target. Returns test windows keyed by their
    last row with actual and predicted target.
    """
    train = splits.where(F.col("split") == "train")
    scaler = StandardScale(inputCols=features).fit(train)
    tscaler = MinMaxScale(inputCols=[target], outputCols=["_scaled_target"]).fit(train)
    scaled = tscaler.transform(scaler.transform(splits)) if rescale else splits.withColumn("_scaled_target", F.col(target))
    if length == 1:
        seqs = scaled.dropna(subset=[*features, "_scaled_target"]).select(
            F.col("row_id").alias("end_row_id"), "split", F.col("_scaled_target").cast("double").alias("label"),
            F.array(F.array(*[F.col(f).cast("double") for f in features])).alias("features"),
        )
    else:
        seqs = station_sequences(scaled, length, features, "_scaled_target", group=["split"])
    actual = splits.select(F.col("row_id").alias("end_row_id"), F.col(target).alias("actual"))
    seqs = seqs.join(actual, "end_row_id").withColumnRenamed("end_row_id", "row_id")
    spec = NetworkSpec(n_inputs=len(features), hidden=[units], kind="lstm", seq_len=length)
    weights, history = train_network(
        spark, seqs.where(F.col("split") == "train"), seqs.where(F.col("split") == "val"), spec, cfg, "features", "label"
    )
    pred = prediction_column(spark, spec, weights, "features")
    pred = tscaler.inverse(target, pred) if rescale else pred
    test = seqs.where(F.col("split") == "test").select("row_id", "actual", pred.alias("predicted"))
    return test, history


def fit_networks_on_subsets(
    spark: SparkSession, splits: DataFrame, features: list[str], subsets: list[list[str]], cfg: TrainConfig, units: int = 50, target: str = TARGET
) -> DataFrame:
    """The deep network and a one-line LSTM on each subset of the features, all trained together.

    Features are standardised and the target is min-max scaled on training
    rows. Returns (model, subset, n_test, mse, rmse, mae, r2) on test rows in
    target units, `subset` being its place in `subsets`.
    """
    train = splits.where(F.col("split") == "train")
    scaler = StandardScale(inputCols=features).fit(train)
    tscaler = MinMaxScale(inputCols=[target], outputCols=["_label"]).fit(train)
    data = tscaler.transform(scaler.transform(splits)).withColumn("_x", F.array(*[F.col(f).cast("double") for f in features]))
    nets = []
    for k, kept in enumerate(subsets):
        own = dict(n_inputs=len(kept), inputs=[features.index(f) for f in kept])
        nets += [("mlp", k, NetworkSpec(**own, **DEEP)), ("lstm", k, NetworkSpec(**own, hidden=[units], kind="lstm"))]
    specs = [spec for _, _, spec in nets]
    fitted = train_networks(spark, data.where(F.col("split") == "train"), data.where(F.col("split") == "val"), specs, cfg, "_x", "_label")
    scored = data.where(F.col("split") == "test").select(
        F.col(target).alias("actual"), F.posexplode(prediction_columns(spark, specs, [w for w, _ in fitted], "_x")).alias("net", "scaled")
    )
    metrics = regression_metrics(scored.select("net", "actual", tscaler.inverse(target, F.col("scaled")).alias("predicted")), ["net"])
    names = F.array(*[F.struct(F.lit(model).alias("model"), F.lit(k).alias("subset")) for model, k, _ in nets])
    return metrics.select(names[F.col("net")].alias("of"), "*").select("of.*", "n_test", "mse", "rmse", "mae", "r2")


# Importance ----------------------------------------------------------------


def impurity_importance(model, features: list[str]) -> list[tuple[str, float]]:
    imp = model.featureImportances.toArray()
    return [(f, float(imp[i])) for i, f in enumerate(features)]
