"""Regression model fits on the cleaned, split sample lines."""

from __future__ import annotations


from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import IndexToString, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquastat.config import MEASUREMENTS, SEED, TARGET
from aquastat.operators import regression as R
from aquastat.operators import spatial as G
from aquastat.operators import splits as S
from aquastat.operators import stations as ST
from aquastat.operators.cleaning import iqr_filter_joint
from aquastat.operators.neural import NetworkSpec, NeuralRegressionModel, NothingToLearn, history_frame, train_network
from aquastat.operators.ordering import global_position
from aquastat.operators.scaling import MinMaxScale, StandardScale
from aquastat.plans.preparation import clean_and_split
from aquastat.session import new_output_dir, shared_dir, side_by_side
from aquastat.sources.tables import samples, site_coords
from aquastat.sources.writers import write_csv

FOREST_DEPTH = 12


def study_splits(spark: SparkSession, tables_dir: str, region: str | None = None) -> DataFrame:
    """Cleaned lines with their 81/9/10 split, checkpointed to the shared folder.

    Several fits read the same split; the checkpoint fixes it once and cuts
    the lineage of the eight fence passes.
    """
    shared_dir(spark)
    s = samples(spark, tables_dir)
    if region:
        s = s.where(F.col("region") == region)
    out = clean_and_split(s).select("row_id", "station", "obs_date", *MEASUREMENTS, TARGET, "split")
    return out.checkpoint()


def complete_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return samples(spark, tables_dir).dropna(subset=[*MEASUREMENTS, TARGET])


def fit_linear_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares coefficients of score on the eight measurements, over complete lines."""
    coef = R.fit_linear(complete_lines(spark, tables_dir), MEASUREMENTS)
    return spark.createDataFrame([(k, v) for k, v in coef.items()], "term string, coefficient double")


def _tree_job(spark, tables_dir, kind, **kw) -> DataFrame:
    splits = study_splits(spark, tables_dir)
    model = R.fit_tree_model(splits.where(F.col("split") == "train"), MEASUREMENTS, kind, **kw)
    return R.tree_predictions(model, splits.where(F.col("split") == "test"), MEASUREMENTS)


def fit_tree_regressor(spark: SparkSession, tables_dir: str, max_depth: int = 12) -> DataFrame:
    """One deep regression tree; predictions for the test rows."""
    return _tree_job(spark, tables_dir, "tree", max_depth=max_depth, max_bins=128)


def fit_forest_regressor(spark: SparkSession, tables_dir: str, trees: int = 100, max_depth: int = FOREST_DEPTH) -> DataFrame:
    """A 100-tree bootstrap forest, every feature tried per split; test predictions."""
    return _tree_job(spark, tables_dir, "forest", trees=trees, max_depth=max_depth)


def fit_boosted_regressor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gradient-boosted trees, 100 rounds of depth 6 at rate 0.3; test predictions."""
    return _tree_job(spark, tables_dir, "boosted")


def fit_mlp_regressor(spark: SparkSession, tables_dir: str, epochs: int = 30, seed: int = SEED) -> DataFrame:
    """Shallow network (64 ReLU units), min-max features, raw score; test predictions."""
    splits = study_splits(spark, tables_dir)
    test, _, _ = R.fit_network_regressor(spark, splits, MEASUREMENTS, R.SHALLOW, R.shallow_config(seed, epochs))
    return test


def fit_lstm_regressor(spark: SparkSession, tables_dir: str, epochs: int = 100, seed: int = SEED) -> DataFrame:
    """One 50-unit LSTM over four-line station sequences; predictions for test sequences."""
    splits = study_splits(spark, tables_dir)
    test, _ = R.fit_sequence_regressor(spark, splits, MEASUREMENTS, R.sequence_config(seed, epochs))
    return test



def _split(df: DataFrame, name: str) -> DataFrame:
    return df.where(F.col("split") == name)


def _forest(train, features, trees=100, max_depth=FOREST_DEPTH, seed=SEED):
    return R.fit_tree_model(train, features, "forest", trees=trees, max_depth=max_depth, seed=seed)


def _metrics_row(pred: DataFrame) -> dict:
    return R.regression_metrics(pred).first().asDict()


def permutation_importance(model, test: DataFrame, features: list[str], repeats: int = 10, seed: int = SEED) -> DataFrame:
    """Drop in test R^2 when one feature's values are shuffled among test rows, without refitting.

    Every repeat pairs each test row with a donor row, the one at the same
    place in a seeded hash order. The donor serves all features: each is
    replaced in turn, in a copy of the row made after the pairing. All copies
    are scored in one transform and one grouped aggregate. Returns (feature,
    perm_mean, perm_std).
    """
    base_r2 = _metrics_row(R.tree_predictions(model, test, features))["r2"]
    n = test.count()
    repeated = F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))).alias("rep")
    base = global_position(test.select("row_id", *features, TARGET), ["row_id"], name="_at").select("*", repeated)
    hashed = test.select("row_id", F.struct(*features).alias("_donor"), repeated).withColumn("_h", F.xxhash64(F.lit(seed), "rep", "row_id"))
    # Every repeat has n rows, so its places follow from the order of all.
    donors = global_position(hashed, ["rep", "_h", "row_id"], name="_g").select("rep", (F.col("_g") - F.col("rep") * n).alias("_at"), "_donor")
    variants = [F.struct(F.lit(f).alias("feature"), *[F.col(f"_donor.{g}" if g == f else g).alias(g) for g in features]) for f in features]
    permuted = base.join(donors, ["rep", "_at"]).select("rep", TARGET, F.explode(F.array(*variants)).alias("_v")).select("rep", TARGET, "_v.*")
    scored = model.transform(R._assembled(permuted, features)).select("rep", "feature", F.col(TARGET).alias("actual"), "predicted")
    per = R.regression_metrics(scored, ["rep", "feature"]).withColumn("_drop", F.lit(base_r2) - F.col("r2"))
    return per.groupBy("feature").agg(F.avg("_drop").alias("perm_mean"), F.stddev_pop("_drop").alias("perm_std"))


def feature_importance_study(spark: SparkSession, tables_dir: str, repeats: int = 10, trees: int = 100, max_depth: int = FOREST_DEPTH) -> DataFrame:
    """Impurity and permutation importance of the eight measurements, each also scaled by its maximum."""
    from pyspark.sql import Window

    splits = study_splits(spark, tables_dir)
    model = _forest(_split(splits, "train"), MEASUREMENTS, trees, max_depth)
    mdi = spark.createDataFrame(R.impurity_importance(model, MEASUREMENTS), "feature string, mdi double")
    perm = permutation_importance(model, _split(splits, "test"), MEASUREMENTS, repeats)
    both = mdi.join(perm, "feature")
    w = Window.orderBy(F.lit(1))
    both = both.withColumn("_mx", F.max("mdi").over(w)).withColumn("_px", F.max("perm_mean").over(w))
    return both.select(
        "feature", "mdi",
        F.row_number().over(Window.orderBy(F.desc("mdi"), F.asc("feature"))).cast("int").alias("mdi_rank"),
        "perm_mean", "perm_std",
        (F.col("mdi") / F.col("_mx")).alias("mdi_scaled"),
        F.when(F.col("_px") > 0, F.col("perm_mean") / F.col("_px")).otherwise(F.col("perm_mean")).alias("perm_scaled"),
    )


def removal_order(model, features: list[str]) -> list[str]:
    """Features from least to most important by impurity importance (ties by name)."""
    return [f for f, _ in sorted(R.impurity_importance(model, features), key=lambda t: (t[1], t[0]))]


def _ablation_steps(order: list[str]):
    n = len(order)
    for k in range(n, 0, -1):
        kept = [f for f in MEASUREMENTS if f in order[n - k:]]
        removed = order[n - k - 1] if k < n else None
        yield k, removed, kept


def _feature_removal(splits: DataFrame, trees: int, max_depth: int, cfg: R.TrainConfig | None = None) -> tuple[list, list[dict], list]:
    """The steps of `_ablation_steps`, the forest's test metrics at each, and the networks' if `cfg` is given.

    The full forest fixes the order. After that no fit waits for another: the
    forests grow side by side while the networks train together.
    """
    spark = splits.sparkSession
    train, test = _split(splits, "train"), _split(splits, "test")
    full = _forest(train, MEASUREMENTS, trees, max_depth)
    steps = list(_ablation_steps(removal_order(full, MEASUREMENTS)))

    def grow(kept):
        model = full if len(kept) == len(MEASUREMENTS) else _forest(train, kept, trees, max_depth)
        return _metrics_row(R.tree_predictions(model, test, kept))

    fits = [lambda kept=kept: grow(kept) for _, _, kept in steps]
    if cfg:
        fits.append(lambda: R.fit_networks_on_subsets(spark, splits, MEASUREMENTS, [kept for _, _, kept in steps], cfg).collect())
    results = side_by_side(spark, fits)
    return steps, results[: len(steps)], results[len(steps)] if cfg else []


def feature_ablation_study(spark: SparkSession, tables_dir: str, trees: int = 100, max_depth: int = FOREST_DEPTH) -> DataFrame:
    """Forest test accuracy as the least important features are dropped one by one.

    `neural_ablation_curves` repeats the curve with two networks, `ablation_comparison` lays all three side by side.
    """
    steps, forests, _ = _feature_removal(study_splits(spark, tables_dir), trees, max_depth)
    rows = [(k, removed, m["r2"], m["rmse"]) for (k, removed, _), m in zip(steps, forests)]
    return spark.createDataFrame(rows, "n_features int, removed string, r2 double, rmse double")


def ablation_comparison(
    spark: SparkSession, tables_dir: str, trees: int = 100, max_depth: int = FOREST_DEPTH, epochs: int = 100
) -> DataFrame:
    """Forest, deep network and length-1 sequence model accuracy along one removal order.

    Both networks train for up to `epochs` epochs and stop when the validation loss no longer falls.
    """
    steps, forests, networks = _feature_removal(study_splits(spark, tables_dir), trees, max_depth, R.deep_config(SEED, epochs))
    r2 = {(n["model"], n["subset"]): n["r2"] for n in networks}
    rows = [(k, removed, m["r2"], r2["mlp", at], r2["lstm", at]) for at, ((k, removed, _), m) in enumerate(zip(steps, forests))]
    return spark.createDataFrame(rows, "n_features int, removed string, forest_r2 double, mlp_r2 double, lstm_r2 double")


def neural_ablation_curves(spark: SparkSession, tables_dir: str, trees: int = 100, max_depth: int = FOREST_DEPTH, epochs: int = 100) -> DataFrame:
    """Accuracy and error of the deep network and the one-line sequence model along the forest's removal order."""
    splits = study_splits(spark, tables_dir)
    full = _forest(_split(splits, "train"), MEASUREMENTS, trees, max_depth)
    steps = list(_ablation_steps(removal_order(full, MEASUREMENTS)))
    networks = R.fit_networks_on_subsets(spark, splits, MEASUREMENTS, [kept for _, _, kept in steps], R.deep_config(SEED, epochs))
    sizes = spark.createDataFrame([(at, k, removed) for at, (k, removed, _) in enumerate(steps)], "subset int, n_features int, removed string")
    return networks.join(F.broadcast(sizes), "subset").select("model", "n_features", "removed", "n_test", "r2", "rmse")


def neural_training_histories(spark: SparkSession, tables_dir: str, epochs: int = 30, max_epochs: int = 100, seed: int = SEED) -> DataFrame:
    """Losses after each epoch of the networks that `fit_mlp_regressor` and `fit_lstm_regressor` train."""
    splits = study_splits(spark, tables_dir)
    fits = [
        lambda: R.fit_network_regressor(spark, splits, MEASUREMENTS, R.SHALLOW, R.shallow_config(seed, epochs))[1],
        lambda: R.fit_sequence_regressor(spark, splits, MEASUREMENTS, R.sequence_config(seed, max_epochs))[1],
    ]
    rows = [
        (model, h["epoch"], h["train_mse"], h["val_mse"])
        for model, history in zip(("mlp", "lstm"), side_by_side(spark, fits)) for h in history
    ]
    return spark.createDataFrame(rows, "model string, epoch int, train_mse double, val_mse double")


# Published figures the leaderboard is compared with: Karim et al. (2025),
# Table 7, as (model, MSE, RMSE, MAE, R2).
PUBLISHED = [
    ("linear", 2.63, 1.62, 1.26, 0.91),
    ("decision_tree", 0.0001, 0.012, 0.0002, 0.99),
    ("random_forest", 0.0001, 0.012, 0.0002, 0.99),
    ("boosted_trees", 0.065, 0.255, 0.037, 0.99),
    ("mlp", 0.352, 0.593, 0.347, 0.99),
    ("lstm", 0.040, 0.200, 0.027, 0.99),
]


def model_leaderboard(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, trees: int = 100, max_depth: int = FOREST_DEPTH, epochs: int = 30
) -> DataFrame:
    """Six regressors on one 80/20 split after joint fences and min-max scaling."""
    lines = complete_lines(spark, tables_dir)
    kept, _ = iqr_filter_joint(lines, MEASUREMENTS)
    shared_dir(spark)
    split = S.random_split(kept.select("row_id", "station", "obs_date", *MEASUREMENTS, TARGET), 0.2, SEED).checkpoint()
    train = _split(split, "train")
    scaled = MinMaxScale(inputCols=MEASUREMENTS).fit(train).transform(split)
    tr, te = _split(scaled, "train"), _split(scaled, "test")
    cfg = R.TrainConfig(epochs=epochs, batch_size=32, learning_rate=1e-3, seed=SEED)

    def linear():
        coef = R.fit_linear(tr, MEASUREMENTS)
        return te.select("row_id", F.col(TARGET).alias("actual"), R.linear_prediction(coef, MEASUREMENTS).alias("predicted"))

    def tree(kind, **kw):
        return R.tree_predictions(R.fit_tree_model(tr, MEASUREMENTS, kind, **kw), te, MEASUREMENTS)

    fits = {
        "linear": linear,
        "decision_tree": lambda: tree("tree", max_depth=12, max_bins=128),
        "random_forest": lambda: tree("forest", trees=trees, max_depth=max_depth),
        "boosted_trees": lambda: tree("boosted"),
        "mlp": lambda: R.fit_network_regressor(spark, scaled, MEASUREMENTS, R.SHALLOW, R.shallow_config(SEED, epochs))[0],
        "lstm": lambda: R.fit_sequence_regressor(spark, scaled, MEASUREMENTS, cfg, length=1, rescale=False)[0],
    }
    metrics = side_by_side(spark, [lambda fit=fit: _metrics_row(fit()) for fit in fits.values()])
    rows = [(name, m["mse"], m["rmse"], m["mae"], m["r2"]) for name, m in zip(fits, metrics)]
    board = spark.createDataFrame(rows, "model string, mse double, rmse double, mae double, r2 double")
    board = board.select("model", *[F.bround(c, 4).alias(c) for c in ["mse", "rmse", "mae", "r2"]])
    path = output_dir or new_output_dir(spark, "model_leaderboard")
    published = spark.createDataFrame(PUBLISHED, "model string, published_mse double, published_rmse double, published_mae double, published_r2 double")
    write_csv(board.join(published, "model", "left"), path)
    return board


def _tail_val(train: DataFrame, keep: float = 0.85) -> DataFrame:
    """Marks the last (1 - keep) of training rows in station and date order as 'val'."""
    tail = S.ordered_tail_split(train.drop("split"), ["station", "obs_date", "row_id"], keep, "train", "val")
    return tail


def validation_strategies(spark: SparkSession, tables_dir: str, region: str = "ireland", seed: int = SEED) -> dict[str, DataFrame]:
    """Temporal, spatial and random train / val / test assignments of one region's clean lines."""
    s = samples(spark, tables_dir).where((F.col("region") == region) & F.col("obs_date").isNotNull())
    s = s.dropna(subset=[*MEASUREMENTS, TARGET])
    kept, _ = iqr_filter_joint(s, MEASUREMENTS)
    shared_dir(spark)
    kept = kept.select("row_id", "station", "obs_date", *MEASUREMENTS, TARGET).checkpoint()
    temporal = S.temporal_split(kept, "2018-01-01")
    temporal = _tail_val(_split(temporal, "train")).unionByName(_split(temporal, "test"))
    located = ST.located_stations(site_coords(spark, tables_dir)).select("station", "latitude", "longitude")
    located = located.join(kept.select("station").distinct(), "station")
    holdout = G.spatial_holdout(located).select("station", "test")
    spatial = kept.join(holdout, "station").withColumn("split", F.when(F.col("test"), "test").otherwise("train")).drop("test")
    spatial = _tail_val(_split(spatial, "train")).unionByName(_split(spatial, "test"))
    random = S.train_val_test_split(kept, 0.15, 0.15, seed)
    return {"temporal": temporal, "spatial": spatial, "random": random}


def validation_study(spark: SparkSession, tables_dir: str, region: str = "ireland", trees: int = 100, max_depth: int = FOREST_DEPTH, epochs: int = 100) -> DataFrame:
    """Forest, deep network and sequence regressors under temporal, spatial and random hold-out.

    Both networks train for up to `epochs` epochs and stop when the validation loss no longer falls.
    Where nothing trains or tests, no row is scored and the metrics are null.
    """
    cfg = R.deep_config(SEED, epochs)
    splits = {strategy: split.checkpoint() for strategy, split in validation_strategies(spark, tables_dir, region).items()}

    def forest(split):
        return R.tree_predictions(_forest(_split(split, "train"), MEASUREMENTS, trees, max_depth), _split(split, "test"), MEASUREMENTS)

    def mlp(split):
        return R.fit_network_regressor(spark, split, MEASUREMENTS, R.DEEP, cfg, feature_scaling="standard", target_scaling="minmax")[0]

    def lstm(split):
        return R.fit_sequence_regressor(spark, split, MEASUREMENTS, cfg, length=4)[0]

    def judged(fit, split):
        if not _split(split, "train").isEmpty() and not _split(split, "test").isEmpty():
            try:
                return _metrics_row(fit(split))
            except NothingToLearn:  # no station has enough lines in a row
                pass
        return {"n_test": 0, "r2": None, "rmse": None, "mae": None}

    # Nine fits that don't depend on each other.
    pairs = [(fit, strategy) for fit in (forest, mlp, lstm) for strategy in splits]
    metrics = side_by_side(spark, [lambda fit=fit, split=splits[strategy]: judged(fit, split) for fit, strategy in pairs])
    results = [
        (fit.__name__, strategy, m["n_test"], m["r2"] if m["n_test"] else None, m["rmse"], m["mae"]) for (fit, strategy), m in zip(pairs, metrics)
    ]
    return spark.createDataFrame(results, "model string, strategy string, n_test bigint, r2 double, rmse double, mae double")


def train_deep_regressor(spark: SparkSession, splits: DataFrame, epochs: int = 100):
    """The deep network (128-64-32, batch norm, dropout, early stopping) with its scalers as a PipelineModel."""
    train = _split(splits, "train")
    # The model knows nothing beyond the range it was trained on, so sentinels and
    # outliers in later input are held to that range. Training rows don't change.
    ends = train.agg(*[f(m).alias(f"{n}_{m}") for m in MEASUREMENTS for n, f in (("lo", F.min), ("hi", F.max))]).first()
    held = ", ".join(f"least(greatest({m}, {ends[f'lo_{m}']!r}D), {ends[f'hi_{m}']!r}D) AS {m}" for m in MEASUREMENTS)
    hold = SQLTransformer(statement=f"SELECT * EXCEPT ({', '.join(MEASUREMENTS)}), {held} FROM __THIS__")
    xs = StandardScale(inputCols=MEASUREMENTS).fit(train)
    ts = MinMaxScale(inputCols=[TARGET], outputCols=["_label"]).fit(train)
    arr = SQLTransformer(statement=f"SELECT *, array({', '.join(MEASUREMENTS)}) AS _x FROM __THIS__")
    data = arr.transform(ts.transform(xs.transform(splits)))
    spec = NetworkSpec(n_inputs=len(MEASUREMENTS), **R.DEEP)
    weights, history = train_network(spark, _split(data, "train"), _split(data, "val"), spec, R.deep_config(SEED, epochs), "_x", "_label")
    net = NeuralRegressionModel.from_training(spec, weights, featuresCol="_x", predictionCol="_scaled_prediction")
    a, d = ts.stats()[TARGET]
    back = SQLTransformer(statement=f"SELECT *, _scaled_prediction * {d!r} + {a!r} AS predicted FROM __THIS__")
    return PipelineModel(stages=[hold, xs, arr, net, back]), history


def _deep_study(spark, tables_dir, model_dir, epochs):
    splits = study_splits(spark, tables_dir)
    model, history = train_deep_regressor(spark, splits, epochs)
    model.write().overwrite().save(model_dir)
    test = model.transform(_split(splits, "test").withColumn("actual", F.col(TARGET))).select("row_id", "actual", "predicted")
    return model, history, test


def train_and_save_regressor(spark: SparkSession, tables_dir: str, model_dir: str | None = None, epochs: int = 100) -> DataFrame:
    """Trains the deep network, saves it with its scalers, and returns the per-epoch history.

    Test R^2 and RMSE in score units are written beside the model as test_metrics.
    """
    path = model_dir or new_output_dir(spark, "deep_regressor")
    _, history, test = _deep_study(spark, tables_dir, f"{path}/model", epochs)
    R.regression_metrics(test).write.mode("overwrite").parquet(f"{path}/test_metrics")
    return history_frame(spark, history)


def score_with_saved_regressor(spark: SparkSession, tables_dir: str, model_dir: str | None = None, epochs: int = 100) -> DataFrame:
    """Scores every line with all eight measurements using a saved regressor (trained first if none is given)."""
    if model_dir is None:
        model_dir = new_output_dir(spark, "deep_regressor")
        train_and_save_regressor(spark, tables_dir, model_dir, epochs)
    model = PipelineModel.load(f"{model_dir}/model")
    lines = samples(spark, tables_dir).dropna(subset=MEASUREMENTS).select("row_id", *MEASUREMENTS, F.col(TARGET).alias("actual"))
    return model.transform(lines).select("row_id", "actual", "predicted")


def ireland_regressor_study(spark: SparkSession, tables_dir: str, region: str = "ireland", epochs: int = 100, trees: int = 100, max_depth: int = FOREST_DEPTH) -> DataFrame:
    """The study on one region: the deep network (saved with its scalers) and a forest, scored on test."""
    splits = study_splits(spark, tables_dir, region)
    model, _ = train_deep_regressor(spark, splits, epochs)
    model.write().overwrite().save(new_output_dir(spark, f"{region}_deep_regressor"))
    test = _split(splits, "test")
    mlp = model.transform(test.withColumn("actual", F.col(TARGET))).select("row_id", "actual", "predicted")
    forest = R.tree_predictions(_forest(_split(splits, "train"), MEASUREMENTS, trees, max_depth), test, MEASUREMENTS)
    rows = []
    for name, p in [("mlp", mlp), ("forest", forest)]:
        m = _metrics_row(p)
        rows.append((name, m["n_test"], m["mse"], m["rmse"], m["mae"], m["r2"]))
    return spark.createDataFrame(rows, "model string, n_test bigint, mse double, rmse double, mae double, r2 double")


def train_category_classifier(lines: DataFrame, seed: int = SEED, hidden: tuple[int, ...] = (32, 16), max_iter: int = 200) -> PipelineModel:
    """Scaler, alphabetical label dictionary and a multilayer perceptron classifier as one pipeline."""
    stages = [
        StandardScale(inputCols=MEASUREMENTS),
        VectorAssembler(inputCols=MEASUREMENTS, outputCol="_features"),
        StringIndexer(inputCol="category", outputCol="_label", stringOrderType="alphabetAsc"),
    ]
    labelled = Pipeline(stages=stages).fit(lines)
    n_classes = len(labelled.stages[-1].labels)
    mlp = MultilayerPerceptronClassifier(
        featuresCol="_features", labelCol="_label", layers=[len(MEASUREMENTS), *hidden, n_classes], maxIter=max_iter, seed=seed,
        probabilityCol="_probability", predictionCol="_prediction",
    )
    fitted = mlp.fit(labelled.transform(lines))
    decode = IndexToString(inputCol="_prediction", outputCol="predicted_class", labels=labelled.stages[-1].labels)
    return PipelineModel(stages=[*labelled.stages[:2], fitted, decode])


def classify_region(spark: SparkSession, tables_dir: str, train_region: str = "ireland", region: str = "china", model_dir: str | None = None) -> DataFrame:
    """Trains and saves a classifier on one region, reloads it, and applies it unchanged to another region."""
    from pyspark.ml.functions import vector_to_array

    s = samples(spark, tables_dir).dropna(subset=MEASUREMENTS)
    model = train_category_classifier(s.where((F.col("region") == train_region) & F.col("category").isNotNull()))
    path = model_dir or new_output_dir(spark, "category_classifier")
    model.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    target = s.where(F.col("region") == region).select("row_id", "category", *MEASUREMENTS)
    out = loaded.transform(target)
    return out.select(
        "row_id", F.col("category").alias("true_class"), "predicted_class",
        vector_to_array("_probability").alias("probs"), F.array_max(vector_to_array("_probability")).alias("confidence"),
    )
