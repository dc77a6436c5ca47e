"""The studies that train many models, run with few trees and epochs; their defaults train in full."""

import inspect
import os

import pytest

from aquastat.config import MEASUREMENTS
from aquastat.operators import regression as R
from aquastat.plans import models

QUICK = dict(trees=3, max_depth=5, epochs=3)


@pytest.fixture(scope="module")
def tables_dir(tables_root):
    return os.path.join(tables_root, "sf0.01")


def test_every_model_is_refitted_on_every_number_of_features(spark, tables_dir):
    rows = sorted(models.ablation_comparison(spark, tables_dir, **QUICK).collect(), reverse=True)
    assert [r.n_features for r in rows] == list(range(8, 0, -1))
    assert rows[0].removed is None and len({r.removed for r in rows[1:]} & set(MEASUREMENTS)) == 7
    assert rows[0].forest_r2 > 0 and all(isinstance(v, float) and v == v for r in rows for v in r[2:])


def test_networks_trained_together_end_as_if_trained_alone(spark, tables_dir):
    splits = models.study_splits(spark, tables_dir)
    cfg = R.deep_config(epochs=2)
    subsets = [MEASUREMENTS, MEASUREMENTS[:2]]
    together = {(r.model, r.subset): r for r in R.fit_networks_on_subsets(spark, splits, MEASUREMENTS, subsets, cfg).collect()}
    assert {r.n_test for r in together.values()} == {splits.where("split = 'test'").count()}
    for k, kept in enumerate(subsets):
        alone, _, _ = R.fit_network_regressor(spark, splits, kept, R.DEEP, cfg, feature_scaling="standard", target_scaling="minmax")
        assert R.regression_metrics(alone).first().mse == pytest.approx(together["mlp", k].mse, rel=1e-6)


def test_shuffling_a_feature_that_tells_the_score_costs_accuracy(spark, tables_dir):
    rows = {r.feature: r for r in models.feature_importance_study(spark, tables_dir, repeats=2, trees=9, max_depth=5).collect()}
    assert set(rows) == set(MEASUREMENTS) and sorted(r.mdi_rank for r in rows.values()) == list(range(1, 9))
    assert sum(r.mdi for r in rows.values()) == pytest.approx(1.0)
    first = next(r for r in rows.values() if r.mdi_rank == 1)
    assert first.perm_mean > 0.1 and first.perm_scaled == pytest.approx(1.0)


def test_losses_are_told_for_every_epoch(spark, tables_dir):
    rows = models.neural_training_histories(spark, tables_dir, epochs=3, max_epochs=2).collect()
    assert sorted((r.model, r.epoch) for r in rows) == [("lstm", 1), ("lstm", 2), ("mlp", 1), ("mlp", 2), ("mlp", 3)]
    losses = {(r.model, r.epoch): r.train_mse for r in rows}
    assert losses["mlp", 3] < losses["mlp", 1] and all(r.val_mse > 0 for r in rows)


def test_every_model_is_judged_under_every_strategy(spark, tables_dir):
    rows = models.validation_study(spark, tables_dir, **QUICK).collect()
    assert {(r.model, r.strategy) for r in rows} == {(m, s) for m in ("forest", "mlp", "lstm") for s in ("temporal", "spatial", "random")}


def test_studies_train_in_full_unless_told_otherwise():
    for study in (models.ablation_comparison, models.neural_ablation_curves, models.validation_study):
        defaults = {name: p.default for name, p in inspect.signature(study).parameters.items()}
        assert (defaults["trees"], defaults["max_depth"], defaults["epochs"]) == (100, models.FOREST_DEPTH, 100)


def test_a_strategy_without_training_rows_has_no_metrics(spark, monkeypatch):
    # Made-up lines, all of them to be tested on.
    columns = ", ".join(f"{m} double" for m in MEASUREMENTS)
    lines = spark.createDataFrame([(i, "s", *[float(i)] * 9, "test") for i in range(5)], f"row_id long, station string, {columns}, score double, split string")
    lines = lines.selectExpr("*", "date'2020-01-01' AS obs_date")
    models.shared_dir(spark)
    monkeypatch.setattr(models, "validation_strategies", lambda *_: {"temporal": lines})
    rows = models.validation_study(spark, "", **QUICK).collect()
    assert {(r.model, r.n_test, r.r2, r.rmse, r.mae) for r in rows} == {(m, 0, None, None, None) for m in ("forest", "mlp", "lstm")}
