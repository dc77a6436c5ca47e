"""The model jobs predict every row they should, and better than the mean would."""

import inspect
import os

import pytest
from pyspark.sql import functions as F

from aquastat.config import MEASUREMENTS
from aquastat.operators.regression import regression_metrics
from aquastat.plans import models
from aquastat.sources.tables import samples


@pytest.fixture(scope="module")
def tables_dir(tables_root):
    return os.path.join(tables_root, "sf0.01")


def test_saved_regressor_scores_every_usable_line(spark, tables_dir):
    scored = models.score_with_saved_regressor(spark, tables_dir, epochs=30).cache()
    assert scored.count() == samples(spark, tables_dir).dropna(subset=MEASUREMENTS).count()
    assert regression_metrics(scored.where(F.col("actual").isNotNull())).first().r2 > 0


def test_tree_regressor_beats_the_mean_on_all_test_rows(spark, tables_dir):
    predicted = models.fit_tree_regressor(spark, tables_dir).cache()
    test = models.study_splits(spark, tables_dir).where("split = 'test'")
    assert predicted.select("row_id").exceptAll(test.select("row_id")).count() == 0
    assert predicted.count() == test.count()
    assert regression_metrics(predicted).first().r2 > 0.5


def test_one_line_sequences_include_undated_lines(spark, tables_dir):
    splits = models.study_splits(spark, tables_dir)
    cfg = models.R.TrainConfig(epochs=1, batch_size=256, learning_rate=1e-3, seed=1)
    predicted, _ = models.R.fit_sequence_regressor(spark, splits, MEASUREMENTS, cfg, length=1)
    assert predicted.count() == splits.where("split = 'test'").count()


def test_all_studies_grow_forests_to_the_same_depth():
    jobs = [
        models.fit_forest_regressor, models.feature_importance_study, models.feature_ablation_study, models.ablation_comparison,
        models.model_leaderboard, models.validation_study, models.ireland_regressor_study, models._forest,
    ]
    assert {inspect.signature(job).parameters["max_depth"].default for job in jobs} == {models.FOREST_DEPTH}
