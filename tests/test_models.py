"""Model persistence and the permutation test, checked against direct computation."""

import os
import tempfile

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from aquastat.config import MEASUREMENTS, TARGET
from aquastat.plans import models
from tests.conftest import data_root


def test_saved_regressor_scores_identically(spark):
    splits = models.study_splits(spark, os.path.join(data_root(), "sf0.001"))
    model, history = models.train_deep_regressor(spark, splits, epochs=2)
    assert [h["epoch"] for h in history] == [1, 2]
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/model"
    model.write().overwrite().save(path)
    lines = splits.where("split = 'test'").select("row_id", *MEASUREMENTS, TARGET)
    a = {r["row_id"]: r["predicted"] for r in model.transform(lines).select("row_id", "predicted").collect()}
    b = {r["row_id"]: r["predicted"] for r in PipelineModel.load(path).transform(lines.repartition(3)).select("row_id", "predicted").collect()}
    assert a.keys() == b.keys() and all(a[k] == pytest.approx(b[k], rel=1e-12) for k in a)


def _moran(z, w):
    return float(z @ w @ z / (z @ z))
