"""Hand-sized cases that separate look-alike operators, and exact checks without SQL."""


import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from aquastat.config import MEASUREMENTS
from aquastat.functions import parse_day_first, place_query_first, place_query_last
from aquastat.operators import splits as S
from aquastat.operators.cleaning import iqr_filter_joint, iqr_filter_sequential
from aquastat.operators.regression import fit_linear, regression_metrics
from aquastat.operators.statistics import exact_quantiles, histogram, t_test_p_value
from aquastat.plans.series import variance_partition
from aquastat.sources.tables import typed_samples
from tests.rows import day, sample_row, samples_df


def test_fences_sequential_and_joint_differ(spark):
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip([1, 2, 3, 4, 5, 100], [1, 2, 3, 4, 8, 9])], "a double, b double")
    seq, _ = iqr_filter_sequential(df, ["a", "b"])
    joint, _ = iqr_filter_joint(df, ["a", "b"])
    assert seq.count() == 4
    assert joint.count() == 5


def test_three_way_split_sizes(spark):
    df = spark.range(101).withColumnRenamed("id", "row_id")
    counts = {r["split"]: r["count"] for r in S.train_val_test_split(df, 0.1, 0.1, 42).groupBy("split").count().collect()}
    assert counts == {"train": 81, "val": 9, "test": 11}


def test_random_split_is_stable_under_repartitioning(spark):
    df = spark.range(1000).withColumnRenamed("id", "row_id")
    a = {r["row_id"] for r in S.random_split(df.repartition(3), 0.2, 42).where("split = 'test'").collect()}
    b = {r["row_id"] for r in S.random_split(df.repartition(7), 0.2, 42).where("split = 'test'").collect()}
    assert a == b and len(a) == 200
    assert 0.3 < np.mean([x < 500 for x in a]) < 0.7


def test_quantiles_match_sorting(spark):
    rng = np.random.default_rng(3)
    groups = {
        "rounded": np.round(rng.lognormal(size=3000), 1),
        "sentinels": np.concatenate([rng.normal(size=500), [-9999.0, 1e300, -1e300]]),
        "close": 1.0 + np.arange(40) * 2.3e-16,
        "one": np.array([7.5]),
        "same": np.full(9, -2.0),
    }
    rows = [(g, float(v)) for g, vs in groups.items() for v in vs] + [("one", None), ("empty", None)]
    qs = {"low": 0.05, "q1": 0.25, "median": 0.5, "top": 1.0}
    out = {r["g"]: r for r in exact_quantiles(spark.createDataFrame(rows, "g string, v double"), ["g"], "v", qs).collect()}
    assert set(out) == set(groups)
    for g, vs in groups.items():
        assert out[g]["n"] == len(vs)
        for name, q in qs.items():
            assert out[g][name] == pytest.approx(np.quantile(vs, q), rel=1e-12), (g, name)


def test_infinite_values_are_ends_of_the_order(spark):
    df = spark.createDataFrame([("a", v) for v in [float("-inf"), 1.0, 2.0, 3.0, float("inf")]], "g string, v double")
    assert exact_quantiles(df, ["g"], "v", {"q1": 0.25, "q3": 0.75}).first()[2:] == (1.0, 3.0)


@pytest.mark.parametrize("copies", [1, 3, 500])
def test_split_sizes_are_exact_when_keys_repeat(spark, copies):
    ids = [7] * copies + list(range(100, 301))
    df = spark.createDataFrame([(i, float(k)) for k, i in enumerate(ids)] + [(None, 0.5)], "row_id long, v double")
    n = len(ids) + 1
    rows = S.train_val_test_split(df, 0.3, 0.3, 42).collect()
    sizes = {s: sum(r["split"] == s for r in rows) for s in ("test", "val", "train")}
    n_test = int(np.ceil(n * 0.3))
    n_val = int(np.ceil((n - n_test) * 0.3))
    assert sizes == {"test": n_test, "val": n_val, "train": n - n_test - n_val}
    assert sorted(r["v"] for r in rows) == sorted([*map(float, range(len(ids))), 0.5])


def test_t_test_p_value_known_values():
    assert t_test_p_value(0.5, 10) == pytest.approx(0.1411, abs=1e-4)
    assert t_test_p_value(0.0, 50) == pytest.approx(1.0)
    assert t_test_p_value(0.99, 1000) < 1e-300 or t_test_p_value(0.99, 1000) == 0.0


def test_variance_partition_small(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", 5.0), ("b", 7.0), ("c", 10.0)], "station string, score double")
    r = variance_partition(df).first()
    assert r["within_variance"] == pytest.approx(2.0)
    assert r["between_variance"] == pytest.approx(16.0)
    assert r["icc"] == pytest.approx(8 / 9)


def test_histogram_two_bins(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,)], "v double")
    assert [r["n"] for r in histogram(df, "v", 2).orderBy("bin").collect()] == [1, 2]


def test_dates_and_place_texts(spark):
    df = spark.createDataFrame([("03-04-2018", "Basin 0, Upper, BROOK 0 (WEST)_010"), ("31-02-2018", "Mill_12")], "d string, s string")
    out = df.select(parse_day_first("d").alias("d"), place_query_last("s").alias("l"), place_query_first("s").alias("f")).collect()
    assert str(out[0]["d"]) == "2018-04-03" and out[1]["d"] is None
    assert (out[0]["l"], out[0]["f"]) == ("BROOK 0", "Upper, BROOK 0 WEST")
    assert (out[1]["l"], out[1]["f"]) == ("Mill_12", "Mill")


def test_regression_metrics_small(spark):
    df = spark.createDataFrame([(1, 1.0, 3.0), (2, 2.0, 2.0), (3, 3.0, 1.0)], "row_id int, actual double, predicted double")
    r = regression_metrics(df).first()
    assert r["mse"] == pytest.approx(8 / 3) and r["mae"] == pytest.approx(4 / 3) and r["r2"] == pytest.approx(-3.0)


def test_linear_fit_matches_numpy(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(200, 3))
    y = 2.0 + x @ np.array([1.5, -0.5, 0.25]) + rng.normal(scale=0.1, size=200)
    pdf = pd.DataFrame(x, columns=["a", "b", "c"]).assign(score=y)
    coef = fit_linear(spark.createDataFrame(pdf), ["a", "b", "c"])
    ref = np.linalg.lstsq(np.column_stack([np.ones(200), x]), y, rcond=None)[0]
    assert [coef["intercept"], coef["a"], coef["b"], coef["c"]] == pytest.approx(list(ref), rel=1e-8)


def test_rebalance_caps_majority_classes(spark):
    df = spark.createDataFrame([(i, "Good" if i % 3 else "Poor") for i in range(300)], "row_id long, category string")
    out = S.rebalance_classes(df, "category", ["Poor"], ["Good"], 50)
    counts = {r["category"]: r["count"] for r in out.groupBy("category").count().collect()}
    assert counts == {"Good": 50, "Poor": 100}


def test_measurement_csv_round_trip(spark, tmp_path):
    from aquastat.sources.csv import MEASUREMENT_HEADERS, read_delivery

    rows = [sample_row(i, date=day(i), score=float(i), station=f"Basin {i}, SITE {i}") for i in range(1, 4)]
    df = typed_samples(samples_df(spark, rows))
    names = {v: k for k, v in MEASUREMENT_HEADERS.items()}
    src = samples_df(spark, rows).select(*[F.col(c).alias(names[c]) for c in MEASUREMENT_HEADERS.values()])
    src.write.option("header", True).csv(str(tmp_path / "m"))
    back = read_delivery(spark, str(tmp_path / "m"))
    cols = ["station", "obs_date", *MEASUREMENTS, "score", "category"]
    assert sorted(back.select(*cols).collect()) == sorted(df.select(*cols).collect())
