"""Checks of jobs whose results have no exact SQL statement, on the given table sets."""

import os
import tempfile

import numpy as np
import pytest

from aquastat.config import MEASUREMENTS
from aquastat.plans import preparation, profiles
from aquastat.sources.tables import SAMPLES_SCHEMA, samples
from aquastat.streaming import aggregates as A
from aquastat.streaming.feeds import file_stream
from tests.compare import duck
from tests.conftest import data_root
from tests.rows import sample_row, samples_df


def tables(scale="sf0.001"):
    return os.path.join(data_root(), scale)


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_approx_quantiles_within_rank_error(spark, scale):
    out = profiles.approx_measurement_quantiles(spark, tables(scale)).collect()
    con = duck(tables(scale))
    for r in out:
        vals = np.sort(np.array([v[0] for v in con.sql(
            f"SELECT {r['measurement']} FROM samples WHERE region = '{r['region']}' AND {r['measurement']} IS NOT NULL AND NOT isnan({r['measurement']})"
        ).fetchall()]))
        n = len(vals)
        assert r["n"] == n
        for name, q in [("q05", 0.05), ("q25", 0.25), ("q50", 0.5), ("q75", 0.75), ("q95", 0.95)]:
            v = r[name]
            assert np.sum(vals < v) <= q * n + 0.01 * n
            assert np.sum(vals <= v) >= q * n - 0.01 * n


def test_approx_distinct_within_five_percent(spark):
    out = {(r["region"], r["year"]): r for r in profiles.approx_distinct_stations(spark, tables("sf0.01")).collect()}
    con = duck(tables("sf0.01"))
    exact = con.sql(
        "SELECT region, year(d) AS y, count(*) AS n, count(DISTINCT station) AS s FROM (SELECT region, station, "
        "CAST(coalesce(try_strptime(sample_date, '%d-%m-%Y'), try_strptime(sample_date, '%d/%m/%Y'), try_strptime(sample_date, '%Y-%m-%d')) AS DATE) AS d FROM samples) "
        "WHERE d IS NOT NULL GROUP BY 1, 2"
    ).fetchall()
    assert len(exact) == len(out)
    for region, year, n, s in exact:
        r = out[(region, year)]
        assert r["n_lines"] == n
        assert abs(r["n_stations"] - s) <= 0.05 * s


def test_pca_matches_numpy(spark):
    out = preparation.pca_projection(spark, tables("sf0.01")).orderBy("row_id").toPandas()
    pdf = samples(spark, tables("sf0.01")).where("region = 'ireland'").dropna(subset=MEASUREMENTS).select("row_id", *MEASUREMENTS).orderBy("row_id").toPandas()
    x = pdf[MEASUREMENTS].to_numpy()
    sd = x.std(axis=0)
    z = (x - x.mean(axis=0)) / np.where(sd > 0, sd, 1.0)
    vals, vecs = np.linalg.eigh(np.cov(z, rowvar=False, bias=True))
    order = np.argsort(vals)[::-1]
    for c in range(2):
        v = vecs[:, order[c]]
        v = v if v[np.argmax(np.abs(v))] > 0 else -v
        assert np.allclose(out[f"pc{c + 1}"].to_numpy(), z @ v, atol=1e-6)
        assert out[f"share{c + 1}"].iloc[0] == pytest.approx(vals[order[c]] / vals.sum())


def _batch_daily(df):
    return A.daily_means_view(A.daily_station_means(df).withColumnRenamed("score_sum", "score_sum"))


def test_stream_restart_neither_loses_nor_repeats(spark):
    # Feed of made-up lines arriving in three files; the third arrives after a restart.
    rows = [sample_row(i, station=f"S{i % 3}", date=f"0{1 + i % 5}-01-2010", score=float(i)) for i in range(30)]
    rows.append(sample_row(99, station="S0", date="01-01-1995", score=7.0))  # years late
    feed, out = scratch(), scratch()
    df = samples_df(spark, rows)
    df.where("row_id < 10").coalesce(1).write.mode("append").parquet(feed)
    df.where("row_id >= 10 AND row_id < 20").coalesce(1).write.mode("append").parquet(feed)
    A.run_daily_station_means(spark, file_stream(spark, SAMPLES_SCHEMA, feed), out)
    df.where("row_id >= 20").coalesce(1).write.mode("append").parquet(feed)
    result = A.run_daily_station_means(spark, file_stream(spark, SAMPLES_SCHEMA, feed), out)
    expected = _batch_daily(df)
    assert result.count() == expected.count()
    assert result.exceptAll(expected).count() == 0
