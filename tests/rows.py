"""Builders of small sample tables for tests. All rows are made up for the tests."""

import datetime as dt

from aquastat.config import MEASUREMENTS
from aquastat.sources.tables import SAMPLES_SCHEMA

LOADED = dt.datetime(2020, 1, 1)


def sample_row(row_id, station="A, SITE", date="01-01-2010", score=50.0, category="Good", region="ireland",
               waterbody="River", loaded=LOADED, **measures):
    vals = [measures.get(m, 1.0) for m in MEASUREMENTS]
    return (row_id, station, waterbody, date, *vals, score, category, region, loaded)


def samples_df(spark, rows):
    return spark.createDataFrame(rows, SAMPLES_SCHEMA)


def day(i: int) -> str:
    d = dt.date(2000, 1, 1) + dt.timedelta(days=i)
    return d.strftime("%d-%m-%Y")
