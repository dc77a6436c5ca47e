"""Irregular text: dates, names and numbers as people type them, and values on their way through CSV."""

import pytest
from pyspark.sql import functions as F

from aquastat.functions.columns import normalise_waterbody, parse_day_first, read_number
from aquastat.operators.statistics import histogram
from aquastat.sources.csv import MEASUREMENT_HEADERS, read_deliveries, read_delivery


def one(spark, value, expression):
    return spark.createDataFrame([(value,)], "v string").select(expression("v").alias("out")).first().out


def test_days_and_months_may_have_one_digit(spark):
    for text in ("5-3-2017", "5/3/2017", "05-03-2017", "2017-03-05"):
        assert str(one(spark, text, parse_day_first)) == "2017-03-05"
    assert one(spark, "31-2-2017", parse_day_first) is None


def test_any_outer_white_space_is_ignored(spark):
    assert one(spark, " river\t", normalise_waterbody) == "River"
    assert one(spark, "\t1.5 ", read_number) == 1.5


def test_numbers_too_large_to_hold_are_not_numbers(spark):
    assert one(spark, "1e999", read_number) is None


def test_no_values_give_no_bins(spark):
    assert histogram(spark.createDataFrame([(None,)], "v double").select(F.col("v")), "v", 40).count() == 0


def delivery(folder, region, headings, **values):
    """Writes a made-up delivery of one line; returns its folder."""
    path = folder / f"region={region}"
    path.mkdir()
    quoted = ['"' + str(values.get(MEASUREMENT_HEADERS.get(h), "")).replace('"', '""') + '"' for h in headings]
    (path / "lines.csv").write_text(",".join(headings) + "\n" + ",".join(quoted) + "\n", newline="")
    return str(path)


def test_deliveries_are_read_by_their_headings(spark, tmp_path):
    headings = list(MEASUREMENT_HEADERS)
    delivery(tmp_path, "ireland", headings, row_id=1, station=' a "b", C\\D\nline two ', sample_date="5/3/2017", ph="NaN", score="-999")
    delivery(tmp_path, "china", [*headings[::-1], "Remarks"], row_id=2, station="長江", sample_date="31-02-2017", ph=7.1, category=" good ")
    got = {r.region: r for r in read_deliveries(spark, str(tmp_path)).collect()}
    ireland, china = got["ireland"], got["china"]
    assert (ireland.station, str(ireland.obs_date), ireland.ph, ireland.score) == (' a "b", C\\D\nline two ', "2017-03-05", None, -999.0)
    assert (ireland.category, ireland.waterbody_type) == (None, None)
    assert (china.row_id, china.station, china.obs_date, china.ph, china.category) == (2, "長江", None, 7.1, " good ")


def test_a_missing_heading_is_named(spark, tmp_path):
    path = delivery(tmp_path, "usa", [h for h in MEASUREMENT_HEADERS if h != "Nitrate (mg/l)"], row_id=1)
    with pytest.raises(ValueError, match=r"Nitrate \(mg/l\)"):
        read_delivery(spark, path)
