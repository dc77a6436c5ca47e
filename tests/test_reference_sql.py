"""Each job that has reference SQL beside it returns the same rows as DuckDB."""

import os

import pytest

from aquastat.plans import reference_sql, reference_sql_names
from aquastat.plans import jobs
from tests.compare import assert_same, duck
from tests.conftest import data_root

SCALES = os.environ.get("AQUASTAT_TEST_SCALES", "sf0.001,odd").split(",")


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, name, scale):
    tables_dir = os.path.join(data_root(), scale)
    job = jobs.JOBS[name]
    assert_same(job(spark, tables_dir), duck(tables_dir), reference_sql(name))
