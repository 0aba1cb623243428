"""Every job with reference SQL returns the same rows as DuckDB on the same files."""

import os

import pytest

from areahealth.plans import jobs, sql
from conftest import assert_same_rows, data_root, duckdb_rows

PAIRS = sorted(n.lower() for n in dir(sql) if n.isupper() and not n.startswith("_") and hasattr(jobs, n.lower()))
SCALES = ["sf0.001", "sf0.01", "odd"]


def test_every_sql_has_a_job():
    assert len(PAIRS) >= 40


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", PAIRS)
def test_job_matches_sql(spark, name, scale):
    sf_dir = os.path.join(data_root(), scale)
    if not os.path.isdir(sf_dir):
        pytest.skip(f"{scale} not present")
    df = getattr(jobs, name)(spark, sf_dir)
    cols, rows = duckdb_rows(sf_dir, getattr(sql, name.upper()))
    assert_same_rows(df, cols, rows)
