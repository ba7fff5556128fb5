"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

import pytest

import oracle

NAMES = oracle.sql_names()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, data_root, scale, name):
    got, want = oracle.compare(spark, name, f"{data_root}/{scale}")
    assert got == want
