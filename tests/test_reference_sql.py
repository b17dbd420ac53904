"""Every job with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import os

import pytest
from compare import diff_rows, duckdb_rows

from seizureflow import jobs
from seizureflow.reference_sql import reference_sql

SQL = reference_sql()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def location(request, data_dir):
    """The sf0.01 tables, and the small copy with nulls, repeated rows and repeated keys."""
    return os.path.join(data_dir, request.param)


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, location, name):
    df = getattr(jobs, name)(spark, location)
    cols, duck = duckdb_rows(location, SQL[name])
    assert df.columns == cols, f"{df.columns} != {cols}"
    got = [tuple(r) for r in df.collect()]
    problems = diff_rows(got, duck)
    assert not problems, "\n".join(problems)
