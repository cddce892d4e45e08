"""Every report that plain SQL can state agrees with that SQL (run on DuckDB)."""

from __future__ import annotations

import os

import pytest

from taktline.plans import jobs
from taktline.sqlcheck import load_sql
from tests.frames import compare, duckdb_result, spark_result

STATEMENTS = load_sql()


def _check(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    got = spark_result(df)
    want = duckdb_result(folder, STATEMENTS[name])
    problem = compare(got, want, df.columns)
    assert problem is None, f"{name}: {problem}"


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_report_matches_sql(spark, sf001, name):
    _check(spark, sf001, name)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_report_matches_sql_on_odd_rows(spark, data_root, name):
    """The copy of the tables with nulls, repeated rows and repeated keys."""
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd-rows copy of the tables")
    _check(spark, folder, name)
