"""Each job with a SQL restatement returns the same rows as DuckDB running that SQL
over the same raw tables, at a small scale and on tables full of odd rows."""

import pytest

from compare import compare_rows, duckdb_result
from shelfwise.operators import sql_restatements
from shelfwise.plans import jobs

SQL = sql_restatements()


def _check(spark, location, name):
    df = getattr(jobs, name)(spark, location)
    rows = [tuple(r) for r in df.collect()]
    cols, expected = duckdb_result(location, SQL[name])
    assert list(df.columns) == cols
    assert compare_rows(rows, expected) == []


@pytest.mark.parametrize("name", sorted(SQL))
def test_small_scale(spark, small_dir, name):
    _check(spark, small_dir, name)


@pytest.mark.parametrize("name", sorted(SQL))
def test_odd_rows(spark, odd_dir, name):
    _check(spark, odd_dir, name)
