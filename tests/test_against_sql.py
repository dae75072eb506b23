"""Every query with a SQL statement of its result equals that statement in DuckDB.

Run over the sf0.01 tables and over the odd tables (NULL keys, repeated rows,
odd dates and ratings).
"""

from __future__ import annotations

import pytest

from starboard import jobs
from starboard.plans.sql import oracle_queries
from tests.compare import assert_same_rows, duckdb_over

SQL = oracle_queries()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = f"{data_root}/{request.param}"
    return folder, duckdb_over(folder)


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_sql(spark, tables, name):
    folder, con = tables
    job = getattr(jobs, name)
    assert_same_rows(job(spark, folder), con, SQL[name])
