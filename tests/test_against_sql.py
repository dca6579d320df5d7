"""Every query with reference SQL returns the same rows as that SQL in DuckDB,
on the small tables and on the copy with nulls, repeats and repeated keys."""

import pytest

from couponcraft import jobs
from couponcraft.sql import oracle_queries

from compare import assert_same_rows, duckdb_result

SQL = oracle_queries()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_query_matches_sql(spark, small_dir, odd_dir, name, which):
    data_dir = small_dir if which == "small" else odd_dir
    got = getattr(jobs, name)(spark, data_dir).toPandas()
    want = duckdb_result(SQL[name], data_dir)
    assert_same_rows(got, want, name)
