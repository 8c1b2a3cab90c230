"""Check that each query with a SQL equivalent matches its result in DuckDB."""

import inspect

import pytest

from tests.support.compare import assert_same_rows, run_duckdb
from tillhouse.queries import find_queries


def queries_with_sql():
    for name, query in find_queries().items():
        if statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None):
            yield pytest.param(query, statement, id=name)


@pytest.mark.parametrize(("query", "statement"), list(queries_with_sql()))
def test_query_matches_reference_sql(on_snapshots, query, statement):
    def assert_matches_sql(spark, snapshot):
        result_df = query(spark, snapshot)
        expected = run_duckdb(snapshot, statement)
        assert result_df.columns == list(expected.columns)
        assert_same_rows(result_df, expected.fetchall())

    on_snapshots(["small", "awkward", "empty"], assert_matches_sql)
