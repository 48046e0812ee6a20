"""Compare each query that has a SQL equivalent with the result of that SQL in DuckDB."""

from importlib import import_module

import pytest

from tests.support import DATASETS, assert_same_rows, connect_duckdb


def discover_sql_queries():
    """Pair each query with the uppercase constant of the same name in its sibling ``sql`` module."""
    for package in ("plans", "quality", "analytics", "streaming"):
        queries = import_module(f"quotemill.{package}.queries")
        for name, sql in vars(import_module(f"quotemill.{package}.sql")).items():
            if name.isupper() and hasattr(queries, name.lower()):
                yield pytest.param(getattr(queries, name.lower()), sql, id=name.lower())


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("query, sql", list(discover_sql_queries()))
def test_query_matches_reference_sql(result_of, datasets, query, sql, dataset):
    expected = connect_duckdb(datasets[dataset]).sql(sql).to_arrow_table()
    assert expected.num_rows or dataset == "empty"
    assert_same_rows(result_of(query, dataset), expected)
