"""Tests that each query with a DuckDB reference statement returns exactly the same result as that statement."""

import inspect

import pytest

from shipseal.cli import discover_queries
from tests.support import assert_same_rows, running_ahead

QUERIES = discover_queries()
SQL_BY_QUERY = {
    name: getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None)
    for name, query in QUERIES.items()
}


@pytest.fixture(scope="module", autouse=True)
def head_start(request):
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with running_ahead(
        [
            (request.getfixturevalue(case["dataset"]), QUERIES[case["name"]])
            for case in selected_cases
        ]
    ):
        yield


@pytest.mark.parametrize(
    "name", [name for name, statement in SQL_BY_QUERY.items() if statement]
)
def test_query_matches_sql(dataset, name):
    columns, expected = dataset.sql(SQL_BY_QUERY[name])
    rows = dataset.run(QUERIES[name])
    assert rows and list(rows[0].asDict()) == columns
    assert_same_rows(rows, expected)
