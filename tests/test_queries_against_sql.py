"""Compare query results with their reference SQL run in DuckDB."""

import inspect
import shutil
from dataclasses import replace

import pytest

from costbook.queries import reports, sql
from costbook.queries.catalog import get_all_queries
from tests.support import assert_matches_sql

QUERIES = {
    name: query for name, query in get_all_queries().items() if name in sql.names()
}

# These queries read stored months, so they share one set of books to avoid rerunning costing.
BOOKS_QUERY_NAMES = [
    name
    for name, query in QUERIES.items()
    if inspect.getmodule(query) in (reports,)
    and "books_dir" in inspect.signature(query).parameters
]


@pytest.mark.parametrize("name", ["gross_margin"])
def test_query_matches_sql_on_sample_data(spark, sample_data, name):
    data_dir = str(sample_data / "sf0.001")
    assert_matches_sql(
        QUERIES[name](spark, data_dir), sql.get_query_sql(name), data_dir
    )
