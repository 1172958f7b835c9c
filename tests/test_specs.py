"""Tests that queries without a SQL spec return no rows for empty tables."""

import pytest

from tests.builders import write_snapshot
from triplake.queries import discover_snapshot_queries
from triplake.specs import load_sql_specs

QUERIES = discover_snapshot_queries()
SPECS = load_sql_specs()


@pytest.fixture(scope="module")
def empty_snapshot(tmp_path_factory):
    return write_snapshot(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - SPECS.keys()))
def test_query_without_sql_spec_returns_no_rows_for_empty_tables(
    spark, empty_snapshot, name
):
    assert QUERIES[name](spark, empty_snapshot).count() == 0
