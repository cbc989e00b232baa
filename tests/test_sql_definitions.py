"""Test that every query with a SQL definition returns the same rows as that SQL."""

import re

import pytest

from floorpulse.plans.catalog import discover_queries
from floorpulse.plans.definitions import load_sql_definitions
from tests.compare import assert_matches_sql, get_physical_plan, run_sql
from tests.threads import run_checks_concurrently

DEFINITIONS = load_sql_definitions()


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    def check_query(name):
        result = discover_queries()[name](spark, str(data_dir))
        assert_matches_sql(result, DEFINITIONS[name], data_dir)
        assert not re.search(
            "Cartesian|NestedLoop|BatchEvalPython", get_physical_plan(result)
        )

    yield from run_checks_concurrently(request, check_query)


@pytest.mark.parametrize("name", DEFINITIONS)
def test_query_matches_sql_definition(comparisons, name):
    comparisons[name].result()


def test_every_sql_definition_returns_rows(data_dir):
    assert [
        name for name, sql in DEFINITIONS.items() if not run_sql(sql, data_dir).num_rows
    ] == []
