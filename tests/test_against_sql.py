"""Tests that every query with reference SQL returns the same rows in Spark and DuckDB."""

from importlib import import_module
from pathlib import Path

import pytest

from stayscope.queries.catalogue import QUERIES
from tests.compare import assert_matches_sql

REFERENCE_SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(import_module(f"{query.__module__}_sql"), name.upper(), None))
}

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_matches_sql_on_standard_tables(spark, data_dir, name):
    assert_matches_sql(QUERIES[name](spark, data_dir), REFERENCE_SQL[name], data_dir)


@pytest.mark.parametrize("name", REFERENCE_SQL)
@pytest.mark.usefixtures("like_a_cluster")
def test_matches_sql_on_edge_case_tables_with_scalable_plan(spark, awkward_dir, name):
    result = QUERIES[name](spark, awkward_dir)
    assert_matches_sql(result, REFERENCE_SQL[name], awkward_dir)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
