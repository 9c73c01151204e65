"""Tests that each query matches its expected schema and, where available, its reference SQL."""

import json
from pathlib import Path

import pytest

from smeltery.catalog import get_all_queries
from smeltery.portable_sql import has_statement, get_statement
from smeltery.runtime.session import run_concurrently
from tests.helpers import assert_matches_sql, get_sample_dir

RESULT_SCHEMAS = json.loads(Path(__file__).with_name("result_schemas.json").read_text())
QUERIES_WITH_SQL = {
    name: query for name, query in get_all_queries().items() if has_statement(name)
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_sample_edge_case_and_empty_datasets(
    spark, awkward_dir, empty_dir, name
):
    def check_query(data_dir):
        result_df = QUERIES_WITH_SQL[name](spark, data_dir)
        assert_matches_sql(result_df, data_dir, get_statement(name))
        plan = result_df._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
        return ", ".join(map(" ".join, result_df.dtypes))

    sample_schema, edge_case_schema, empty_schema = run_concurrently(
        spark, check_query, [get_sample_dir("sf0.001"), awkward_dir, empty_dir]
    )
    assert sample_schema == edge_case_schema == empty_schema == RESULT_SCHEMAS[name]


@pytest.mark.parametrize(
    "name", sorted(RESULT_SCHEMAS.keys() - QUERIES_WITH_SQL.keys())
)
def test_query_without_sql_matches_expected_schema(spark, name):
    result_df = get_all_queries()[name](spark, get_sample_dir("sf0.001"))
    assert ", ".join(map(" ".join, result_df.dtypes)) == RESULT_SCHEMAS[name]
