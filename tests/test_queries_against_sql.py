"""Compare each query with its DuckDB reference SQL, where defined, on the sample tables."""

import re
from importlib import import_module
from importlib.util import find_spec

import pytest

from opsflow.catalog import all_queries
from tests.support import assert_matches_sql, explain_plan

# Matches Cartesian and nested loop joins, row-at-a-time Python UDFs and single-partition sorts.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|BatchEvalPython|Sort .*\n.*Exchange SinglePartition"
)


def _cases():
    for name, query in all_queries().items():
        sql_module = query.__module__.removesuffix("queries") + "sql"
        statements = vars(import_module(sql_module)) if find_spec(sql_module) else {}
        if name.upper() in statements:
            yield pytest.param(query, statements[name.upper()], id=name)


@pytest.mark.parametrize(("query", "sql"), list(_cases()))
def test_query_matches_sql_and_has_scalable_plans(
    spark, data_dir, written_plans, query, sql
):
    result_df = query(spark, data_dir)
    assert_matches_sql(result_df, sql, data_dir)
    assert not UNSCALABLE_PLAN_PATTERN.search(
        "\n".join([*written_plans, explain_plan(result_df)])
    )
