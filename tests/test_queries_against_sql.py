"""Tests that each query with reference SQL returns the same columns, types and rows as that SQL.

Every query must also return its documented columns and use a scalable physical plan.
"""

import importlib
import importlib.util
import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from quarterbook.plans.catalog import Query, get_all_queries
from tests.comparing import assert_matches_sql

QUERIES = get_all_queries()
CATALOG = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
    encoding="utf-8"
)
DOCUMENTED_COLUMNS = dict(
    re.findall(r"^\| `(\w+)` \| .* \| (.*) \|$", CATALOG, re.MULTILINE)
)


def get_reference_sql(query: Query) -> str | None:
    module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query.__name__.upper(), None)


QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]


def run_and_check_query(spark, query: Query, data_dir: str) -> DataFrame:
    result_df = query(spark, data_dir)
    assert ", ".join(result_df.columns) == DOCUMENTED_COLUMNS[query.__name__]
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
    return result_df


@pytest.fixture(scope="module")
def comparisons(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons concurrently, since a serial run would leave most cores idle."""

    def compare_with_sql(query: Query, data_dir: str) -> int:
        result_df = run_and_check_query(spark, query, data_dir)
        return assert_matches_sql(result_df, data_dir, get_reference_sql(query))

    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["data"]): pool.submit(
            compare_with_sql,
            QUERIES[case["name"]],
            request.getfixturevalue(case["data"]),
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["small_dir", "tangled_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name, data):
    row_count = comparisons[name, data].result()
    assert (
        row_count or data != "small_dir"
    ), "the comparison proves nothing without rows"


@pytest.mark.parametrize("name", sorted(set(QUERIES) - set(QUERIES_WITH_SQL)))
def test_query_without_reference_sql_handles_empty_tables(spark, empty_dir, name):
    expected = [(None, 0, 0, 0, 0)] if name == "approx_release_cardinality" else []
    assert run_and_check_query(spark, QUERIES[name], empty_dir).collect() == expected


def test_documented_queries_match_registered_queries():
    assert set(DOCUMENTED_COLUMNS) == set(QUERIES)
