"""Tests that compare approximate profiling metrics with exact counts and ranks."""

import random
from bisect import bisect_left, bisect_right

import pytest

from quarterbook.operators import profiling
from quarterbook.plans.profiling import (
    approx_release_cardinality,
    approx_value_quantiles,
)
from quarterbook.sources.tables import read_table
from tests.building import fact, write_tables
from tests.comparing import as_tuples, assert_rows, run_sql

EXACT_COUNTS_SQL = """
SELECT release, count(*), count(DISTINCT adsh), count(DISTINCT tag),
       count(DISTINCT (adsh, tag, version, coreg, ddate, qtrs, uom))
FROM facts GROUP BY ROLLUP (release)
"""
SORTED_VALUES_SQL = """
SELECT tag, uom, qtrs, list(value ORDER BY value) FROM facts WHERE value IS NOT NULL GROUP BY ALL
"""


@pytest.mark.parametrize("data", ["large_dir", "tangled_dir"])
def test_distinct_counts_are_within_five_percent(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = {
        release: counts
        for release, *counts in as_tuples(run_sql(data_dir, EXACT_COUNTS_SQL))
    }
    for release, row_count, *estimates in approx_release_cardinality(
        spark, data_dir
    ).collect():
        exact_row_count, *exact_distinct_counts = expected.pop(release)
        assert row_count == exact_row_count
        assert estimates == pytest.approx(exact_distinct_counts, rel=0.05)
    assert not expected


def test_duplicate_rows_do_not_affect_cardinality_estimates(spark, large_dir):
    facts_df = read_table(spark, large_dir, "facts")
    expected_df, actual_df = (
        profiling.estimate_cardinalities(profiling.release_summaries(df)).drop(
            "row_count"
        )
        for df in (facts_df, facts_df.union(facts_df).repartition(5))
    )
    assert_rows(actual_df, expected_df.collect())


@pytest.fixture
def long_amounts_dir(tmp_path):
    """Write amounts that exceed double precision, including some that are equal as doubles."""
    rng = random.Random(0)
    value_ranges = {
        "Wide": (-(10**28) + 1, 10**28),
        "Narrow": (10**27, 10**27 + 10**6),
        "Top": (10**28 - 9, 10**28),
    }
    rows = [
        fact("A", 20190331, f"{rng.randrange(*bounds)}e-4", tag=tag)
        for tag, bounds in value_ranges.items()
        for _ in range(500)
    ]
    return write_tables(tmp_path, facts=rows)


@pytest.mark.parametrize("data", ["large_dir", "tangled_dir", "long_amounts_dir"])
def test_quantiles_are_input_values_within_rank_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    groups = {
        tuple(key): values
        for *key, values in as_tuples(run_sql(data_dir, SORTED_VALUES_SQL))
    }
    for row in approx_value_quantiles(spark, data_dir).collect():
        values = groups.pop(row[:3])
        assert row.value_count == len(values) and row.p01 <= row.p50 <= row.p99
        for quantile, estimate in zip((0.01, 0.5, 0.99), row[4:]):
            lower_rank = bisect_left(values, estimate)
            upper_rank = bisect_right(values, estimate)
            assert lower_rank < upper_rank
            assert lower_rank - 1 <= (quantile + 0.005) * len(values)
            assert upper_rank + 1 >= (quantile - 0.005) * len(values)
    assert not groups
