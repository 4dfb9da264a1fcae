"""Tests for deriving missing quarters from totals, checked against a pure-Python reference."""

from collections import defaultdict
from datetime import date
from itertools import count

import pytest

from quarterbook.conventions import quarter_of
from quarterbook.plans.durations import solve_missing_quarters
from quarterbook.plans.durations_sql import PLACED_FIGURES
from tests.building import fact, filing, write_tables
from tests.comparing import as_tuples, assert_rows, assert_same_rows, run_sql


def solve(figures):
    known = {end: value for qtrs, end, value in figures if qtrs == 1}
    for iteration in count(1):
        derived = {}
        for qtrs, end, total in sorted(figures):
            covered = range(end - qtrs + 1, end + 1)
            unknown = [quarter for quarter in covered if quarter not in known]
            if len(unknown) == 1:
                derived.setdefault(
                    unknown[0], total - sum(known.get(q, 0) for q in covered)
                )
        if not derived:
            return
        known |= derived
        yield from ((quarter, value, iteration) for quarter, value in derived.items())


@pytest.mark.parametrize("data", ["small_dir", "tangled_dir"])
def test_solves_all_derivable_quarters(spark, request, data):
    data_dir = request.getfixturevalue(data)
    series = defaultdict(list)
    for cik, tag, uom, qtrs, end, value in as_tuples(run_sql(data_dir, PLACED_FIGURES)):
        series[cik, tag, uom].append((qtrs, quarter_of(end), value))
    expected = [
        (*key, *solved) for key, figures in series.items() for solved in solve(figures)
    ]
    solved = solve_missing_quarters(spark, data_dir).collect()
    assert_same_rows(
        ((*row[:3], quarter_of(row.quarter_end), *row[4:]) for row in solved), expected
    )
    assert max(row.solved_round for row in solved) > 2


def test_solves_quarters_before_first_reported_quarter(spark, tmp_path):
    rows = [
        fact("A", 20181231, total, qtrs=qtrs)
        for qtrs, total in ((1, 4), (2, 7), (3, 5), (4, 6))
    ]
    solved_df = solve_missing_quarters(
        spark, write_tables(tmp_path, filings=[filing("A")], facts=rows)
    )
    assert_rows(
        solved_df.select("quarter_end", "value", "solved_round"),
        [
            (date(2018, 9, 30), 3, 1),
            (date(2018, 6, 30), -2, 2),
            (date(2018, 3, 31), 1, 3),
        ],
    )
