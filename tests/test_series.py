"""Tests for tag priority and gap filling within a company's series. Quarters are numbered from 1."""

from collections import defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quarterbook.conventions import REVENUE_TAGS
from quarterbook.operators import series
from quarterbook.operators.facts import get_periodic_facts
from tests.building import fact, filing, make_df
from tests.comparing import assert_rows

BEST, SECOND, THIRD = REVENUE_TAGS[:3]
BASE_QUARTER = 2018 * 4 - 1


def figure(quarter, value, tag=BEST, qtrs=1, adsh="0"):
    year, quarter_index = divmod(BASE_QUARTER + quarter, 4)
    return fact(
        adsh,
        year * 10000 + (331, 630, 930, 1231)[quarter_index],
        value,
        tag=tag,
        qtrs=qtrs,
    )


def year(quarter, value, tag=BEST):
    return figure(quarter, value, tag, qtrs=4)


def make_periodic_facts(spark, rows, num_companies=1):
    filings = [filing(str(cik), cik=cik) for cik in range(num_companies)]
    return get_periodic_facts(
        make_df(spark, "facts", rows), make_df(spark, "filings", filings)
    )


FIRST_THREE_QUARTERS = [figure(1, 10), figure(2, 20), figure(3, 30)]
MISSING_Q4 = [*FIRST_THREE_QUARTERS, figure(5, 50)]

DERIVATION_CASES = {
    "a gap is the year less three quarters": ([*MISSING_Q4, year(4, 100)], [(4, 40)]),
    "nothing follows the last quarter": ([*FIRST_THREE_QUARTERS, year(4, 100)], []),
    "every annual tag gives a row": (
        [*MISSING_Q4, year(4, 100), year(4, 90, SECOND)],
        [(4, 40), (4, 30)],
    ),
    "the greatest of tied annual rows counts": (
        [*MISSING_Q4, year(4, 100), year(4, 120)],
        [(4, 60)],
    ),
    "four rows before a gap are too many": (
        [*MISSING_Q4, figure(2, 20), year(4, 100)],
        [],
    ),
    "three rows in two quarters are enough": (
        [figure(1, 10), figure(3, 30), figure(3, 30), figure(5, 50), year(4, 100)],
        [(4, 30)],
    ),
    "a derived quarter feeds the next gap": (
        [*FIRST_THREE_QUARTERS, figure(6, 60), year(4, 100), year(5, 140)],
        [(4, 40), (5, 50)],
    ),
    "a negative result stays": ([*MISSING_Q4, year(4, 50)], [(4, -10)]),
    "an unknown quarter gives null": (
        [figure(1, None), *MISSING_Q4[1:], year(4, 100)],
        [(4, None)],
    ),
    "an unknown year gives null": ([*MISSING_Q4, year(4, None)], [(4, None)]),
    "a reported null is no gap": ([*MISSING_Q4, figure(4, None), year(4, 100)], []),
    "annual figures alone give nothing": ([year(4, 100), figure(1, 5, "Assets")], []),
}


@pytest.mark.parametrize(
    ("rows", "expected"), DERIVATION_CASES.values(), ids=DERIVATION_CASES
)
def test_gap_filling(spark, rows, expected):
    derived_df = series.derive_gap_rows(make_periodic_facts(spark, rows))
    assert_rows(derived_df.select(derived_df.quarter - BASE_QUARTER, "value"), expected)


def test_highest_priority_tag_is_selected_even_if_value_is_null(spark):
    rows = [
        figure(1, None),
        figure(1, 9, SECOND),
        figure(2, 19, SECOND),
        figure(2, 18, THIRD),
    ]
    for tags, expected in (
        (REVENUE_TAGS, [(BEST, None), (SECOND, 19)]),
        ([THIRD, SECOND], [(SECOND, 9), (THIRD, 18)]),
    ):
        assert_rows(
            series.build_plain_series(make_periodic_facts(spark, rows), tags).select(
                "tag", "value"
            ),
            expected,
        )


@pytest.mark.parametrize(
    ("rules", "derived"),
    [
        (series.PLAIN_RULES, []),
        (series.SeriesRules(keep_ties=False, every_annual_tag=True), [(40,), (30,)]),
        (series.STRICT_RULES, [(40,)]),
    ],
)
def test_series_rules_resolve_conflicting_rows(spark, rules, derived):
    facts_df = make_periodic_facts(
        spark, [*MISSING_Q4, figure(2, 5), year(4, 100), year(4, 90, SECOND)]
    )
    filled_df = series.fill_gaps(
        series.build_quarter_slots(series.aggregate_facts(facts_df), rules=rules)
    )
    assert_rows(filled_df.filter("is_derived").select("total"), derived)


def compute_reference_series(figures):
    """Yield the expected (quarter, value, is_derived) rows for one company, quarter by quarter."""
    values_by_key = defaultdict(list)
    for quarter, value, tag, qtrs in figures:
        values_by_key[qtrs, quarter, tag].append(value)
    values_by_quarter = defaultdict(list)
    for quarter in range(
        max((q for qtrs, q, _ in values_by_key if qtrs == 1), default=0) + 1
    ):
        reported = next(
            filter(None, (values_by_key[1, quarter, tag] for tag in REVENUE_TAGS)), []
        )
        values_by_quarter[quarter] = reported
        prior_values = [
            value for lag in (1, 2, 3) for value in values_by_quarter[quarter - lag]
        ]
        if not reported and len(prior_values) == 3:
            annual = filter(
                None, (values_by_key[4, quarter, tag] for tag in REVENUE_TAGS)
            )
            values_by_quarter[quarter] = [
                max(values) - sum(prior_values) for values in annual
            ]
        yield from (
            (quarter, value, not reported) for value in values_by_quarter[quarter]
        )


FIGURES = st.tuples(
    st.integers(1, 10),
    st.integers(-5, 99),
    st.sampled_from([BEST, SECOND]),
    st.sampled_from([1, 4]),
)


@settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(st.lists(FIGURES, min_size=12, max_size=24), min_size=20, max_size=20))
def test_series_matches_reference_implementation(spark, companies):
    rows = [
        figure(*args, adsh=str(cik))
        for cik, figures in enumerate(companies)
        for args in figures
    ]
    series_df = series.build_plain_series(
        make_periodic_facts(spark, rows, len(companies))
    )
    assert_rows(
        series_df.select(
            "cik", series_df.quarter - BASE_QUARTER, "value", "is_derived"
        ),
        [
            (cik, *row)
            for cik, figures in enumerate(companies)
            for row in compute_reference_series(figures)
        ],
    )
