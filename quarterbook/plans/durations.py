"""Queries that reconcile quarterly, year-to-date and annual values for every tag."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quarterbook.operators import durations
from quarterbook.operators.facts import get_current_values
from quarterbook.plans.inputs import read_facts_and_filings
from quarterbook.sources.sizing import run_with_sized_tasks


def _apply_to_current_values(
    operator: Callable[[DataFrame], DataFrame], spark: SparkSession, data_dir: str
) -> DataFrame:
    tables = read_facts_and_filings(spark, data_dir)
    return run_with_sized_tasks(
        lambda *dfs: operator(get_current_values(*dfs)), *tables
    )


def annual_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the gap-filling assumption that four reported quarters sum to the annual value.

    Returns one row per annual value, for any tag, whose four quarters are all reported, including
    rows where ``difference`` is 0.
    """
    return _apply_to_current_values(durations.reconcile_years, spark, data_dir)


def quarters_from_ytd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive quarterly values for items reported only year-to-date, such as cash flows.

    A reported quarter takes priority. Otherwise the value is a year-to-date total minus the
    previous quarter's year-to-date total; ``source_qtrs`` is the duration of the total used.
    """
    return _apply_to_current_values(durations.quarters_from_ytd, spark, data_dir)


def solve_missing_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solve for every missing quarter derivable from half-year, nine-month and annual totals.

    Solved quarters are used iteratively to solve both earlier and later ones. ``solved_round`` is
    the iteration that solved a quarter, so a high number means it depends on many other values.
    """
    return _apply_to_current_values(durations.solve_quarters, spark, data_dir)


def fundamentals_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot key financials into one wide row per company and fiscal year end.

    Revenue and net income are annual values from the highest-priority tag; assets, liabilities and
    equity are year-end balances. Only USD values are included, and unreported values are null.
    """
    return _apply_to_current_values(durations.fundamentals_panel, spark, data_dir)
