"""Derive and reconcile values across durations: quarterly, year-to-date and annual.

The input comes from ``facts.get_current_values``. A *series* is keyed by company, tag and unit. It
has at most four values per calendar quarter, regardless of how many reports contain them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_except,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    inline,
    lag,
    lit,
    max_by,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from quarterbook.conventions import NET_INCOME_TAGS, REPORTING_CURRENCY, REVENUE_TAGS
from quarterbook.functions.arrays import array_sum, bind_once
from quarterbook.functions.dates import yyyymmdd_to_quarter, parse_yyyymmdd
from quarterbook.functions.numbers import TOTAL_TYPE, safe_divide
from quarterbook.operators.calendar import with_quarter_end
from quarterbook.operators.facts import filter_consolidated_facts, filter_by_tags

SERIES_KEY = ("cik", "tag", "uom")
_DURATIONS = (1, 2, 3, 4)

# Key fiscal year metrics, each with its duration in quarters and its tags in priority order.
_PANEL_METRICS = {
    "revenue": (4, REVENUE_TAGS),
    "net_income": (4, NET_INCOME_TAGS),
    "assets": (0, ("Assets",)),
    "liabilities": (0, ("Liabilities",)),
    "equity": (0, ("StockholdersEquity",)),
}


def _duration_col(qtrs: int) -> Column:
    return col(f"over_{qtrs}")


def pivot_durations_by_quarter(current: DataFrame) -> DataFrame:
    """Pivot the latest value of each duration into ``over_1`` to ``over_4`` per series and quarter."""

    def latest_value(qtrs: int) -> Column:
        ddate = when(col("qtrs") == qtrs, col("ddate"))
        return max_by("value", ddate).alias(f"over_{qtrs}")

    return (
        filter_consolidated_facts(current)
        .withColumn("quarter", yyyymmdd_to_quarter(col("ddate")))
        .filter(col("qtrs").isin(*_DURATIONS) & col("quarter").isNotNull())
        .repartition(*SERIES_KEY)
        .groupBy(*SERIES_KEY, "quarter")
        .agg(*map(latest_value, _DURATIONS))
    )


def reconcile_years(current: DataFrame) -> DataFrame:
    """Compare each annual value with the sum of its four quarters, where all four are reported."""
    year_window = Window.partitionBy(*SERIES_KEY).orderBy("quarter").rangeBetween(-3, 0)
    complete_total = when(
        count(_duration_col(1)).over(year_window) == 4,
        F.sum(_duration_col(1)).over(year_window),
    )
    return with_quarter_end(
        pivot_durations_by_quarter(current.filter("qtrs IN (1, 4)"))
        .select(
            *SERIES_KEY,
            "quarter",
            _duration_col(4).alias("annual_value"),
            complete_total.alias("quarters_total"),
        )
        .withColumn("difference", col("annual_value") - col("quarters_total"))
        .filter(col("difference").isNotNull())
    )


def quarters_from_ytd(current: DataFrame) -> DataFrame:
    """Return reported quarterly values, falling back to the difference of consecutive YTD totals."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("quarter")
    is_consecutive = lag("quarter").over(series_window) == col("quarter") - 1
    candidates = {"offer_1": _duration_col(1)} | {
        f"offer_{qtrs}": when(
            is_consecutive,
            _duration_col(qtrs) - lag(_duration_col(qtrs - 1)).over(series_window),
        )
        for qtrs in _DURATIONS[1:]
    }
    source_durations = (
        when(col(name).isNotNull(), qtrs) for qtrs, name in enumerate(candidates, 1)
    )
    return with_quarter_end(
        pivot_durations_by_quarter(current)
        .withColumns(candidates)
        .select(
            *SERIES_KEY,
            "quarter",
            coalesce(*candidates).cast(TOTAL_TYPE).alias("value"),
            coalesce(*source_durations).alias("source_qtrs"),
        )
        .filter(col("value").isNotNull())
    )


def _build_known_quarter(quarter: Column, value: Column, step: Column) -> Column:
    return struct(
        quarter.alias("quarter"), value.alias("value"), step.alias("solved_round")
    )


def _build_equation(unknown_quarters: Column, remainder: Column) -> Column:
    """Build an equation struct stating that ``unknown_quarters`` sum to ``remainder``."""
    return struct(unknown_quarters.alias("unknown"), remainder.alias("rest"))


def _substitute_known_quarters(equations: Column, known_quarters: Column) -> Column:
    """Substitute known quarters into the equations and drop equations with no unknowns left."""

    def substitute(equation: Column) -> Column:
        return bind_once(
            F.filter(
                known_quarters,
                lambda known: array_contains(equation.unknown, known.quarter),
            ),
            lambda matched: _build_equation(
                array_except(equation.unknown, matched.quarter),
                equation.rest - array_sum(matched.value, TOTAL_TYPE),
            ),
        )

    return F.filter(
        transform(equations, substitute), lambda equation: size(equation.unknown) > 0
    )


def _solve_single_unknowns(equations: Column, step: Column) -> Column:
    """Solve equations with a single unknown, keeping the first solution for each quarter."""
    candidates = transform(
        F.filter(equations, lambda equation: size(equation.unknown) == 1),
        lambda equation: _build_known_quarter(equation.unknown[0], equation.rest, step),
    )
    return bind_once(
        candidates,
        lambda solutions: F.filter(
            solutions,
            lambda solution, index: array_position(solutions.quarter, solution.quarter)
            == index + 1,
        ),
    )


def _solve_step(state: Column, step: Column) -> Column:
    """Solve and remove single-unknown equations. If there are none, set ``equations`` to null."""

    def update_state(solutions: Column) -> Column:
        unsolved = F.filter(
            state.equations, lambda equation: size(equation.unknown) > 1
        )
        remaining = when(
            size(solutions) > 0, _substitute_known_quarters(unsolved, solutions)
        )
        return struct(
            remaining.alias("equations"),
            concat(state.solved, solutions).alias("solved"),
        )

    next_state = bind_once(_solve_single_unknowns(state.equations, step), update_state)
    return when(state.equations.isNotNull(), next_state).otherwise(state)


def _build_unsolved_equations(current: DataFrame) -> DataFrame:
    """Build one equation per total covering an unreported quarter, net of its reported quarters."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("quarter")
    quarter, qtrs = col("quarter"), col("qtrs")
    reported = when(
        _duration_col(1).isNotNull(), struct(quarter, _duration_col(1).alias("value"))
    )
    trailing_quarters = array(
        reported, *(lag(reported, offset).over(series_window) for offset in (1, 2, 3))
    )
    return (
        pivot_durations_by_quarter(current)
        .withColumn("nearby", trailing_quarters)
        .selectExpr("*", "stack(3, 2, over_2, 3, over_3, 4, over_4) AS (qtrs, total)")
        .filter("total IS NOT NULL")
        .withColumn(
            "known", F.filter("nearby", lambda entry: entry.quarter > quarter - qtrs)
        )
        .filter(size("known") < qtrs)
        .select(
            *SERIES_KEY,
            qtrs,
            quarter,
            _build_equation(
                array_except(sequence(quarter - qtrs + 1, quarter), "known.quarter"),
                col("total") - array_sum(col("known.value"), TOTAL_TYPE),
            ).alias("equation"),
        )
    )


def solve_quarters(current: DataFrame) -> DataFrame:
    """Derive every unreported quarter that the totals determine, solving forward or backward.

    Each total is an equation over its quarters. Each step solves all equations with a single
    unknown, preferring the shortest duration and then the earliest quarter, until no more can be
    solved. Every productive step consumes an equation, so the equation count bounds the number of
    steps. Series are independent, so all steps run on one row per series with no shuffle in between.
    """
    sorted_equations = sort_array(collect_list(struct("qtrs", "quarter", "equation")))
    empty_solutions = array().cast(
        "array<struct<quarter: int, value: decimal(38,4), solved_round: int>>"
    )
    solved = aggregate(
        sequence(lit(1), size("equations")),
        struct("equations", empty_solutions.alias("solved")),
        _solve_step,
        lambda state: state.solved,
    )
    return with_quarter_end(
        _build_unsolved_equations(current)
        .groupBy(*SERIES_KEY)
        .agg(sorted_equations["equation"].alias("equations"))
        .select(*SERIES_KEY, inline(solved))
    )


def fundamentals_panel(current: DataFrame) -> DataFrame:
    """Return one wide row of key metrics per company and fiscal year end, without imputation."""

    def coalesce_tag_values(qtrs: int, tags: Sequence[str]) -> Column:
        conditions = ((col("qtrs") == qtrs) & (col("tag") == tag) for tag in tags)
        return coalesce(
            *(F.max(when(condition, col("value"))) for condition in conditions)
        )

    revenue = col("revenue")
    return (
        filter_by_tags(
            filter_consolidated_facts(current),
            [tag for _, tags in _PANEL_METRICS.values() for tag in tags],
        )
        .filter((col("uom") == REPORTING_CURRENCY) & col("qtrs").isin(0, 4))
        .groupBy("cik", parse_yyyymmdd(col("ddate")).alias("year_end"))
        .agg(
            *(
                coalesce_tag_values(*spec).alias(name)
                for name, spec in _PANEL_METRICS.items()
            )
        )
        .filter(
            "year_end IS NOT NULL AND (revenue IS NOT NULL OR net_income IS NOT NULL)"
        )
        .withColumn(
            "net_margin", when(revenue > 0, safe_divide(col("net_income"), revenue))
        )
    )
