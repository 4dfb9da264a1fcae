"""Quarterly revenue per company and metrics derived from it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quarterbook.conventions import QUARTER, REVENUE_TAGS, STUDY_PERIOD, DateRange
from quarterbook.operators import series, trends
from quarterbook.operators.calendar import with_quarter_end
from quarterbook.operators.companies import get_company_sectors
from quarterbook.operators.facts import get_periodic_facts
from quarterbook.plans.inputs import (
    read_facts_and_filings,
    load_stored_facts,
    strict_revenue,
)
from quarterbook.sources.tables import read_table


def company_revenue(
    spark: SparkSession,
    data_dir: str,
    *,
    tags: Sequence[str] = REVENUE_TAGS,
    facts_dir: str | None = None,
) -> DataFrame:
    """Build quarterly revenue by tag priority, deriving missing quarters from annual totals.

    Ties are kept, so a quarter can have multiple rows; ``company_revenue_strict`` deduplicates.
    """
    latest_facts = load_stored_facts(spark, data_dir, facts_dir, tags=tags)
    return with_quarter_end(series.build_plain_series(latest_facts, tags))


def company_revenue_strict(
    spark: SparkSession, data_dir: str, *, tags: Sequence[str] = REVENUE_TAGS
) -> DataFrame:
    """Return quarterly revenue with at most one row per company and quarter.

    Rows are ranked by tag priority, then latest period, latest date and highest value. A missing
    quarter is derived as the annual total minus the three preceding quarters.
    """
    return with_quarter_end(strict_revenue(spark, data_dir, tags))


def missing_quarters(
    spark: SparkSession, data_dir: str, *, tags: Sequence[str] = REVENUE_TAGS
) -> DataFrame:
    """List the gaps in each company's reported revenue and why each could or could not be filled.

    A gap is a missing quarter between a company's first and last reported quarters. Filling it
    requires an annual total and exactly three rows, including derived rows, in the three preceding
    quarters.
    """
    aggregated_facts = series.aggregate_facts(
        get_periodic_facts(*read_facts_and_filings(spark, data_dir)), tags
    )
    return series.build_gap_report(series.build_quarter_slots(aggregated_facts, tags))


def revenue_tag_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count switches between revenue tags per year.

    A switch is a reported quarter whose tag differs from the company's previous reported quarter.
    """
    quarterly_facts = get_periodic_facts(
        *read_facts_and_filings(spark, data_dir), [QUARTER]
    )
    return series.count_tag_switches(
        series.build_quarter_slots(series.aggregate_facts(quarterly_facts))
    )


def revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's trailing twelve-month revenue and its QoQ and YoY growth.

    Uses the strict series and never skips over missing quarters. Growth is null unless the prior
    value is positive.
    """
    return trends.growth(strict_revenue(spark, data_dir))


def revenue_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quarterly revenue values with likely scale or sign errors.

    A value is flagged if it is negative, or differs by a factor of 100 from ``typical``, the median
    of the company's positive values in the preceding and following year. The median requires at
    least three such values.
    """
    return trends.find_outliers(strict_revenue(spark, data_dir))


def revenue_trend(
    spark: SparkSession, data_dir: str, *, span: DateRange = STUDY_PERIOD
) -> DataFrame:
    """Fit a long-run growth rate to each company's revenue.

    Uses log-linear regression on at least eight quarters of positive revenue. A ``yearly_factor``
    of 1 means no growth; ``base_revenue`` is the fitted value at the start of ``span``.
    """
    return trends.fit_log_trend(strict_revenue(spark, data_dir), span)


def sector_revenue_rollup(
    spark: SparkSession, data_dir: str, *, span: DateRange = STUDY_PERIOD
) -> DataFrame:
    """Roll up all companies' revenue by sector and year, with subtotals.

    A company's sector is its latest reported industry code, bucketed by hundreds. ``level``
    distinguishes subtotal rows from the group of companies with no industry code.
    """
    sectors = get_company_sectors(read_table(spark, data_dir, "filings"))
    return trends.rollup_by_sector(strict_revenue(spark, data_dir), sectors, span)
