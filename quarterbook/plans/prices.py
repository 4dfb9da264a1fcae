"""Share price queries and comparisons with reported financials."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quarterbook.conventions import (
    INDEX_SYMBOL,
    NET_INCOME_TAG,
    QUARTER,
    STUDY_PERIOD,
    DateRange,
)
from quarterbook.operators import prices, series
from quarterbook.operators.calendar import filter_date_range
from quarterbook.operators.facts import get_periodic_facts
from quarterbook.operators.membership import filter_to_members
from quarterbook.plans.index import index_revenue_strict
from quarterbook.plans.inputs import read_facts_and_filings
from quarterbook.sources.tables import read_table, read_tables


def closing_prices(
    spark: SparkSession,
    data_dir: str,
    *,
    span: DateRange = STUDY_PERIOD,
    symbols: Sequence[str] | None = None,
) -> DataFrame:
    """Return daily closes in a date range for ``symbols``, or by default the index and all shares.

    Days fetched more than once are deduplicated. Missing days are not filled in.
    """
    return prices.closing_prices(
        read_table(spark, data_dir, "daily_prices"), span, symbols
    )


def closing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full, deduplicated closing price history of every symbol."""
    return prices.deduplicate_daily_closes(read_table(spark, data_dir, "daily_prices"))


def prices_between(
    spark: SparkSession, data_dir: str, *, span: DateRange = STUDY_PERIOD
) -> DataFrame:
    """Return the raw price rows within a date range."""
    daily_prices = read_table(spark, data_dir, "daily_prices")
    return filter_date_range(daily_prices, "trade_date", span.start, span.end)


def prices_since(
    spark: SparkSession, data_dir: str, *, start: date = STUDY_PERIOD.start
) -> DataFrame:
    """Return the raw price rows on or after ``start``."""
    return filter_date_range(
        read_table(spark, data_dir, "daily_prices"), "trade_date", start
    )


def index_revenue_vs_price(
    spark: SparkSession,
    data_dir: str,
    *,
    span: DateRange = STUDY_PERIOD,
    symbol: str = INDEX_SYMBOL,
) -> DataFrame:
    """Compare index revenue with the index level at each quarter end, both rebased to 100.

    Revenue is the strict total, and the level is the last positive close within the quarter.
    """
    totals = index_revenue_strict(spark, data_dir, span=span)
    return prices.compare_revenue_to_price(
        totals, read_table(spark, data_dir, "daily_prices"), symbol
    )


def net_income_vs_price(
    spark: SparkSession, data_dir: str, *, span: DateRange = STUDY_PERIOD
) -> DataFrame:
    """Compute the correlation between each share's price and its company's quarterly net income.

    Reported net income is paired with each quarter's last close. The correlation is null if there
    are fewer than eight quarters or either series is constant.
    """
    facts, filings = read_facts_and_filings(spark, data_dir)
    tickers, daily_prices = read_tables(spark, data_dir, "tickers", "daily_prices")
    quarterly_facts = get_periodic_facts(
        facts, filter_to_members(filings, tickers), [QUARTER]
    )
    net_income = series.get_first_non_null_values(
        series.aggregate_facts(quarterly_facts, [NET_INCOME_TAG])
    )
    return prices.compute_price_correlation(net_income, tickers, daily_prices, span)


def filing_price_reaction(
    spark: SparkSession, data_dir: str, *, symbol: str = INDEX_SYMBOL
) -> DataFrame:
    """Compute the change in share price and index level around each periodic report.

    The change is measured from the last close in the week before the acceptance date to the first
    close in the week after it. The index is measured on the same two dates.
    """
    tables = read_tables(spark, data_dir, "filings", "tickers", "daily_prices")
    return prices.compute_filing_reactions(*tables, symbol)
