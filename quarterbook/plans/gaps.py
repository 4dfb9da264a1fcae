"""Intermediate steps of ``company_revenue``, for tracing the lineage of a value in a series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quarterbook.conventions import REVENUE_TAGS
from quarterbook.functions.dates import last_day_of_quarter
from quarterbook.operators import facts, gaps, series
from quarterbook.operators.calendar import with_quarter_end
from quarterbook.plans.inputs import read_facts_and_filings


def _load_revenue_and_filings(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    raw_facts, filings = read_facts_and_filings(spark, data_dir)
    return facts.filter_by_tags(raw_facts, REVENUE_TAGS), filings


def _slots(spark: SparkSession, data_dir: str) -> DataFrame:
    periodic_facts = facts.get_periodic_facts(*read_facts_and_filings(spark, data_dir))
    return series.build_quarter_slots(series.aggregate_facts(periodic_facts))


def _load_reported_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.select_best_tag_rows(
        facts.quarterly_facts(*_load_revenue_and_filings(spark, data_dir))
    )


def reported_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reported revenue rows with the highest-priority tag per company and quarter."""
    return with_quarter_end(_load_reported_revenue(spark, data_dir))


def fallback_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue rows from fallback tags, in quarters with no higher-priority tag."""
    return reported_revenue(spark, data_dir).filter(col("tag") != REVENUE_TAGS[0])


def series_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's first and last quarter with reported revenue."""
    bounds = gaps.get_series_bounds(_slots(spark, data_dir))
    return bounds.withColumns(
        {
            name: last_day_of_quarter(col(name))
            for name in ("first_quarter", "last_quarter")
        }
    )


def revenue_before_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reported revenue rows in the three quarters preceding a gap."""
    gap_quarters = gaps.find_gaps(_slots(spark, data_dir))
    return with_quarter_end(
        gaps.filter_rows_before_gaps(
            _load_reported_revenue(spark, data_dir), gap_quarters
        )
    )


def trailing_three_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sum the rows reported in the three quarters preceding each quarter of a series."""
    return with_quarter_end(gaps.sum_prior_three_quarters(_slots(spark, data_dir)))


def annual_revenue_in_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the annual revenue facts that end in a gap quarter and could be used to fill it."""
    annual_facts = facts.get_annual_facts(*_load_revenue_and_filings(spark, data_dir))
    return with_quarter_end(
        gaps.filter_facts_in_gaps(annual_facts, gaps.find_gaps(_slots(spark, data_dir)))
    )


def annual_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the annual value that gap filling would use per company, quarter and revenue tag."""
    return with_quarter_end(gaps.get_annual_candidates(_slots(spark, data_dir)))


def derived_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive revenue for gap quarters as the annual value minus the three preceding quarters."""
    periodic_facts = facts.get_periodic_facts(*read_facts_and_filings(spark, data_dir))
    return with_quarter_end(series.derive_gap_rows(periodic_facts))


def revenue_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union reported and derived revenue, computed from the raw facts without storing tables."""
    return reported_revenue(spark, data_dir).unionByName(
        derived_revenue(spark, data_dir)
    )
