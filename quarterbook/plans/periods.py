"""Reporting period queries: fiscal year ends, filing deadlines and comparative periods."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    add_months,
    array_contains,
    col,
    collect_set,
    count,
    date_add,
    datediff,
    dayofmonth,
    forall,
    lit,
    month,
    pmod,
    size,
    when,
)

from quarterbook.functions.dates import (
    end_of_month,
    month_number,
    quarter_end,
    release_label,
    parse_yyyymmdd,
)
from quarterbook.operators.companies import generate_fiscal_quarter_ends
from quarterbook.operators.facts import filter_by_forms, join_filings_skew_safe
from quarterbook.plans.inputs import read_facts_and_filings
from quarterbook.sources.tables import read_table

# Maximum days after period end allowed to any filer for annual and quarterly reports.
_ANNUAL_DEADLINE, _QUARTERLY_DEADLINE = 90, 45


def _parse_period() -> Column:
    return parse_yyyymmdd(col("period"))


def dated_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return filings with ``period`` and ``filed`` parsed as dates, or null if invalid."""
    date_cols = {name: parse_yyyymmdd(col(name)) for name in ("period", "filed")}
    return read_table(spark, data_dir, "filings").withColumns(date_cols)


def fact_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count facts per yyyymmdd ``ddate`` value and add the parsed date, or null if invalid."""
    facts = read_table(spark, data_dir, "facts")
    counts = facts.groupBy("ddate").agg(count("*").alias("fact_count"))
    return counts.withColumn("fact_date", parse_yyyymmdd(col("ddate")))


def fact_quarter_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each fact date to its calendar quarter end, with the offset in days."""
    quarter_end_date = quarter_end(col("fact_date"))
    return fact_dates(spark, data_dir).withColumns(
        {
            "quarter_end": quarter_end_date,
            "days_moved": datediff(quarter_end_date, "fact_date"),
        }
    )


def fiscal_year_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count annual reports by the month and day of their fiscal year end."""
    annual_filings = filter_by_forms(read_table(spark, data_dir, "filings"), ["10-K"])
    group_cols = month(_parse_period()).alias("month"), dayofmonth(
        _parse_period()
    ).alias("day")
    return annual_filings.groupBy(*group_cols).agg(count("*").alias("filing_count"))


def filing_deadlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the period start, filing deadline and days late for each periodic report."""
    is_annual = col("form") == "10-K"
    period_start = add_months(
        date_add(_parse_period(), 1), when(is_annual, -12).otherwise(-3)
    )
    allowed_days = when(is_annual, _ANNUAL_DEADLINE).otherwise(_QUARTERLY_DEADLINE)
    deadline = date_add(_parse_period(), allowed_days)
    return filter_by_forms(read_table(spark, data_dir, "filings")).select(
        "adsh",
        period_start.alias("period_start"),
        deadline.alias("deadline"),
        datediff(parse_yyyymmdd(col("filed")), deadline).alias("days_late"),
    )


def comparative_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month ends of each filing's period, prior quarter and prior year."""
    offsets = {"month_end": 0, "prior_quarter": -3, "prior_year": -12}
    month_ends = (
        end_of_month(_parse_period(), months).alias(name)
        for name, months in offsets.items()
    )
    return read_table(spark, data_dir, "filings").select("adsh", *month_ends)


def comparative_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each filing's distinct fact months and flag whether the expected ones are present."""
    months_back = month_number(_parse_period()) - month_number(
        parse_yyyymmdd(col("ddate"))
    )
    distinct_offsets = collect_set(months_back)
    return (
        join_filings_skew_safe(*read_facts_and_filings(spark, data_dir), "period")
        .groupBy("adsh")
        .agg(
            size(distinct_offsets).alias("month_count"),
            array_contains(distinct_offsets, 0).alias("has_period"),
            array_contains(distinct_offsets, 12).alias("has_prior_year"),
            forall(distinct_offsets, lambda months: months % 3 == 0).alias(
                "whole_quarters"
            ),
        )
    )


def calendar_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month offsets from each filing's period to the next and nearest quarter ends."""
    months_to_next = pmod(-month(_parse_period()), lit(3))
    months_to_nearest = when(months_to_next == 2, months_to_next - 3).otherwise(
        months_to_next
    )
    return read_table(spark, data_dir, "filings").select(
        "adsh",
        months_to_next.alias("months_to_next"),
        months_to_nearest.alias("months_to_nearest"),
    )


def fiscal_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate each company's fiscal quarter ends, from its first periodic report to its last."""
    return generate_fiscal_quarter_ends(read_table(spark, data_dir, "filings"))


def expected_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each filing's actual release and the release expected from its filing date."""
    expected_release = release_label(parse_yyyymmdd(col("filed"))).alias(
        "expected_release"
    )
    return read_table(spark, data_dir, "filings").select(
        "adsh", "release", expected_release
    )
