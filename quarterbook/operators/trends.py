"""Growth, outliers and totals of a strict series, which has one row per company and quarter."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    exp,
    get,
    grouping_id,
    lit,
    ln,
    regr_intercept,
    regr_slope,
    sort_array,
    when,
)

from quarterbook.conventions import STUDY_PERIOD, DateRange
from quarterbook.functions.numbers import int_div, safe_divide
from quarterbook.operators.calendar import with_quarter_end, within


def build_quarter_window(start: int, end: int) -> WindowSpec:
    """Build a per-company window between two quarter offsets; the range frame accounts for gaps."""
    return Window.partitionBy("cik").orderBy("quarter").rangeBetween(start, end)


def growth(strict_series: DataFrame) -> DataFrame:
    """Compute the trailing four-quarter total and QoQ and YoY growth rates."""
    value = col("value")
    year_window = build_quarter_window(-3, 0)

    def compute_growth_rate(lag: int) -> Column:
        prior_value = F.max(when(value > 0, value)).over(
            build_quarter_window(-lag, -lag)
        )
        return safe_divide(value - prior_value, prior_value)

    return with_quarter_end(
        strict_series.select(
            "cik",
            "quarter",
            value.alias("revenue"),
            when(
                count(value).over(year_window) == 4, F.sum(value).over(year_window)
            ).alias("trailing_year"),
            compute_growth_rate(1).alias("quarter_growth"),
            compute_growth_rate(4).alias("year_growth"),
        )
    )


def find_outliers(
    strict_series: DataFrame, factor: int = 100, min_neighbours: int = 3
) -> DataFrame:
    """Find values that are negative or at least ``factor`` times above or below the rolling median.

    The median is taken over the positive values in the four quarters on either side.
    """
    value = col("value")
    positive_values = collect_list(when(value > 0, value))
    neighbours = concat(
        positive_values.over(build_quarter_window(-4, -1)),
        positive_values.over(build_quarter_window(1, 4)),
    )
    size = F.size("neighbours")
    lower, upper = (
        get("neighbours", int_div(position, 2)) for position in (size - 1, size)
    )
    # Use twice the median to stay in decimal arithmetic, so boundary values are compared exactly.
    twice_median = lower + upper
    reason = (
        when(value < 0, "negative")
        .when(value * 2 >= twice_median * factor, "high")
        .when(value * (2 * factor) <= twice_median, "low")
    )
    return with_quarter_end(
        strict_series.withColumn("neighbours", sort_array(neighbours))
        .filter((size >= min_neighbours) & reason.isNotNull())
        .select(
            "cik",
            "quarter",
            value,
            "is_derived",
            (twice_median.cast("double") / 2).alias("typical"),
            reason.alias("reason"),
        )
    )


def fit_log_trend(
    strict_series: DataFrame, span: DateRange = STUDY_PERIOD, min_quarters: int = 8
) -> DataFrame:
    """Fit a log-linear least-squares trend to each company's positive values."""
    log_value = ln("value")
    quarter_offset = col("quarter") - span.first_quarter
    return (
        within(strict_series, span)
        .filter("value > 0")
        .groupBy("cik")
        .agg(
            count("*").alias("quarter_count"),
            exp(regr_slope(log_value, quarter_offset) * 4).alias("yearly_factor"),
            exp(regr_intercept(log_value, quarter_offset)).alias("base_revenue"),
        )
        .filter(col("quarter_count") >= min_quarters)
    )


def rollup_by_sector(
    strict_series: DataFrame, sectors: DataFrame, span: DateRange = STUDY_PERIOD
) -> DataFrame:
    """Cube revenue by sector and year; ``level`` distinguishes subtotals from a null sector."""
    levels = lit(["sector_year", "sector", "year", "total"])
    return (
        within(strict_series, span)
        .filter(col("value").isNotNull())
        .groupBy("cik", int_div(col("quarter"), 4).alias("calendar_year"))
        .agg(F.sum("value").alias("revenue"), count("*").alias("quarter_rows"))
        .join(sectors, "cik", "left")
        .cube("sector", "calendar_year")
        .agg(
            get(levels, grouping_id().cast("int")).alias("level"),
            F.sum("revenue").alias("revenue"),
            F.sum("quarter_rows").alias("quarter_rows"),
            count_distinct("cik").alias("company_count"),
        )
        .select(
            "level",
            "sector",
            "calendar_year",
            "revenue",
            "quarter_rows",
            "company_count",
        )
    )
