"""Forecast revenue from each company's own trend, seasonality and recent level.

All three components are medians on a log scale, which makes them robust to outliers such as a
quarter reported a thousand times too large.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exp,
    lit,
    ln,
    median,
    pmod,
    when,
)

from quarterbook.conventions import quarter_of
from quarterbook.functions.numbers import clamp
from quarterbook.operators.calendar import with_quarter_end
from quarterbook.operators.trends import build_quarter_window

# Bound on the absolute log forecast, which keeps the forecast finite and positive.
_MAX_LOG = 600
# The level is the median of this many recent quarters: the minimum that tolerates one outlier.
_LEVEL_QUARTERS = 3
# Pseudo-count of zero-growth quarters, which shrinks growth toward zero for short histories.
_GROWTH_PRIOR = 2


def forecast_year(revenue: DataFrame, origin: date) -> DataFrame:
    """Forecast the four quarters after ``origin`` for companies with revenue in the four up to it.

    The full history up to ``origin`` is used. Later quarters only populate ``actual``. ``baseline``
    is the value for the same quarter of the prior year.
    """
    offset = col("ahead")
    value = col("value")
    log_value = col("log")
    company_window = Window.partitionBy("cik")
    season_window = Window.partitionBy("cik", pmod(offset, lit(4)))
    in_history = (offset <= 0) & (value > 0)
    in_last_year = offset.between(-3, 0) & (value > 0)
    change_count = count("change").over(company_window)
    growth = (
        clamp(median("change").over(company_window), -1, 1)
        * change_count
        / (change_count + _GROWTH_PRIOR)
    )
    detrended = log_value - col("growth") * offset / 4
    recent_residual = when(offset > -_LEVEL_QUARTERS, detrended - col("seasonal"))
    log_forecast = col("seasonal") + col("level") + col("growth") * (offset + 4) / 4
    return with_quarter_end(
        revenue.withColumn("ahead", col("quarter") - quarter_of(origin))
        .withColumn("log", when(in_history, ln(value)))
        .withColumns(
            {
                "change": log_value
                - F.max(log_value).over(build_quarter_window(-4, -4)),
                "actual": F.max(value).over(build_quarter_window(4, 4)),
            }
        )
        .withColumns(
            {
                "growth": coalesce(growth, lit(0.0)),
                "complete": count_if(in_last_year).over(company_window) == 4,
            }
        )
        .withColumn("seasonal", median(detrended).over(season_window))
        .withColumn("level", median(recent_residual).over(company_window))
        .filter(col("complete") & in_last_year)
        .select(
            "cik",
            (col("quarter") + 4).alias("quarter"),
            value.alias("baseline"),
            "actual",
            exp(clamp(log_forecast, -_MAX_LOG, _MAX_LOG)).alias("forecast"),
        )
    )
