"""Gap analysis for quarterly series, based on the output of ``series.build_quarter_slots``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    inline,
    lead,
    lit,
    sequence,
    when,
)

from quarterbook.functions.dates import yyyymmdd_to_quarter
from quarterbook.functions.numbers import zero_if_null
from quarterbook.operators.series import get_entry_value
from quarterbook.operators.skew import join_aggregate
from quarterbook.operators.trends import build_quarter_window

_SLOT_KEY = ["cik", "quarter"]


def _filter_reported(slots: DataFrame) -> DataFrame:
    return slots.filter(col("reported").isNotNull())


def get_series_bounds(slots: DataFrame) -> DataFrame:
    """Return each company's first and last reported quarter."""
    bounds = F.min("quarter").alias("first_quarter"), F.max("quarter").alias(
        "last_quarter"
    )
    return _filter_reported(slots).groupBy("cik").agg(*bounds)


def pad_gaps(slots: DataFrame) -> DataFrame:
    """Return every quarter in each company's reported range, with a null ``reported`` for gaps."""
    quarter = col("quarter")
    next_quarter = lead(quarter).over(Window.partitionBy("cik").orderBy(quarter))
    return (
        _filter_reported(slots)
        .withColumn("until", coalesce(next_quarter - 1, quarter))
        .withColumn("padded", explode(sequence(quarter, "until")))
        .select(
            "cik",
            col("padded").alias("quarter"),
            when(col("padded") == quarter, col("reported")).alias("reported"),
        )
    )


def find_gaps(slots: DataFrame) -> DataFrame:
    """Return the missing quarters between each company's first and last reported quarter."""
    return pad_gaps(slots).filter(col("reported").isNull()).select(*_SLOT_KEY)


def filter_rows_before_gaps(rows: DataFrame, gaps: DataFrame) -> DataFrame:
    """Return rows that fall one to three quarters before a gap for the same company."""
    prior_quarter = explode(sequence(col("quarter") - 3, col("quarter") - 1))
    return join_aggregate(
        rows,
        gaps.select("cik", prior_quarter.alias("quarter")).distinct(),
        _SLOT_KEY,
        "left_semi",
    )


def filter_facts_in_gaps(facts: DataFrame, gaps: DataFrame) -> DataFrame:
    """Return facts dated within a gap for the same company."""
    with_quarter = facts.withColumn("quarter", yyyymmdd_to_quarter(col("ddate")))
    return with_quarter.join(gaps, _SLOT_KEY).select(
        *_SLOT_KEY, "tag", "ddate", "value", "period"
    )


def sum_prior_three_quarters(slots: DataFrame) -> DataFrame:
    """Count and sum reported rows over the prior three quarters. Any null makes the sum null."""
    row_count, null_count, total = (
        coalesce(F.sum(f"reported.{name}").over(build_quarter_window(-3, -1)), lit(0))
        for name in ("rows", "null_rows", "total")
    )
    prior_total = when(null_count == 0, zero_if_null(total)).alias("prior_total")
    return pad_gaps(slots).select(
        *_SLOT_KEY, row_count.alias("prior_rows"), prior_total
    )


def get_annual_candidates(slots: DataFrame) -> DataFrame:
    """Return the candidate annual figures for each quarter, whether or not it is a gap."""
    entries = slots.select("cik", inline("annual"))
    return entries.select(*_SLOT_KEY, "tag", get_entry_value().alias("value"), "period")
