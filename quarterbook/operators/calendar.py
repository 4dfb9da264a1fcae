"""Operators for tables indexed by calendar quarter, stored as an integer ``quarter`` column."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, lit

from quarterbook.conventions import DateRange
from quarterbook.functions.dates import last_day_of_quarter


def build_quarter_calendar(spark: SparkSession, date_range: DateRange) -> DataFrame:
    """Return one row per quarter that ends within ``date_range``."""
    quarters = spark.range(
        date_range.first_quarter, date_range.last_quarter + 1, numPartitions=1
    )
    return quarters.select(col("id").cast("int").alias("quarter"))


def within(rows: DataFrame, date_range: DateRange) -> DataFrame:
    """Keep rows whose quarter ends within ``date_range``."""
    return rows.filter(
        col("quarter").between(date_range.first_quarter, date_range.last_quarter)
    )


def filter_date_range(
    rows: DataFrame, column: str, start: date, end: date | None = None
) -> DataFrame:
    """Keep rows dated from ``start`` to ``end`` inclusive; omit ``end`` for no upper bound."""
    rows = rows.filter(col(column) >= start)
    return rows if end is None else rows.filter(col(column) <= end)


def aggregate_by_quarter(
    rows: DataFrame, date_range: DateRange, **measures: Column
) -> DataFrame:
    """Aggregate to exactly one row per quarter of ``date_range``, filling missing values with 0."""
    totals = rows.groupBy("quarter").agg(
        *(expr.alias(name) for name, expr in measures.items())
    )
    # The totals are safe to broadcast: there is only one row per quarter.
    all_quarters = build_quarter_calendar(rows.sparkSession, date_range).join(
        broadcast(totals), "quarter", "left"
    )
    return all_quarters.withColumns({name: coalesce(name, lit(0)) for name in measures})


def with_quarter_end(rows: DataFrame) -> DataFrame:
    """Replace the ``quarter`` number with a ``quarter_end`` date, preserving column order."""
    dated = rows.withColumn("quarter", last_day_of_quarter(col("quarter")))
    return dated.withColumnRenamed("quarter", "quarter_end")
