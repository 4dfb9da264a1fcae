"""Date expressions. All are time zone independent and return null on invalid input.

A *date int* is an integer in yyyyMMdd format. A *quarter number* is ``year * 4 + quarter - 1``,
which reduces quarter offsets to integer arithmetic.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    ceil,
    concat,
    date_sub,
    expr,
    greatest,
    last_day,
    lit,
    regexp_extract,
    sequence,
    transform,
    trunc,
    try_make_timestamp_ntz,
    weekday,
    when,
)

from quarterbook.functions.numbers import clamp, int_div

_MONTH_DAY_YEAR = r"^([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})\z"
_ISO_DATE = r"^(?!0000)([0-9]{4})-([0-9]{2})-([0-9]{2})\z"


def _try_make_date(year: Column, month: Column, day: Column) -> Column:
    """Like ``make_date``, but return null for an invalid date instead of failing in ANSI mode."""
    zero = lit(0)
    return try_make_timestamp_ntz(year, month, day, zero, zero, zero).cast("date")


def parse_yyyymmdd(date_int: Column) -> Column:
    """Parse a yyyyMMdd integer, returning null unless it is a valid eight-digit date."""
    parsed = _try_make_date(
        int_div(date_int, 10000), int_div(date_int, 100) % 100, date_int % 100
    )
    return when(date_int.between(10000101, 99991231), parsed)


def _extract_date_parts(text: Column, pattern: str) -> list[Column]:
    return [regexp_extract(text, pattern, group).try_cast("int") for group in (1, 2, 3)]


def parse_month_day_year(text: Column) -> Column:
    """Parse a date such as ``3/9/2015`` or ``03/09/2015``. The entire string must match."""
    month, day, year = _extract_date_parts(text, _MONTH_DAY_YEAR)
    return _try_make_date(year, month, day)


def parse_iso_date(text: Column) -> Column:
    """Parse a date such as ``2015-03-09``. A plain cast would also accept ``2015`` alone."""
    return _try_make_date(*_extract_date_parts(text, _ISO_DATE))


def month_number(day: Column) -> Column:
    """Return the month number of ``day``; consecutive months differ by one."""
    return F.year(day) * 12 + F.month(day) - 1


def quarter_number(day: Column) -> Column:
    """Return the calendar quarter number of ``day``."""
    return F.year(day) * 4 + F.quarter(day) - 1


def yyyymmdd_to_quarter(date_int: Column) -> Column:
    """Return the quarter number of a yyyyMMdd integer, or null if the date is invalid."""
    return quarter_number(parse_yyyymmdd(date_int))


def year_partition(date_int: Column) -> Column:
    """Return the partition year of a date int, clamping outliers (mostly typos) to 2000-2050."""
    return clamp(int_div(date_int, 10000), 2000, 2050)


def last_day_of_quarter(quarter_num: Column) -> Column:
    """Return the quarter-end date for a quarter number."""
    return end_of_month(expr("DATE '0000-03-01'"), quarter_num * 3)


def end_of_month(day: Column, offset: Column | int = 0) -> Column:
    """Return the month-end date ``offset`` months from ``day``."""
    return last_day(add_months(day, offset))


def quarter_end(day: Column) -> Column:
    """Round ``day`` up to the last day of its calendar quarter."""
    return end_of_month(trunc(day, "quarter"), 2)


def quarterly_date_sequence(start: Column, end: Column) -> Column:
    """Return an array of ``start``, then every third month end until one is on or after ``end``."""
    quarters = ceil((month_number(end) - month_number(start)) / 3).cast("int")
    num_steps = when(start < end, greatest(quarters, lit(1))).when(start >= end, 0)
    return transform(
        sequence(lit(0), num_steps),
        lambda step: when(step == 0, start).otherwise(end_of_month(start, step * 3)),
    )


def week_start(day: Column) -> Column:
    """Return the Monday on or before ``day``."""
    return date_sub(day, weekday(day))


def release_label(day: Column) -> Column:
    """Return the label of the release covering ``day``, such as ``2015q2``."""
    return concat(F.year(day).cast("string"), lit("q"), F.quarter(day).cast("string"))


def release_end(label: Column) -> Column:
    """Return the quarter-end date for a release label."""
    year = label.substr(1, 4).try_cast("int")
    quarter = label.substr(6, 1).try_cast("int")
    return last_day_of_quarter(year * 4 + quarter - 1)
