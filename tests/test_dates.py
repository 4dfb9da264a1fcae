"""Tests for date expressions and ranges."""

import calendar
from datetime import date

import pytest
from pyspark.sql.functions import col, lit, to_date

from quarterbook.conventions import (
    STUDY_PERIOD,
    STUDY_RELEASES,
    DateRange,
    ReleaseRange,
    quarter_of,
)
from quarterbook.functions import dates


def evaluate(spark, expression):
    return spark.range(1, numPartitions=1).select(expression).first()[0]


def parse_date_or_none(yyyymmdd: int) -> date | None:
    try:
        return date.fromisoformat(str(yyyymmdd))
    except ValueError:
        return None


def test_yyyymmdd_dates_match_python_calendar(spark):
    years = (999, 1000, 1582, 1900, 2000, 2016, 2019, 9999, 10000)
    values = [year * 10000 + month_day for year in years for month_day in range(1400)]
    values += [0, -20190331, 2**31 - 1, -(2**31)]
    yyyymmdd = col("packed")
    date_col = dates.parse_yyyymmdd(yyyymmdd)
    df = spark.createDataFrame([(value,) for value in values], "packed int").select(
        yyyymmdd,
        date_col,
        dates.quarter_end(date_col),
        dates.last_day_of_quarter(dates.yyyymmdd_to_quarter(yyyymmdd)),
    )
    for value, parsed, quarter_end, quarter_end_from_index in df.collect():
        assert parsed == parse_date_or_none(value)
        assert quarter_end == quarter_end_from_index
        if parsed:
            month = (parsed.month + 2) // 3 * 3
            assert quarter_end == date(
                parsed.year, month, calendar.monthrange(parsed.year, month)[1]
            )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("3/9/2015", date(2015, 3, 9)),
        ("03/19/2015", date(2015, 3, 19)),
        ("2/29/2016", date(2016, 2, 29)),
        *(
            (text, None)
            for text in ("2/29/2015", "13/1/2015", "0/1/2015", "1/1/0000", "3/9/15")
        ),
        *(
            (text, None)
            for text in (
                " 3/9/2015",
                "3/9/2015\n",
                "003/9/2015",
                "2015-03-09",
                "",
                None,
            )
        ),
    ],
)
def test_parse_month_day_year(spark, text, expected):
    assert (
        evaluate(spark, dates.parse_month_day_year(lit(text).cast("string")))
        == expected
    )


@pytest.mark.parametrize(
    ("day", "offset", "expected"),
    [
        (date(2010, 2, 21), -1, date(2010, 1, 31)),
        (date(2015, 11, 30), 3, date(2016, 2, 29)),
        (date(2019, 6, 30), -3, date(2019, 3, 31)),
    ],
)
def test_end_of_month(spark, day, offset, expected):
    assert evaluate(spark, dates.end_of_month(lit(day), offset)) == expected


@pytest.mark.parametrize(
    ("start", "end", "expected"),
    [
        ("2011-09-30", "2012-03-31", "2011-09-30 2011-12-31 2012-03-31"),
        ("2019-01-15", "2019-05-01", "2019-01-15 2019-04-30 2019-07-31"),
        ("2019-01-15", "2019-01-31", "2019-01-15 2019-04-30"),
        ("2019-06-30", "2019-06-30", "2019-06-30"),
        ("2019-06-30", "2019-03-31", "2019-06-30"),
    ],
)
def test_quarterly_date_sequence(spark, start, end, expected):
    actual = evaluate(
        spark, dates.quarterly_date_sequence(to_date(lit(start)), to_date(lit(end)))
    )
    assert [str(day) for day in actual] == expected.split()


def test_date_range_includes_quarters_ending_within_it():
    assert STUDY_PERIOD.last_quarter - STUDY_PERIOD.first_quarter + 1 == 32
    date_range = DateRange(date(2018, 2, 1), date(2018, 9, 29))
    assert date_range.first_quarter == quarter_of(date(2018, 3, 31))
    assert date_range.last_quarter == quarter_of(date(2018, 6, 30))


def test_release_labels():
    assert len(STUDY_RELEASES.labels) == 33
    assert ReleaseRange("2011q4", "2012q2").labels == ["2011q4", "2012q1", "2012q2"]


def test_rejects_invalid_ranges():
    with pytest.raises(ValueError, match="before"):
        DateRange(date(2019, 1, 1), date(2018, 1, 1))
    with pytest.raises(ValueError, match="before"):
        ReleaseRange("2012q2", "2012q1")
    with pytest.raises(ValueError, match="not a release label"):
        ReleaseRange("2012q1", "2012q5")
