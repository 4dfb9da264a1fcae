"""Tests for restatement resolution and the stored fact tables."""

from datetime import date, datetime

import pytest
from pyspark.errors import AnalysisException

from quarterbook.conventions import AMENDABLE_FORMS, DateRange
from quarterbook.jobs import fact_tables, validation
from quarterbook.operators import facts, history
from quarterbook.plans import facts as fact_queries
from quarterbook.plans import facts_sql
from quarterbook.plans.catalog import get_all_queries
from quarterbook.plans.quality import validate_facts
from quarterbook.sources.tables import read_table, table_path
from tests.building import fact, filing, make_df, write_tables
from tests.comparing import assert_matches_sql, assert_rows


def make_fact_versions(spark, versions):
    """Build facts and filings with one version of the same fact per (form, period, value)."""
    filings = [
        filing(f"A{n}", period, form=form)
        for n, (form, period, _) in enumerate(versions)
    ]
    rows = [fact(f"A{n}", 20180331, value) for n, (_, _, value) in enumerate(versions)]
    return make_df(spark, "facts", rows), make_df(spark, "filings", filings)


@pytest.mark.parametrize(
    ("statements", "kept"),
    [
        pytest.param(
            [("10-Q", 20180331, 10), ("10-Q", 20190331, 11)], [11], id="restated"
        ),
        pytest.param(
            [("10-Q", 20190331, 11), ("10-K", 20190331, 12)], [11, 12], id="tie"
        ),
        pytest.param(
            [("10-Q", 20180331, 10), ("10-K/A", 20181231, 13)], [10], id="amendment"
        ),
        pytest.param(
            [("10-Q", 20180331, 10), ("10-Q", 20190331, None)], [None], id="later null"
        ),
        pytest.param([("10-Q", None, 10)], [], id="no period"),
    ],
)
def test_keeps_facts_from_latest_filing_period(spark, statements, kept):
    latest_df = facts.quarterly_facts(*make_fact_versions(spark, statements))
    assert_rows(latest_df.select("value"), [(value,) for value in kept])


def test_includes_amendments_when_their_forms_are_requested(spark):
    tables = make_fact_versions(
        spark, [("10-Q", 20180331, 10), ("10-K/A", 20181231, 13)]
    )
    assert_rows(
        facts.latest_facts(*tables, forms=AMENDABLE_FORMS).select("value"), [(13,)]
    )


def test_point_in_time_values_ignore_later_restatements(spark):
    filings = [
        filing("first", 20180331, accepted=datetime(2018, 6, 30, 23, 59)),
        filing("again", 20180630, accepted=datetime(2018, 10, 1)),
    ]
    rows = [fact("first", 20180331, 10), fact("again", 20180331, 8)]
    date_range = DateRange(date(2018, 3, 31), date(2018, 12, 31))
    point_in_time_df = history.get_point_in_time_figures(
        make_df(spark, "facts", rows), make_df(spark, "filings", filings), date_range
    )
    assert_rows(
        point_in_time_df.select("as_of", "value", "age_days"),
        [
            (date(2018, 6, 30), 10, 91),
            (date(2018, 9, 30), 10, 183),
            (date(2018, 12, 31), 8, 275),
        ],
    )


def test_replacing_stored_table_requires_overwrite(spark, tmp_path):
    old_dir, new_dir = (
        write_tables(
            tmp_path / str(value),
            filings=[filing("A")],
            facts=[fact("A", 20190331, value)],
        )
        for value in (1, 2)
    )
    out_dir = str(tmp_path / "out")
    stored_df = fact_queries.quarterly_facts(spark, old_dir, out_dir=out_dir)
    with pytest.raises(FileExistsError):
        fact_queries.quarterly_facts(spark, new_dir, out_dir=out_dir)
    assert_rows(stored_df.select("value"), [(1,)])
    overwritten_df = fact_queries.quarterly_facts(
        spark, new_dir, out_dir=out_dir, overwrite=True
    )
    assert_rows(overwritten_df.select("value"), [(2,)])


def test_reading_missing_fact_table_raises(spark, tangled_dir, tmp_path):
    out_dir = str(tmp_path)
    fact_queries.quarterly_facts(spark, tangled_dir, out_dir=out_dir)
    with pytest.raises(AnalysisException, match="basis=year"):
        fact_tables.read_fact_tables(spark, out_dir)
    fact_queries.annual_facts(spark, tangled_dir, out_dir=out_dir)
    combined_df = fact_tables.read_fact_tables(spark, out_dir)
    assert_matches_sql(combined_df, tangled_dir, facts_sql.latest_facts())


@pytest.mark.parametrize(
    "name",
    ["tagged_facts", "net_income_series", "fact_series", "statement_by_company_period"],
)
def test_ciks_argument_matches_filtering_full_result(spark, tangled_dir, name):
    query = get_all_queries()[name]
    expected = query(spark, tangled_dir).filter("cik IN (1, 3)").collect()
    assert expected
    assert_rows(query(spark, tangled_dir, ciks=[1, 3]), expected)


def test_validation_stores_every_row_in_exactly_one_table(spark, tangled_dir, tmp_path):
    validate_facts(spark, tangled_dir, out_dir=str(tmp_path))
    clean_df, quarantine_df = (
        spark.read.parquet(table_path(str(tmp_path), name))
        for name in (validation.CLEAN, validation.QUARANTINE)
    )
    assert clean_df.count() == clean_df.distinct().count() > 0
    assert quarantine_df.select("verdict").distinct().count() == 6
    assert_rows(
        clean_df.union(quarantine_df.drop("verdict")),
        read_table(spark, tangled_dir, "facts").collect(),
    )
