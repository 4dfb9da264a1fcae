"""Tests for the index member list and index totals based on point-in-time membership."""

from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, count

from quarterbook.conventions import DateRange
from quarterbook.functions.numbers import sum_or_zero
from quarterbook.jobs.fact_tables import build_fact_tables
from quarterbook.operators import index, membership, series
from quarterbook.operators.facts import get_periodic_facts
from quarterbook.plans import index as index_queries
from quarterbook.sources.members import read_member_csv, read_override_csv
from tests.building import fact, filing, make_df, member, write_tables
from tests.comparing import assert_rows

DAY = date(2018, 3, 31)
SINGLE_DAY_RANGE = DateRange(DAY, DAY)

# (member rows, expected plain total, expected strict total) for a company with a revenue of 10.
MEMBERSHIP_CASES = {
    "starts that day": ([member(1, "3/31/2018")], 10, 10),
    "ends that day": ([member(1, end="3/31/2018")], 10, 10),
    "left the day before": ([member(1, end="3/30/2018")], 0, 0),
    "no end": ([member(1, end=None)], 0, 10),
    "no start": ([member(1, None)], 0, 0),
    "an earlier spell too": ([member(1, "1/1/2000", "1/1/2005"), member(1)], 20, 10),
    "listed twice": ([member(1), member(1)], 40, 10),
}


def revenues(spark, *values):
    filings = [filing(str(cik), cik=cik) for cik, _ in enumerate(values, 1)]
    facts = [fact(str(cik), 20180331, value) for cik, value in enumerate(values, 1)]
    return make_df(spark, "facts", facts), make_df(spark, "filings", filings)


def make_corrected_spells(spark, members, overrides=()):
    override_rows = [{"cik": cik, "end_date": end_date} for cik, end_date in overrides]
    return membership.get_corrected_spells(
        make_df(spark, "index_members", members),
        make_df(spark, "member_overrides", override_rows),
    )


@pytest.mark.parametrize(
    ("members", "plain", "strict"), MEMBERSHIP_CASES.values(), ids=MEMBERSHIP_CASES
)
def test_totals_reflect_membership_intervals(spark, members, plain, strict):
    tables = revenues(spark, 10)
    spells_df = make_corrected_spells(spark, members)
    assert (
        index.index_revenue(get_periodic_facts(*tables), spells_df, SINGLE_DAY_RANGE)
        .first()
        .revenue
        == plain
    )
    values_df = index.get_member_values(
        series.build_strict_series_from_facts(*tables), spells_df, SINGLE_DAY_RANGE
    )
    assert (
        index.compute_strict_totals(values_df, SINGLE_DAY_RANGE).first().revenue
        == strict
    )


@pytest.mark.parametrize(("open_ended", "ciks"), [(False, [1]), (True, [1, 2])])
def test_filters_members_as_of_date(spark, open_ended, ciks):
    as_of_date = "2/14/2018"
    members = [
        member(1, as_of_date, as_of_date),
        member(2, end=None),
        member(3, "2/15/2018", None),
    ]
    active_df = membership.filter_spells_as_of(
        make_corrected_spells(spark, members), date(2018, 2, 14), open_ended=open_ended
    )
    assert sorted(row.cik for row in active_df.collect()) == ciks


def test_null_value_propagates_to_total(spark):
    facts_df = get_periodic_facts(*revenues(spark, 10, None))
    spells_df = make_corrected_spells(spark, [member(1), member(2)])
    assert_rows(
        index.index_revenue(facts_df, spells_df, SINGLE_DAY_RANGE),
        [(DAY, None, 10, 2, 1)],
    )


def test_computes_total_from_stored_tables_without_raw_facts(spark, tmp_path):
    facts_dir = str(tmp_path / "latest")
    build_fact_tables(*revenues(spark, 10), facts_dir)
    data_dir = write_tables(tmp_path / "data", index_members=[member(1)])
    totals_df = index_queries.index_revenue(
        spark, data_dir, span=SINGLE_DAY_RANGE, facts_dir=facts_dir
    )
    assert_rows(totals_df, [(DAY, 10, 10, 1, 0)])


def test_override_replaces_end_date_of_all_company_intervals(spark):
    members = [
        member(1, end=None),
        member(1, end="1/1/2012"),
        member(2, end="1/1/2012"),
    ]
    spells_df = make_corrected_spells(spark, members, [(1, DAY), (3, DAY)])
    assert_rows(
        spells_df.select("cik", "end_date", "overridden"),
        [(1, DAY, True), (1, DAY, True), (2, date(2012, 1, 1), False)],
    )


def test_merges_overlapping_and_adjacent_intervals(spark):
    members = [
        member(1, "1/1/2010", "12/31/2012"),
        member(1, "1/1/2011", "1/2/2011"),
        member(1, "1/1/2013", "1/1/2014"),
        member(1, "1/3/2014", None),
        member(1, "1/1/2016", "1/1/2017"),
        member(1, "1/1/2009", "1/1/2008"),
    ]
    assert_rows(
        membership.merge_spells(make_corrected_spells(spark, members)),
        [(1, date(2010, 1, 1), date(2014, 1, 1), 3), (1, date(2014, 1, 3), None, 2)],
    )


def test_reads_member_csv_exported_from_spreadsheet(spark, tmp_path):
    path = tmp_path / "members.csv"
    lines = [
        "CIK,Note,Name,End Date,Start Date",
        '0000320193,x,"Alder, ""The"" Cö",12/31/2019,3/9/2015',
        '7,," two\nlines\\ ", 1/1/2011,',
        "n/a,,,,",
    ]
    path.write_bytes("\r\n".join(lines).encode("utf-8-sig"))
    assert_rows(
        read_member_csv(spark, str(path)),
        [
            ('Alder, "The" Cö', 320193, "3/9/2015", "12/31/2019"),
            (" two\nlines\\ ", 7, None, " 1/1/2011"),
            (None, None, None, None),
        ],
    )


@pytest.mark.parametrize(
    "lines", ["7,3/31/2018\n007,4/1/2018", "7,soon", "seven,3/31/2018"]
)
def test_conflicting_or_malformed_override_raises(spark, tmp_path, lines):
    path = tmp_path / "corrections.csv"
    path.write_text(f"CIK,End Date\n{lines}\n")
    with pytest.raises(SparkRuntimeException, match="no single readable correction"):
        read_override_csv(spark, str(path)).collect()


def test_currency_totals_handle_restatements_nulls_and_derived_quarters(
    spark, tmp_path
):
    filings = [
        filing(f"{version}{cik}", period, cik=cik)
        for cik in (1, 2, 3)
        for version, period in (("old", 20180331), ("new", 20190331))
    ]
    facts = [
        fact("old1", 20180331, 100, uom="EUR"),
        fact("new1", 20180331, 120),
        fact("old2", 20180331, 5, uom="CAD"),
        fact("new2", 20180331, None, uom="CAD"),
        *(
            fact("new3", ddate, 1, uom="JPY")
            for ddate in (20170630, 20170930, 20171231, 20180630)
        ),
        fact("new3", 20180331, 10, uom="JPY", qtrs=4),
    ]
    members = [member(cik) for cik in (1, 2, 3)]
    data_dir = write_tables(
        tmp_path, filings=filings, facts=facts, index_members=members
    )
    by_currency_df = index_queries.index_revenue_by_currency(
        spark, data_dir, span=SINGLE_DAY_RANGE
    )
    assert_rows(by_currency_df, [(DAY, "USD", 1, 120), (DAY, "JPY", 1, 7)])


def test_currency_totals_sum_to_strict_total(spark, large_dir):
    by_currency_df = index_queries.index_revenue_by_currency(spark, large_dir)
    totals_df = index_queries.index_revenue_strict(spark, large_dir)
    assert_rows(
        by_currency_df.groupBy("quarter_end").sum("revenue", "reporting_count"),
        totals_df.select("quarter_end", "revenue", "reporting_count").collect(),
    )


def test_plain_member_revenues_sum_to_plain_total(spark, tangled_dir):
    revenues_df = index_queries.member_revenues(spark, tangled_dir, plain=True)
    totals_df = index_queries.index_revenue(spark, tangled_dir).filter(
        "revenue_rows > 0"
    )
    assert_rows(
        revenues_df.groupBy("quarter_end").agg(sum_or_zero(col("value")), count("*")),
        totals_df.select("quarter_end", "known_revenue", "revenue_rows").collect(),
    )
