"""Tests for single-company and single-filing lookups."""

from datetime import date

from quarterbook.jobs.fact_tables import build_fact_tables
from quarterbook.plans import companies, statements
from tests.building import (
    fact,
    filing,
    make_df,
    member,
    make_statement_line,
    write_tables,
)
from tests.comparing import assert_rows


def test_company_lookups_use_stored_tables_without_raw_facts(spark, tmp_path):
    filings = [filing("A"), filing("B", cik=2, name="BIRCH INC")]
    facts = [
        fact("A", 20180331, 1),
        *(fact(adsh, 20180331, 7, tag="NetIncomeLoss") for adsh in "AB"),
    ]
    kwargs = {"facts_dir": str(tmp_path / "latest")}
    tables = make_df(spark, "facts", facts), make_df(spark, "filings", filings)
    build_fact_tables(*tables, kwargs["facts_dir"])
    args = spark, write_tables(
        tmp_path / "data", filings=filings, index_members=[member(2)]
    )
    company_facts_df = companies.company_facts(*args, name="ALDER", **kwargs)
    assert_rows(
        company_facts_df.select("tag", "value"), [("Revenues", 1), ("NetIncomeLoss", 7)]
    )
    income_df = companies.company_net_income(*args, name="BIRCH", **kwargs)
    assert_rows(income_df, [(20180331, 20190331, 7)])
    assert_rows(
        companies.tagged_facts(*args, ciks=[1], **kwargs).select("cik", "value"),
        [(1, 7)],
    )
    series_df = companies.net_income_series(*args, **kwargs)
    assert_rows(
        series_df.select("cik", "quarter_end", "value"), [(2, date(2018, 3, 31), 7)]
    )


def test_filing_statement_lines_include_lines_without_facts(spark, tmp_path):
    lines = [
        make_statement_line("A", 1),
        make_statement_line("A", 2, stmt="BS"),
        make_statement_line("B", 3),
    ]
    data_dir = write_tables(tmp_path, statement_lines=lines)
    assert_rows(
        statements.get_statement_lines(spark, data_dir, adsh="A").select("line"), [(1,)]
    )
