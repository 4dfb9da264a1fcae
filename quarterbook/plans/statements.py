"""Financial statements as presented in their filings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quarterbook.conventions import INCOME_STATEMENT
from quarterbook.operators import statements
from quarterbook.operators.facts import of_companies
from quarterbook.sources.sizing import run_with_sized_tasks
from quarterbook.sources.tables import read_table, read_tables

EXAMPLE_FILING = "0090000000-19-999990"


def get_income_statement(
    spark: SparkSession,
    data_dir: str,
    *,
    adsh: str = EXAMPLE_FILING,
    stmt: str = INCOME_STATEMENT,
    ddate: int = 20190331,
    qtrs: int = 1,
) -> DataFrame:
    """Return a filing's statement for the given date and duration, ordered by line.

    Within the filing, lines are joined to facts on tag only, so a value reported in two units or
    for a co-registrant appears more than once. Lines with no matching fact are excluded.
    """
    lines, facts = read_tables(spark, data_dir, "statement_lines", "facts")
    return statements.get_statement(lines, facts, adsh, stmt, ddate, qtrs)


def statement_by_company_period(
    spark: SparkSession,
    data_dir: str,
    *,
    stmt: str = INCOME_STATEMENT,
    qtrs: int | None = 1,
    ciks: Sequence[int] | None = None,
    period: int | None = None,
) -> DataFrame:
    """Return income statement rows by company and period, without requiring accession numbers.

    If a period has multiple filings, the one with the lowest accession number is used. Its
    comparative values are included.
    """
    filings, lines, facts = read_tables(
        spark, data_dir, "filings", "statement_lines", "facts"
    )
    if period is not None:
        filings = filings.filter(col("period") == period)
    return statements.get_statements_by_period(
        of_companies(filings, ciks), lines, facts, stmt, qtrs
    )


def all_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all statements for each filing's reporting period, with prior-year values.

    Each line has one row per duration and unit with a matching fact. Headings and other unmatched
    lines appear once, with nulls.
    """
    tables = read_tables(spark, data_dir, "filings", "statement_lines", "facts")
    return run_with_sized_tasks(statements.all_statements, *tables, steps=3)


def get_member_revenue_lines(
    spark: SparkSession, data_dir: str, *, text: str = "revenue"
) -> DataFrame:
    """Return the statement lines that index members use to report revenue.

    Matches lines in any statement whose tag contains ``text`` (case-insensitive).
    """
    tables = read_tables(spark, data_dir, "index_members", "filings", "statement_lines")
    return statements.search_member_lines(*tables, text)


def get_statement_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    stmt: str = INCOME_STATEMENT,
    adsh: str | None = None,
) -> DataFrame:
    """Return the lines of one statement type, optionally filtered to the filing ``adsh``."""
    lines = statements.filter_by_statement(
        read_table(spark, data_dir, "statement_lines"), stmt
    )
    return lines if adsh is None else lines.filter(col("adsh") == adsh)


def get_line_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each statement line to all values that its filing reports for its tag."""
    line_values = statements.join_lines_to_facts(
        *read_tables(spark, data_dir, "statement_lines", "facts")
    )
    return line_values.select(
        "adsh", "stmt", "line", "plabel", "tag", "ddate", "qtrs", "value"
    )
