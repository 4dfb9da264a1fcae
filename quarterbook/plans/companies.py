"""Company queries: search, net income, name history, filing calendars and co-filers."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quarterbook.conventions import (
    NET_INCOME_TAG,
    NET_INCOME_TAGS,
    QUARTER,
    STUDY_PERIOD,
)
from quarterbook.jobs.fact_tables import read_fact_tables
from quarterbook.operators import companies
from quarterbook.operators.facts import of_companies, quarterly_facts, filter_by_tags
from quarterbook.operators.membership import filter_to_members
from quarterbook.plans.inputs import read_facts_and_filings
from quarterbook.sources.tables import read_table, read_tables

EXAMPLE_NAME = "QUILLMERE"


def search_companies(
    spark: SparkSession, data_dir: str, *, name: str = EXAMPLE_NAME
) -> DataFrame:
    """Return the filings whose company name contains the substring ``name``."""
    return companies.filter_by_company_name(
        read_table(spark, data_dir, "filings"), name
    )


def company_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct company IDs (CIKs) in the filings table."""
    return read_table(spark, data_dir, "filings").select("cik").distinct()


def _load_quarterly_facts(
    spark: SparkSession,
    data_dir: str,
    facts_dir: str | None,
    tags: Sequence[str] | None,
    company_filter: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Load the latest quarterly facts for the selected companies.

    Read the stored table if ``facts_dir`` is given; otherwise compute them from the raw facts.
    """

    def apply_tag_filter(df: DataFrame) -> DataFrame:
        return df if tags is None else filter_by_tags(df, tags)

    if facts_dir is not None:
        stored_facts = read_fact_tables(spark, facts_dir, [QUARTER]).drop("basis")
        return company_filter(apply_tag_filter(stored_facts)).select(
            *stored_facts.columns
        )
    facts, filings = read_facts_and_filings(spark, data_dir)
    return quarterly_facts(apply_tag_filter(facts), company_filter(filings))


def _build_company_filter(
    spark: SparkSession, data_dir: str, name: str
) -> Callable[[DataFrame], DataFrame]:
    return partial(
        companies.of_company, filings=read_table(spark, data_dir, "filings"), text=name
    )


def company_facts(
    spark: SparkSession,
    data_dir: str,
    *,
    name: str = EXAMPLE_NAME,
    facts_dir: str | None = None,
) -> DataFrame:
    """Return the latest quarterly facts for the lowest CIK whose company name contains ``name``."""
    return _load_quarterly_facts(
        spark, data_dir, facts_dir, None, _build_company_filter(spark, data_dir, name)
    )


def company_net_income(
    spark: SparkSession,
    data_dir: str,
    *,
    name: str = EXAMPLE_NAME,
    facts_dir: str | None = None,
) -> DataFrame:
    """Find a company by name and return its latest restated quarterly net income for both tags.

    If several companies match, the lowest CIK is used; if none match, the result is empty. Neither
    tag takes priority, so a date can appear twice. Dates remain YYYYMMDD integers.
    """
    net_income = _load_quarterly_facts(
        spark,
        data_dir,
        facts_dir,
        NET_INCOME_TAGS,
        _build_company_filter(spark, data_dir, name),
    )
    return net_income.select("ddate", "period", "value")


def tagged_facts(
    spark: SparkSession,
    data_dir: str,
    *,
    tags: Sequence[str] = NET_INCOME_TAGS,
    ciks: Sequence[int] | None = None,
    facts_dir: str | None = None,
) -> DataFrame:
    """Return the latest quarterly facts for ``tags``, optionally filtered to ``ciks``."""
    return _load_quarterly_facts(
        spark, data_dir, facts_dir, tags, partial(of_companies, ciks=ciks)
    )


def net_income_series(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = STUDY_PERIOD.start,
    ciks: Sequence[int] | None = None,
    facts_dir: str | None = None,
) -> DataFrame:
    """Return each index member's quarterly net income time series, with rows repeated per listing.

    ``seq`` is the row number within a company, ordered by quarter, then value. Ties and null values
    are kept, and gaps are not filled.
    """
    members = read_table(spark, data_dir, "index_members")

    def apply_member_filter(df: DataFrame) -> DataFrame:
        return filter_to_members(of_companies(df, ciks), members)

    net_income = _load_quarterly_facts(
        spark, data_dir, facts_dir, [NET_INCOME_TAG], apply_member_filter
    )
    return companies.build_time_series(net_income, start, members)


def fact_series(
    spark: SparkSession,
    data_dir: str,
    *,
    tag: str = NET_INCOME_TAG,
    start: date = date.min,
    ciks: Sequence[int] | None = None,
) -> DataFrame:
    """Return each company's quarterly facts for one tag as a time series with sequence numbers."""
    return companies.build_time_series(
        tagged_facts(spark, data_dir, tags=[tag], ciks=ciks), start
    )


def company_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's name history with validity intervals (SCD Type 2).

    A name is valid from the acceptance time of its first filing until that of the next name;
    ``valid_to`` is null for the current name. Names are compared exactly, and reverting to an
    earlier name creates a new row.
    """
    return companies.name_history(read_table(spark, data_dir, "filings"))


def filing_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's fiscal quarter ends, showing which have no filing.

    The calendar runs in three-month steps from the company's first periodic report to its last.
    A report is matched to the quarter end in the same month as its period.
    """
    return companies.build_filing_calendar(read_table(spark, data_dir, "filings"))


def co_filers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each filing's co-filer string into one row per co-filer CIK."""
    return companies.extract_co_filers(read_table(spark, data_dir, "filings"))


def filer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group companies that file together, to find businesses the index may double-count.

    Groups are the connected components of the graph linking each filer to its co-filers. Every
    company, even one with no filings of its own, gets its group's lowest CIK, the group size, and
    the number of companies in the group that are on the member list.
    """
    return companies.build_filer_groups(
        *read_tables(spark, data_dir, "filings", "index_members")
    )
