"""Index membership queries. A spell is a date interval during which a company is a member."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quarterbook.conventions import STUDY_PERIOD, DateRange
from quarterbook.operators import membership
from quarterbook.operators.calendar import with_quarter_end
from quarterbook.operators.facts import quarterly_facts
from quarterbook.sources.tables import read_table, read_tables


def listed_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the member list and parse its date strings, without applying overrides."""
    return membership.parse_spells(read_table(spark, data_dir, "index_members"))


def member_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the membership spells with manual overrides applied."""
    members, overrides = read_tables(
        spark, data_dir, "index_members", "member_overrides"
    )
    return membership.get_corrected_spells(members, overrides)


def members_as_of(
    spark: SparkSession, data_dir: str, *, span: DateRange = STUDY_PERIOD
) -> DataFrame:
    """Return the membership spells active at each quarter end.

    Overrides are applied first, and both bounds are inclusive. Spells with a null start or end
    date are excluded. Duplicate spells each produce a row.
    """
    active_spells = membership.explode_spells_to_quarters(
        member_spells(spark, data_dir), span
    )
    return with_quarter_end(
        active_spells.select("quarter", "cik", "member_name", "start_date", "end_date")
    )


def members_on(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date = STUDY_PERIOD.end,
    open_ended: bool = False
) -> DataFrame:
    """Return the membership spells active on ``day``, which need not be a quarter end."""
    return membership.filter_spells_as_of(
        member_spells(spark, data_dir), day, open_ended=open_ended
    )


def member_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality issues in the manually maintained member list.

    A row is flagged for a null CIK, a missing or unparseable date, an end date before its start
    date, a duplicate CIK, or a company with no filings. Each issue distorts the plain index total.
    """
    filings = read_table(spark, data_dir, "filings")
    return membership.audit_spells(member_spells(spark, data_dir), filings)


def merge_membership_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge spells into non-overlapping intervals so that no company is double counted.

    Duplicate, overlapping and adjacent spells are merged, and a null end date is open-ended. Rows
    with a null CIK or start date, or an end date before the start date, are dropped.
    """
    return membership.merge_spells(member_spells(spark, data_dir))


def member_quarterly_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest quarterly facts of current and former members, once per member list row."""
    facts, filings, members = read_tables(
        spark, data_dir, "facts", "filings", "index_members"
    )
    latest_facts = quarterly_facts(
        facts, membership.filter_to_members(filings, members)
    )
    return membership.join_member_listings(latest_facts, members)
