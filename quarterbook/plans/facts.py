"""Queries that resolve fact restatements, and their intermediate steps."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quarterbook.conventions import QUARTER, YEAR
from quarterbook.functions.dates import quarter_end, parse_yyyymmdd
from quarterbook.jobs.fact_tables import build_fact_table
from quarterbook.operators import facts
from quarterbook.operators.membership import join_member_listings
from quarterbook.plans.inputs import read_facts_and_filings, load_stored_facts
from quarterbook.sources.schemas import LATEST_FACTS_SCHEMA
from quarterbook.sources.sizing import run_with_sized_tasks, sized_tasks
from quarterbook.sources.storage import new_scratch_path
from quarterbook.sources.tables import read_table


def _write_fact_table(
    spark: SparkSession, data_dir: str, basis: str, out_dir: str | None, overwrite: bool
) -> DataFrame:
    out_dir = out_dir or new_scratch_path(spark, "latest-facts")
    raw_facts, filings = read_facts_and_filings(spark, data_dir)
    with sized_tasks(raw_facts):
        return build_fact_table(raw_facts, filings, out_dir, basis, overwrite=overwrite)


def quarterly_facts(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    overwrite: bool = False
) -> DataFrame:
    """Write the latest restatement of every single-quarter fact and return the stored rows.

    For each company, tag and date, keep the rows from the periodic report with the latest period,
    including ties. Fails if the table already exists in ``out_dir``, unless ``overwrite`` is set.
    """
    return _write_fact_table(spark, data_dir, QUARTER, out_dir, overwrite)


def annual_facts(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    overwrite: bool = False
) -> DataFrame:
    """Write the latest restatement of every full-year fact and return the stored rows.

    Applies the same rules as ``quarterly_facts`` to four-quarter facts from reports that cover a
    full fiscal year.
    """
    return _write_fact_table(spark, data_dir, YEAR, out_dir, overwrite)


def member_facts(
    spark: SparkSession, data_dir: str, *, facts_dir: str | None = None
) -> DataFrame:
    """Return the stored facts of current and former index members, repeated per listing.

    Dates are rounded up to the calendar quarter end, and invalid dates become null. Rows are not
    filtered by membership dates at this stage.
    """
    members = read_table(spark, data_dir, "index_members")
    quarter_end_col = quarter_end(parse_yyyymmdd(col("ddate"))).alias("quarter_end")
    latest_facts = load_stored_facts(spark, data_dir, facts_dir, members=members)
    return join_member_listings(latest_facts, members).select(
        "basis", "cik", "member_name", "tag", quarter_end_col, "value", "period"
    )


def current_period_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts for each filing's own reporting period, excluding comparatives.

    All forms, durations and units are included, and restatements are not resolved.
    """
    return facts.get_current_period_facts(
        *read_facts_and_filings(spark, data_dir)
    ).select("adsh", "cik", "form", "period", "tag", "qtrs", "uom", "coreg", "value")


def latest_facts_amended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate facts, including amendments, to exactly one current value per key.

    The key is company, tag, date, duration, unit and co-registrant. The maximum value from the most
    recently accepted filing is kept; ``filing_count`` is the number of filings that report the key.
    """
    return run_with_sized_tasks(
        facts.counted_current_values, *read_facts_and_filings(spark, data_dir)
    )


def restated_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarterly facts restated by later reports, with the size of each change.

    Compares the values from a fact's earliest and latest reporting periods. Amendments are
    excluded; see ``amendment_changes``.
    """
    return facts.find_restated_facts(*read_facts_and_filings(spark, data_dir))


def conflicting_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarterly facts that still have duplicate keys and would be double-counted.

    The counts show whether the duplicates come from multiple filings, units or co-registrants, and
    whether their values differ.
    """
    return facts.find_conflicting_facts(*read_facts_and_filings(spark, data_dir))


def facts_with_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner-join facts to their filings, adding the company, form and period columns."""
    return facts.join_filings(
        *read_facts_and_filings(spark, data_dir), "cik", "form", "period", "fp"
    )


def filed_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every fact with a matching filing, in the schema of the stored fact tables."""
    joined = facts.join_filings(
        *read_facts_and_filings(spark, data_dir), "cik", "name", "period"
    )
    return joined.select(*LATEST_FACTS_SCHEMA.names)


def _load_candidate_facts(spark: SparkSession, data_dir: str, basis: str) -> DataFrame:
    periodic_facts = facts.get_periodic_facts(
        *read_facts_and_filings(spark, data_dir), [basis]
    )
    return periodic_facts.select("adsh", *LATEST_FACTS_SCHEMA.names)


def stated_quarterly_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all single-quarter facts from periodic reports, including superseded ones."""
    return _load_candidate_facts(spark, data_dir, QUARTER)


def stated_annual_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all full-year facts from fiscal-year periodic reports, including superseded ones."""
    return _load_candidate_facts(spark, data_dir, YEAR)


def facts_at_date(
    spark: SparkSession, data_dir: str, *, ddate: int = 20190331, qtrs: int | None = 1
) -> DataFrame:
    """Return all companies' facts for a date and duration; ``qtrs=None`` matches any duration."""
    return facts.filter_by_date_and_duration(
        read_table(spark, data_dir, "facts"), ddate, qtrs
    )


def latest_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reporting period in which each quarterly fact appears."""
    return facts.get_max_per_key(stated_quarterly_facts(spark, data_dir))


def quarterly_fact_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of the quarterly fact table, each with its source filing."""
    latest_facts = facts.keep_latest(stated_quarterly_facts(spark, data_dir))
    return run_with_sized_tasks(
        lambda _: latest_facts, read_table(spark, data_dir, "facts")
    )


def latest_facts_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest quarterly and annual facts, resolved per unit and co-registrant."""
    resolve_restatements = partial(facts.latest_facts, extra_keys=("uom", "coreg"))
    return run_with_sized_tasks(
        resolve_restatements, *read_facts_and_filings(spark, data_dir)
    )
