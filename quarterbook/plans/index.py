"""Index revenue and net income queries, based on membership as of each quarter end."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quarterbook.conventions import (
    NET_INCOME_TAGS,
    REVENUE_TAGS,
    STUDY_PERIOD,
    DateRange,
)
from quarterbook.operators import index, series
from quarterbook.operators.calendar import with_quarter_end, within
from quarterbook.operators.facts import get_periodic_facts
from quarterbook.operators.membership import filter_to_members
from quarterbook.plans.inputs import read_facts_and_filings, load_stored_facts
from quarterbook.plans.members import member_spells
from quarterbook.sources.storage import materialize
from quarterbook.sources.tables import read_table, read_tables


def _load_member_aggregates(
    spark: SparkSession, data_dir: str, tags: Sequence[str]
) -> DataFrame:
    facts, filings, members = read_tables(
        spark, data_dir, "facts", "filings", "index_members"
    )
    return series.aggregate_facts(
        get_periodic_facts(facts, filter_to_members(filings, members)), tags
    )


def _load_member_values(
    spark: SparkSession,
    data_dir: str,
    span: DateRange,
    tags: Sequence[str] = REVENUE_TAGS,
) -> DataFrame:
    strict_series = series.build_strict_series(
        _load_member_aggregates(spark, data_dir, tags), tags
    )
    return index.get_member_values(strict_series, member_spells(spark, data_dir), span)


def index_revenue(
    spark: SparkSession,
    data_dir: str,
    *,
    span: DateRange = STUDY_PERIOD,
    tags: Sequence[str] = REVENUE_TAGS,
    facts_dir: str | None = None,
) -> DataFrame:
    """Return the total revenue of the index members at each quarter end.

    Tied facts and duplicate rows in the member list are all counted. ``index_revenue_strict``
    counts each member once, and ``index_revenue_overcount`` breaks down the difference.
    """
    members = read_table(spark, data_dir, "index_members")
    latest_facts = load_stored_facts(
        spark, data_dir, facts_dir, tags=tags, members=members
    )
    return index.index_revenue(latest_facts, member_spells(spark, data_dir), span, tags)


def index_revenue_strict(
    spark: SparkSession, data_dir: str, *, span: DateRange = STUDY_PERIOD
) -> DataFrame:
    """Return index revenue with each member counted once, and the number of members covered.

    Sums ``company_revenue_strict``, ignores nulls, and treats a membership interval with no end
    date as ongoing. Currencies are not converted; see ``index_revenue_by_currency``.
    """
    return index.compute_strict_totals(_load_member_values(spark, data_dir, span), span)


def index_revenue_overcount(
    spark: SparkSession, data_dir: str, *, span: DateRange = STUDY_PERIOD
) -> DataFrame:
    """Break down the difference between the plain and strict totals by company and quarter.

    ``excess`` sums to that difference. ``plain_rows`` and ``list_rows`` show whether it is caused
    by tied facts or duplicate listings.
    """
    aggregates = materialize(
        _load_member_aggregates(spark, data_dir, REVENUE_TAGS), "tallies"
    )
    return index.compute_overcount(aggregates, member_spells(spark, data_dir), span)


def index_revenue_by_currency(
    spark: SparkSession, data_dir: str, *, span: DateRange = STUDY_PERIOD
) -> DataFrame:
    """Break down the strict index total by currency, since it sums values without conversion.

    Each member's value takes the currency of its source fact; a derived quarter takes that of its
    annual fact. The rows for a quarter sum to ``index_revenue_strict``.
    """
    facts, filings, members = read_tables(
        spark, data_dir, "facts", "filings", "index_members"
    )
    periodic_facts = get_periodic_facts(facts, filter_to_members(filings, members))
    return index.compute_totals_by_unit(
        periodic_facts, member_spells(spark, data_dir), span
    )


def index_net_income(
    spark: SparkSession, data_dir: str, *, span: DateRange = STUDY_PERIOD
) -> DataFrame:
    """Return index net income per quarter, using the same rules as the strict revenue total.

    Loss-making members are also counted and summed separately.
    """
    member_values = _load_member_values(spark, data_dir, span, NET_INCOME_TAGS)
    return index.compute_profit_and_loss_totals(member_values, span)


def index_top_contributors(
    spark: SparkSession,
    data_dir: str,
    *,
    span: DateRange = STUDY_PERIOD,
    top_n: int = 10,
) -> DataFrame:
    """Rank the ``top_n`` members by revenue in each quarter and measure index concentration.

    ``share`` is a member's fraction of the strict total, and ``running_share`` is the cumulative
    share through its rank. Ties are broken by CIK.
    """
    return index.rank_top_contributors(
        _load_member_values(spark, data_dir, span), top_n
    )


def index_revenue_bridge(
    spark: SparkSession, data_dir: str, *, span: DateRange = STUDY_PERIOD
) -> DataFrame:
    """Decompose each quarter's change in index revenue into growth, membership and coverage.

    ``opening + joined - departed + growth + coverage = closing``, in strict totals. Growth comes
    from continuing members with a value in both quarters, coverage from those with only one.
    """
    return index.compute_revenue_bridge(
        _load_member_values(spark, data_dir, span), span
    )


def member_revenues(
    spark: SparkSession,
    data_dir: str,
    *,
    span: DateRange = STUDY_PERIOD,
    plain: bool = False,
    facts_dir: str | None = None,
) -> DataFrame:
    """Return the members at each quarter end with their strict revenue, or null if it is missing.

    If ``plain`` is set, return the rows that sum to ``index_revenue`` instead, using the stored
    facts in ``facts_dir`` if given.
    """
    if not plain:
        return with_quarter_end(_load_member_values(spark, data_dir, span))
    members = read_table(spark, data_dir, "index_members")
    latest_facts = load_stored_facts(
        spark, data_dir, facts_dir, tags=REVENUE_TAGS, members=members
    )
    return with_quarter_end(
        index.plain_rows(latest_facts, member_spells(spark, data_dir), span)
    )


def market_revenue(
    spark: SparkSession, data_dir: str, *, span: DateRange = STUDY_PERIOD
) -> DataFrame:
    """Return the plain revenue total of all filers per quarter, as a benchmark for the index."""
    aggregates = series.aggregate_facts(
        get_periodic_facts(*read_facts_and_filings(spark, data_dir))
    )
    return index.compute_plain_totals(
        within(series.fill_gaps(series.build_quarter_slots(aggregates)), span), span
    )
