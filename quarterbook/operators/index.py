"""Aggregate totals over index members, based on membership on the last day of each quarter.

There are two counting methods. *Plain* does not deduplicate: tied facts, duplicate listings and
overlapping spells all count. *Strict* counts one value per member and treats a null end date as
ongoing membership. ``compute_overcount`` reconciles the two.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    row_number,
    struct,
    when,
)

from quarterbook.conventions import REVENUE_TAGS, STUDY_PERIOD, YEAR, DateRange
from quarterbook.functions.dates import yyyymmdd_to_quarter
from quarterbook.functions.numbers import zero_if_null, safe_divide, sum_or_zero
from quarterbook.operators import series
from quarterbook.operators.calendar import aggregate_by_quarter, with_quarter_end
from quarterbook.operators.facts import filter_by_tags
from quarterbook.operators.membership import (
    count_listings,
    get_member_quarters,
    join_member_listings,
    explode_spells_to_quarters,
)


def build_member_series(
    fact_aggregates: DataFrame, spells: DataFrame, tags: Sequence[str] = REVENUE_TAGS
) -> DataFrame:
    """Build the plain series for member companies, counting each fact once per listing."""
    weighted = series.scale_counts(
        fact_aggregates.join(count_listings(spells), "cik"), "list_rows"
    )
    return series.fill_gaps(series.build_quarter_slots(weighted, tags))


def compute_plain_contributions(
    entries: DataFrame, spells: DataFrame, span: DateRange
) -> DataFrame:
    """Return series entries that fall within a spell, weighted by the number of covering spells."""
    member_entries = entries.join(get_member_quarters(spells, span), ["cik", "quarter"])
    return series.scale_counts(member_entries, "spells")


def compute_plain_totals(entries: DataFrame, span: DateRange) -> DataFrame:
    """Sum entries per quarter. Any null makes ``revenue`` null; ``known_revenue`` ignores nulls."""
    totals = aggregate_by_quarter(
        entries,
        span,
        known_revenue=F.sum("total"),
        revenue_rows=F.sum("rows"),
        null_rows=F.sum("null_rows"),
    )
    revenue = when(col("null_rows") == 0, col("known_revenue")).alias("revenue")
    return with_quarter_end(
        totals.select("quarter", revenue, "known_revenue", "revenue_rows", "null_rows")
    )


def index_revenue(
    rows: DataFrame,
    spells: DataFrame,
    span: DateRange = STUDY_PERIOD,
    tags: Sequence[str] = REVENUE_TAGS,
) -> DataFrame:
    """Compute the plain total per quarter from quarterly and annual facts with a ``basis`` column.

    Series are built over all dates before filtering, because quarters outside the span or the
    membership period are still needed to detect and fill gaps inside it.
    """
    entries = build_member_series(series.aggregate_facts(rows, tags), spells, tags)
    return compute_plain_totals(
        compute_plain_contributions(entries, spells, span), span
    )


def plain_rows(
    latest_facts: DataFrame, spells: DataFrame, span: DateRange
) -> DataFrame:
    """Return the rows that ``index_revenue`` sums, repeated per listing and per covering spell."""
    spell_quarters = explode_spells_to_quarters(spells, span).select("cik", "quarter")
    rows = series.build_plain_series(join_member_listings(latest_facts, spells)).join(
        spell_quarters, ["cik", "quarter"]
    )
    return rows.select("cik", "quarter", "tag", "value", "is_derived")


def get_member_values(
    strict_series: DataFrame, spells: DataFrame, span: DateRange
) -> DataFrame:
    """Return one row per member and quarter with its strict ``value``, or null if it has none."""
    members = get_member_quarters(spells, span, open_ended=True).drop("spells")
    return members.join(strict_series, ["cik", "quarter"], "left")


def compute_strict_totals(member_values: DataFrame, span: DateRange) -> DataFrame:
    """Sum member values per quarter and count the members included in the sum."""
    totals = aggregate_by_quarter(
        member_values,
        span,
        revenue=F.sum("value"),
        member_count=count("*"),
        reporting_count=count("value"),
        derived_count=count(when(col("is_derived"), col("value"))),
    )
    return with_quarter_end(totals)


def compute_profit_and_loss_totals(
    member_values: DataFrame, span: DateRange
) -> DataFrame:
    """Sum member net income per quarter, with a separate count and subtotal for losses."""
    loss = when(col("value") < 0, col("value"))
    totals = aggregate_by_quarter(
        member_values,
        span,
        net_income=F.sum("value"),
        reporting_count=count("value"),
        loss_count=count(loss),
        losses=F.sum(loss),
    )
    return with_quarter_end(totals)


def compute_totals_by_unit(
    periodic_facts: DataFrame,
    spells: DataFrame,
    span: DateRange,
    tags: Sequence[str] = REVENUE_TAGS,
) -> DataFrame:
    """Compute strict totals grouped by the unit of each member value's source fact.

    Derived quarters use the unit of the annual fact. Ties are broken by the maximum ``uom``.
    """
    rows = filter_by_tags(periodic_facts, tags).filter(col("period").isNotNull())
    source_keys = {
        "quarter": yyyymmdd_to_quarter(col("ddate")),
        "is_derived": col("basis") == YEAR,
    }
    units = (
        rows.withColumns(source_keys)
        .groupBy("cik", "tag", *source_keys)
        .agg(F.max(struct("period", "ddate", "value", "uom"))["uom"].alias("uom"))
    )
    member_values = get_member_values(
        series.build_strict_series(series.aggregate_facts(rows, tags), tags),
        spells,
        span,
    )
    return with_quarter_end(
        member_values.filter(col("value").isNotNull())
        .join(units, ["cik", "tag", *source_keys])
        .groupBy("quarter", "uom")
        .agg(count("*").alias("reporting_count"), F.sum("value").alias("revenue"))
    )


def rank_top_contributors(member_values: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` members by value in each quarter, with their share of its total.

    Spark applies the limit on ``place`` before the shuffle, so no task sorts a whole quarter.
    """
    non_null_values = member_values.filter(col("value").isNotNull())
    totals = non_null_values.groupBy("quarter").agg(F.sum("value").alias("total"))
    rank_window = Window.partitionBy("quarter").orderBy(desc("value"), "cik")
    top_members = (
        non_null_values.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .withColumn("running", F.sum("value").over(rank_window))
    )
    # The totals have only one row per quarter, so they are safe to broadcast.
    return with_quarter_end(
        top_members.join(broadcast(totals), "quarter").select(
            "quarter",
            "place",
            "cik",
            col("value").alias("revenue"),
            safe_divide(col("value"), col("total")).alias("share"),
            safe_divide(col("running"), col("total")).alias("running_share"),
        )
    )


def compute_revenue_bridge(member_values: DataFrame, span: DateRange) -> DataFrame:
    """Break down the quarter-over-quarter change into joiners, leavers, growth and coverage."""
    shift = col("shift")
    quarter_pairs = (
        member_values.withColumn("shift", explode(lit([0, 1])))
        .groupBy("cik", (col("quarter") + shift).alias("quarter"))
        .agg(
            bool_or(shift == 0).alias("is_member"),
            bool_or(shift == 1).alias("was_member"),
            F.max(when(shift == 0, col("value"))).alias("now"),
            F.max(when(shift == 1, col("value"))).alias("before"),
        )
    )
    current, prior = col("now"), col("before")
    has_coverage_gap = (
        col("is_member") & col("was_member") & (current.isNull() | prior.isNull())
    )
    totals = aggregate_by_quarter(
        quarter_pairs,
        span,
        opening=F.sum(prior),
        joined=F.sum(when(~col("was_member"), current)),
        departed=F.sum(when(~col("is_member"), prior)),
        growth=F.sum(current - prior),
        coverage=F.sum(
            when(has_coverage_gap, zero_if_null(current) - zero_if_null(prior))
        ),
        closing=F.sum(current),
    )
    return with_quarter_end(totals.filter(col("quarter") > span.first_quarter))


def compute_overcount(
    fact_aggregates: DataFrame, spells: DataFrame, span: DateRange
) -> DataFrame:
    """Return the companies and quarters whose plain and strict contributions differ."""
    plain = compute_plain_contributions(
        build_member_series(fact_aggregates, spells), spells, span
    )
    strict = get_member_values(
        series.build_strict_series(fact_aggregates), spells, span
    )
    mismatches = (
        plain.select("cik", "quarter", "rows", "total")
        .unionByName(strict.select("cik", "quarter", "value"), allowMissingColumns=True)
        .groupBy("cik", "quarter")
        .agg(
            coalesce(F.sum("rows"), lit(0)).alias("plain_rows"),
            sum_or_zero(col("total")).alias("plain_revenue"),
            sum_or_zero(col("value")).alias("strict_revenue"),
        )
        .withColumn("excess", col("plain_revenue") - col("strict_revenue"))
        .filter(col("excess") != 0)
    )
    return with_quarter_end(mismatches.join(count_listings(spells), "cik"))
