"""Build one quarterly series per company from a priority-ordered list of synonymous tags.

Each quarter uses the highest-priority tag present. A *gap* is a quarter between a company's first
and last that has none of the tags. Gaps are filled oldest first, as the annual value ending in the
gap minus the previous three quarters, provided those hold exactly three rows (derived or reported).

Facts are first reduced to *aggregates*, one per tag, date and period, with a map-side combine. A
company's row count then depends on the calendar rather than on its filing volume, and only those
rows are grouped together for the sequential gap filling.

A series is a table of *entries*: ``cik``, ``quarter`` (a quarter number), ``tag``, ``period``,
``is_derived``, ``rows`` (the source row count), ``null_rows`` (the count of null values) and
``total`` (the sum of the non-null values).
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    isnull,
    lag,
    lit,
    sort_array,
    struct,
    when,
    year,
)

from quarterbook.conventions import QUARTER, REVENUE_TAGS
from quarterbook.functions.arrays import priority
from quarterbook.functions.dates import last_day_of_quarter, yyyymmdd_to_quarter
from quarterbook.functions.numbers import AMOUNT_TYPE, sum_or_zero
from quarterbook.operators.facts import FACT_KEY, get_periodic_facts, filter_by_tags

_AGGREGATE_KEY = ("basis", *FACT_KEY, "period")

# Builds the entry for a tag and quarter, from every row if ``all_rows`` or else only the first.
_ENTRY_EXPR = """struct(
    quarter, priority, tag, first.period,
    IF(all_rows, rows, 1) AS rows,
    IF(all_rows, null_rows, BIGINT(first.top_value IS NULL)) AS null_rows,
    IF(all_rows, total, coalesce(first.top_value, 0)) AS total,
    NOT quarterly AS is_derived
)"""

# Evaluates ``then`` with ``prior`` bound to the row count and total of the three quarters before
# ``quarter``. The total is null if any of their values is null.
_WITH_PRIOR_EXPR = """aggregate(
    filter({entries}, entry -> {quarter} - entry.quarter IN (1, 2, 3)),
    struct(0L AS rows, CAST(0 AS DECIMAL(38, 4)) AS total),
    (prior, entry) -> struct(
        prior.rows + entry.rows AS rows,
        prior.total + IF(entry.null_rows = 0, entry.total, NULL) AS total
    ),
    prior -> {then}
)"""

# If the gap can be filled, appends its annual entries minus the prior total to ``so_far``.
_DERIVE_QUARTER_EXPR = """IF(prior.rows <> 3, so_far, so_far || transform(gap.annual, year -> struct(
    year.quarter, year.priority, year.tag, year.period, year.rows,
    BIGINT(year.null_rows > 0 OR prior.total IS NULL) AS null_rows,
    coalesce(IF(year.null_rows = 0, year.total - prior.total, NULL), 0) AS total,
    year.is_derived
)))"""

_FILL_GAPS_EXPR = f"""aggregate(
    filter(annual_only, slot -> slot.quarter < last_quarter),
    reported,
    (so_far, gap) -> {_WITH_PRIOR_EXPR.format(entries="so_far", quarter="gap.quarter", then=_DERIVE_QUARTER_EXPR)}
)"""

_DESCRIBE_GAPS_EXPR = f"""transform(
    array_except(sequence(first_quarter, last_quarter), reported.quarter),
    gap -> struct(
        gap AS quarter,
        {_WITH_PRIOR_EXPR.format(entries="reported", quarter="gap", then="prior")} AS prior,
        size(flatten(filter(annual_only, slot -> slot.quarter = gap).annual)) AS annual_tags,
        exists(entries, entry -> entry.quarter = gap) AS filled
    )
)"""


@dataclass(frozen=True)
class SeriesRules:
    """Tie-breaking rules for quarters with multiple rows. Keeping all can double-count revenue.

    ``keep_ties`` keeps every quarterly row of the highest-priority tag, not just the first by
    period, date and value, all descending. ``every_annual_tag`` fills a gap once for each tag that
    has an annual value, not just for the highest-priority one.
    """

    keep_ties: bool
    every_annual_tag: bool


PLAIN_RULES = SeriesRules(keep_ties=True, every_annual_tag=True)
STRICT_RULES = SeriesRules(keep_ties=False, every_annual_tag=False)


def aggregate_facts(rows: DataFrame, tags: Sequence[str] = REVENUE_TAGS) -> DataFrame:
    """Aggregate facts that have a ``basis`` column. Restatements need not be resolved first."""
    return (
        filter_by_tags(rows, tags)
        .filter("cik IS NOT NULL AND ddate IS NOT NULL AND period IS NOT NULL")
        .groupBy(*_AGGREGATE_KEY)
        .agg(
            count("*").alias("rows"),
            count_if(col("value").isNull()).alias("null_rows"),
            sum_or_zero(col("value")).alias("total"),
            F.max("value").alias("top_value"),
        )
    )


def _build_sum_columns() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("rows", "null_rows", "total")]


def _filter_latest_period(aggregates: DataFrame) -> DataFrame:
    latest_period = F.max("period").over(Window.partitionBy(*FACT_KEY, "basis"))
    return (
        aggregates.withColumn("latest", latest_period)
        .filter("period = latest")
        .drop("latest")
    )


def merge_aggregates(aggregates: DataFrame) -> DataFrame:
    """Merge partial aggregates, dropping those superseded by a later period."""
    return _filter_latest_period(
        aggregates.repartition("cik")
        .groupBy(*_AGGREGATE_KEY)
        .agg(*_build_sum_columns(), F.max("top_value").alias("top_value"))
    )


def scale_counts(df: DataFrame, factor_col: str) -> DataFrame:
    """Multiply the row counts and totals of aggregates or entries by ``factor_col``."""
    scaled_columns = {
        name: col(name) * col(factor_col) for name in ("rows", "null_rows", "total")
    }
    return df.withColumns(scaled_columns).drop(factor_col)


def _get_latest_with_quarter(aggregates: DataFrame) -> DataFrame:
    """Keep latest-period aggregates and add their calendar ``quarter``, dropping invalid dates."""
    return (
        _filter_latest_period(aggregates.repartition("cik"))
        .withColumn("quarter", yyyymmdd_to_quarter(col("ddate")))
        .filter(col("quarter").isNotNull())
    )


def _latest_row_agg() -> Column:
    return F.max(struct("period", "ddate", "top_value"))


def get_first_non_null_values(aggregates: DataFrame) -> DataFrame:
    """Return the latest non-null ``value`` per company and quarter, without filling gaps."""
    non_null_aggregates = _get_latest_with_quarter(aggregates).filter(
        col("top_value").isNotNull()
    )
    return non_null_aggregates.groupBy("cik", "quarter").agg(
        _latest_row_agg()["top_value"].alias("value")
    )


def build_quarter_slots(
    aggregates: DataFrame,
    tags: Sequence[str] = REVENUE_TAGS,
    rules: SeriesRules = PLAIN_RULES,
) -> DataFrame:
    """Build the ``reported`` entry, if any, and ``annual`` candidates per company and quarter."""
    tag_aggregates = (
        _get_latest_with_quarter(aggregates)
        .groupBy("cik", "quarter", "basis", "tag")
        .agg(*_build_sum_columns(), _latest_row_agg().alias("first"))
    )
    is_quarterly = col("basis") == QUARTER
    annual_entries = expr(
        "sort_array(collect_list(entry) FILTER (WHERE NOT quarterly))"
    )
    return (
        tag_aggregates.withColumns(
            {
                "priority": priority(col("tag"), tags),
                "quarterly": is_quarterly,
                "all_rows": is_quarterly & rules.keep_ties,
            }
        )
        .withColumn("entry", expr(_ENTRY_EXPR))
        .groupBy("cik", "quarter")
        .agg(
            expr("min(entry) FILTER (WHERE quarterly)").alias("reported"),
            (
                annual_entries
                if rules.every_annual_tag
                else F.slice(annual_entries, 1, 1)
            ).alias("annual"),
        )
    )


def _build_timelines(slots: DataFrame) -> DataFrame:
    """Build one row per company, with arrays of its entries before and after gap filling."""
    unreported_slot = when(isnull("reported"), struct("quarter", "annual"))
    return (
        slots.groupBy("cik")
        .agg(
            F.min("reported.quarter").alias("first_quarter"),
            F.max("reported.quarter").alias("last_quarter"),
            collect_list("reported").alias("reported"),
            sort_array(collect_list(unreported_slot)).alias("annual_only"),
        )
        .withColumn("entries", expr(_FILL_GAPS_EXPR))
    )


def fill_gaps(slots: DataFrame) -> DataFrame:
    """Fill gaps where possible and return each company's reported and derived entries."""
    return _build_timelines(slots).select("cik", inline("entries")).drop("priority")


def get_entry_value() -> Column:
    """Return the value of an entry that represents a single row."""
    return when(col("null_rows") == 0, col("total").try_cast(AMOUNT_TYPE))


def build_strict_series(
    aggregates: DataFrame, tags: Sequence[str] = REVENUE_TAGS
) -> DataFrame:
    """Return at most one ``value`` per company and ``quarter`` to avoid double counting."""
    entries = fill_gaps(build_quarter_slots(aggregates, tags, STRICT_RULES))
    return entries.select(
        "cik", "quarter", "tag", get_entry_value().alias("value"), "is_derived"
    )


def build_strict_series_from_facts(
    facts: DataFrame, filings: DataFrame, tags: Sequence[str] = REVENUE_TAGS
) -> DataFrame:
    """Run ``build_strict_series`` in a single pass over the raw facts."""
    return build_strict_series(
        aggregate_facts(get_periodic_facts(facts, filings), tags), tags
    )


def select_best_tag_rows(
    quarterly_facts: DataFrame, tags: Sequence[str] = REVENUE_TAGS
) -> DataFrame:
    """Select all quarterly facts of the highest-priority tag present per company and quarter."""
    ranked = filter_by_tags(quarterly_facts, tags).withColumns(
        {
            "quarter": yyyymmdd_to_quarter(col("ddate")),
            "priority": priority(col("tag"), tags),
        }
    )
    top_priorities = ranked.groupBy("cik", "quarter").agg(
        F.min("priority").alias("priority")
    )
    selected_facts = ranked.join(
        top_priorities, ["cik", "quarter", "priority"], "left_semi"
    )
    return selected_facts.select("cik", "quarter", "tag", "value", "period")


def derive_gap_rows(rows: DataFrame, tags: Sequence[str] = REVENUE_TAGS) -> DataFrame:
    """Derive gap-filling rows under ``PLAIN_RULES`` from facts that have a ``basis`` column."""
    entries = fill_gaps(build_quarter_slots(aggregate_facts(rows, tags), tags)).filter(
        "is_derived"
    )
    return entries.select(
        "cik", "quarter", "tag", get_entry_value().alias("value"), "period"
    )


def build_plain_series(
    latest_facts: DataFrame, tags: Sequence[str] = REVENUE_TAGS
) -> DataFrame:
    """Build reported and derived rows from the latest quarterly and annual facts, keeping ties."""
    reported = select_best_tag_rows(latest_facts.filter(col("basis") == QUARTER), tags)
    derived = derive_gap_rows(latest_facts, tags).withColumn("is_derived", lit(True))
    return reported.withColumn("is_derived", lit(False)).unionByName(derived)


def build_gap_report(slots: DataFrame) -> DataFrame:
    """List each gap with its prior row count and total, annual tag count and fill status."""
    return (
        _build_timelines(slots)
        .select(
            "cik", "first_quarter", "last_quarter", inline(expr(_DESCRIBE_GAPS_EXPR))
        )
        .select(
            "cik",
            last_day_of_quarter(col("quarter")).alias("quarter_end"),
            last_day_of_quarter(col("first_quarter")).alias("first_quarter"),
            last_day_of_quarter(col("last_quarter")).alias("last_quarter"),
            col("prior.rows").alias("prior_rows"),
            col("prior.total").alias("prior_total"),
            "annual_tags",
            "filled",
        )
    )


def count_tag_switches(slots: DataFrame) -> DataFrame:
    """Count tag changes between a company's successive reported quarters, per year and tag pair."""
    company_window = Window.partitionBy("cik").orderBy("quarter")
    return (
        slots.filter(col("reported").isNotNull())
        .select("cik", "quarter", col("reported.tag").alias("to_tag"))
        .withColumn("from_tag", lag("to_tag").over(company_window))
        .filter("from_tag <> to_tag")
        .withColumn("calendar_year", year(last_day_of_quarter(col("quarter"))))
        .groupBy("calendar_year", "from_tag", "to_tag")
        .agg(
            count("*").alias("switch_count"),
            count_distinct("cik").alias("company_count"),
        )
    )
