"""Rebuild financial statements by joining their lines to the facts of the same filing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, col, desc, expr, lower, when

from quarterbook.conventions import INCOME_STATEMENT
from quarterbook.functions.numbers import int_div
from quarterbook.operators.facts import (
    filter_by_date_and_duration,
    join_filings,
    join_filings_skew_safe,
)
from quarterbook.operators.membership import join_member_listings
from quarterbook.operators.skew import join_aggregate, hash_sort_prefix
from quarterbook.sources.storage import materialize

LINE_KEY = ("adsh", "report", "line", "stmt", "tag", "version", "plabel")
_FIGURE_COLUMNS = ("qtrs", "uom", "value", "prior_value")

# A filing with more lines and facts than this takes up a significant share of a task's capacity.
LARGE_FILING_ROWS = 10_000
# Cap on filings using the skew-safe join, largest first. Any other has a negligible share of rows.
MOST_LARGE_FILINGS = 10_000


def filter_by_statement(lines: DataFrame, stmt: str = INCOME_STATEMENT) -> DataFrame:
    """Filter lines to one statement type."""
    return lines.filter(col("stmt") == stmt)


def join_lines_to_facts(lines: DataFrame, facts: DataFrame) -> DataFrame:
    """Join lines to facts on filing and tag, regardless of version, unit or entity."""
    return lines.join(
        facts.select("adsh", "tag", "ddate", "qtrs", "value"), ["adsh", "tag"]
    )


def get_statement(
    lines: DataFrame, facts: DataFrame, adsh: str, stmt: str, ddate: int, qtrs: int
) -> DataFrame:
    """Return a filing's statement for the given date and duration, ordered by line."""
    statement_lines = filter_by_statement(lines, stmt).filter(col("adsh") == adsh)
    lines_with_values = join_lines_to_facts(
        statement_lines, filter_by_date_and_duration(facts, ddate, qtrs)
    )
    return lines_with_values.select("line", "plabel", "value").orderBy(
        "line", "plabel", "value"
    )


def get_first_filings(filings: DataFrame) -> DataFrame:
    """Return the filing with the smallest accession number for each company and period."""
    filings_with_period = filings.filter(col("period").isNotNull())
    return filings_with_period.groupBy("cik", "period").agg(F.min("adsh").alias("adsh"))


def get_statements_by_period(
    filings: DataFrame, lines: DataFrame, facts: DataFrame, stmt: str, qtrs: int | None
) -> DataFrame:
    """Return statement rows for all dates from the first filing per company and period."""
    statement_lines = filter_by_statement(lines, stmt).join(
        get_first_filings(filings), "adsh"
    )
    lines_with_values = join_lines_to_facts(
        statement_lines, filter_by_date_and_duration(facts, qtrs=qtrs)
    )
    return lines_with_values.select(
        "cik", "period", "adsh", "line", "plabel", "tag", "ddate", "value"
    )


def _aggregate_current_and_prior_year(facts_with_period: DataFrame) -> DataFrame:
    """Return current and prior-year values per tag, duration and unit reported for ``period``."""
    is_current = col("ddate") == col("period")
    is_prior = int_div(col("ddate"), 100) == int_div(col("period"), 100) - 100
    return (
        facts_with_period.filter(col("coreg").isNull() & (is_current | is_prior))
        .groupBy("adsh", "tag", "version", "qtrs", "uom")
        .agg(
            bool_or(is_current).alias("at_period"),
            F.max(when(is_current, col("value"))).alias("value"),
            F.max(when(is_prior, col("value"))).alias("prior_value"),
        )
        .filter("at_period")
    )


def _join_figures_by_filing(
    filings: DataFrame, lines: DataFrame, facts: DataFrame
) -> DataFrame:
    """Join lines to their figures with a single shuffle that co-partitions the inputs by filing."""
    filings, lines, facts = (
        table.repartition("adsh") for table in (filings, lines, facts)
    )
    # With only one header per filing, a shuffle hash join avoids sorting all the lines and facts.
    headers = filings.hint("shuffle_hash")
    figures = _aggregate_current_and_prior_year(
        join_filings(facts, headers, "period")
    ).alias("figure")
    distinct_lines = (
        lines.join(headers, "adsh", "left_semi")
        .select(*LINE_KEY)
        .distinct()
        .alias("printed")
    )
    # Unlike ``join_aggregate``, use plain equality on ``adsh`` so the join needs no extra shuffle.
    join_conditions = [
        hash_sort_prefix("printed.adsh") == hash_sort_prefix("figure.adsh"),
        expr("printed.adsh = figure.adsh"),
        expr("printed.tag <=> figure.tag AND printed.version <=> figure.version"),
    ]
    return distinct_lines.join(figures, join_conditions, "left").select(
        "printed.*", *_FIGURE_COLUMNS
    )


def _join_figures_skew_safe(
    filings: DataFrame, lines: DataFrame, facts: DataFrame
) -> DataFrame:
    """Join lines to their figures, with extra shuffles that let Spark split large filings."""
    figures = _aggregate_current_and_prior_year(
        join_filings_skew_safe(facts, filings, "period")
    )
    distinct_lines = (
        join_filings_skew_safe(lines, filings, how="left_semi")
        .select(*LINE_KEY)
        .distinct()
    )
    lines_with_values = join_aggregate(
        distinct_lines, figures, ["adsh", "tag", "version"], "left"
    )
    return lines_with_values.select(*LINE_KEY, *_FIGURE_COLUMNS)


def all_statements(filings: DataFrame, lines: DataFrame, facts: DataFrame) -> DataFrame:
    """Return every distinct line with its figures for the filing's period and the prior year.

    The list of large filings is materialized first, so only their rows incur the extra shuffles.
    """
    filing_sizes = (
        lines.select("adsh").union(facts.select("adsh")).groupBy("adsh").count()
    )
    sorted_sizes = filing_sizes.filter(col("count") > LARGE_FILING_ROWS).orderBy(
        desc("count")
    )
    # The limit bounds the broadcast size. It affects a filing's join strategy, never the result.
    large_filings = broadcast(
        materialize(sorted_sizes.limit(MOST_LARGE_FILINGS), "large-filings")
    )
    regular_inputs, skewed_inputs = (
        [table.join(large_filings, "adsh", how) for table in (filings, lines, facts)]
        for how in ("left_anti", "left_semi")
    )
    return _join_figures_by_filing(*regular_inputs).union(
        _join_figures_skew_safe(*skewed_inputs)
    )


def search_member_lines(
    members: DataFrame, filings: DataFrame, lines: DataFrame, text: str
) -> DataFrame:
    """Return member companies' lines whose tag contains ``text`` (case-insensitive)."""
    matching_lines = lines.filter(lower("tag").contains(text.lower()))
    member_lines = join_member_listings(
        join_filings(matching_lines, filings, "cik", "period"), members
    )
    return member_lines.select("member_name", "cik", "period", "line", "plabel")
