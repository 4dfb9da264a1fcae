"""Query tag definitions and analyze tag usage across filings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lag,
    lead,
    left,
    length,
    lit,
    stack,
    struct,
    when,
)

from quarterbook.conventions import REVENUE_TAGS
from quarterbook.operators.facts import filter_by_forms, filter_by_tags
from quarterbook.operators.skew import join_aggregate
from quarterbook.operators.statements import filter_by_statement

GAAP = "gaap"


def filter_by_taxonomy(tag_defs: DataFrame, text: str = GAAP) -> DataFrame:
    """Return the tag definitions whose version contains ``text``."""
    return tag_defs.filter(col("version").contains(text))


def search_tags(tag_defs: DataFrame, text: str, taxonomy: str, year: int) -> DataFrame:
    """Return the non-abstract definitions in a year's taxonomy whose tag contains ``text``."""
    defs_for_year = filter_by_taxonomy(
        filter_by_taxonomy(tag_defs, taxonomy), str(year)
    )
    return defs_for_year.filter(col("tag").contains(text) & (col("abstract") == 0))


def diff_taxonomy_versions(tag_defs: DataFrame) -> DataFrame:
    """Return the standard tags added or removed between consecutive versions of each taxonomy."""
    version = col("version")
    standard_defs = tag_defs.filter(
        (col("custom") == 0) & version.rlike(r"/[0-9]{4}\z")
    )
    tag_versions = standard_defs.select("tag", "version").distinct()
    # Each taxonomy has one version per year, and its version strings sort chronologically.
    taxonomy_window = Window.partitionBy(left(version, length(version) - 4)).orderBy(
        version
    )
    adjacent_versions = (
        tag_versions.select(version)
        .distinct()
        .withColumn("older", lag(version).over(taxonomy_window))
        .withColumn("newer", lead(version).over(taxonomy_window))
    )
    # Emit each tag as added in its version and removed in the next; matching pairs cancel out.
    candidate_changes = stack(
        lit(2), version, "older", lit("added"), "newer", version, lit("removed")
    ).alias("version", "previous_version", "change")
    return (
        join_aggregate(tag_versions, adjacent_versions, ["version"])
        .select("tag", candidate_changes)
        .dropna(subset=["version", "previous_version"])
        .groupBy("version", "tag", "previous_version")
        .agg(when(count("*") == 1, F.max("change")).alias("change"))
        .dropna(subset="change")
    )


def find_top_line_candidates(
    filings: DataFrame,
    lines: DataFrame,
    facts: DataFrame,
    known_tags: Sequence[str] = REVENUE_TAGS,
) -> DataFrame:
    """Find the top-line income statement tags of reports that use none of the ``known_tags``."""
    matched_filings = filter_by_tags(facts, known_tags).select("adsh").distinct()
    unmatched_filings = (
        filter_by_forms(filings)
        .select("adsh", "cik")
        .join(matched_filings, "adsh", "left_anti")
    )
    duration_tags = (
        facts.filter("qtrs > 0 AND value IS NOT NULL").select("adsh", "tag").distinct()
    )
    statement_lines = join_aggregate(
        filter_by_statement(lines).filter("inpth = 0"), unmatched_filings, ["adsh"]
    )
    return (
        join_aggregate(statement_lines, duration_tags, ["adsh", "tag"])
        .groupBy("adsh", "cik")
        .agg(F.min(struct("report", "line", "tag"))["tag"].alias("tag"))
        .groupBy("tag")
        .agg(
            count("*").alias("filing_count"),
            count_distinct("cik").alias("company_count"),
        )
    )


def find_frequent_tags(lines: DataFrame, min_percent: float = 1) -> DataFrame:
    """Find the tags that account for at least ``min_percent`` of a statement type's lines.

    The counts are exact: a map-side combine reduces frequent tags to one row per task before the
    shuffle, and the long tail is evenly distributed across partitions.
    """
    statement_lines = lines.filter(col("stmt").isNotNull())
    tag_counts = statement_lines.groupBy("stmt", "tag").agg(
        count("*").alias("line_count")
    )
    statement_totals = statement_lines.groupBy("stmt").agg(
        count("*").alias("stmt_rows")
    )
    return (
        join_aggregate(tag_counts, statement_totals, ["stmt"])
        .filter(col("line_count") * 100 >= col("stmt_rows") * min_percent)
        .select("stmt", "tag", "stmt_rows", "line_count")
    )
