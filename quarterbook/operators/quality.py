"""Data quality checks for raw table errors that downstream joins and sums would silently ignore."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, count, count_if, lit, when

from quarterbook.functions.dates import parse_yyyymmdd
from quarterbook.functions.numbers import TOTAL_TYPE
from quarterbook.operators.facts import (
    filter_by_date_and_duration,
    filter_consolidated_facts,
    join_filings_skew_safe,
    filter_by_tags,
)
from quarterbook.operators.skew import join_aggregate, repeat_rows
from quarterbook.sources.storage import materialize

OK, REPEAT = "ok", "repeat"

# Balance sheet totals, in order: assets, liabilities plus equity, and the latter's two components.
_BALANCE_TAGS = (
    "Assets",
    "LiabilitiesAndStockholdersEquity",
    "Liabilities",
    "StockholdersEquity",
)


def check_facts(facts: DataFrame, filings: DataFrame, tag_defs: DataFrame) -> DataFrame:
    """Deduplicate and validate facts, setting ``verdict`` to the first failed check or ``OK``.

    Duplicates are counted in ``copies`` rather than ranked, allowing a map-side combine. Undefined
    tags are materialized first: as long as there are few, the facts are not shuffled by tag.
    """
    tag_key = ["tag", "version"]
    tags = (
        facts.select(*tag_key, lit(True).alias("undefined"))
        .union(tag_defs.select(*tag_key, lit(False)))
        .groupBy(*tag_key)
        .agg(bool_and("undefined").alias("undefined"))
    )
    undefined_tags = materialize(
        tags.filter("undefined").select(*tag_key), "undefined-tags"
    )
    validation_status = (
        when(col("has_filing").isNull(), "no_filing")
        .when(parse_yyyymmdd(col("ddate")).isNull(), "bad_date")
        .when(col("ddate") > col("filed"), "future_date")
        .when(col("undefined"), "undefined_tag")
        .when(col("value").isNull(), "no_value")
        .otherwise(OK)
    )
    distinct_facts = (
        join_filings_skew_safe(
            facts, filings, "filed", lit(True).alias("has_filing"), how="left"
        )
        .groupBy(*facts.columns, "filed", "has_filing")
        .agg(count("*").alias("copies"))
    )
    flagged_facts = join_aggregate(
        distinct_facts,
        undefined_tags.withColumn("undefined", lit(True)),
        tag_key,
        "left",
    )
    return flagged_facts.select(
        *facts.columns, "copies", validation_status.alias("verdict")
    )


def clean_facts(checked_facts: DataFrame) -> DataFrame:
    """Return the deduplicated facts that passed validation."""
    return checked_facts.filter(col("verdict") == OK).drop("copies", "verdict")


def quarantined_facts(checked_facts: DataFrame) -> DataFrame:
    """Return rejected rows with their ``verdict``; duplicates of valid facts get ``REPEAT``."""
    is_valid = col("verdict") == OK
    rejected_facts = checked_facts.withColumns(
        {
            "copies": col("copies") - is_valid.cast("int"),
            "verdict": when(is_valid, REPEAT).otherwise(col("verdict")),
        }
    )
    return repeat_rows(rejected_facts, "copies").drop("copy")


def audit_orphans(filings: DataFrame, facts: DataFrame, lines: DataFrame) -> DataFrame:
    """Find filings with missing or unmatched headers, facts or lines, using only row counts."""
    is_fact = col("is_fact")
    fact_rows = col("fact_rows")
    line_rows = col("line_rows")
    counts = (
        facts.select("adsh", "tag", "version", lit(True).alias("is_fact"))
        .union(lines.select("adsh", "tag", "version", lit(False)))
        .groupBy("adsh", "tag", "version")
        .agg(
            count_if(is_fact).alias("fact_rows"), count_if(~is_fact).alias("line_rows")
        )
        .groupBy("adsh")
        .agg(
            F.sum(fact_rows).alias("fact_rows"),
            F.sum(line_rows).alias("line_rows"),
            F.sum(when(line_rows == 0, fact_rows)).alias("unprinted_facts"),
            F.sum(when(fact_rows == 0, line_rows)).alias("empty_lines"),
        )
    )
    is_incomplete = ~col("has_header") | (fact_rows == 0) | (line_rows == 0)
    return (
        filings.select("adsh", lit(True).alias("has_header"))
        .join(counts, "adsh", "full")
        .fillna(0)
        .fillna(False)
        .filter(is_incomplete | (col("unprinted_facts") > 0) | (col("empty_lines") > 0))
    )


def find_unbalanced_sheets(facts: DataFrame) -> DataFrame:
    """Find balance sheets where assets do not equal liabilities plus equity."""
    assets, reported_total, liabilities, equity = (
        F.max(when(col("tag") == tag, col("value"))) for tag in _BALANCE_TAGS
    )
    liabilities_and_equity = coalesce(reported_total, liabilities + equity).cast(
        TOTAL_TYPE
    )
    return (
        filter_by_tags(
            filter_consolidated_facts(filter_by_date_and_duration(facts, qtrs=0)),
            _BALANCE_TAGS,
        )
        .groupBy("adsh", "ddate", "uom")
        .agg(assets.alias("assets"), liabilities_and_equity.alias("claims"))
        .withColumn("difference", col("assets") - col("claims"))
        .filter(col("difference") != 0)
    )
