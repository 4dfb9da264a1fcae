"""Data profiling queries: row counts, cardinalities and value distributions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from quarterbook.operators import profiling
from quarterbook.operators.taxonomy import filter_by_taxonomy
from quarterbook.plans.inputs import read_facts_and_filings
from quarterbook.sources.storage import new_scratch_path
from quarterbook.sources.tables import read_table, read_tables, store_table, table_path


def dataset_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count facts, filings, distinct tag definitions and GAAP tag rows.

    Definitions are deduplicated on all columns. The other three counts include duplicates.
    """
    facts, filings, tag_defs = read_tables(
        spark, data_dir, "facts", "filings", "tag_defs"
    )
    return profiling.count_rows(
        fact_rows=facts,
        filing_rows=filings,
        distinct_tag_rows=tag_defs.distinct(),
        gaap_tag_rows=filter_by_taxonomy(tag_defs),
    )


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count facts, filings and statement lines, which requires only Parquet metadata."""
    facts, filings, lines = read_tables(
        spark, data_dir, "facts", "filings", "statement_lines"
    )
    return profiling.count_rows(fact_rows=facts, filing_rows=filings, line_rows=lines)


def count_distinct_tag_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct tag definitions, comparing all columns."""
    tag_defs = read_table(spark, data_dir, "tag_defs")
    return profiling.count_rows(distinct_tag_rows=tag_defs.distinct())


def count_gaap_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count GAAP tag definitions, including duplicates."""
    return profiling.count_rows(
        gaap_tag_rows=filter_by_taxonomy(read_table(spark, data_dir, "tag_defs"))
    )


def filings_per_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count filings per reporting period.

    Periods are not validated, so invalid and null values are included.
    """
    filings = read_table(spark, data_dir, "filings")
    return filings.groupBy("period").agg(count("*").alias("filing_count"))


def facts_per_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count facts per reporting period.

    Facts are grouped by their filing's period, regardless of their own date.
    """
    return profiling.count_facts_per_period(*read_facts_and_filings(spark, data_dir))


def approx_release_cardinality(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    overwrite: bool = False
) -> DataFrame:
    """Write per-release sketches and use them to estimate distinct filings, tags and keys.

    The row with a null release covers all facts. It is computed by merging the sketches, which
    avoids a second scan of the facts. Estimates have a standard error below 1%.
    """
    path = table_path(
        out_dir or new_scratch_path(spark, "summaries"), "release_summaries"
    )
    summaries = profiling.release_summaries(read_table(spark, data_dir, "facts"))
    return profiling.estimate_cardinalities(
        store_table(summaries, path, overwrite=overwrite)
    )


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of each tag's values, for use as bounds in range checks.

    Returns the 1st, 50th and 99th percentiles per tag, unit and duration. Each is a reported value
    with a rank error of at most 0.1% of the group size.
    """
    return profiling.estimate_value_quantiles(read_table(spark, data_dir, "facts"))
