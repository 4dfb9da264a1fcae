"""Input loaders shared across query modules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quarterbook.conventions import REVENUE_TAGS
from quarterbook.jobs.fact_tables import build_fact_tables, read_fact_tables
from quarterbook.operators.facts import filter_by_tags
from quarterbook.operators.membership import filter_to_members
from quarterbook.operators.series import build_strict_series_from_facts
from quarterbook.sources.storage import new_scratch_path
from quarterbook.sources.tables import read_tables


def read_facts_and_filings(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the ``facts`` and ``filings`` tables."""
    return read_tables(spark, data_dir, "facts", "filings")


def load_stored_facts(
    spark: SparkSession,
    data_dir: str,
    facts_dir: str | None,
    *,
    tags: Sequence[str] | None = None,
    members: DataFrame | None = None,
) -> DataFrame:
    """Load the quarterly and annual tables in ``facts_dir``, filtered by ``tags`` and ``members``.

    If ``facts_dir`` is None, only the filtered subset is first materialized in a scratch directory.
    """

    def apply_tag_filter(df: DataFrame) -> DataFrame:
        return df if tags is None else filter_by_tags(df, tags)

    def apply_member_filter(df: DataFrame) -> DataFrame:
        return df if members is None else filter_to_members(df, members)

    if facts_dir is not None:
        return apply_member_filter(apply_tag_filter(read_fact_tables(spark, facts_dir)))
    facts, filings = read_facts_and_filings(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "latest-facts")
    build_fact_tables(
        apply_tag_filter(facts), apply_member_filter(filings), scratch_dir
    )
    return read_fact_tables(spark, scratch_dir)


def strict_revenue(
    spark: SparkSession, data_dir: str, tags: Sequence[str] = REVENUE_TAGS
) -> DataFrame:
    """Build the strict revenue series for all companies, keyed by quarter number."""
    return build_strict_series_from_facts(
        *read_facts_and_filings(spark, data_dir), tags
    )
