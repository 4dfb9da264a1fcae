"""Accounting tag definitions, usage and renames."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.operators import renames, taxonomy
from quarterbook.plans.inputs import read_facts_and_filings
from quarterbook.sources.tables import read_table, read_tables


def taxonomy_tags(
    spark: SparkSession, data_dir: str, *, family: str = taxonomy.GAAP
) -> DataFrame:
    """Return the tag definitions for a taxonomy family."""
    return taxonomy.filter_by_taxonomy(read_table(spark, data_dir, "tag_defs"), family)


def search_taxonomy(
    spark: SparkSession,
    data_dir: str,
    *,
    text: str = "Revenue",
    family: str = taxonomy.GAAP,
    year: int = 2018,
) -> DataFrame:
    """Search one year's standard taxonomy for tags, by default those that may measure revenue.

    Uses a case-sensitive substring match. Abstract tags (headings with no value) are excluded.
    """
    return taxonomy.search_tags(
        read_table(spark, data_dir, "tag_defs"), text, family, year
    )


def taxonomy_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard tags added or removed between consecutive taxonomy versions.

    Each version is compared with the nearest earlier year in the same family.
    """
    return taxonomy.diff_taxonomy_versions(read_table(spark, data_dir, "tag_defs"))


def revenue_tag_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate revenue tags from the top lines of filings that use no known revenue tag.

    A filing's top line is the first non-parenthetical line of its income statement that has a
    value.
    """
    tables = read_tables(spark, data_dir, "filings", "statement_lines", "facts")
    return taxonomy.find_top_line_candidates(*tables)


def frequent_statement_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tags that account for at least 1% of the lines of a statement type.

    All counts are exact and include duplicate lines.
    """
    return taxonomy.find_frequent_tags(read_table(spark, data_dir, "statement_lines"))


def tag_synonym_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group renamed tags, based on companies that report the same values under a new tag.

    Two tags are linked if a company stopped using one before adopting the other, and reported at
    least two identical facts under both. Each connected component is named after its
    lexicographically smallest tag.
    """
    return renames.build_synonym_groups(
        renames.find_replacement_links(*read_facts_and_filings(spark, data_dir))
    )
