"""Data quality checks on the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.jobs import validation
from quarterbook.operators import quality
from quarterbook.sources.sizing import sized_tasks
from quarterbook.sources.storage import new_scratch_path
from quarterbook.sources.tables import read_table, read_tables


def validate_facts(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    overwrite: bool = False
) -> DataFrame:
    """Split facts into clean and quarantine tables, and report rejection reasons per release.

    A fact is quarantined if it has no filing, an invalid date, a date after its filing date, an
    undefined tag or a null value, or if it duplicates a clean row. Only the first failed check is
    reported.
    """
    tables = read_tables(spark, data_dir, "facts", "filings", "tag_defs")
    out_dir = out_dir or new_scratch_path(spark, "validated")
    with sized_tasks(tables[0]):
        return validation.validate_facts(*tables, out_dir, overwrite=overwrite)


def orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find filings that break referential integrity between headers, facts and statement lines.

    Joins would silently drop these rows: facts or lines without a header, facts without a line,
    and lines without a fact. Filings with no facts or no lines are also reported.
    """
    tables = read_tables(spark, data_dir, "filings", "facts", "statement_lines")
    return quality.audit_orphans(*tables)


def balance_sheet_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find balance sheets that do not balance.

    Assets are compared with the reported total of liabilities and equity, falling back to the sum
    of the two when that total is missing.
    """
    return quality.find_unbalanced_sheets(read_table(spark, data_dir, "facts"))
