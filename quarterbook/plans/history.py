"""Fact history queries: versions, amendments and point-in-time values."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.conventions import STUDY_PERIOD, DateRange
from quarterbook.operators import history
from quarterbook.plans.inputs import read_facts_and_filings
from quarterbook.sources.sizing import sized_tasks
from quarterbook.sources.storage import new_scratch_path
from quarterbook.sources.tables import store_table, table_path


def fact_version_history(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    overwrite: bool = False
) -> DataFrame:
    """Write each fact's version history with validity intervals (SCD Type 2).

    Reports and amendments are ordered by acceptance time, and each change in value starts a new
    ``revision``. ``valid_to`` is null for the current revision.
    """
    path = table_path(
        out_dir or new_scratch_path(spark, "history"), "fact_version_history"
    )
    tables = read_facts_and_filings(spark, data_dir)
    with sized_tasks(*tables):
        return store_table(
            history.build_version_history(*tables), path, overwrite=overwrite
        )


def amendment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts that each amendment added, removed or changed.

    An amendment is compared with the company's previous filing for the same period and base form
    type, which may itself be an amendment.
    """
    return history.diff_amendments(*read_facts_and_filings(spark, data_dir))


def point_in_time_earnings(
    spark: SparkSession, data_dir: str, *, span: DateRange = STUDY_PERIOD
) -> DataFrame:
    """Return each company's latest quarterly net income available as of each quarter end.

    A fact is available once its date has passed and its filing is accepted, which avoids look-ahead
    bias in backtests. ``age_days`` shows how stale the value was.
    """
    facts, filings = read_facts_and_filings(spark, data_dir)
    return history.get_point_in_time_figures(
        history.filter_quarterly_earnings(facts), filings, span
    )
