"""Incremental updates that merge new releases into stored results without a full recompute."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.conventions import QUARTER
from quarterbook.jobs import fact_tables, index_refresh
from quarterbook.plans.inputs import read_facts_and_filings
from quarterbook.plans.members import member_spells
from quarterbook.sources.snapshots import Snapshot
from quarterbook.sources.storage import new_scratch_path

FIRST_NEW_RELEASE = "2019q1"


def _split_releases_at(facts: DataFrame, first_new: str) -> tuple[list[str], list[str]]:
    releases = fact_tables.list_releases(facts)
    earlier_releases = [release for release in releases if release < first_new]
    return earlier_releases, releases[len(earlier_releases) :]


def upsert_quarterly_facts(
    spark: SparkSession,
    data_dir: str,
    *,
    first_new: str = FIRST_NEW_RELEASE,
    out_dir: str | None = None,
) -> DataFrame:
    """Backfill quarterly facts from earlier releases, then upsert the new releases one at a time.

    Returns the stored rows with the merge outcome for each fact. Rerunning with the same
    ``out_dir`` skips completed work.
    """
    root = out_dir or new_scratch_path(spark, "merged-facts")
    facts, filings = read_facts_and_filings(spark, data_dir)
    earlier_releases, new_releases = _split_releases_at(facts, first_new)
    snapshot = fact_tables.merge_releases(
        facts, filings, root, earlier_releases, [QUARTER]
    )
    for release in new_releases:
        snapshot = fact_tables.merge_releases(
            facts, filings, root, [release], [QUARTER]
        )
    return fact_tables.with_merge_outcomes(
        Snapshot.load(spark, root, 1), snapshot
    ).drop("basis")


def refresh_index_revenue(
    spark: SparkSession,
    data_dir: str,
    *,
    first_new: str = FIRST_NEW_RELEASE,
    out_dir: str | None = None,
) -> DataFrame:
    """Backfill index totals from earlier releases, apply new releases, and flag revised quarters.

    Rerunning with the same ``out_dir`` skips completed work.
    """
    root = out_dir or new_scratch_path(spark, "index")
    facts, filings = read_facts_and_filings(spark, data_dir)
    memberships = member_spells(spark, data_dir)
    for releases in _split_releases_at(facts, first_new):
        index_refresh.refresh_index(facts, filings, memberships, root, releases)
    return index_refresh.compare_totals(
        Snapshot.load(spark, root, 1), Snapshot.load(spark, root)
    )
