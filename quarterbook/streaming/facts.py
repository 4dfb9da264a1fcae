"""Streaming fact jobs. Facts that arrive before their filing are buffered and retried each batch.

A DataFrame's file listing is fixed when it is created. These long-running jobs therefore take
reader functions for the filings and index membership, and call them on every batch.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quarterbook.conventions import REVENUE_TAGS, STUDY_PERIOD, DateRange
from quarterbook.jobs import fact_tables, index_refresh
from quarterbook.operators.facts import filter_by_tags, find_orphan_rows
from quarterbook.sources.snapshots import Snapshot
from quarterbook.streaming.runner import start_snapshot_stream

PENDING_FACTS_TABLE = "waiting_facts"

_COLUMNS = ("adsh", "tag", "ddate", "qtrs", "value")


def _update_pending_facts(
    snapshot: Snapshot, batch_df: DataFrame, filings: DataFrame
) -> tuple[Snapshot, DataFrame, DataFrame]:
    """Buffer facts with no filing. Return the snapshot, new plus pending facts, and the filings."""
    facts = (
        batch_df.unionByName(snapshot.read(PENDING_FACTS_TABLE))
        if snapshot.has(PENDING_FACTS_TABLE)
        else batch_df
    )
    return (
        snapshot.with_table(PENDING_FACTS_TABLE, find_orphan_rows(facts, filings)),
        facts,
        filings,
    )


def start_latest_facts(
    facts: DataFrame,
    read_filings: Callable[[], DataFrame],
    root: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start merging quarterly and annual facts into ``root``, for ``fact_tables.read_merged``.

    A fact can have any number of tied rows, so they are stored in tables, not in streaming state.
    """

    def merge_batch(snapshot: Snapshot, batch_df: DataFrame) -> Snapshot:
        return fact_tables.merge_facts(
            *_update_pending_facts(snapshot, batch_df, read_filings())
        )

    stream_df = facts.filter("qtrs IN (1, 4)").select(*_COLUMNS, "footnote")
    return start_snapshot_stream(stream_df, root, merge_batch, trigger_interval)


def start_index_revenue(
    facts: DataFrame,
    read_filings: Callable[[], DataFrame],
    read_membership_periods: Callable[[], DataFrame],
    root: str,
    date_range: DateRange = STUDY_PERIOD,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that updates the ``index_refresh`` tables, including restated quarters."""

    def refresh_index(snapshot: Snapshot, batch_df: DataFrame) -> Snapshot:
        refresh_inputs = _update_pending_facts(snapshot, batch_df, read_filings())
        return index_refresh.apply_facts(
            *refresh_inputs, read_membership_periods(), date_range
        )

    revenue_df = (
        filter_by_tags(facts, REVENUE_TAGS).filter("qtrs IN (1, 4)").select(*_COLUMNS)
    )
    return start_snapshot_stream(revenue_df, root, refresh_index, trigger_interval)
