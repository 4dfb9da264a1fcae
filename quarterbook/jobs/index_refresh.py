"""Incremental refresh of company revenue series and index totals.

Three tables are updated together: ``tallies`` holds revenue aggregates that summarize all earlier
raw facts for every company, ``series`` holds the gap-filled series of index members, and ``totals``
holds the quarterly totals. When membership changes, the series are rebuilt from the aggregates, so
a new member's history is backfilled without rereading raw facts.

An incremental update appends the new aggregates and a new series ``version`` for the affected
companies, then applies the delta to the totals. Once enough appended partitions accumulate, they
are compacted into one.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from quarterbook.conventions import STUDY_PERIOD, DateRange
from quarterbook.functions.dates import quarter_number
from quarterbook.jobs.fact_tables import pending_releases
from quarterbook.operators import index, series
from quarterbook.operators.facts import keep_latest, get_periodic_facts
from quarterbook.operators.membership import compute_spells_checksum
from quarterbook.sources.snapshots import Snapshot

TALLIES = "tallies"
SERIES = "series"
TOTALS = "totals"

# Number of partitions that triggers compaction.
MOST_PARTS = 32

_COUNTS = ("total", "rows", "null_rows")


def _build_dependency_metadata(spells: DataFrame, span: DateRange) -> dict[str, str]:
    """Return the membership checksum and date range that the stored tables depend on."""
    return {
        "members": compute_spells_checksum(spells),
        "span": f"{span.start}:{span.end}",
    }


def _write_series(
    state: Snapshot, aggregates: DataFrame, spells: DataFrame, whole: bool
) -> Snapshot:
    """Write a new series version, replacing the table if ``whole`` and appending otherwise."""
    version = lit(state.number + 1)
    df = index.build_member_series(
        series.merge_aggregates(aggregates), spells
    ).withColumn("version", version)
    return (state.with_table if whole else state.with_parts)(SERIES, df, version)


def _full_refresh(state: Snapshot, spells: DataFrame, span: DateRange) -> Snapshot:
    """Rebuild all series and totals from the stored aggregates."""
    state = _write_series(state, state.read(TALLIES), spells, whole=True)
    totals = index.compute_plain_totals(
        index.compute_plain_contributions(state.read(SERIES), spells, span), span
    )
    return state.with_table(TOTALS, totals).with_progress(
        **_build_dependency_metadata(spells, span)
    )


def _incremental_refresh(
    state: Snapshot, spells: DataFrame, span: DateRange
) -> Snapshot:
    """Rebuild the series of companies with new aggregates and apply the delta to the totals."""
    new_partitions = [state.number + 1]
    changed_ciks = state.read(TALLIES, new_partitions).select("cik").distinct()

    def read_affected_rows(table: str) -> DataFrame:
        return state.read(table).join(changed_ciks, "cik", "left_semi")

    def compute_contributions(df: DataFrame) -> DataFrame:
        return index.compute_plain_contributions(df, spells, span).select(
            "quarter", *_COUNTS
        )

    previous = compute_contributions(
        keep_latest(read_affected_rows(SERIES), ["cik"], "version")
    )
    retractions = previous.withColumns({name: -col(name) for name in _COUNTS})
    next_state = _write_series(state, read_affected_rows(TALLIES), spells, whole=False)
    current_totals = state.read(TOTALS).select(
        quarter_number(col("quarter_end")), "known_revenue", "revenue_rows", "null_rows"
    )
    combined = retractions.union(
        compute_contributions(next_state.read(SERIES, new_partitions))
    ).union(current_totals)
    return next_state.with_table(TOTALS, index.compute_plain_totals(combined, span))


def apply_facts(
    state: Snapshot,
    facts: DataFrame,
    filings: DataFrame,
    spells: DataFrame,
    span: DateRange,
) -> Snapshot:
    """Update the series of companies with new revenue facts, then the totals.

    Runs a full refresh if compaction is due or the membership or date range has changed.
    """
    incoming = series.aggregate_facts(get_periodic_facts(facts, filings))
    partition = lit(state.number + 1)
    if len(state.folders.get(TALLIES, ())) >= MOST_PARTS:
        compacted = series.merge_aggregates(state.read(TALLIES).unionByName(incoming))
        return _full_refresh(
            state.with_table(TALLIES, compacted, partition), spells, span
        )
    dependencies_match = (
        _build_dependency_metadata(spells, span).items() <= state.progress.items()
    )
    state = state.with_parts(TALLIES, incoming, partition)
    return (_incremental_refresh if dependencies_match else _full_refresh)(
        state, spells, span
    )


def sync_membership(
    state: Snapshot, spells: DataFrame, span: DateRange = STUDY_PERIOD
) -> Snapshot:
    """Commit a full refresh if the membership or date range differs from the stored metadata."""
    if _build_dependency_metadata(spells, span).items() <= state.progress.items():
        return state
    return _full_refresh(state, spells, span).commit()


def refresh_index(
    facts: DataFrame,
    filings: DataFrame,
    spells: DataFrame,
    root: str,
    releases: Sequence[str],
    span: DateRange = STUDY_PERIOD,
) -> Snapshot:
    """Apply facts from the given releases to the tables at ``root`` in a single commit.

    Already processed releases are skipped, so the refresh is idempotent.
    """
    state = Snapshot.load(facts.sparkSession, root)
    pending, next_state = pending_releases(state, releases)
    if state.has(TOTALS) and not pending:
        return sync_membership(state, spells, span)
    incoming = facts.filter(col("release").isin(pending))
    return apply_facts(next_state, incoming, filings, spells, span).commit()


def compare_totals(before: Snapshot, after: Snapshot) -> DataFrame:
    """Join the totals of two snapshots by quarter and flag differences as ``revised``."""
    old, new = (
        state.read(TOTALS)
        .select("quarter_end", "known_revenue", "revenue_rows")
        .toDF("quarter_end", f"{prefix}_revenue", f"{prefix}_rows")
        for prefix, state in (("old", before), ("new", after))
    )
    is_revised = expr("old_revenue <> new_revenue OR old_rows <> new_rows")
    return old.join(new, "quarter_end").withColumn("revised", is_revised)
