"""Quarterly and annual fact tables, maintained by full builds or incremental merges.

Both tables are stored together and distinguished by ``basis``, so they share one pass over the raw
facts. A full build writes ``latest_facts.parquet/basis=quarter`` and ``.../basis=year``, with each
file sorted by tag and company to enable data skipping on lookups.

Incremental tables use merge-on-read: ``SETTLED`` holds the base rows, partitioned by year, and
``CHANGES`` holds the rows appended by later merges. ``read_merged`` returns the current rows. Once
enough change partitions accumulate, they are compacted into the affected year partitions.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count_if, lit, when

from quarterbook.conventions import BASES
from quarterbook.functions.dates import year_partition
from quarterbook.operators.facts import (
    FACT_KEY,
    keep_latest,
    get_max_per_key,
    get_periodic_facts,
)
from quarterbook.operators.skew import join_aggregate
from quarterbook.sources import storage
from quarterbook.sources.schemas import LATEST_FACTS_SCHEMA
from quarterbook.sources.snapshots import Snapshot, get_partition_values
from quarterbook.sources.tables import (
    empty_table,
    raise_if_exists,
    store_table,
    table_path,
    write_table,
)

LATEST = "latest_facts"
SETTLED, CHANGES = LATEST, "changed_facts"

# Maximum number of change partitions before they are compacted into the base table.
MOST_CHANGES = 16

_KEY = (*FACT_KEY, "basis")


def fact_table_path(folder: str, basis: str) -> str:
    """Return the path of the quarterly or annual fact table under ``folder``."""
    return f"{table_path(folder, LATEST)}/basis={basis}"


def _resolve_latest_facts(
    facts: DataFrame, filings: DataFrame, bases: Sequence[str]
) -> DataFrame:
    """Return the latest facts, sorted within partitions for writing.

    The join is read twice, so it is materialized unless the filings are small enough to broadcast.
    """
    periodic = get_periodic_facts(facts, filings, bases).select(
        "basis", *LATEST_FACTS_SCHEMA.names
    )
    if not storage.fits_broadcast(filings):
        periodic = storage.materialize(periodic, "stated-facts")
    partition_cols = ["basis"] if len(bases) > 1 else []
    return keep_latest(periodic, _KEY).sortWithinPartitions(
        *partition_cols, "tag", "cik"
    )


def build_fact_table(
    facts: DataFrame,
    filings: DataFrame,
    out_dir: str,
    basis: str,
    *,
    overwrite: bool = False,
) -> DataFrame:
    """Write and return one fact table. Raises if it exists, unless ``overwrite`` is set."""
    path = fact_table_path(out_dir, basis)
    if not overwrite:
        raise_if_exists(facts.sparkSession, path)
    return store_table(
        _resolve_latest_facts(facts, filings, [basis]).drop("basis"),
        path,
        overwrite=overwrite,
    )


def build_fact_tables(
    facts: DataFrame, filings: DataFrame, out_dir: str, *, overwrite: bool = False
) -> None:
    """Write both fact tables at once. Raises if either exists, unless ``overwrite`` is set."""
    spark = facts.sparkSession
    root_path = table_path(out_dir, LATEST)
    if not overwrite:
        raise_if_exists(spark, root_path)
    write_table(
        _resolve_latest_facts(facts, filings, BASES),
        root_path,
        overwrite=overwrite,
        partition_by=["basis"],
    )
    # Write empty tables too, to distinguish them from tables that were never built.
    for path in (fact_table_path(out_dir, basis) for basis in BASES):
        if not storage.exists(spark, path):
            write_table(empty_table(spark, LATEST_FACTS_SCHEMA), path)


def read_fact_tables(
    spark: SparkSession, folder: str, bases: Sequence[str] = BASES
) -> DataFrame:
    """Read the fact tables with their ``basis`` column. Raises if one has not been built."""
    reader = spark.read.schema(LATEST_FACTS_SCHEMA).option(
        "basePath", table_path(folder, LATEST)
    )
    df = reader.parquet(*(fact_table_path(folder, basis) for basis in bases))
    return df.select("basis", *LATEST_FACTS_SCHEMA.names)


def _partition_key() -> Column:
    return concat_ws("-", year_partition(col("ddate")).cast("string"), "basis")


def _drop_superseded(rows: DataFrame, candidates: DataFrame) -> DataFrame:
    """Drop rows whose fact key appears in ``candidates`` with a later period."""
    max_periods = get_max_per_key(candidates, _KEY).withColumnRenamed("period", "rival")
    joined = join_aggregate(rows, max_periods, _KEY, "left")
    return joined.filter("rival IS NULL OR period >= rival").drop("rival")


def _read_base_and_changes(
    state: Snapshot, partitions: Collection[str] | None
) -> tuple[DataFrame, DataFrame]:
    """Read the base rows and change rows, optionally limited to the given year partitions."""
    base = state.read(SETTLED, partitions)
    changes = state.read(CHANGES) if state.has(CHANGES) else base.limit(0)
    return base, (
        changes
        if partitions is None
        else changes.filter(_partition_key().isin(list(partitions)))
    )


def read_merged(
    state: Snapshot, partitions: Collection[str] | None = None
) -> DataFrame:
    """The facts in force after all merges, or those of some ``years`` such as ``2018-quarter``."""
    base, changes = _read_base_and_changes(state, partitions)
    return _drop_superseded(base.union(changes), changes)


def merge_facts(
    state: Snapshot, facts: DataFrame, filings: DataFrame, bases: Sequence[str] = BASES
) -> Snapshot:
    """Merge raw facts into the tables of ``state``, writing only rows that are not superseded.

    For each fact key, rows with a later period replace the stored rows, rows with the same period
    are appended, and older rows are ignored. The result is independent of merge order.
    """
    periodic = get_periodic_facts(facts, filings, bases).select(
        "basis", *LATEST_FACTS_SCHEMA.names
    )
    incoming = periodic.dropna(subset=[*_KEY, "period"])
    if not state.folders.get(SETTLED):
        return state.with_parts(SETTLED, keep_latest(incoming, _KEY), _partition_key())
    with storage.cached(incoming):
        if len(state.folders.get(CHANGES, ())) >= MOST_CHANGES:
            return _compact_changes(state, incoming)
        base, changes = _read_base_and_changes(
            state, get_partition_values(incoming, _partition_key())
        )
        incoming_keys = incoming.select(*_KEY).distinct()
        existing = join_aggregate(base.union(changes), incoming_keys, _KEY, "left_semi")
        new_changes = _drop_superseded(incoming, existing.unionByName(incoming))
        return state.with_parts(CHANGES, new_changes, lit(state.number + 1))


def _compact_changes(state: Snapshot, incoming: DataFrame) -> Snapshot:
    """Compact stored changes and incoming rows into their base partitions and clear ``CHANGES``."""
    changes = _read_base_and_changes(state, None)[1].union(incoming)
    base = state.read(SETTLED, get_partition_values(changes, _partition_key()))
    state = state.with_parts(
        SETTLED, keep_latest(base.union(changes), _KEY), _partition_key()
    )
    return state.with_table(CHANGES, changes.limit(0))


def pending_releases(
    state: Snapshot, releases: Sequence[str]
) -> tuple[list[str], Snapshot]:
    """Return the unprocessed releases and a snapshot that marks them as processed."""
    if state.number and "releases" not in state.progress:
        raise ValueError(
            f"the tables at {state.root} are kept by a stream, not by release"
        )
    processed = state.progress.get("releases", [])
    pending = sorted(set(releases) - set(processed))
    return pending, state.with_progress(releases=processed + pending)


def merge_releases(
    facts: DataFrame,
    filings: DataFrame,
    root: str,
    releases: Sequence[str],
    bases: Sequence[str] = BASES,
) -> Snapshot:
    """Merge facts from the given releases into the tables at ``root`` in a single commit.

    Already processed releases are skipped; only raw facts from pending releases are read.
    """
    state = Snapshot.load(facts.sparkSession, root)
    bases = sorted(bases)
    if state.progress.get("bases", bases) != bases:
        raise ValueError(
            f"{root} holds {state.progress['bases']}, which must be merged together"
        )
    pending, next_state = pending_releases(state, releases)
    if state.has(SETTLED) and not pending:
        return state
    incoming = facts.filter(col("release").isin(pending))
    return (
        merge_facts(next_state, incoming, filings, bases)
        .with_progress(bases=bases)
        .commit()
    )


def list_releases(facts: DataFrame) -> list[str]:
    """Collect the distinct releases in ``facts``, oldest first. There are only four per year."""
    return sorted(row.release for row in facts.select("release").distinct().collect())


def with_merge_outcomes(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return the rows of ``after`` with each fact's merge ``outcome`` relative to ``before``.

    Only year partitions that have changes or were rewritten between the snapshots are compared.
    """
    partition_dirs = after.folders[SETTLED].items()
    affected = {
        partition for partition, _ in partition_dirs - before.folders[SETTLED].items()
    }
    affected.update(
        get_partition_values(_read_base_and_changes(after, None)[1], _partition_key())
    )
    old = read_merged(before, affected)
    new = read_merged(after, affected)
    is_old = col("is_old")
    old_period = F.max(when(is_old, col("period")))
    outcome = (
        when(old_period.isNull(), "inserted")
        .when(F.max("period") > old_period, "replaced")
        .when(count_if(~is_old) > count_if(is_old), "extended")
    )
    changed_facts = (
        old.withColumn("is_old", lit(True))
        .union(new.withColumn("is_old", lit(False)))
        .groupBy(*_KEY)
        .agg(F.max("period").alias("period"), outcome.alias("outcome"))
        .dropna(subset="outcome")
    )
    unaffected_rows = after.read(SETTLED, after.folders[SETTLED].keys() - affected)
    return (
        new.join(changed_facts, [*_KEY, "period"], "left")
        .unionByName(unaffected_rows, allowMissingColumns=True)
        .fillna({"outcome": "kept"})
        .select(*new.columns, "outcome")
    )
