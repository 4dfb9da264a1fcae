"""End-to-end pipeline from raw archives to index revenue, resumable after any stage."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quarterbook.conventions import (
    STUDY_PERIOD,
    STUDY_RELEASES,
    DateRange,
    ReleaseRange,
)
from quarterbook.jobs.fact_tables import build_fact_tables, read_fact_tables
from quarterbook.jobs.ingest import (
    UNREADABLE_ARCHIVES,
    convert_text_tables,
    read_unreadable_archives,
    unpack_releases,
)
from quarterbook.operators.index import index_revenue
from quarterbook.operators.membership import apply_overrides, parse_spells
from quarterbook.sources.members import read_member_csv
from quarterbook.sources.storage import write_atomically, read_text, write_text
from quarterbook.sources.tables import read_tables, store_table, table_path, write_table

logger = logging.getLogger(__name__)

# Output subdirectories, one per stage.
TEXT = "text"
TABLES = "tables"
LATEST = "latest"
TOTALS = "index_revenue.parquet"


def _register_run(
    spark: SparkSession, out_dir: str, releases: ReleaseRange, span: DateRange
) -> None:
    """Record the run parameters, raising if ``out_dir`` holds a run with different ones."""
    path = f"{out_dir}/_run.txt"
    run_params = f"releases {releases.first} to {releases.last}, totals {span.start} to {span.end}"
    write_atomically(spark, path, lambda dest: write_text(spark, dest, run_params))
    if (stored_params := read_text(spark, path)) != run_params:
        raise ValueError(
            f"{out_dir} holds a run for {stored_params}; choose another folder"
        )


def _load_tables(spark: SparkSession, text_dir: str, data_dir: str) -> None:
    """Write the four release tables, the rejected lines and the list of unreadable archives."""
    convert_text_tables(spark, text_dir, data_dir)
    unreadable = read_unreadable_archives(spark, text_dir)
    store_table(unreadable, table_path(data_dir, UNREADABLE_ARCHIVES))


def run_index_revenue_pipeline(
    spark: SparkSession,
    archive_dir: str,
    member_file: str,
    out_dir: str,
    overrides: DataFrame | None = None,
    *,
    releases: ReleaseRange = STUDY_RELEASES,
    span: DateRange = STUDY_PERIOD,
) -> DataFrame:
    """Unpack and convert archives, resolve restatements, then write and return the index totals.

    Each stage writes its directory atomically and is skipped if that directory exists. Repeating
    the call therefore resumes an interrupted run; new input requires a new ``out_dir``.
    """

    def run_stage(name: str, write: Callable[[str], object]) -> str:
        stage_dir = f"{out_dir}/{name}"
        was_written = write_atomically(spark, stage_dir, write)
        logger.info(
            "%s: %s", stage_dir, "written" if was_written else "already complete"
        )
        return stage_dir

    spells = parse_spells(read_member_csv(spark, member_file))
    if overrides is not None:
        spells = apply_overrides(spells, overrides)
    _register_run(spark, out_dir, releases, span)
    text_dir = run_stage(
        TEXT, lambda dest: unpack_releases(spark, archive_dir, dest, releases)
    )
    data_dir = run_stage(TABLES, lambda dest: _load_tables(spark, text_dir, dest))
    facts, filings = read_tables(spark, data_dir, "facts", "filings")
    facts_dir = run_stage(LATEST, lambda dest: build_fact_tables(facts, filings, dest))
    totals = index_revenue(read_fact_tables(spark, facts_dir), spells, span)
    totals_path = run_stage(TOTALS, lambda dest: write_table(totals, dest))
    return spark.read.schema(totals.schema).parquet(totals_path)
