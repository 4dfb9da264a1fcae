"""Load each release archive exactly once as it arrives.

A file source reports each path only once, so corrupt archives are rechecked whenever the job starts
or processes a batch. Those that have since been replaced are loaded in separate batches with
negative IDs, counting down from -1.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count_if, min_by, when
from pyspark.sql.streaming import StreamingQuery

from quarterbook.conventions import ALL_RELEASES
from quarterbook.jobs import ingest
from quarterbook.sources.archives import (
    find_empty_archives,
    read_member_blocks,
    read_intact_archives,
    select_releases,
)
from quarterbook.sources.file_tasks import MISSING, UNREADABLE
from quarterbook.sources.storage import cached, exists, list_names
from quarterbook.sources.tables import read_table_or_empty, table_path
from quarterbook.streaming.runner import (
    append_batch,
    batch_path,
    start,
    stream_archives,
)

ARCHIVE_LOG = "archive_log"
REPLACEMENTS = "replacement_archives"


def load_batch(archives_df: DataFrame, batch_id: int, data_dir: str) -> None:
    """Append archives to the four release tables and the quarantine tables, then write the log."""

    def append_to_table(df: DataFrame, table: str) -> None:
        append_batch(df, table_path(data_dir, table), batch_id)

    status = (
        when(bool_or(col("status") == UNREADABLE), UNREADABLE)
        .when(bool_or(col("status") == MISSING), "incomplete")
        .otherwise("loaded")
    )
    with cached(read_member_blocks(archives_df)) as blocks_df:
        append_to_table(
            ingest.unreadable_archives(blocks_df), ingest.UNREADABLE_ARCHIVES
        )
        ingest.write_release_tables(
            ingest.parse_archive_members(blocks_df),
            data_dir,
            lambda df, path, partition_by: append_batch(
                df, path, batch_id, *partition_by
            ),
            facts_last=True,
        )
        append_to_table(
            blocks_df.groupBy("path").agg(status.alias("status")), ARCHIVE_LOG
        )


def _read_ingest_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest status of each archive. Only unreadable archives can change status."""
    log_df = read_table_or_empty(
        spark, table_path(data_dir, ARCHIVE_LOG), "path string, status string"
    )
    latest_status = min_by("status", col("status") == UNREADABLE)
    return log_df.groupBy("path").agg(latest_status.alias("status"))


def retry_unreadable_archives(
    spark: SparkSession, archive_dir: str, data_dir: str
) -> None:
    """Load previously unreadable archives that are now valid.

    The archives are staged first so that an interrupted load resumes with the same input.
    """
    log_path = table_path(data_dir, ARCHIVE_LOG)
    replacements_path = table_path(data_dir, REPLACEMENTS)
    while exists(spark, log_path):
        batch_id = -1 - sum("=-" in name for name in list_names(spark, log_path))
        if not exists(spark, batch_path(replacements_path, batch_id)):
            unreadable_df = _read_ingest_log(spark, data_dir).filter(
                col("status") == UNREADABLE
            )
            replacements_df = read_intact_archives(unreadable_df, archive_dir)
            if replacements_df.isEmpty():
                return
            append_batch(replacements_df, replacements_path, batch_id)
        staged_df = spark.read.parquet(batch_path(replacements_path, batch_id))
        load_batch(select_releases(staged_df, ALL_RELEASES), batch_id, data_dir)


def start_release_ingest(
    spark: SparkSession,
    archive_dir: str,
    data_dir: str,
    trigger_interval: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Watch a directory and ingest archives from any year into the tables used by all queries."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A zero-byte file triggers a batch but is not included in it.
        incoming_df = batch_df.union(find_empty_archives(spark, archive_dir))
        unprocessed_df = incoming_df.join(
            _read_ingest_log(spark, data_dir), "path", "left_anti"
        )
        load_batch(select_releases(unprocessed_df, ALL_RELEASES), batch_id, data_dir)
        if trigger_interval:
            retry_unreadable_archives(spark, archive_dir, data_dir)

    retry_unreadable_archives(spark, archive_dir, data_dir)
    stream_df = stream_archives(spark, archive_dir, files_per_batch)
    output_paths = [
        table_path(data_dir, table) for table in (*ingest.LOADED_TABLES, ARCHIVE_LOG)
    ]
    return start(stream_df, process_batch, data_dir, output_paths, trigger_interval)


def ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status and the loaded and rejected row counts for each archive seen so far."""
    is_loaded = col("loaded")
    count_exprs = (
        count_if(is_loaded & (col("table_name") == name)).alias(f"{name}_rows")
        for name in ("sub", "num", "pre", "tag")
    )
    row_counts_df = (
        ingest.read_line_audit(spark, data_dir)
        .groupBy("path")
        .agg(*count_exprs, count_if(~is_loaded).alias("rejected_rows"))
    )
    return (
        _read_ingest_log(spark, data_dir).join(row_counts_df, "path", "left").fillna(0)
    )
