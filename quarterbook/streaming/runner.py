"""Shared helpers for the streaming jobs: file sources, triggers and checkpoint locations.

No job sets a watermark. Reports can arrive years late and must still be processed, so late data is
never dropped and state never expires. State that grows with the facts is therefore kept in Parquet
tables. In Spark's state store it would have to fit on the executors, and a hot key could not be
split.

Filters inside ``foreachBatch`` are not pushed down to the file scan, so each job filters its
stream first.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from quarterbook.sources import storage
from quarterbook.sources.archives import (
    ARCHIVE_GLOB,
    BINARY_FILE_SCHEMA,
    to_archive_rows,
)
from quarterbook.sources.schemas import SCHEMAS
from quarterbook.sources.snapshots import Snapshot, commits_folder
from quarterbook.sources.tables import table_path

# By default a file source ignores files that are a week older than the newest it has seen.
_MAX_FILE_AGE = "36500d"


def _build_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream, using its declared schema."""
    path = table_path(data_dir, name)
    if storage.is_file(spark, path):
        # A file source requires a directory or a glob, so match a single file with a glob.
        path = table_path(data_dir, f"{{{name}}}")
    df = (
        _build_stream_reader(spark, files_per_batch).schema(SCHEMAS[name]).parquet(path)
    )
    return df.select(*SCHEMAS[name].names)


def stream_facts(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the facts. New filings also trigger a micro-batch, so pending facts get processed."""
    empty_filings = (
        stream_table(spark, data_dir, "filings").select("adsh").filter(lit(False))
    )
    facts = stream_table(spark, data_dir, "facts", files_per_batch)
    return facts.unionByName(empty_filings, allowMissingColumns=True)


def stream_archives(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the ZIP files that arrive under ``folder``. Each must be moved there atomically."""
    files = _build_stream_reader(spark, files_per_batch).load(
        folder,
        "binaryFile",
        BINARY_FILE_SCHEMA,
        recursiveFileLookup=True,
        pathGlobFilter=ARCHIVE_GLOB,
    )
    return to_archive_rows(files, folder)


def start(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    out_dir: str,
    output_paths: Iterable[str],
    interval: str | None,
) -> StreamingQuery:
    """Start or resume the single streaming query checkpointed in ``out_dir``.

    With a trigger ``interval``, such as "5 minutes", the query runs until stopped. Otherwise it
    processes the available data and terminates. A new query raises ``FileExistsError`` if any of
    ``output_paths`` exists: its batch IDs would start at 0 and collide with the stored batches.
    """
    spark = stream.sparkSession
    checkpoint = f"{out_dir}/_checkpoint"
    if not storage.exists(spark, checkpoint):
        for path in output_paths:
            if storage.exists(spark, path):
                raise FileExistsError(
                    f"{path} exists without a checkpoint to go with it"
                )
    writer = stream.writeStream.outputMode("update").foreachBatch(batch_handler)
    triggered_writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.option("checkpointLocation", checkpoint).start()


def start_snapshot_stream(
    stream: DataFrame,
    root: str,
    apply_batch: Callable[[Snapshot, DataFrame], Snapshot],
    interval: str | None,
    *,
    stateful: bool = False,
) -> StreamingQuery:
    """Commit one snapshot per micro-batch to the tables at ``root``, skipping replayed batches."""

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        snapshot = Snapshot.load(batch_df.sparkSession, root)
        if batch_id > snapshot.progress.get("batch", -1):
            apply_batch(snapshot, batch_df).with_progress(batch=batch_id).commit()

    def materialize_and_commit(batch_df: DataFrame, batch_id: int) -> None:
        with storage.cached(batch_df):
            # Spark commits its state only if the batch is fully evaluated, even on a replay.
            batch_df.write.format("noop").mode("append").save()
            commit_batch(batch_df, batch_id)

    batch_handler = materialize_and_commit if stateful else commit_batch
    return start(stream, batch_handler, root, [commits_folder(root)], interval)


def batch_path(path: str, batch_id: int) -> str:
    """Return the partition directory of a batch in an append-only table."""
    return f"{path}/batch={batch_id}"


def append_batch(rows: DataFrame, path: str, batch_id: int, *partition_by: str) -> None:
    """Append a batch to a Parquet table as one partition, unless that partition already exists."""
    writer = rows.write.partitionBy(*partition_by)
    storage.write_atomically(
        rows.sparkSession, batch_path(path, batch_id), writer.parquet
    )


def remember_batch(
    rows: DataFrame, path: str, batch_id: int, *partition_by: str
) -> tuple[DataFrame, DataFrame]:
    """Append a batch and return its stored rows and all previous rows, with a ``batch`` column."""
    append_batch(rows, path, batch_id, *partition_by)
    stored_df = rows.sparkSession.read.schema(
        f"{rows.schema.toDDL()}, batch bigint"
    ).parquet(path)
    previous_df = (
        stored_df.filter(col("batch") < batch_id) if batch_id else stored_df.limit(0)
    )
    return stored_df.filter(col("batch") == batch_id), previous_df
