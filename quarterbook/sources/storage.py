"""Utilities for the cluster file system: path checks, atomic writes and scratch tables.

Like Spark's streaming checkpoints, ``write_atomically`` requires a file system with atomic rename.
"""

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial

from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from quarterbook.sources import file_tasks

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Holds in-progress writes. Spark's readers skip directories that start with an underscore.
STAGING_FOLDER = "_staging"


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path`` with its scheme, matching Spark's file listings."""
    return _resolve_path(spark, path)[1].toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def find_empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the relative ``path`` and ``modified`` time of zero-byte files under a directory.

    Spark's readers skip these files, so the directory's entries are distributed across tasks and
    searched directly. As in those readers, names starting with . or _ are treated as hidden.
    """
    root = qualify_path(spark, folder)
    entries_df = spark.range(1, numPartitions=1).mapInArrow(
        partial(file_tasks.folder_entries, folder=root), "path string"
    )
    return entries_df.repartition(spark.sparkContext.defaultParallelism).mapInArrow(
        partial(file_tasks.empty_files, folder=root),
        from_arrow_schema(file_tasks.EMPTY_FILES_SCHEMA),
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_atomically(
    spark: SparkSession, path: str, write: Callable[[str], object]
) -> bool:
    """Write ``path`` atomically, skipping the write if it already exists.

    ``write`` writes to a staging path, which is then renamed. This makes retries idempotent: they
    neither repeat completed work nor see partial output. Returns whether a write was performed.
    """
    file_system, target = _resolve_path(spark, path)
    if file_system.exists(target):
        return False
    staging_path = (
        f"{target.getParent().toString()}/{STAGING_FOLDER}/{uuid.uuid4().hex}"
    )
    write(staging_path)
    if file_system.exists(target) or not file_system.rename(
        _resolve_path(spark, staging_path)[1], target
    ):
        raise OSError(
            f"could not publish {path}; is another run writing to the same folder?"
        )
    return True


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if root := spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir():
        return root
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="quarterbook-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the cluster's shared checkpoint directory.

    A local session without one falls back to a temporary directory, deleted when Python exits.
    """
    return f"{_checkpoint_root(spark).rstrip('/')}/quarterbook/{purpose}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, purpose: str, options: dict[str, str] | None = None
) -> DataFrame:
    """Write ``rows`` to a scratch table that survives executor loss, and read it back.

    ``options`` are passed to the Parquet writer.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, purpose)
    rows.write.options(**(options or {})).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within the broadcast join threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` across actions and unpersist on exit. Lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def write_concurrently(spark: SparkSession, *writes: Callable[[], object]) -> None:
    """Run independent writes concurrently so that small ones do not leave executors idle."""
    with ThreadPoolExecutor(len(writes)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write)) for write in writes
        ]
        for future in futures:
            future.result()
