"""Release archives: ZIP files named like ``2015q2.zip`` that contain one text file per table.

Archives are rows of ``path``, ``arrived_at`` and ``content``, read from folders or from a table.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    datediff,
    explode,
    floor,
    lit,
    regexp_extract,
    struct,
    substr,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from quarterbook.conventions import STUDY_RELEASES, ReleaseRange
from quarterbook.functions.dates import release_end
from quarterbook.sources import file_tasks, storage
from quarterbook.sources.schemas import RELEASE_TABLES

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
ARCHIVE_GLOB = "[0-9][0-9][0-9][0-9]q[1-4].zip"

_ARCHIVE_NAME_REGEX = r"(?:^|/)([0-9]{4}q[1-4])\.zip\z"


def to_archive_rows(files: DataFrame, folder: str) -> DataFrame:
    """Convert ``binaryFile`` rows to archive rows, with paths relative to ``folder``."""
    prefix = storage.qualify_path(files.sparkSession, folder).rstrip("/") + "/"
    return files.select(
        substr("path", lit(len(prefix) + 1)).alias("path"),
        col("modificationTime").cast("timestamp_ntz").alias("arrived_at"),
        "content",
    )


def find_empty_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Find zero-byte files, such as failed downloads, which Spark's readers skip."""
    empty_files = storage.find_empty_files(spark, folder)
    arrived_at = col("modified").cast("timestamp_ntz").alias("arrived_at")
    return empty_files.select("path", arrived_at, lit(b"").alias("content"))


def read_archives(
    spark: SparkSession, folder: str, releases: ReleaseRange = STUDY_RELEASES
) -> DataFrame:
    """Read the archives under ``folder`` for a range of releases. No other file is opened.

    Each archive is loaded into a task's memory and is limited to 2 GiB.
    """
    files = spark.read.load(
        folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter=ARCHIVE_GLOB
    ).where(
        col("_metadata.file_name").between(
            f"{releases.first}.zip", f"{releases.last}.zip"
        )
    )
    archives = to_archive_rows(files, folder).union(find_empty_archives(spark, folder))
    return select_releases(archives, releases)


def read_intact_archives(paths: DataFrame, folder: str) -> DataFrame:
    """Return ``path`` and ``content`` for the listed archives under ``folder`` that are intact."""
    task = partial(
        file_tasks.mended_archives,
        folder=storage.qualify_path(paths.sparkSession, folder),
    )
    return paths.select("path").mapInArrow(task, "path string, content binary")


def _extract_release() -> Column:
    return regexp_extract("path", _ARCHIVE_NAME_REGEX, 1)


def select_releases(
    archives: DataFrame, releases: ReleaseRange = STUDY_RELEASES
) -> DataFrame:
    """Filter to files named exactly after a release in the range, adding a ``release`` column."""
    with_release = archives.withColumn("release", _extract_release())
    return with_release.where(col("release").between(releases.first, releases.last))


def release_coverage(
    archives: DataFrame, releases: ReleaseRange = STUDY_RELEASES
) -> DataFrame:
    """Report, per folder, whether each expected release arrived and its delay from quarter end."""
    is_expected = _extract_release().between(releases.first, releases.last)
    arrival = struct(
        _extract_release().alias("release"), col("arrived_at").cast("date").alias("day")
    )
    arrived_on = array_min(
        F.filter("arrivals", lambda x: x.release == col("release")).day
    )
    return (
        archives.groupBy(regexp_extract("path", r"(?s)^(.*)/", 1).alias("folder"))
        .agg(collect_set(when(is_expected, arrival)).alias("arrivals"))
        .withColumn("release", explode(lit(releases.labels)))
        .select(
            "folder",
            "release",
            arrived_on.isNotNull().alias("present"),
            datediff(arrived_on, release_end(col("release"))).alias("delay_days"),
        )
    )


def read_member_blocks(
    archives: DataFrame, tables: Sequence[str] = tuple(RELEASE_TABLES)
) -> DataFrame:
    """Read archive members as text blocks, without extracting them to disk."""
    return archives.select("path", "release", "content").mapInArrow(
        partial(file_tasks.archive_blocks, tables=tables),
        from_arrow_schema(file_tasks.BLOCK_SCHEMA),
    )


def repartition_blocks(blocks: DataFrame) -> DataFrame:
    """Repartition blocks to parallelize parsing, which costs far more than decompressing a member.

    Blocks are grouped by table and release so that each task writes a few large files.
    """
    split_index = floor(col("offset") / file_tasks.SPLIT_BYTES)
    with_split_index = blocks.withColumn("stretch", split_index)
    return with_split_index.hint("rebalance", "table_name", "release", "stretch").drop(
        "stretch"
    )


def unpack_members(archives: DataFrame, out_dir: str) -> DataFrame:
    """Return a lazy manifest. Evaluating it extracts members to ``<table>/<archive's folder>/``."""
    task = partial(
        file_tasks.unpack,
        tables=tuple(RELEASE_TABLES),
        out_dir=storage.qualify_path(archives.sparkSession, out_dir),
        staging=storage.STAGING_FOLDER,
    )
    task_input = archives.select("path", "release", "content")
    return task_input.mapInArrow(task, from_arrow_schema(file_tasks.MANIFEST_SCHEMA))
