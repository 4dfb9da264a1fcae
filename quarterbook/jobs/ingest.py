"""Extract release archives to text files and convert them to typed Parquet tables."""

from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.types import MapType, StringType, StructType

from quarterbook.conventions import STUDY_RELEASES, ReleaseRange
from quarterbook.functions.numbers import TOTAL_TYPE, sum_or_zero
from quarterbook.sources import archives, storage, text_tables
from quarterbook.sources.file_tasks import COPIED, UNREADABLE
from quarterbook.sources.schemas import RELEASE_TABLES
from quarterbook.sources.snapshots import Snapshot
from quarterbook.sources.tables import (
    read_table_or_empty,
    raise_if_exists,
    table_path,
    write_table,
)

REJECTED_LINES = "rejected_lines"
UNREADABLE_ARCHIVES = "unreadable_archives"
LOADED_TABLES = (*RELEASE_TABLES.values(), REJECTED_LINES, UNREADABLE_ARCHIVES)

_MANIFEST = "manifest"
_REJECTED_SCHEMA = (
    "path string, table_name string, release string, reason string, raw_line string"
)

# The column summed as each table's control total, used to reconcile a load with its source.
_CONTROL_COLUMNS = {"num": "value", "pre": "line", "sub": "cik", "tag": "abstract"}

TableWriter = Callable[[DataFrame, str, Sequence[str]], object]


def _load_ingest_metadata(spark: SparkSession, text_dir: str) -> Snapshot:
    return Snapshot.load(spark, f"{text_dir}/_records")


def unreadable_archives(members: DataFrame) -> DataFrame:
    """Return the archives marked as unreadable in a manifest or a DataFrame of blocks."""
    return (
        members.filter(col("status") == UNREADABLE).select("path", "release").distinct()
    )


def unpack_releases(
    spark: SparkSession,
    archive_dir: str,
    text_dir: str,
    releases: ReleaseRange = STUDY_RELEASES,
) -> DataFrame:
    """Extract the archives under ``archive_dir`` into one directory per table.

    For example, ``north/2012q1.zip`` yields ``num/north/2012q1num.txt``. Files are written
    atomically to deterministic paths, so the job is idempotent. Corrupt archives and missing
    members are recorded without failing the job. Returns the manifest, four rows per archive.
    """
    archive_files = archives.read_archives(spark, archive_dir, releases)
    manifest = archives.unpack_members(archive_files, text_dir)
    return (
        _load_ingest_metadata(spark, text_dir)
        .with_table(_MANIFEST, manifest)
        .commit()
        .read(_MANIFEST)
    )


def read_unreadable_archives(spark: SparkSession, text_dir: str) -> DataFrame:
    """Return the archives marked as unreadable by the last extraction into ``text_dir``."""
    return unreadable_archives(_load_ingest_metadata(spark, text_dir).read(_MANIFEST))


def parse_archive_members(blocks: DataFrame) -> dict[str, DataFrame]:
    """Parse archive blocks into one DataFrame of lines per table."""
    repartitioned = archives.repartition_blocks(blocks)
    return {
        name: text_tables.parse_blocks(repartitioned, name) for name in RELEASE_TABLES
    }


def write_release_tables(
    parsed: Mapping[str, DataFrame],
    out_dir: str,
    write: TableWriter,
    *,
    facts_last: bool = False,
) -> None:
    """Write each table's valid rows, partitioned by release, and quarantine the rejected lines.

    With ``facts_last``, concurrent readers never see a fact before its filing.
    """
    rejected = reduce(DataFrame.union, map(text_tables.rejected_lines, parsed.values()))

    def write_valid_rows(name: str) -> None:
        path = table_path(out_dir, RELEASE_TABLES[name])
        write(text_tables.select_valid_rows(parsed[name]), path, ["release"])

    storage.write_concurrently(
        rejected.sparkSession,
        partial(
            write, rejected.hint("rebalance"), table_path(out_dir, REJECTED_LINES), []
        ),
        *(
            partial(write_valid_rows, name)
            for name in RELEASE_TABLES
            if name != "num" or not facts_last
        ),
    )
    if facts_last:
        write_valid_rows("num")


def read_loaded(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an ingested table, including each row's source ``path`` and ``extra_fields``."""
    schema = (
        StructType(text_tables.get_declared_columns(table_name))
        .add("extra_fields", MapType(StringType(), StringType()))
        .add("path", StringType())
        .add("release", StringType())
    )
    return read_table_or_empty(
        spark, table_path(data_dir, RELEASE_TABLES[table_name]), schema
    )


def read_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quarantined lines with their source file and rejection reason."""
    return read_table_or_empty(
        spark, table_path(data_dir, REJECTED_LINES), _REJECTED_SCHEMA
    )


def read_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per stored line with its source, ``loaded`` flag and ``control`` value."""
    loaded_tables = [
        read_loaded(spark, data_dir, name).select(
            "path", lit(name), "release", lit(True), col(control_col).cast(TOTAL_TYPE)
        )
        for name, control_col in _CONTROL_COLUMNS.items()
    ]
    rejected = read_rejected(spark, data_dir).select(
        "path",
        "table_name",
        "release",
        lit(False).alias("loaded"),
        lit(None).alias("control"),
    )
    return reduce(DataFrame.union, loaded_tables, rejected)


def build_load_report(
    spark: SparkSession, data_dir: str, files: DataFrame
) -> DataFrame:
    """Report file counts, loaded and rejected row counts and control totals per table and release.

    ``files`` must contain one row per source file.
    """
    is_loaded = col("loaded")
    return (
        read_line_audit(spark, data_dir)
        .unionByName(files.select("table_name", "release"), allowMissingColumns=True)
        .groupBy("table_name", "release")
        .agg(
            count_if(is_loaded.isNull()).alias("files"),
            count_if(is_loaded).alias("loaded_rows"),
            count_if(~is_loaded).alias("rejected_rows"),
            sum_or_zero(col("control")).alias("control_sum"),
        )
    )


def _create_batch_writer(
    spark: SparkSession, data_dir: str, overwrite: bool
) -> TableWriter:
    """Return a table writer. Raises if any target table exists, unless ``overwrite`` is set."""
    if not overwrite:
        raise_if_exists(
            spark, *(table_path(data_dir, table) for table in LOADED_TABLES)
        )
    return lambda df, path, cols: write_table(
        df, path, overwrite=overwrite, partition_by=cols
    )


def convert_archives(
    archive_files: DataFrame, data_dir: str, *, overwrite: bool = False
) -> DataFrame:
    """Like ``convert_text_tables``, but read archives directly without intermediate text files."""
    spark = archive_files.sparkSession
    write = _create_batch_writer(spark, data_dir, overwrite)
    with storage.cached(archives.read_member_blocks(archive_files)) as blocks:
        members = blocks.filter(col("status") == COPIED).select(
            "path", "table_name", "release"
        )
        files = storage.materialize(members.distinct(), "members")
        write_release_tables(parse_archive_members(blocks), data_dir, write)
        write(
            unreadable_archives(blocks), table_path(data_dir, UNREADABLE_ARCHIVES), []
        )
    return build_load_report(spark, data_dir, files)


def convert_text_tables(
    spark: SparkSession, text_dir: str, data_dir: str, *, overwrite: bool = False
) -> DataFrame:
    """Convert the four directories of extracted files into the tables that all queries read.

    Malformed lines are quarantined in ``rejected_lines``. Raises if any target table exists, unless
    ``overwrite`` is set. Returns the report from ``build_load_report``.
    """
    write = _create_batch_writer(spark, data_dir, overwrite)
    lines = text_tables.read_lines(spark, text_dir)
    files = storage.materialize(text_tables.read_headers(lines, text_dir), "headings")
    with ExitStack() as stack:

        def parse_and_cache(name: str) -> DataFrame:
            cache_context = storage.cached(
                text_tables.parse_lines(lines[name], files, name)
            )
            return text_tables.drop_header_rows(stack.enter_context(cache_context))

        write_release_tables(
            {name: parse_and_cache(name) for name in RELEASE_TABLES}, data_dir, write
        )
    return build_load_report(spark, data_dir, files)
