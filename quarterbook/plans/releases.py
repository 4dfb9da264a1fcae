"""Queries on the release archives stored in the ``release_zips`` table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quarterbook.conventions import STUDY_RELEASES, ReleaseRange
from quarterbook.jobs.ingest import convert_archives
from quarterbook.sources import archives, text_tables
from quarterbook.sources.schemas import RELEASE_TABLES
from quarterbook.sources.storage import new_scratch_path
from quarterbook.sources.tables import read_table


def _read_selected_releases(
    spark: SparkSession, data_dir: str, releases: ReleaseRange
) -> DataFrame:
    return archives.select_releases(
        read_table(spark, data_dir, "release_zips"), releases
    )


def _read_archive_blocks(
    spark: SparkSession,
    data_dir: str,
    releases: ReleaseRange,
    tables: Sequence[str] = tuple(RELEASE_TABLES),
) -> DataFrame:
    selected_releases = _read_selected_releases(spark, data_dir, releases)
    return archives.repartition_blocks(
        archives.read_member_blocks(selected_releases, tables)
    )


def select_releases(
    spark: SparkSession, data_dir: str, *, releases: ReleaseRange = STUDY_RELEASES
) -> DataFrame:
    """List the delivered archives within a release range."""
    return _read_selected_releases(spark, data_dir, releases).select("release", "path")


def release_coverage(
    spark: SparkSession, data_dir: str, *, releases: ReleaseRange = STUDY_RELEASES
) -> DataFrame:
    """Report which expected releases are in each delivery folder, with their arrival delay.

    Archives are matched by file name only. ``delay_days`` is measured from the last day of the
    release's quarter.
    """
    return archives.release_coverage(
        read_table(spark, data_dir, "release_zips"), releases
    )


def archive_lines(
    spark: SparkSession, data_dir: str, *, releases: ReleaseRange = STUDY_RELEASES
) -> DataFrame:
    """Return the unparsed data lines of every archive member, for searching the raw text."""
    lines = text_tables.explode_data_lines(
        _read_archive_blocks(spark, data_dir, releases)
    )
    return lines.select("path", "release", "table_name", "raw_line")


def infer_raw_schema(
    spark: SparkSession, data_dir: str, *, releases: ReleaseRange = STUDY_RELEASES
) -> DataFrame:
    """Infer column types from the raw text, and report schema drift and unexpected text values.

    Every field of every file is classified as integer, decimal, timestamp or text. ``files`` shows
    which columns are present in only some releases.
    """
    blocks = _read_archive_blocks(spark, data_dir, releases)
    return text_tables.infer_column_types(blocks)


def scan_release_facts(
    spark: SparkSession, data_dir: str, *, releases: ReleaseRange = STUDY_RELEASES
) -> DataFrame:
    """Read typed facts directly from the archives, without extracting them to disk.

    Fields are mapped to columns using each file's header. Corrupt archives and malformed lines are
    skipped; ``load_archives`` accounts for those lines.
    """
    blocks = _read_archive_blocks(spark, data_dir, releases, ["num"])
    return text_tables.select_valid_rows(text_tables.parse_blocks(blocks, "num")).drop(
        "extra_fields"
    )


def load_archives(
    spark: SparkSession,
    data_dir: str,
    *,
    releases: ReleaseRange = STUDY_RELEASES,
    out_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Load archives into the four typed tables without staging text files, and count every line."""
    out_dir = out_dir or new_scratch_path(spark, "tables")
    return convert_archives(
        _read_selected_releases(spark, data_dir, releases), out_dir, overwrite=overwrite
    )
