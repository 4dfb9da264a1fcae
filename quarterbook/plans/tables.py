"""Read and partition stored tables."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.sources.storage import new_scratch_path
from quarterbook.sources.tables import read_table, store_table, table_path


def input_table(
    spark: SparkSession, data_dir: str, *, table: str = "filings"
) -> DataFrame:
    """Read an input table with its declared schema."""
    return read_table(spark, data_dir, table)


def stored_table(
    spark: SparkSession, data_dir: str, *, table: str = "tag_defs"
) -> DataFrame:
    """Read any stored table, raw or derived, inferring the schema from its files."""
    return spark.read.load(table_path(data_dir, table))


def partition_by_release(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "facts",
    out_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Write a table partitioned by release, so that an update reads only its own partition."""
    path = table_path(out_dir or new_scratch_path(spark, "by-release"), table)
    df = read_table(spark, data_dir, table).hint("rebalance", "release")
    return store_table(df, path, overwrite=overwrite, partition_by=["release"])
