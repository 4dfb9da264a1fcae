"""Read and write Parquet tables stored as ``<name>.parquet`` under a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quarterbook.sources import storage
from quarterbook.sources.schemas import SCHEMAS

CATALOG_PREFIX = "catalog:"


def table_path(data_dir: str, name: str) -> str:
    """Return the file or directory path of table ``name`` under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table's declared columns from a directory or ``catalog:<database>``."""
    schema = SCHEMAS[name]
    if data_dir.startswith(CATALOG_PREFIX):
        return spark.table(f"{data_dir.removeprefix(CATALOG_PREFIX)}.{name}").select(
            *schema.names
        )
    return (
        spark.read.schema(schema)
        .parquet(table_path(data_dir, name))
        .select(*schema.names)
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` tells the optimizer it is empty, so no tasks run."""
    return spark.createDataFrame([], schema).limit(0)


def read_table_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a streaming output table, or return an empty DataFrame if no batch has been written."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    if not storage.exists(spark, path):
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def raise_if_exists(spark: SparkSession, *paths: str) -> None:
    """Fail fast with ``FileExistsError`` if any output path already exists."""
    for path in paths:
        if storage.exists(spark, path):
            raise FileExistsError(f"{path} exists; ask for overwrite to replace it")


def write_table(
    rows: DataFrame,
    path: str,
    *,
    overwrite: bool = False,
    partition_by: Sequence[str] = (),
) -> None:
    """Write a Parquet table. Fails if it already exists, unless ``overwrite`` is set."""
    if not overwrite:
        raise_if_exists(rows.sparkSession, path)
    writer = rows.write.mode("overwrite" if overwrite else "errorifexists")
    writer.partitionBy(*partition_by).parquet(path)


def store_table(
    rows: DataFrame,
    path: str,
    *,
    overwrite: bool = False,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write a Parquet table with ``write_table`` and read it back."""
    write_table(rows, path, overwrite=overwrite, partition_by=partition_by)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )
