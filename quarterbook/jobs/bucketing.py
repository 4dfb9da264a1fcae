"""Bucket the large tables so that joins on the filing key avoid a shuffle.

Nearly every query starts by joining facts or statement lines to their filings, which is its largest
shuffle at full scale. Bucketing incurs that cost only once. Spark stores bucketing metadata in the
catalog, so the session needs a persistent metastore.
"""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.sources import storage
from quarterbook.sources.schemas import SCHEMAS
from quarterbook.sources.tables import read_table, table_path


def bucket_by_filing(
    spark: SparkSession,
    data_dir: str,
    database: str,
    buckets: int,
    *,
    overwrite: bool = False,
) -> DataFrame:
    """Copy the tables into a database, bucketed by filing, and return the list of its tables.

    Pass ``catalog:<database>`` instead of a directory to use them in batch queries. Each bucket is
    read by one task, so prefer the unbucketed tables if very large filings could cause skew.
    """
    spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database})
    for name in SCHEMAS:
        if not storage.exists(spark, table_path(data_dir, name)):
            continue
        df = read_table(spark, data_dir, name)
        writer = df.write
        if "adsh" in df.columns:
            repartitioned = df.repartition(
                buckets, "adsh"
            )  # Write one file per bucket.
            writer = repartitioned.write.bucketBy(buckets, "adsh").sortBy("adsh")
        mode = "overwrite" if overwrite else "errorifexists"
        writer.saveAsTable(f"{database}.{name}", "parquet", mode)
    return spark.sql("SHOW TABLES IN IDENTIFIER(:name)", {"name": database})
