"""Read corpus tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.sources.tables import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table using its stored schema.

    The queries expect at least ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality,
    toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url) and ``embeddings`` (vec_id,
    embedding).
    """
    return spark.read.parquet(table_path(data_dir, name))
