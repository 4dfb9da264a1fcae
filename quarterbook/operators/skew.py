"""Joins and row expansion that keep partitions balanced when keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, least, lit, sequence

COPIES_PER_TASK = 100_000


def hash_sort_prefix(*keys: str) -> Column:
    """Return a hash to prepend to a long sort key.

    Sorting is fast when the leading bytes of the first column distinguish rows, which is not true
    of a high-volume company's IDs or one filer's accession numbers. Hashing only the key's leading
    columns also keeps related rows together, which improves compression.
    """
    return F.hash(*keys)


def join_aggregate(
    rows: DataFrame, aggregates: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a table aggregated by ``join_keys``, using null-safe equality.

    Adaptive query execution splits a skewed key only if both sides come directly from a shuffle. A
    plain join would reuse the aggregate's partitioning and process the hot key in a single task;
    adding the hash prefix forces a separate shuffle of the aggregated side.
    """
    key_aliases = {key: f"_summary_{key}" for key in ("_prefix", *join_keys)}
    left, right = (
        df.withColumn("_prefix", hash_sort_prefix(*join_keys))
        for df in (rows, aggregates)
    )
    join_condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    joined = left.join(right.withColumnsRenamed(key_aliases), join_condition, how)
    return joined.drop("_prefix", *key_aliases.values())


def repeat_rows(
    rows: DataFrame, count_col: str, per_task: int = COPIES_PER_TASK
) -> DataFrame:
    """Repeat each row by its ``count_col`` value, numbering the copies from 1 in ``copy``.

    Large counts are split into chunks and repartitioned before being exploded, to avoid skew.
    """
    count = col(count_col)
    chunk_start = col("_first_copy")
    chunks = rows.filter(count > 0).withColumn(
        "_first_copy", explode(sequence(lit(1), count, lit(per_task)))
    )
    return (
        chunks.repartition(*chunks.columns)
        .withColumn(
            "copy",
            explode(sequence(chunk_start, least(chunk_start + per_task - 1, count))),
        )
        .drop("_first_copy", count_col)
    )
