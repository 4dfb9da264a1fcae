"""Spark config tuning that bounds the number of rows per task, regardless of table size.

Spark splits scans by compressed size and shuffles into a fixed number of partitions. Facts compress
so well that a single task can end up sorting or grouping tens of millions of rows.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from quarterbook.sources.storage import materialize

ROWS_PER_TASK = 500_000

# Approximate compressed size of a shuffled row, which sets the target for partition coalescing.
_SHUFFLED_ROW_BYTES = 32
# Maximum number of small files per task, matching Spark's defaults.
_FILES_PER_TASK = 32


def _get_sizing_config(
    tables: tuple[DataFrame, ...], steps: int
) -> dict[str, int | bool]:
    """Return config overrides that bound task size, or an empty dict if none are needed."""
    spark = tables[0].sparkSession
    sql_conf = spark._jsparkSession.sessionState().conf()
    row_count, largest_df = max(
        ((table.count(), table) for table in tables), key=lambda pair: pair[0]
    )
    num_tasks = math.ceil(row_count * steps / ROWS_PER_TASK)
    if num_tasks <= min(
        spark.sparkContext.defaultParallelism, sql_conf.numShufflePartitions()
    ):
        return {}
    size_bytes = largest_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    split_bytes = min(size_bytes // num_tasks + 1, sql_conf.filesMaxPartitionBytes())
    open_cost_bytes = min(
        split_bytes // _FILES_PER_TASK, sql_conf.filesOpenCostInBytes()
    )
    num_partitions = max(num_tasks, sql_conf.numShufflePartitions())
    advisory_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    parse_bytes = spark._jvm.org.apache.spark.util.Utils.byteStringAsBytes
    advisory_bytes = parse_bytes(spark.conf.get(advisory_key))
    overrides = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.openCostInBytes": open_cost_bytes,
        "spark.sql.shuffle.partitions": num_partitions,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": num_partitions,
        advisory_key: min(advisory_bytes, ROWS_PER_TASK * _SHUFFLED_ROW_BYTES // steps),
        "spark.sql.adaptive.forceOptimizeSkewedJoin": True,
    }
    if steps > 1:
        overrides["spark.sql.requireAllClusterKeysForCoPartition"] = False
        skew_key = "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"
        overrides[skew_key] = min(
            parse_bytes(spark.conf.get(skew_key)), overrides[advisory_key]
        )
    return overrides


@contextmanager
def sized_tasks(*tables: DataFrame, steps: int = 1) -> Iterator[bool]:
    """Temporarily limit tasks over these stored tables to about ``ROWS_PER_TASK`` rows each.

    Counts the rows of each table, which reads no Parquet columns. Scans are never split below the
    row group level. Yields whether the session config was overridden. The config is session-wide
    and restored on exit, so concurrent jobs need separate sessions.

    ``steps`` is the number of joins in a plan that shuffles once and then chains those joins.
    Above 1, joins accept input partitioned by a subset of the join keys. Because one task runs all
    steps, its row target is divided by ``steps``, and skewed partitions are split at that size.
    """
    conf = tables[0].sparkSession.conf
    overrides = _get_sizing_config(tables, steps)
    original_values = {key: conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            conf.set(key, value)
        yield bool(overrides)
    finally:
        for key, value in original_values.items():
            if value is None:
                conf.unset(key)
            else:
                conf.set(key, value)


def run_with_sized_tasks(
    operator: Callable[..., DataFrame], *tables: DataFrame, steps: int = 1
) -> DataFrame:
    """Apply an operator under ``sized_tasks``.

    Config takes effect at execution time, so if overrides are needed, the result is materialized
    to a scratch table before they are reverted.
    """
    with sized_tasks(*tables, steps=steps) as has_overrides:
        result_df = operator(*tables)
        return materialize(result_df, "result") if has_overrides else result_df
