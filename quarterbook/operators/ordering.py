"""Skew-safe window operations that avoid processing a large group in a single task.

A range-partitioned sort distributes rows evenly regardless of group, and they are then split into
*slices* of bounded size. Windows run within each slice, and one summary row per slice carries state
across boundaries. Sliced rows are materialized so that later steps and retries see the same slices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    desc,
    lag,
    lead,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
)

from quarterbook.operators.skew import join_aggregate, hash_sort_prefix
from quarterbook.sources.storage import materialize

ROWS_PER_SLICE = 10_000

_SLICE_KEY = ["prefix", "key", "slice"]


def _sum_preceding(column: Column | str, window: WindowSpec) -> Column:
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(column).over(preceding_window), lit(0))


def _assign_slices(
    rows: DataFrame, order_cols: Sequence[Column | str], slice_rows: int
) -> DataFrame:
    slice_id = call_function("div", monotonically_increasing_id(), lit(slice_rows))
    return rows.orderBy(*order_cols).withColumn("slice", slice_id)


def with_row_offset(
    rows: DataFrame,
    key: str,
    order_cols: Sequence[Column | str],
    weight: Column,
    slice_rows: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Add ``rows_before``, the cumulative weight of the preceding rows with the same ``key``.

    The key must not be null, and ``order_cols`` must uniquely identify a row within each key.
    """
    sliced = materialize(_assign_slices(rows, [key, *order_cols], slice_rows), "slices")
    slice_offsets = (
        sliced.groupBy(key, "slice")
        .agg(F.sum(weight).alias("offset"))
        .withColumn(
            "offset", _sum_preceding("offset", Window.partitionBy(key).orderBy("slice"))
        )
    )
    local_offset = _sum_preceding(
        weight, Window.partitionBy(key, "slice").orderBy(*order_cols)
    )
    return (
        sliced.join(slice_offsets, [key, "slice"])
        .withColumn("rows_before", col("offset") + local_offset)
        .drop("slice", "offset")
    )


def with_time_slices(filings: DataFrame, slice_rows: int = ROWS_PER_SLICE) -> DataFrame:
    """Assign each company's filings a ``slice`` in acceptance order, for ``find_value_runs``.

    The column is null for companies whose filings all fit in one slice.
    """
    hot_keys = filings.groupBy("cik").count().filter(col("count") > slice_rows)
    skewed, non_skewed = (
        join_aggregate(filings, hot_keys, ["cik"], how)
        for how in ("left_semi", "left_anti")
    )
    sliced = _assign_slices(skewed, ["cik", "accepted", "adsh"], slice_rows)
    return materialize(
        sliced.unionByName(non_skewed, allowMissingColumns=True), "slices"
    )


def _find_runs_within_slices(keyed_rows: DataFrame) -> DataFrame:
    slice_window = Window.partitionBy(*_SLICE_KEY, "bundle")
    ordered_window = slice_window.orderBy("start")
    position = col("position")
    next_position = coalesce(lead(position).over(ordered_window), col("size") + 1)
    return (
        keyed_rows.withColumns(
            {
                "position": row_number().over(ordered_window),
                "repeats": col("value").eqNullSafe(lag("value").over(ordered_window)),
                "size": count("*").over(slice_window),
            }
        )
        .filter((position == 1) | ~col("repeats"))
        .select(
            *keyed_rows.columns,
            row_number().over(ordered_window).alias("run"),
            lead("start").over(ordered_window).alias("next_start"),
            (next_position - position).alias("rows"),
        )
    )


def _resolve_slice_boundaries(runs: DataFrame) -> DataFrame:
    """Find whether each slice's first run continues an earlier one, and where its last run ends."""
    slice_summaries = runs.groupBy(*_SLICE_KEY).agg(
        F.min(struct("start", "value", "next_start", "rows")).alias("head"),
        max_by("value", "run").alias("last_value"),
        count("*").alias("runs"),
        F.sum("rows").alias("size"),
    )
    group_window = Window.partitionBy("prefix", "key")
    ordered_window = group_window.orderBy("slice")
    following_window = group_window.orderBy(desc("slice")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    same_value = col("head.value").eqNullSafe(lag("last_value").over(ordered_window))
    continued_runs = col("continues").cast("int")
    offset = col("offset")

    def build_run_start(position: Column, start_col: str) -> Column:
        return struct(position.alias("at"), col(start_col).alias("start"))

    first_run_start = when(
        ~col("continues"), build_run_start(offset, "head.start")
    ).when(
        col("runs") > 1, build_run_start(offset + col("head.rows"), "head.next_start")
    )
    run_end = coalesce("next_opening.at", F.sum("size").over(group_window))
    return (
        slice_summaries.withColumns(
            {
                "continues": (row_number().over(ordered_window) > 1) & same_value,
                "offset": _sum_preceding("size", ordered_window),
            }
        )
        .withColumn(
            "runs_before",
            _sum_preceding(col("runs") - continued_runs, ordered_window)
            - continued_runs,
        )
        .withColumn("next_opening", F.min(first_run_start).over(following_window))
        .select(
            *_SLICE_KEY,
            "continues",
            "runs_before",
            col("next_opening.start").alias("start_beyond"),
            (run_end - offset - col("size")).alias("rows_beyond"),
        )
    )


def find_value_runs(
    rows: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    bucket: Column | None = None,
) -> DataFrame:
    """Return one row per run of consecutive equal values in each group, using null-safe equality.

    ``order_cols`` must be unique within a group. ``rows`` must have a ``slice`` column that is
    non-decreasing in that order, or null throughout a group small enough for one task. The result
    has the keys, ``run`` (1-based), ``value``, ``rows``, and the structs ``start`` and
    ``next_start``, which hold the ``order_cols`` of the first row of this run and of the next.

    ``bucket`` must be constant within a group. Groups in the same bucket are shuffled and written
    together, which improves compression of their shared values.
    """
    keyed_rows = rows.select(
        hash_sort_prefix(*keys[:2]).alias("prefix"),
        struct(*keys).alias("key"),
        "slice",
        (lit(0) if bucket is None else bucket).alias("bundle"),
        struct(*order_cols).alias("start"),
        col(value_col).alias("value"),
    )
    runs = _find_runs_within_slices(
        keyed_rows if bucket is None else keyed_rows.repartition("bundle", "slice")
    )
    rows_in_later_slices = when(
        col("next_start").isNull(), col("rows_beyond")
    ).otherwise(0)
    sliced_runs = runs.filter(col("slice").isNotNull())
    return (
        sliced_runs.join(_resolve_slice_boundaries(sliced_runs), _SLICE_KEY, "left")
        .unionByName(runs.filter(col("slice").isNull()), allowMissingColumns=True)
        .fillna({"continues": False, "runs_before": 0, "rows_beyond": 0})
        .filter("run > 1 OR NOT continues")
        .select(
            "key.*",
            (col("runs_before") + col("run")).cast("int").alias("run"),
            "value",
            (col("rows") + rows_in_later_slices).alias("rows"),
            "start",
            coalesce("next_start", "start_beyond").alias("next_start"),
        )
    )
