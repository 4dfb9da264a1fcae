"""Profile the stored tables: row counts, cardinalities and value quantiles."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    get,
    greatest,
    isnull,
    least,
    lit,
    percentile_approx,
    posexplode,
    sort_array,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from quarterbook.functions.numbers import AMOUNT_TYPE
from quarterbook.operators.skew import hash_sort_prefix
from quarterbook.sources.storage import materialize

# The columns whose distinct combinations are estimated.
_CARDINALITY_COLUMNS = {
    "filing_count": ("adsh",),
    "tag_count": ("tag",),
    "key_count": ("adsh", "tag", "version", "coreg", "ddate", "qtrs", "uom"),
}
# A sketch keeps the 2**14 smallest hashes: exact below that, with a 0.8% standard error above.
_SKETCH_BITS = 14

_QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
_QUANTILE_GROUP_KEY = ("tag", "uom", "qtrs")
# The inverse of the relative rank error.
_QUANTILE_ACCURACY = 1_000
# Amounts below this limit have at most 15 digits, so they round-trip through a double exactly.
_EXACT_DOUBLE_LIMIT = 10**11


def count_rows(**tables: DataFrame) -> DataFrame:
    """Return a single row with each table's row count in a column named after its keyword."""
    counts = (table.agg(count("*").alias(name)) for name, table in tables.items())
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), counts
    )
    return unioned.agg(*(F.sum(name).alias(name) for name in tables))


def count_facts_per_period(facts: DataFrame, filings: DataFrame) -> DataFrame:
    """Count facts per filing period, pre-aggregating by filing before the join."""
    counts_per_filing = facts.groupBy("adsh").count().join(filings, "adsh")
    return counts_per_filing.groupBy("period").agg(F.sum("count").alias("fact_count"))


def _null_safe_hash(columns: tuple[str, ...]) -> Column:
    """Hash the columns together with their null flags, since ``xxhash64`` skips nulls."""
    return xxhash64(*columns, *(isnull(column) for column in columns))


def release_summaries(facts: DataFrame) -> DataFrame:
    """Compute each release's row count and mergeable sketches of distinct filings, tags and keys.

    Uses theta sketches because, unlike HyperLogLog, their estimates do not depend on input order.
    """
    sketches = (
        theta_sketch_agg(_null_safe_hash(columns), _SKETCH_BITS).alias(name)
        for name, columns in _CARDINALITY_COLUMNS.items()
    )
    return facts.groupBy("release").agg(count("*").alias("row_count"), *sketches)


def estimate_cardinalities(summaries: DataFrame) -> DataFrame:
    """Estimate distinct counts for each summary, adding a grand total row with a null release."""
    grand_total = summaries.agg(
        coalesce(F.sum("row_count"), lit(0)).alias("row_count"),
        *(
            theta_union_agg(name, _SKETCH_BITS).alias(name)
            for name in _CARDINALITY_COLUMNS
        ),
    )
    all_summaries = summaries.unionByName(grand_total, allowMissingColumns=True)
    return all_summaries.withColumns(
        {name: theta_sketch_estimate(name) for name in _CARDINALITY_COLUMNS}
    )


def _approx_quantiles(column: Column) -> Column:
    return percentile_approx(
        column.cast("double"), list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )


def _compute_quantile_bounds(non_null_facts: DataFrame) -> DataFrame:
    """Return the min and max amounts matching each estimate, per group and quantile (``place``)."""
    value = col("value")
    estimates = (
        non_null_facts.groupBy(
            hash_sort_prefix(*_QUANTILE_GROUP_KEY), *_QUANTILE_GROUP_KEY
        )
        .agg(
            count("*").alias("value_count"), _approx_quantiles(value).alias("estimates")
        )
        .select("*", posexplode("estimates").alias("place", "estimate"))
        .drop("estimates")
    )
    large_amount_bounds = (
        non_null_facts.filter(
            (value >= _EXACT_DOUBLE_LIMIT) | (value <= -_EXACT_DOUBLE_LIMIT)
        )
        .groupBy(*_QUANTILE_GROUP_KEY, value.cast("double").alias("estimate"))
        .agg(F.min(value).alias("low"), F.max(value).alias("high"))
    )
    return estimates.join(
        large_amount_bounds, [*_QUANTILE_GROUP_KEY, "estimate"], "left"
    ).withColumns(
        {
            bound: coalesce(bound, col("estimate").try_cast(AMOUNT_TYPE))
            for bound in ("low", "high")
        }
    )


def estimate_value_quantiles(facts: DataFrame) -> DataFrame:
    """Estimate quantiles per tag, unit and duration. Each result is an actual value in its group.

    Spark's sketch uses doubles, so estimates that may have lost precision are joined back to the
    facts. If several amounts map to the same double, a second sketch over their offsets from the
    lower bound selects one. Spark skips that pass when there are no collisions, the usual case.
    """
    non_null_facts = facts.dropna(subset="value")
    quantile_key = [*_QUANTILE_GROUP_KEY, "value_count", "place"]
    bounds = materialize(_compute_quantile_bounds(non_null_facts), "quantiles")
    low = col("low")
    width = col("high") - col("low")
    offset = get(
        _approx_quantiles(least(greatest(col("value") - low, lit(0)), width)), "place"
    )
    refined_quantiles = (
        non_null_facts.join(bounds.filter(width > 0), list(_QUANTILE_GROUP_KEY))
        .groupBy(*quantile_key, low)
        .agg((low + offset.cast(AMOUNT_TYPE)).cast(AMOUNT_TYPE).alias("amount"))
        .drop("low")
    )
    amounts = sort_array(collect_list("amount"))
    return (
        refined_quantiles.union(bounds.filter(width == 0).select(*quantile_key, low))
        .groupBy(*_QUANTILE_GROUP_KEY, "value_count")
        .agg(*(amounts[index].alias(name) for index, name in enumerate(_QUANTILES)))
    )
