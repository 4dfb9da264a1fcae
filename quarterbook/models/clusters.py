"""Clustering of companies into peer groups by size, margin, asset intensity and leverage."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    lit,
    ln,
    stddev_pop,
    struct,
)

from quarterbook.functions.numbers import clamp, safe_divide
from quarterbook.sources.storage import materialize

FEATURES = ("log_revenue", "log_assets_ratio", "margin", "leverage")

_COMPANIES_PER_TASK = 500_000
_MIN_TASKS = 4


def company_features(panel: DataFrame) -> DataFrame:
    """Compute ``FEATURES`` from each company's latest year that has all required values."""
    revenue = col("revenue")
    assets = col("assets")
    latest_record = F.max(
        struct("year_end", revenue, assets, "liabilities", "net_margin")
    )
    return (
        panel.filter("revenue > 0 AND assets > 0")
        .dropna(subset=["net_income", "liabilities"])
        .groupBy("cik")
        .agg(latest_record.alias("last"))
        .select("cik", "last.*")
        .select(
            "cik",
            ln(revenue).alias("log_revenue"),
            ln(safe_divide(assets, revenue)).alias("log_assets_ratio"),
            clamp(col("net_margin"), -1, 1).alias("margin"),
            clamp(safe_divide(col("liabilities"), assets), 0, 2).alias("leverage"),
        )
    )


def cluster_companies(
    features: DataFrame, num_clusters: int = 8, seed: int = 1
) -> DataFrame:
    """Add a ``cluster`` column using k-means on features standardised to mean 0 and variance 1."""
    features = materialize(features, "features")
    moments = (struct(avg(name), stddev_pop(name)).alias(name) for name in FEATURES)
    counts = count("*").alias("companies"), count_distinct(*FEATURES).alias("points")
    summary = features.agg(*counts, *moments).first()
    if min(num_clusters, summary.points) < 2:
        return features.withColumn("cluster", lit(0))

    def standardize(name: str) -> Column:
        # Round away floating-point noise, which depends on the order in which rows were summed.
        mean, stddev = (round(moment, 10) for moment in summary[name])
        return (col(name) - mean) / stddev if stddev else lit(0.0)

    # Initial centroids are sampled by position, so partitioning and order must be deterministic.
    num_partitions = max(_MIN_TASKS, math.ceil(summary.companies / _COMPANIES_PER_TASK))
    points = features.withColumn(
        "point", array_to_vector(array(*map(standardize, FEATURES)))
    )
    # Spark 4.1 fails if it samples fewer than k distinct centroids; each init step adds one or more.
    k_means = KMeans(
        featuresCol="point",
        predictionCol="cluster",
        k=min(num_clusters, summary.points),
        initSteps=num_clusters - 1,
        maxIter=100,
        tol=0.02,
        seed=seed,
    )
    model = k_means.fit(
        points.repartition(num_partitions, "cik").sortWithinPartitions("cik")
    )
    return model.transform(points).drop("point")
