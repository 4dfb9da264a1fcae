"""Find each company's approximate nearest neighbour by the set of tags it reports.

Companies are sorted repeatedly, each time by a different MinHash signature of their tags, and
compared with a few neighbours in that order. Similar tag sets tend to sort close together (Bawa et
al., "LSH Forest", 2005). Unlike hash bucketing, sorting is not affected by skew: the cost per
company is the same even if a third of them report identical tags. The hashes only generate
candidate pairs, which are then scored on the full tag sets.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lead,
    least,
    lit,
    log2,
    pmod,
    sequence,
    size,
    spark_partition_id,
    stack,
    struct,
    xxhash64,
)

from quarterbook.operators.skew import join_aggregate
from quarterbook.sources.storage import materialize

NUM_ORDERINGS = 24
NEIGHBOUR_WINDOW_SIZE = 4

# Tag sets larger than this are split into several parts to limit row size.
TAGS_PER_PART = 1024
_SORT_HASHES = 10


def _lead_ciks(window: WindowSpec, reach: int) -> Column:
    return array_compact(
        array(*(lead("cik", n + 1).over(window) for n in range(reach)))
    )


def _find_candidate_pairs(tags: DataFrame, orderings: int, reach: int) -> DataFrame:
    """Return ``(cik, other)`` pairs at most ``reach`` rows apart in at least one ordering."""
    min_hashes = (
        F.min(xxhash64("ordering", lit(n), "tag")) for n in range(_SORT_HASHES)
    )
    sort_cols = ["sort_key", "tag_count", "cik"]
    partition_window = Window.partitionBy("ordering", "stretch").orderBy(*sort_cols)
    lag_cik, lead_cik = (
        lead("cik", offset).over(partition_window) for offset in (-reach, reach)
    )
    neighbours = materialize(
        tags.withColumn("ordering", explode(sequence(lit(1), lit(orderings))))
        .groupBy("cik", "ordering")
        .agg(array(*min_hashes).alias("sort_key"), count("*").alias("tag_count"))
        .repartitionByRange("ordering", *sort_cols)
        .withColumn("stretch", spark_partition_id())
        .withColumns(
            {
                "at_edge": lag_cik.isNull() | lead_cik.isNull(),
                "near": _lead_ciks(partition_window, reach),
            }
        ),
        "neighbours",
    )
    # Also pair rows across partition boundaries, so the result is independent of the partitioning.
    ordering_window = Window.partitionBy("ordering").orderBy(*sort_cols)
    next_rows = [
        lead(struct("cik", "stretch"), n + 1).over(ordering_window)
        for n in range(reach)
    ]
    cross_partition_ciks = F.filter(
        "ahead", lambda other: other.stretch != col("stretch")
    ).cik
    boundary_neighbours = (
        neighbours.filter("at_edge")
        .withColumn("ahead", array(*next_rows))
        .select("cik", cross_partition_ciks)
    )
    all_neighbours = neighbours.select("cik", "near").union(boundary_neighbours)
    return all_neighbours.select("cik", explode("near").alias("other"))


def _compute_jaccard(pairs: DataFrame, tags: DataFrame, sizes: DataFrame) -> DataFrame:
    """Compute the Jaccard similarity of the full tag sets per distinct ``(large, small)`` pair.

    Part counts are powers of two, so each part of the larger set maps to one part of the smaller.
    """
    tag_parts = (
        join_aggregate(tags, sizes, ["cik"])
        .groupBy("cik", pmod("tag", "parts").alias("part"))
        .agg(collect_list("tag").alias("tags"))
    )
    size_structs = sizes.select("cik", struct("tag_count", "parts", "cik"))
    large, small = col("large"), col("small")
    shared_count = F.sum(size(array_intersect("tags", "small_tags")))
    return (
        pairs.join(size_structs.toDF("cik", "one"), "cik")
        .join(size_structs.toDF("other", "two"), "other")
        .select(
            greatest("one", "two").alias("large"), least("one", "two").alias("small")
        )
        .distinct()
        .withColumn("cik", large.cik)
        .join(tag_parts, "cik")
        .withColumns({"cik": small.cik, "part": pmod("part", small.parts)})
        .join(tag_parts.toDF("cik", "part", "small_tags"), ["cik", "part"], "left")
        .withColumn("small_tags", coalesce("small_tags", array()))
        .groupBy("large", "small")
        .agg(
            (shared_count / (large.tag_count + small.tag_count - shared_count)).alias(
                "similarity"
            )
        )
    )


def nearest_peers(
    company_tags: DataFrame,
    orderings: int = NUM_ORDERINGS,
    reach: int = NEIGHBOUR_WINDOW_SIZE,
    tags_per_part: int = TAGS_PER_PART,
) -> DataFrame:
    """Find a close peer per company from ``(cik, tag)`` rows, with their exact Jaccard similarity."""
    hashed_tags = company_tags.select("cik", xxhash64("tag").alias("tag"))
    tags = materialize(hashed_tags.distinct(), "company-tags")
    num_parts = F.pow(2, ceil(log2(ceil(count("*") / tags_per_part)))).cast("long")
    count_exprs = count("*").alias("tag_count"), num_parts.alias("parts")
    sizes = materialize(tags.groupBy("cik").agg(*count_exprs), "tag-counts")
    symmetric_pairs = stack(lit(2), "large.cik", "small.cik", "small.cik", "large.cik")
    best_peers = (
        _compute_jaccard(_find_candidate_pairs(tags, orderings, reach), tags, sizes)
        .select(symmetric_pairs.alias("cik", "peer_cik"), "similarity")
        .groupBy("cik")
        .agg(F.max(struct("similarity", "peer_cik")).alias("best"))
    )
    return sizes.join(best_peers, "cik", "left").select(
        "cik", "best.peer_cik", "best.similarity"
    )
