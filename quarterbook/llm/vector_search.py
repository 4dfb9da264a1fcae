"""Exact top-k inner product search with vector-approximation files (VA-files).

See Weber, Schek and Blott, "A Quantitative Analysis and Performance Study for Similarity-Search
Methods in High-Dimensional Spaces" (1998). Vectors are hash-partitioned into shards of bounded
size. Each shard's VA-file quantizes every dimension into equal-frequency cells and stores one byte
per component. Scanning these bytes bounds every score; candidates are then scored exactly, highest
upper bound first, until no remaining one can enter the top k. Each task searches one shard for one
block of queries and returns ``k`` rows per query, regardless of ties or duplicate vectors.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

_VA_FILE_SCHEMA = (
    "shard int, ids array<long>, lows binary, highs binary, cells binary, exact binary"
)
_HITS_ARROW_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)

_BOUNDS_BATCH_SIZE = 1 << 20
# Bounds are computed in floating point, so widen them by more than the worst-case rounding error.
_ROUNDING_TOLERANCE = 1e-9
_INT64_LIMITS = np.iinfo(np.int64)


def to_integers(vector: Column, scale: int) -> Column:
    """Convert each component to ``floor(scale * x)``; return null if any is null or not finite."""
    all_finite = forall(vector, lambda x: F.abs(x) < lit(math.inf))
    return when(
        all_finite, transform(vector, lambda x: floor(x.cast("double") * scale))
    )


def _to_matrix(vectors: pa.ChunkedArray, num_dims: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), num_dims), np.int64)
    matrix[np.arange(num_dims) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return matrix


def quantize(
    vectors: np.ndarray, bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each cell's minimum and maximum per dimension, and each component's cell index."""
    num_vectors, num_dims = vectors.shape
    sorted_values = np.sort(vectors, axis=0)
    lows = sorted_values[np.arange(1 << bits) * num_vectors >> bits]
    highs = lows.copy()
    cells = np.empty(vectors.shape, np.uint8)
    for dim in range(num_dims):
        cells[:, dim] = np.searchsorted(lows[:, dim], vectors[:, dim], "right") - 1
    np.maximum.at(highs, (cells, np.arange(num_dims)), vectors)
    return lows, highs, cells


def score_bounds(
    queries: np.ndarray, lows: np.ndarray, highs: np.ndarray, cells: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query, yield the lower and upper score bounds implied by each vector's cells."""
    low, high = (
        np.take_along_axis(edge, cells, axis=0).astype(float) for edge in (lows, highs)
    )
    centre = (low + high) / 2
    radius = (high - low) / 2 + _ROUNDING_TOLERANCE * np.maximum(
        np.abs(low), np.abs(high)
    )
    block_size = max(1, _BOUNDS_BATCH_SIZE // len(cells))
    for start in range(0, len(queries), block_size):
        block = queries[start : start + block_size].astype(float)
        midpoint = block @ centre.T
        margin = np.abs(block) @ radius.T
        yield from zip(
            *np.clip(
                [midpoint - margin, midpoint + margin],
                _INT64_LIMITS.min,
                _INT64_LIMITS.max,
            )
        )


def _exact_scores(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    if (
        np.abs(vectors.astype(float)) @ np.abs(query.astype(float))
    ).max() < _INT64_LIMITS.max / 2:
        return vectors @ query
    bigint_scores = vectors.astype(object) @ query.astype(object)
    return np.clip(bigint_scores, _INT64_LIMITS.min, _INT64_LIMITS.max).astype(np.int64)


def refine_candidates(
    query: np.ndarray,
    vectors: np.ndarray,
    rows: np.ndarray,
    bounds: tuple[np.ndarray, np.ndarray],
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Score ``rows`` exactly until the top ``k`` is certain; return the scored rows and scores.

    Distance is the negated score, so rows are scored in ascending order of distance lower bound.
    Rows that could tie with the k-th result are also scored.
    """
    lower, upper = bounds
    if len(rows) > k:
        rows = rows[upper[rows] >= np.partition(lower[rows], -k)[-k]]
    rows = rows[np.argsort(-upper[rows])]
    scores = np.empty(0, np.int64)
    while (num_scored := len(scores)) < len(rows):
        if num_scored >= k and upper[rows[num_scored]] < np.partition(scores, -k)[-k]:
            break
        next_rows = rows[num_scored : num_scored + max(k, num_scored // 2)]
        scores = np.concatenate((scores, _exact_scores(vectors[next_rows], query)))
    return rows[: len(scores)], scores


def _build_va_file(shard: pa.Table, num_dims: int, bits: int) -> pa.Table:
    vectors = _to_matrix(shard["vector"], num_dims)
    matrices = dict(
        zip(("lows", "highs", "cells", "exact"), (*quantize(vectors, bits), vectors))
    )
    metadata = {"shard": shard["shard"][:1], "ids": [shard["vec_id"].to_numpy()]}
    return pa.table(
        metadata | {name: [matrix.tobytes()] for name, matrix in matrices.items()}
    )


def _search_va_file(
    va_file: pa.Table, block: pa.Table, num_dims: int, k: int
) -> pa.Table:
    if not va_file.num_rows or not block.num_rows:
        return _HITS_ARROW_SCHEMA.empty_table()

    def read_matrix(name: str, dtype: type = np.int64) -> np.ndarray:
        return np.frombuffer(va_file[name][0].as_py(), dtype).reshape(-1, num_dims)

    ids = va_file["ids"][0].values.to_numpy()
    vectors = read_matrix("exact")
    queries = _to_matrix(block["vector"], num_dims)
    all_bounds = score_bounds(
        queries,
        read_matrix("lows"),
        read_matrix("highs"),
        read_matrix("cells", np.uint8),
    )
    hits = []
    for query_id, query, bounds in zip(block["vec_id"].to_numpy(), queries, all_bounds):
        rows, scores = refine_candidates(
            query, vectors, np.flatnonzero(ids != query_id), bounds, k
        )
        top_indices = np.lexsort((ids[rows], ~scores))[:k]
        hits.append(
            (
                np.full(len(top_indices), query_id),
                ids[rows[top_indices]],
                scores[top_indices],
            )
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*hits)], _HITS_ARROW_SCHEMA
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    valid = typed.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )
    return valid.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    bits: int = 6,
    components_per_shard: int = 1 << 20,
    components_per_block: int = 1 << 19,
) -> DataFrame:
    """Return each query's ``k`` largest inner products as ``query_id, rank, vec_id, score``.

    Both inputs have a ``vec_id`` and an integer ``vector``; see ``to_integers``. A query never
    matches the vector with its own id, and ties go to the smaller id. Neither input is collected or
    broadcast.

    Rows with a null id, vector or component are dropped, and other columns are ignored. Rows are
    deduplicated by id, keeping the maximum vector. Shorter vectors are zero-padded, and scores that
    overflow a long are clamped to its range. If either input is empty, the result is empty.
    """
    if k < 1 or not 1 <= bits <= 8:
        raise ValueError("k must be positive, and bits between 1 and 8")
    (num_vectors, max_vector_dims), (num_queries, max_query_dims) = (
        df.agg(count("vector"), F.max(array_size("vector"))).first()
        for df in (vectors, queries)
    )
    num_dims = max(max_vector_dims or 1, max_query_dims or 1)
    num_shards = max(1, math.ceil(num_vectors * num_dims / components_per_shard))
    num_blocks = max(1, math.ceil(num_queries * num_dims / components_per_block))

    def assign_bucket(num_buckets: int) -> Column:
        return pmod(xxhash64("vec_id"), lit(num_buckets)).cast("int")

    def explode_buckets(num_buckets: int) -> Column:
        return explode(sequence(lit(0), lit(num_buckets - 1)))

    va_files = (
        _clean_vectors(vectors)
        .withColumn("shard", assign_bucket(num_shards))
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _build_va_file(shard, num_dims, bits), _VA_FILE_SCHEMA
        )
        .withColumn("block", explode_buckets(num_blocks))
    )
    query_blocks = _clean_vectors(queries).withColumn(
        "block", assign_bucket(num_blocks)
    )
    hits = (
        va_files.groupBy("shard", "block")
        .cogroup(
            query_blocks.withColumn("shard", explode_buckets(num_shards)).groupBy(
                "shard", "block"
            )
        )
        .applyInArrow(
            lambda va_file, block: _search_va_file(va_file, block, num_dims, k),
            "query_id long, vec_id long, score long",
        )
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = hits.withColumn("rank", row_number().over(rank_window))
    return ranked.filter(col("rank") <= k).select("query_id", "rank", "vec_id", "score")
