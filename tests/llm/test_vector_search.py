"""Tests for top-k vector search, checked against a brute-force implementation."""

import math

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from quarterbook.llm.vector_search import (
    quantize,
    refine_candidates,
    score_bounds,
    to_integers,
    top_k,
)
from tests.comparing import assert_rows
from tests.llm.corpus import table, with_conflicting_columns


def make_vectors_df(spark, rows):
    return with_conflicting_columns(
        table(spark, rows, vec_id=pa.int64(), vector=pa.list_(pa.int64()))
    )


def brute_force(vectors, queries, k):
    for query_id, query in queries.items():
        scores = {
            vec_id: max(
                -(2**63), min(2**63 - 1, sum(a * b for a, b in zip(query, vector)))
            )
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        for rank, vec_id in enumerate(
            sorted(scores, key=lambda candidate: (-scores[candidate], candidate))[:k], 1
        ):
            yield query_id, rank, vec_id, scores[vec_id]


@settings(deadline=None)
@given(
    st.integers(0, 10**6),
    st.integers(1, 60),
    st.integers(1, 8),
    st.sampled_from([2, 300]),
)
def test_quantized_bounds_contain_exact_scores(seed, count, bits, max_abs):
    vectors = np.random.default_rng(seed).integers(-max_abs, max_abs, (count, 5))
    for query, (lower, upper) in zip(
        vectors, score_bounds(vectors, *quantize(vectors, bits))
    ):
        assert (lower <= vectors @ query).all() and (vectors @ query <= upper).all()


def test_refinement_reads_few_exact_vectors():
    vectors = np.floor(np.random.default_rng(1).normal(0, 32, (5000, 64))).astype(
        np.int64
    )
    for query, bounds in zip(
        vectors, score_bounds(vectors[:20], *quantize(vectors, 6))
    ):
        rows, scores = refine_candidates(
            query, vectors, np.arange(len(vectors)), bounds, 5
        )
        assert sorted(scores)[-5:] == sorted(vectors @ query)[-5:]
        assert len(rows) < 50


def test_top_k_matches_brute_force_across_shards_and_blocks(spark):
    vectors = dict(
        enumerate(np.random.default_rng(2).integers(-3, 4, (200, 6)).tolist())
    )
    vectors |= {vec_id: [3] * 6 for vec_id in range(200, 300)}
    vectors |= {
        300: [],
        301: [5],
        310: [0] * 6,
        320: [2**62, -(2**62), 1],
        321: [1] * 9,
    }
    invalid_rows = [(None, [9] * 6), (400, None), (410, [9, None])]
    duplicate_id_rows = [(7, vectors[7]), (10, [-9] * 6)]
    df = make_vectors_df(spark, [*vectors.items(), *invalid_rows, *duplicate_id_rows])
    actual = top_k(
        df,
        df.filter("vec_id % 10 = 0"),
        5,
        components_per_shard=500,
        components_per_block=100,
    )
    queries = {vec_id: vector for vec_id, vector in vectors.items() if vec_id % 10 == 0}
    assert_rows(actual, brute_force(vectors, queries, 5))


def test_handles_fewer_than_k_rows(spark):
    two_row_df = make_vectors_df(spark, [(1, [1, 2]), (2, [-3, 1])])
    empty_df = make_vectors_df(spark, [])
    assert_rows(top_k(two_row_df, two_row_df, 5), [(1, 1, 2, -1), (2, 1, 1, -1)])
    assert (
        top_k(empty_df, two_row_df, 5).isEmpty()
        and top_k(two_row_df, empty_df, 5).isEmpty()
    )


def test_to_integers_converts_only_finite_vectors(spark):
    embeddings = [
        [0.5, -0.001],
        [],
        None,
        [1.0, None],
        [math.nan],
        [math.inf],
        [-math.inf],
    ]
    df = table(spark, zip(embeddings), embedding=pa.list_(pa.float32()))
    actual = [row[0] for row in df.select(to_integers(col("embedding"), 256)).collect()]
    assert actual == [[128, -1], [], None, None, None, None, None]
