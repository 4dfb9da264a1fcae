"""Tests for the similarity join, checked against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations
from unittest import mock

import numpy as np
import pyarrow.parquet as pq
import pytest

from quarterbook.llm import near_duplicates
from quarterbook.llm.native_text import tokenize_string
from quarterbook.llm.near_duplicates import (
    band_hashes,
    choose_bands,
    drop_near_duplicates,
    is_near_centroid,
    similarity_classes,
)
from quarterbook.llm.queries import near_duplicate_classes
from tests.comparing import as_tuples, assert_rows
from tests.llm.corpus import CONFLICTING_COLUMNS, documents, random_text


def get_shingles(text):
    words = tokenize_string(text)
    return set(zip(*(words[shift:] for shift in range(5)))) or {tuple(words) or text}


def brute_force(rows):
    """Return (doc ID, representative ID, match count) per row. Rows must be sorted by ID."""
    shingles = {
        i: get_shingles(text) for i, (_, text) in enumerate(rows) if text is not None
    }
    match_counts, roots = [0] * len(rows), list(range(len(rows)))
    for (left, a), (right, b) in combinations(shingles.items(), 2):
        if 9 * len(a & b) >= 4 * (len(a) + len(b)):
            match_counts[left] += 1
            match_counts[right] += 1
            low, high = sorted((roots[left], roots[right]))
            roots = (
                [low if root == high else root for root in roots]
                if low < high
                else roots
            )
    return [(row[0], rows[roots[i]][0], match_counts[i]) for i, row in enumerate(rows)]


def apply_random_edits(seed, text, num_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(3)}"
    return " ".join(words)


def test_choose_bands_maximizes_rows_per_band_at_target_recall():
    assert choose_bands(0.8, 0.999999, 192) == (35, 5)
    assert choose_bands(1.0, 0.99, 16) == (1, 16)
    with pytest.raises(ValueError):
        choose_bands(0.1, 0.999, 8)


def test_band_collision_rate_matches_theory():
    hashes = np.random.default_rng(0).integers(0, 2**64, (400, 100), np.uint64)
    left, right = (
        band_hashes(list(part), 35, 5) for part in (hashes[:, :90], hashes[:, 10:])
    )
    assert (left == right).mean() == pytest.approx(0.8**5, abs=0.02)
    assert (left == right).any(axis=1).all()


@pytest.mark.parametrize("tuning", [{}, {"bucket_docs": 1}], ids=["whole", "divided"])
def test_handles_large_cluster_in_small_blocks_and_edge_cases(spark, tuning):
    base = random_text(1, 120)
    chain = random_text(2, 400).split()
    long_text = random_text(3, 150_000)
    rows = [
        *(
            (doc_id, apply_random_edits(doc_id, base, doc_id % 5))
            for doc_id in range(120)
        ),
        *(
            (200 + step, " ".join(chain[step * 8 : step * 8 + 100]))
            for step in range(30)
        ),
        *(
            (300, random_text(4, 44)),
            (301, random_text(4, 54)),
            (302, random_text(5, 43)),
            (303, random_text(5, 54)),
        ),
        *(
            (310, long_text),
            (311, apply_random_edits(1, long_text, 500)),
            (312, long_text[:500_000]),
        ),
        *(
            (320, "Hello, World"),
            (321, "hello world!"),
            (322, "hello"),
            (323, "?!"),
            (324, "?!"),
        ),
        *((330, ""), (331, ""), (332, None), (333, None), (334, "!?")),
        *(
            (340, random_text(6, 30)),
            (340, random_text(6, 30)),
            (340, random_text(7, 30)),
        ),
        *((None, random_text(7, 30)), (None, random_text(8, 30))),
    ]
    classes = similarity_classes(documents(spark, rows[::-1]), block_docs=16, **tuning)
    assert_rows(classes.drop("is_first"), brute_force(rows))


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(1)])
def test_all_pairs_near_centroid_meet_threshold(threshold):
    centroid = np.arange(50)
    near_centroid = [
        (missing, added)
        for missing in range(50)
        for added in range(50)
        if is_near_centroid(np.arange(missing, 50 + added), centroid, threshold)
    ]
    min_jaccard = min(
        Fraction(50 - a - c, 50 + b + d)
        for a, b in near_centroid
        for c, d in near_centroid
    )
    assert threshold <= min_jaccard < threshold + Fraction(1, 50)


def run_counting_compared_texts(operator, docs, **kwargs):
    """Run the operator with a block size of 16; return its result and the number of texts compared."""
    with mock.patch.object(
        near_duplicates, "_compared", wraps=near_duplicates._compared
    ) as spy:
        result = operator(docs, block_docs=16, **kwargs)
    return result, sum(call.args[0].count() for call in spy.call_args_list)


def test_counts_highly_similar_duplicates_at_linear_cost(spark):
    base = random_text(1, 200)
    rows = [
        (doc_id, apply_random_edits(doc_id, base, 1 if doc_id % 200 else 4))
        for doc_id in range(800)
    ]
    classes, num_compared = run_counting_compared_texts(
        similarity_classes, documents(spark, rows)
    )
    assert_rows(classes.drop("is_first"), brute_force(rows))
    assert num_compared < 2 * len(rows)


def test_drops_moderately_similar_duplicates_at_linear_cost(spark):
    bases = random_text(1, 200), random_text(2, 200)
    rows = [
        (doc_id, apply_random_edits(doc_id, bases[doc_id % 2], 1 + doc_id % 3))
        for doc_id in range(900)
    ]
    rows += [
        (900 + num_edits, apply_random_edits(num_edits, bases[0], num_edits))
        for num_edits in range(4, 10)
    ]
    deduplicated, num_compared = run_counting_compared_texts(
        drop_near_duplicates, documents(spark, rows)
    )
    assert_rows(
        deduplicated.select("doc_id"),
        {(root_id,) for _, root_id, _ in brute_force(rows)},
    )
    assert num_compared < 4 * len(rows)


def test_templated_pages_are_compared_only_with_their_near_duplicates(spark):
    template = random_text(0, 140)
    rows = [
        (doc_id, f"{template} {random_text(doc_id, 60)}") for doc_id in range(1, 601)
    ]
    rows += [
        (1000 + doc_id, apply_random_edits(doc_id, text, 1 + doc_id % 5))
        for doc_id, text in rows[::10]
    ]
    docs = documents(spark, rows)
    classes, num_compared = run_counting_compared_texts(
        similarity_classes, docs, bucket_docs=8
    )
    assert_rows(classes.drop("is_first"), brute_force(rows))
    assert num_compared < len(rows) / 2


def test_sample_documents_match_brute_force(spark, small_dir):
    rows = sorted(
        as_tuples(pq.read_table(f"{small_dir}/documents.parquet").select([0, 1]))
    )
    assert_rows(
        near_duplicate_classes(spark, small_dir).drop("is_first"), brute_force(rows)
    )


def test_keeps_one_row_per_similarity_class(spark):
    text = random_text(1, 100)
    rows = [
        (3, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (4, None),
        (None, "alone"),
    ]
    deduplicated = drop_near_duplicates(documents(spark, rows))
    assert_rows(
        deduplicated,
        [(*rows[i], *["mine"] * len(CONFLICTING_COLUMNS)) for i in (1, 3, 4)],
    )


def test_empty_input_returns_no_rows(spark):
    assert similarity_classes(documents(spark, [])).isEmpty()
