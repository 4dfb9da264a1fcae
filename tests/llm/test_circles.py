"""Test near-duplicate candidate grouping against an all-pairs comparison."""

from collections import defaultdict
from fractions import Fraction
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from quarterbook.llm.circles import find_candidate_groups, select_prefix_indices
from quarterbook.llm.near_duplicates import gram_sets
from tests.llm.corpus import random_text, table


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=2, max_size=8),
    st.sampled_from([Fraction(1, 3), Fraction(1, 2), Fraction(4, 5), Fraction(1)]),
)
def test_similar_sets_share_a_prefix_token(sets, threshold):
    tokens = np.concatenate([sorted(token_set) for token_set in sets])
    sizes = np.array([len(token_set) for token_set in sets])
    prefix_indices = select_prefix_indices(
        sizes, np.bincount(tokens)[tokens], threshold
    )
    set_ids = np.repeat(np.arange(len(sets)), sizes)[prefix_indices]
    prefixes = [set(tokens[prefix_indices[set_ids == i]]) for i in range(len(sets))]
    for (left, left_prefix), (right, right_prefix) in combinations(
        zip(sets, prefixes), 2
    ):
        if len(left & right) >= threshold * len(left | right):
            assert left_prefix & right_prefix


def compute_circles(spark, texts, num_blocks):
    rows = [(bytes([i]), text.encode(), i % num_blocks) for i, text in enumerate(texts)]
    texts_df = table(spark, rows, key=pa.binary(), text=pa.binary(), block=pa.int64())
    groups = defaultdict(list)
    for key, group_id in find_candidate_groups(
        texts_df, partial(gram_sets, n=5), Fraction(4, 5)
    ).collect():
        groups[bytes(group_id)].append(key[0])
    return sorted(map(sorted, groups.values()))


def test_ignores_boilerplate_and_groups_transitively_across_blocks(spark):
    words = random_text(100, 200).split()
    pages = [f"{random_text(0, 70)} {random_text(seed, 30)}" for seed in range(1, 21)]
    overlapping_texts = [
        " ".join(words[start : start + 100]) for start in range(0, 80, 8)
    ]
    expected = [*([i] for i in range(21)), list(range(21, 31))]
    for num_blocks in (1, 7):
        assert (
            compute_circles(spark, [*pages, "", *overlapping_texts], num_blocks)
            == expected
        )


def test_empty_input(spark):
    assert compute_circles(spark, [], 1) == []
