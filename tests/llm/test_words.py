"""Tests for the tokenization, hashing, span and key helpers shared by the operators."""

import re

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from quarterbook.llm.frames import document_key, id_of
from quarterbook.llm.native_text import tokenize_string
from quarterbook.llm.words import (
    NORMALIZED,
    VERBATIM,
    merge_spans,
    split_words,
    window_hashes,
)
from tests.llm.corpus import documents

TEXTS = st.lists(st.text("abAB1é\u00a0\0 \t\n\v.-", max_size=40), max_size=6)


def listed(texts, alphabet):
    words = split_words([text.encode() for text in texts], alphabet)
    tokens = [
        words.data[start:end].decode() for start, end in zip(words.starts, words.ends)
    ]
    return words, [
        tokens[start:end] for start, end in zip(words.bounds, words.bounds[1:])
    ]


@given(TEXTS)
def test_split_words_matches_regex_tokenization(texts):
    assert listed(texts, NORMALIZED)[1] == [tokenize_string(text) for text in texts]
    assert listed(texts, VERBATIM)[1] == [
        re.findall(r"[^\x20\x09-\x0D]+", t) for t in texts
    ]


@given(
    st.lists(st.text("ab\0", min_size=1, max_size=20), max_size=30), st.integers(1, 7)
)
def test_window_hashes_match_iff_windows_are_equal(tokens, length):
    words, _ = listed([" ".join(tokens * 2)], VERBATIM)
    hashes = window_hashes(words.hashes(), length)
    pairs = {
        (hashes[start], *(tokens * 2)[start : start + length])
        for start in words.window_starts(length)
    }
    assert (
        len(pairs)
        == len({pair[0] for pair in pairs})
        == len({pair[1:] for pair in pairs})
    )


@given(st.lists(st.tuples(st.integers(0, 40), st.integers(1, 6)), min_size=1))
def test_merged_spans_preserve_coverage_and_are_not_adjacent(spans):
    starts, lengths = np.array(spans).T
    merged_starts, merged_ends = merge_spans(starts, starts + lengths)
    covered = sorted(
        {pos for start, length in spans for pos in range(start, start + length)}
    )
    assert [
        pos for span in zip(merged_starts, merged_ends) for pos in range(*span)
    ] == covered
    assert (merged_starts[1:] > merged_ends[:-1]).all()


def test_document_keys_preserve_id_order_and_round_trip(spark):
    ids = [-(2**63), -1, 0, 255, 256, 2**63 - 1, None]
    keys = documents(spark, [(doc_id, "x") for doc_id in ids[::-1]]).select(
        document_key().alias("key")
    )
    assert [
        row[0] for row in keys.orderBy("key").select(id_of(col("key"))).collect()
    ] == ids
