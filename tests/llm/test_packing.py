"""Tests for sequence packing: lossless round trip of token IDs and neighbour selection."""

import json
import math
import os
import tracemalloc
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quarterbook.llm import packing, tokens
from quarterbook.llm.bm25 import (
    TERM_BITS,
    InvertedIndex,
    CorpusStatistics,
    compute_corpus_statistics,
    count_terms,
    build_query_index,
)
from quarterbook.llm.frames import text_bytes
from quarterbook.llm.packing import DEFAULT_TOKENIZER, pack_documents
from quarterbook.llm.tables import read_table
from quarterbook.llm.tokens import Encoder
from quarterbook.sources import storage
from tests.llm.corpus import documents, random_text

FRAGMENTS = [
    *" \n\t.,'sa1É€\u00a0\u2003\u3000\x1c\x85中😀",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
]


def read_tokenizer_definition(name):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(read_tokenizer_definition(DEFAULT_TOKENIZER))


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_caching_encoder_matches_reference_tokenizer(name):
    reference = Tokenizer.from_str(read_tokenizer_definition(name))
    encoder = Encoder(read_tokenizer_definition(name))

    @settings(max_examples=400, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), max_size=5
        )
    )
    def assert_ids_match(texts):
        actual = [
            ids.tolist() for ids in encoder.encode([text.encode() for text in texts])
        ]
        assert actual == [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_ids_match()


def assert_same_ids(definition, texts):
    reference = Tokenizer.from_str(definition)
    encoder = Encoder(definition)
    for text in texts:
        (actual,) = encoder.encode([text.encode()])
        assert actual.tolist() == reference.encode(text, add_special_tokens=False).ids


def test_encodes_multilingual_words_beyond_cache_capacity(monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 500)
    chars = [chr(code_point) for code_point in range(0x500)]
    texts = [
        " ".join(template.format(c) for c in chars)
        for template in ("{0}", "{0}a{0}", "it{0}s")
    ]
    assert_same_ids(read_tokenizer_definition(DEFAULT_TOKENIZER), texts * 2)


@pytest.mark.parametrize(
    ("pair", "place"),
    [(("Ġof", "Ġthe"), 50_000), (("Ġt", "heq"), 50_000), (("Ġ", "z" * 3), 0)],
    ids=["across_words", "never_reached", "out_of_order"],
)
def test_encoder_handles_unusual_bpe_merges(pair, place):
    definition = json.loads(
        Tokenizer.from_str(read_tokenizer_definition(DEFAULT_TOKENIZER)).to_str()
    )
    vocabulary = definition["model"]["vocab"]
    for token in (*pair, "".join(pair)):
        vocabulary.setdefault(token, len(vocabulary))
    definition["model"]["merges"].insert(place, pair)
    assert_same_ids(json.dumps(definition), ["one of the theq zzz words"])


def validate_and_group_pieces(pieces, rows, tokenizer, window):
    """Assert that the pieces are contiguous and reconstruct the documents; group them by sequence."""
    expected = Counter()
    actual = Counter()
    sequences = defaultdict(list)
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.update(
            (doc_id, len(ids), *indexed_id) for indexed_id in enumerate(ids)
        )
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        actual.update(
            (piece.doc_id, piece.doc_tokens, *indexed_id)
            for indexed_id in enumerate(ids, piece.start)
        )
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        assert 0 < len(ids) == piece.length <= window - piece.offset
        sequences[piece.sequence_id].append(piece)
    assert actual == expected
    return list(sequences.values())


def test_packs_sample_documents_across_shards(spark, small_dir, tokenizer):
    docs = (
        read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .filter("doc_id < 300")
    )
    pieces = pack_documents(docs, shard_bytes=300_000).collect()
    sequences = validate_and_group_pieces(pieces, docs.collect(), tokenizer, 1024)
    assert sum(piece.length for piece in pieces) > 0.98 * 1024 * len(sequences)


def test_packs_edge_cases_and_shard_of_duplicates(spark, tokenizer):
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, "no id"),
        (4, random_text(1, 30_000)),
        (4, "same id"),
    ]
    rows += [(5, "the same row again")] * 200
    pieces = pack_documents(
        documents(spark, rows), window=64, shard_bytes=5000
    ).collect()
    validate_and_group_pieces(pieces, rows, tokenizer, 64)


def test_packs_same_topic_documents_together(spark, tokenizer):
    rows = [
        (n, random_text(n, 12, 15).replace("w", "abcdef"[n % 6])) for n in range(240)
    ]
    pieces = pack_documents(documents(spark, rows), window=128).collect()
    sequences = validate_and_group_pieces(pieces, rows, tokenizer, 128)
    assert (
        sum(len({piece.doc_id % 6 for piece in sequence}) > 1 for sequence in sequences)
        <= 6
    )


def brute_force_bm25_scores(texts):
    """Return the pairwise BM25 score matrix, with one row per query text."""
    terms = sorted({term for text in texts for term in text.split()})
    counters = [Counter(text.split()) for text in texts]
    counts = np.array([[counter[term] for term in terms] for counter in counters])
    doc_freq = (counts > 0).sum(axis=0)
    lengths = counts.sum(axis=1, keepdims=True)
    idf = np.log(1 + (len(texts) - doc_freq + 0.5) / (doc_freq + 0.5))
    weights = idf * counts * 2.2 / (counts + 0.3 + 0.9 * lengths / lengths.mean())
    return (counts > 0) @ weights.T


def assert_packs_best_matches(spark, tokenizer, texts):
    rows = list(enumerate(texts))
    scores = brute_force_bm25_scores(texts)
    pieces = pack_documents(
        documents(spark, rows), window=128, shard_bytes=4000
    ).collect()
    unused = np.ones(len(texts), bool)
    is_best_match = []
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        if piece.offset == 0:
            seed_scores = scores[piece.doc_id]
        else:
            is_best_match.append(
                seed_scores[piece.doc_id] >= seed_scores[unused].max(initial=0) - 1e-4
            )
        unused[piece.doc_id] = False
    assert np.mean(is_best_match) == 1
    sequences = validate_and_group_pieces(pieces, rows, tokenizer, 128)
    assert len(sequences) == math.ceil(sum(piece.length for piece in pieces) / 128)


def test_seeds_select_best_unused_documents_across_shards(spark, tokenizer):
    assert_packs_best_matches(
        spark, tokenizer, [random_text(n, 3 + n % 70, 150) for n in range(400)]
    )


def test_repeats_search_when_seed_candidates_are_exhausted(
    spark, tokenizer, monkeypatch
):
    monkeypatch.setattr(packing, "_BLOCK_HITS", 400)
    texts = ["w1 w2 w3"] * 45 + [random_text(n, 3 + 2 * n, 150) for n in range(45)]
    assert_packs_best_matches(spark, tokenizer, texts)


def test_shard_scores_use_corpus_wide_statistics(spark):
    texts = [random_text(n, 3 + n, 25) for n in range(30)]
    statistics = compute_corpus_statistics(
        documents(spark, enumerate(texts)).select(text_bytes())
    )
    counts = [Counter(text.split()) for text in texts]
    mean_length = sum(doc_counts.total() for doc_counts in counts) / len(texts)

    def bm25_weight(term, doc_counts):
        doc_freq = sum(term in other_counts for other_counts in counts)
        idf = math.log(1 + (len(texts) - doc_freq + 0.5) / (doc_freq + 0.5))
        return (
            idf
            * doc_counts[term]
            * 2.2
            / (doc_counts[term] + 0.3 + 0.9 * doc_counts.total() / mean_length)
        )

    index = InvertedIndex([text.encode() for text in texts[:10]], statistics)
    expected = [
        sum(bm25_weight(term, doc_counts) for term in counts[7])
        for doc_counts in counts[:10]
    ]
    assert index.scores(7) == pytest.approx(expected, rel=1e-5)


def test_handles_empty_input_and_all_null_text(spark):
    assert pack_documents(documents(spark, [])).isEmpty()
    assert pack_documents(documents(spark, [(1, None), (2, None)])).count() == 2


def test_search_memory_is_bounded_for_duplicates_with_rare_terms():
    counts = count_terms([random_text(1, 100).encode()] * 500)
    frequencies = np.bincount(counts.term, minlength=1 << TERM_BITS).astype(np.float32)
    statistics = CorpusStatistics(frequencies, docs=100_000, words=10_000_000, size=0)
    index = InvertedIndex(counts, statistics)
    first_doc_mask = counts.doc == 0
    tracemalloc.start()
    try:
        scores = index.search([counts.term[first_doc_mask]] * 256)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 32 << 20
    assert np.allclose(
        scores, statistics.weights(counts)[first_doc_mask].sum(), rtol=1e-4
    )


def test_short_candidate_lists_keep_best_matches_for_rare_terms(
    spark, tokenizer, monkeypatch
):
    monkeypatch.setattr(packing, "_BLOCK_HITS", 400)
    assert_packs_best_matches(
        spark, tokenizer, [random_text(n, 3 + n % 9, 150) for n in range(150)]
    )


def test_seed_blocks_leave_no_intermediate_tables(
    spark, tokenizer, monkeypatch, tmp_path
):
    monkeypatch.setattr(packing, "_BLOCK_SEEDS", 4)
    monkeypatch.setattr(storage, "_checkpoint_root", lambda _: str(tmp_path))
    rows = [(n, random_text(n, 20, 150)) for n in range(16)]
    validate_and_group_pieces(
        pack_documents(documents(spark, rows), window=128).collect(),
        rows,
        tokenizer,
        128,
    )
    tables = [
        path.name.partition("-")[0] for path in (tmp_path / "quarterbook").iterdir()
    ]
    assert sorted(tables) == ["encoded", "pieces"]


def make_large_corpus_stats(counts):
    """Build statistics for a corpus so large that only terms in over 40 texts count as common."""
    frequencies = np.bincount(counts.term, minlength=1 << TERM_BITS).astype(np.float32)
    return CorpusStatistics(frequencies, docs=640, words=10_000, size=0)


def test_shard_index_does_not_allocate_full_term_table():
    counts = count_terms([random_text(n, 30, 150).encode() for n in range(20)])
    statistics = make_large_corpus_stats(counts)
    queries = build_query_index(
        [counts.term[counts.doc == n] for n in range(20)], statistics.common_terms()
    )
    tracemalloc.start()
    try:
        scores = InvertedIndex(counts, statistics).search(queries)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 1 << TERM_BITS
    assert scores.argmax(axis=0).tolist() == list(range(20))


@pytest.mark.parametrize("count", [1, 16, 255, 256, 257])
def test_search_sums_shared_term_weights_for_any_query_count(count):
    counts = count_terms([random_text(n, n % 60, 150).encode() for n in range(240)])
    statistics = make_large_corpus_stats(counts)
    queries = [counts.term[counts.doc == n % 240] for n in range(count)]
    weights = statistics.weights(counts)
    expected = [
        np.bincount(counts.doc, weights * np.isin(counts.term, query))
        for query in queries
    ]
    actual = InvertedIndex(counts, statistics).search(queries)
    np.testing.assert_allclose(actual, expected, rtol=1e-5)


def test_encoded_documents_are_compressed_in_small_row_groups(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(storage, "_checkpoint_root", lambda _: str(tmp_path))
    pack_documents(documents(spark, [(n, random_text(n, 3000)) for n in range(1200)]))
    files = [
        pq.read_metadata(path)
        for path in tmp_path.glob("quarterbook/encoded-*/*.parquet")
    ]
    row_groups = [
        file.row_group(i) for file in files for i in range(file.num_row_groups)
    ]
    compressed_sizes = [
        sum(group.column(i).total_compressed_size for i in range(6))
        for group in row_groups
    ]
    assert len(row_groups) > len(files)
    assert sum(compressed_sizes) < 0.45 * sum(
        group.total_byte_size for group in row_groups
    )
