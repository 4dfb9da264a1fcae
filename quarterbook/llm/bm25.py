"""BM25 over hashed terms, using corpus-wide statistics and a per-shard inverted index.

See Robertson and Zaragoza, "The Probabilistic Relevance Framework: BM25 and Beyond" (2009).
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbook.llm.words import (
    NORMALIZED,
    counts_to_offsets,
    concat_ranges,
    find_runs,
    split_words,
    iter_text_chunks,
)

# Words are hashed to this many bits, so the statistics stay bounded regardless of corpus size.
TERM_BITS = 20
_NUM_TERMS = 1 << TERM_BITS
# Slots for the corpus totals, stored after the per-term counts.
_DOCS, _WORDS, _BYTES = range(_NUM_TERMS, _NUM_TERMS + 3)
# Each task's counts are shuffled in equal-sized partitions, which are summed in parallel.
_PARTITION_SLOTS = 1024
_NUM_PARTITIONS = _BYTES // _PARTITION_SLOTS + 1
_PARTIAL_COUNTS_SCHEMA = "part long, totals binary"

_K1, _B = 1.2, 0.75
# Terms in more than this fraction of documents use dense rows, which are faster to accumulate.
_DENSE_THRESHOLD = 1 / 16
# Sparse posting lists are gathered in batches of about this many postings to fit the CPU cache.
_POSTINGS_BATCH_SIZE = 1 << 15
# Postings per tile of a sparse list. Each list's last tile is padded with a dummy query.
_TILE_SIZE = 16


class TermCounts(NamedTuple):
    """Term frequencies sorted by ``doc`` and ``term``, plus each document's length in words."""

    doc: np.ndarray
    term: np.ndarray
    count: np.ndarray
    lengths: np.ndarray


def count_terms(texts: Sequence[bytes]) -> TermCounts:
    """Count the hashed terms in each UTF-8 text. Documents are numbered from 0."""
    words = split_words(texts, NORMALIZED)
    keys = np.repeat(np.arange(len(texts)) << TERM_BITS, words.counts())
    keys |= (words.hashes() >> (64 - TERM_BITS)).view(np.int64)
    keys.sort()
    run_starts, counts = find_runs(keys)
    keys = keys[run_starts]
    return TermCounts(
        keys >> TERM_BITS, keys & (_NUM_TERMS - 1), counts, words.counts()
    )


class CorpusStatistics(NamedTuple):
    """Per-term document frequencies and the corpus size in documents, words and bytes."""

    frequencies: np.ndarray
    docs: int
    words: int
    size: int

    def common_terms(self) -> np.ndarray:
        """Return the terms whose posting lists are stored as dense rows, in row order."""
        return np.flatnonzero(self.frequencies > self.docs * _DENSE_THRESHOLD)

    def weights(self, counts: TermCounts) -> np.ndarray:
        """Return the BM25 weight of each (document, term) pair."""
        doc_freq = self.frequencies[counts.term]
        idf = np.log1p((self.docs - doc_freq + 0.5) / (doc_freq + 0.5))
        length_norm = _K1 * (
            1 - _B + _B * counts.lengths * (self.docs / max(self.words, 1))
        )
        return idf * counts.count * (_K1 + 1) / (counts.count + length_norm[counts.doc])


def _partition_counts(totals: np.ndarray) -> Iterator[pa.RecordBatch]:
    by_part = totals.reshape(_NUM_PARTITIONS, _PARTITION_SLOTS)
    parts = np.flatnonzero(by_part.any(axis=1))
    packed = pa.array([by_part[part].tobytes() for part in parts], pa.binary())
    yield pa.record_batch({"part": parts, "totals": packed})


def _sum_partial_counts(partial_counts: Iterable[pa.RecordBatch]) -> np.ndarray:
    totals = np.zeros((_NUM_PARTITIONS, _PARTITION_SLOTS), np.int64)
    for batch in partial_counts:
        for part, packed in zip(batch["part"].to_pylist(), batch["totals"]):
            totals[part] += np.frombuffer(packed.as_py(), np.int64)
    return totals.ravel()


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(_NUM_PARTITIONS * _PARTITION_SLOTS, np.int64)
    for batch in batches:
        for texts in iter_text_chunks(batch["text"]):
            counts = count_terms(texts)
            np.add.at(totals, counts.term, 1)
            totals[[_DOCS, _WORDS, _BYTES]] += (
                len(texts),
                counts.count.sum(),
                sum(map(len, texts)),
            )
    return _partition_counts(totals)


def compute_corpus_statistics(texts: DataFrame) -> CorpusStatistics:
    """Compute document frequencies and corpus totals over the binary ``text`` column."""
    partial_counts = (
        texts.select("text")
        .mapInArrow(_count_document_frequencies, _PARTIAL_COUNTS_SCHEMA)
        .repartition("part")
    )
    summed = partial_counts.mapInArrow(
        lambda batches: _partition_counts(_sum_partial_counts(batches)),
        _PARTIAL_COUNTS_SCHEMA,
    )
    totals = _sum_partial_counts(summed.toArrow().to_batches())
    return CorpusStatistics(
        totals[:_NUM_TERMS].astype(np.float32), *totals[_DOCS : _BYTES + 1].tolist()
    )


def _build_term_lookup(terms: np.ndarray) -> np.ndarray:
    """Map every possible term to its index in ``terms``, or -1 if absent."""
    lookup = np.full(_NUM_TERMS, -1, np.int32)
    lookup[terms] = np.arange(len(terms))
    return lookup


class QueryIndex(NamedTuple):
    """Inverted index from terms to queries, reusable across all shards of a corpus.

    ``lists`` maps each term to its posting list id, or -1. The lowest ids are rows of ``dense``.
    Each remaining list has an entry in ``spans``: its first tile in ``strips`` and its tile count.
    The last query is a dummy used for padding, and its scores should be ignored.
    """

    lists: np.ndarray
    dense: np.ndarray
    spans: np.ndarray
    strips: np.ndarray


def build_query_index(
    queries: Sequence[np.ndarray], common_terms: np.ndarray
) -> QueryIndex:
    """Index queries (arrays of distinct terms), with dense rows for the corpus's common terms."""
    dense_lookup = _build_term_lookup(common_terms)
    padding_id = len(queries)
    postings = []
    dense = np.zeros((padding_id + 1, len(common_terms)), np.float32)
    for query_id, terms in enumerate(queries):
        dense_ids = dense_lookup.take(terms)
        dense[query_id, dense_ids[dense_ids >= 0]] = 1
        postings.append(
            np.left_shift(terms[dense_ids < 0], 32, dtype=np.int64) | query_id
        )
    postings = np.concatenate(postings, dtype="<i8")
    postings.sort()
    query_ids, terms = postings.view("<i4").reshape(-1, 2).T
    starts, lengths = find_runs(terms)
    # The longest lists are read most often, so store them contiguously for cache locality.
    order = np.argsort(-lengths, kind="stable")
    tile_counts = -(-lengths[order] // _TILE_SIZE)
    tile_starts = np.empty(len(order), np.int64)
    tile_starts[order] = counts_to_offsets(tile_counts)[:-1]
    tiles = np.full(
        (tile_counts.sum(), _TILE_SIZE), padding_id, np.min_scalar_type(padding_id)
    )
    tiles.put(concat_ranges(tile_starts * _TILE_SIZE, lengths), query_ids)
    spans = np.column_stack((tile_starts[order], tile_counts)).astype(np.int32)
    return QueryIndex(
        _build_term_lookup(np.append(common_terms, terms[starts[order]])),
        dense.T,
        spans,
        tiles,
    )


class InvertedIndex:
    """Postings for one shard of texts, weighted using corpus-wide statistics.

    A search joins them to the query index on term. The query index is built once for all shards
    and stores no weights, which keeps it small. The shard itself does not need to be sorted.
    """

    def __init__(
        self, texts: Sequence[bytes] | TermCounts, statistics: CorpusStatistics
    ) -> None:
        self._counts = texts if isinstance(texts, TermCounts) else count_terms(texts)
        self._weights = statistics.weights(self._counts).astype(np.float32)
        self._statistics = statistics

    def search(self, queries: Sequence[np.ndarray] | QueryIndex) -> np.ndarray:
        """Return a query-by-text matrix of BM25 scores. Each query is an array of distinct terms.

        Postings are expanded in batches that are not much larger than the query index, no matter
        how many terms the queries share with the texts.
        """
        if not isinstance(queries, QueryIndex):
            queries = build_query_index(queries, self._statistics.common_terms())
        docs, terms, _, lengths = self._counts
        list_ids = queries.lists.take(terms)
        num_dense = len(queries.dense)
        dense_idx = np.flatnonzero((list_ids >= 0) & (list_ids < num_dense))
        sparse_idx = np.flatnonzero(list_ids >= num_dense)
        dense = np.zeros((len(lengths), num_dense), np.float32)
        dense[docs[dense_idx], list_ids[dense_idx]] = self._weights[dense_idx]
        scores = dense @ queries.dense
        tile_starts, tile_counts = queries.spans.take(
            list_ids[sparse_idx] - num_dense, axis=0
        ).T
        weights = self._weights[sparse_idx]
        doc_offsets = np.searchsorted(docs[sparse_idx], np.arange(len(lengths) + 1))
        posting_offsets = counts_to_offsets(tile_counts)[doc_offsets] * _TILE_SIZE
        for doc_start, num_docs in zip(
            *find_runs(posting_offsets[:-1] // _POSTINGS_BATCH_SIZE)
        ):
            doc_end = doc_start + num_docs
            batch = slice(doc_offsets[doc_start], doc_offsets[doc_end])
            query_ids = (
                queries.strips.take(
                    concat_ranges(tile_starts[batch], tile_counts[batch]), 0
                )
                .ravel()
                .astype(np.intp)
            )
            batch_weights = np.repeat(weights[batch], tile_counts[batch] * _TILE_SIZE)
            batch_offsets = (
                posting_offsets[doc_start : doc_end + 1] - posting_offsets[doc_start]
            ).tolist()
            for doc_scores, (start, end) in zip(
                scores[doc_start:doc_end], pairwise(batch_offsets)
            ):
                np.add.at(doc_scores, query_ids[start:end], batch_weights[start:end])
        return scores.T[:-1]

    def scores(self, query_doc: int) -> np.ndarray:
        """Score every text using all terms of the text at index ``query_doc`` as the query."""
        return self.search([self._counts.term[self._counts.doc == query_doc]])[0]
