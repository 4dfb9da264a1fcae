"""Exact BM25 retrieval over a full corpus, using batches of its own documents as queries.

The index is sharded by document. Each batch of seed documents is broadcast to every shard, each
task keeps the top-k hits per seed across its shards, and the partial results are merged by seed.
"""

import gc
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, shiftright

from quarterbook.llm.bm25 import (
    InvertedIndex,
    CorpusStatistics,
    TermCounts,
    count_terms,
    build_query_index,
)
from quarterbook.llm.frames import collect_as_arrow
from quarterbook.llm.words import counts_to_offsets

_ENTRY_DTYPE = np.dtype("<u4")
# Number of low bits that ``monotonically_increasing_id`` uses for the row index in a partition.
_ROW_BITS = 33
# A hit packs the score into the high bits and the complement of the document index into the low
# bits, so larger values rank higher.
_NUMBER_MASK = 0xFFFFFFFF
_NO_HIT = -1
_HITS_SCHEMA = "first long, hits binary"
# Number of seeds ranked in one vectorized step.
_SEEDS_BATCH_SIZE = 256
# Maximum number of scores (documents x seeds) per shard. Shards are flushed early at this limit.
_SCORES_BATCH_SIZE = 1 << 22
# Minimum number of bytes that each document counts towards the shard size.
_MIN_BYTES = 256


def term_columns(texts: Sequence[bytes]) -> dict[str, list[bytes]]:
    """Serialize each text's distinct ``terms`` and their ``counts`` for use by ``Corpus``."""
    term_counts = count_terms(texts)
    bounds = np.searchsorted(term_counts.doc, np.arange(1, len(texts)))
    return {
        name: [
            doc_values.tobytes()
            for doc_values in np.split(values.astype(_ENTRY_DTYPE), bounds)
        ]
        for name, values in (("terms", term_counts.term), ("counts", term_counts.count))
    }


def _to_doc_numbers(row_ids: pa.Array, offsets: np.ndarray) -> np.ndarray:
    partition, row_idx = np.divmod(row_ids.to_numpy(), 1 << _ROW_BITS)
    return offsets[partition] + row_idx


def _iter_shards(
    batches: Iterable[pa.RecordBatch],
    offsets: np.ndarray,
    available_bitmap: np.ndarray,
    shard_bytes: int,
    max_rows: int,
) -> Iterator[list[tuple[int, bytes, bytes]]]:
    """Yield (index, terms, counts) of available documents in shards of about ``shard_bytes``."""
    shard, num_bytes = [], 0
    for batch in batches:
        doc_indices = _to_doc_numbers(batch["place"], offsets)
        available = np.flatnonzero(
            (available_bitmap[doc_indices >> 3] >> (doc_indices & 7)) & 1
        )
        columns = (
            batch[name].take(available).to_pylist() for name in ("terms", "counts")
        )
        for doc_idx, terms, counts in zip(doc_indices[available].tolist(), *columns):
            shard.append((doc_idx, terms, counts))
            num_bytes += _MIN_BYTES + len(terms) + len(counts)
            if num_bytes >= shard_bytes or len(shard) >= max_rows:
                yield shard
                shard, num_bytes = [], 0
    if shard:
        yield shard


def _decode_term_counts(terms: Sequence[bytes], counts: Sequence[bytes]) -> TermCounts:
    doc_idx = np.repeat(
        np.arange(len(terms)), [len(buf) // _ENTRY_DTYPE.itemsize for buf in terms]
    )
    term, count = (
        np.frombuffer(b"".join(col), _ENTRY_DTYPE).astype(np.int64)
        for col in (terms, counts)
    )
    return TermCounts(doc_idx, term, count, np.bincount(doc_idx, count, len(terms)))


def _merge_top_k(hits: np.ndarray, new_hits: np.ndarray) -> np.ndarray:
    """Return the unsorted top k per row across both arrays, where k is the width of ``hits``."""
    combined = np.hstack((hits, new_hits))
    combined.partition(new_hits.shape[1], axis=1)
    return combined[:, new_hits.shape[1] :].copy()


def _select_candidate_hits(
    top_hits: np.ndarray, scores: np.ndarray, complements: np.ndarray
) -> np.ndarray:
    """Return, per row, a superset of the hits that score at least the minimum in ``top_hits``."""
    score_bits = scores.view(np.int32)
    is_candidate = score_bits >= (top_hits.min(axis=1, keepdims=True) >> 32).astype(
        np.int32
    )
    if 4 * np.count_nonzero(is_candidate) > is_candidate.size:
        return np.left_shift(score_bits, 32, dtype=np.int64) | complements
    # Scores are stored in document-major order, so scan them in that order.
    doc_idx, seed_idx = np.divmod(np.flatnonzero(is_candidate.T), len(top_hits))
    counts = np.bincount(seed_idx, minlength=len(top_hits))
    packed = (
        np.left_shift(score_bits[seed_idx, doc_idx], 32, dtype=np.int64)
        | complements[doc_idx]
    )
    seed_order = np.argsort(
        seed_idx.astype(np.min_scalar_type(len(top_hits) - 1)), kind="stable"
    )
    hits = np.full((len(top_hits), counts.max()), _NO_HIT)
    hits[np.arange(counts.max()) < counts[:, None]] = packed[seed_order]
    return hits


def _emit_hit_batches(top_hits: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Yield the hits as record batches, then release memory that an idle worker would retain."""
    for start in list(top_hits):
        yield pa.record_batch(
            {"first": [start], "hits": [top_hits.pop(start).tobytes()]}
        )
    gc.collect()
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _search(
    batches: Iterable[pa.RecordBatch],
    block: Broadcast,
    statistics: Broadcast,
    offsets: np.ndarray,
    depth: int,
    shard_bytes: int,
) -> Iterator[pa.RecordBatch]:
    (seed_terms, available_bitmap), top_hits = block.value, {}
    corpus_stats = CorpusStatistics(*statistics.value)
    queries = build_query_index(seed_terms, corpus_stats.common_terms())
    max_rows = _SCORES_BATCH_SIZE // len(seed_terms)
    for shard in _iter_shards(
        batches, offsets, available_bitmap, shard_bytes, max_rows
    ):
        doc_indices, terms, counts = zip(*shard)
        shard_scores = InvertedIndex(
            _decode_term_counts(terms, counts), corpus_stats
        ).search(queries)
        complements = _NUMBER_MASK - np.array(doc_indices)
        for start in range(0, len(shard_scores), _SEEDS_BATCH_SIZE):
            scores = shard_scores[start : start + _SEEDS_BATCH_SIZE]
            if start not in top_hits:
                top_hits[start] = np.full((len(scores), depth), _NO_HIT)
            top_hits[start] = _merge_top_k(
                top_hits[start],
                _select_candidate_hits(top_hits[start], scores, complements),
            )
    return _emit_hit_batches(top_hits)


def _merge_hit_batches(
    batches: Iterable[pa.RecordBatch], depth: int
) -> dict[int, np.ndarray]:
    top_hits = {}
    for batch in batches:
        for start, packed in zip(batch["first"].to_pylist(), batch["hits"]):
            hits = np.frombuffer(packed.as_py(), np.int64).reshape(-1, depth)
            top_hits[start] = (
                _merge_top_k(top_hits[start], hits) if start in top_hits else hits
            )
    return top_hits


class Corpus:
    """A searchable set of materialized documents, indexed from 0 in ``place`` order.

    Each row needs a ``place`` row id from ``monotonically_increasing_id`` and the ``term_columns``.
    """

    def __init__(
        self, rows: DataFrame, statistics: CorpusStatistics, shard_bytes: int
    ) -> None:
        if statistics.docs > _NUMBER_MASK:
            raise ValueError("a corpus must have fewer than 2**32 documents")
        self._rows, self._shard_bytes = rows, shard_bytes
        # Broadcast a plain tuple, since executors may be unable to import the class to unpickle it.
        self._statistics = rows.sparkSession.sparkContext.broadcast(tuple(statistics))
        sizes = dict(rows.groupBy(shiftright("place", _ROW_BITS)).count().collect())
        self._offsets = counts_to_offsets(
            [sizes.get(i, 0) for i in range(max(sizes, default=0) + 1)]
        )

    def places(self, doc_indices: np.ndarray) -> np.ndarray:
        """Convert document indices to their ``place`` row ids."""
        partition = np.searchsorted(self._offsets, doc_indices, "right") - 1
        return (partition << _ROW_BITS) + doc_indices - self._offsets[partition]

    def _queries(self, seeds: np.ndarray) -> list[np.ndarray]:
        row_ids = pa.array(self.places(seeds))
        seeds_df = self._rows.sparkSession.createDataFrame(pa.table({"place": row_ids}))
        matched = (
            self._rows.join(broadcast(seeds_df), "place")
            .select("place", "terms")
            .toArrow()
        )
        terms = matched["terms"].take(pc.index_in(row_ids, matched["place"]))
        return [np.frombuffer(buf, _ENTRY_DTYPE) for buf in terms.to_pylist()]

    def neighbours(
        self, seeds: np.ndarray, available: np.ndarray, depth: int
    ) -> np.ndarray:
        """Return one row per seed with its top ``depth`` available documents, by descending score.

        ``available`` is a boolean mask that must select at least ``depth`` documents. Ties are
        broken by the smaller document index.
        """
        sc = self._rows.sparkSession.sparkContext
        block = sc.broadcast(
            (self._queries(seeds), np.packbits(available, bitorder="little"))
        )
        search = partial(
            _search,
            block=block,
            statistics=self._statistics,
            offsets=self._offsets,
            depth=depth,
            shard_bytes=self._shard_bytes,
        )
        hits_df = (
            self._rows.select("place", "terms", "counts")
            .coalesce(sc.defaultParallelism)
            .mapInArrow(search, _HITS_SCHEMA)
            .repartition("first")
            .mapInArrow(
                lambda batches: _emit_hit_batches(_merge_hit_batches(batches, depth)),
                _HITS_SCHEMA,
            )
        )
        top_hits = _merge_hit_batches(collect_as_arrow(hits_df).to_batches(), depth)
        block.destroy()
        hits = np.sort(
            np.vstack([top_hits[start] for start in sorted(top_hits)]), axis=1
        )[:, ::-1]
        return _NUMBER_MASK - (hits & _NUMBER_MASK)
