"""Detect benchmark passages in documents using word-level Wu-Manber search.

See Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching" (1994). The patterns are sliding
windows of benchmark words. For the block of words at a cursor, a shift table gives how far the
cursor can advance without skipping the end of a pattern. When the shift is zero, the block's hash
selects a bucket of patterns, the prefix hash filters it, and the remaining candidates are compared
byte for byte. Each text chunk is scanned by many vectorized cursors. Documents are never shuffled.

Tasks extract the windows and build the pattern tables in shards of bounded size. The shards are
written to shared storage, and search tasks load them one at a time.
"""

import math
import pickle
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, arrow_udf, col, lit, struct

from quarterbook.llm.frames import stored, text_bytes, flatten_row
from quarterbook.llm.words import (
    NORMALIZED,
    CHUNK_BYTES,
    TokenizedTexts,
    combine,
    merge_spans,
    concat_ranges,
    iter_row_chunks,
    split_words,
    iter_text_chunks,
)
from quarterbook.sources.file_tasks import resolve_filesystem
from quarterbook.sources.storage import list_names, qualify_path, new_scratch_path

_MATCHES_SCHEMA = (
    "n_words long, spans array<struct<start: int, end: int>>, item_ids array<string>"
)
_MATCHES_ARROW_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
        "item_ids": pa.list_(pa.string()),
    }
)

_BENCHMARK_SCHEMA = "item_id string, text binary"
_BENCHMARK_ARROW_SCHEMA = pa.schema({"item_id": pa.string(), "text": pa.binary()})

_BLOCK_WORDS = 2
_WORDS_PER_CURSOR = 128

BenchmarkItem = tuple[str | None, bytes]


def _hash_windows_at(
    hashes: np.ndarray, starts: np.ndarray, num_words: int
) -> np.ndarray:
    """Hash the window of ``num_words`` words at each start position."""
    result = np.zeros(len(starts), np.uint64)
    for offset in range(num_words):
        result = combine(result, hashes[starts + offset])
    return result


class PatternTable:
    """Shift table and suffix buckets for patterns of one length.

    Each length has its own table, since a single short pattern would shorten every shift.
    """

    def __init__(self, length: int, items_by_pattern: dict[bytes, list[str]]) -> None:
        self.length = length
        self.block = min(_BLOCK_WORDS, length)
        patterns = list(items_by_pattern)
        hashes = split_words(patterns, NORMALIZED).hashes()
        starts = np.arange(len(patterns)) * length
        self.bits = (8 * len(hashes)).bit_length()
        prefix_len = length - self.block
        self.shifts = np.full(
            1 << self.bits, prefix_len + 1, np.min_scalar_type(length)
        )
        for offset in range(prefix_len + 1):
            self.shifts[self._slots(hashes, starts + offset)] = prefix_len - offset
        keys = self._keys(hashes, starts)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.patterns = [patterns[i] for i in order]
        self.items = [tuple(items_by_pattern[pattern]) for pattern in self.patterns]

    @classmethod
    def restored(cls, state: dict) -> "PatternTable":
        """Rebuild a table from its ``vars``, since executors may be unable to import the class."""
        table = cls.__new__(cls)
        vars(table).update(state)
        return table

    def _slots(self, hashes: np.ndarray, block_starts: np.ndarray) -> np.ndarray:
        return _hash_windows_at(hashes, block_starts, self.block) >> (64 - self.bits)

    def _keys(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Pack each window's suffix bucket (high bits) and prefix hash (low bits) into a key."""
        prefix_len = self.length - self.block
        bucket = self._slots(hashes, starts + prefix_len) << (64 - self.bits)
        return bucket | (_hash_windows_at(hashes, starts, prefix_len) >> self.bits)

    def stops(self, hashes: np.ndarray) -> np.ndarray:
        """Return the start positions of candidate windows not ruled out by the shift table."""
        num_windows = len(hashes) - self.length + 1
        cursors = np.arange(0, num_windows, _WORDS_PER_CURSOR)
        limits = np.minimum(cursors + _WORDS_PER_CURSOR, num_windows)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[
                self._slots(hashes, cursors + self.length - self.block)
            ]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(candidates)

    def occurrences(
        self, words: TokenizedTexts, hashes: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (document index, start word offset, pattern index) for every match."""
        starts = self.stops(hashes)
        starts = starts[words.owners(starts) == words.owners(starts + self.length - 1)]
        keys = self._keys(hashes, starts)
        key_starts = np.searchsorted(self.keys, keys)
        key_counts = np.searchsorted(self.keys, keys, "right") - key_starts
        starts = np.repeat(starts, key_counts)
        doc_indices = words.owners(starts)
        candidates = np.stack(
            (
                doc_indices,
                starts - words.bounds[doc_indices],
                concat_ranges(key_starts, key_counts),
                words.starts[starts],
                words.ends[starts + self.length - 1],
            )
        )
        for doc_idx, start, pattern_idx, byte_start, byte_end in candidates.T.tolist():
            if (
                b" ".join(words.data[byte_start:byte_end].split())
                == self.patterns[pattern_idx]
            ):
                yield doc_idx, start, pattern_idx


def _iter_windows(text: bytes, window: int) -> Iterator[list[bytes]]:
    words = text.translate(NORMALIZED).split()
    length = min(window, len(words))
    for start in range(len(words) - length + 1 if words else 0):
        yield words[start : start + length]


def pattern_tables(
    items: Iterable[BenchmarkItem], window: int, part_bytes: int
) -> Iterator[list[PatternTable]]:
    """Yield tables for the items' windows in one or more shards of up to about ``part_bytes``."""
    by_length, size = defaultdict(dict), 0
    for item_id, text in items:
        for words in _iter_windows(text, window):
            if size >= part_bytes:
                yield [PatternTable(*entry) for entry in by_length.items()]
                by_length, size = defaultdict(dict), 0
            pattern = b" ".join(words)
            item_ids = by_length[len(words)].setdefault(pattern, [])
            if item_id is not None and item_ids[-1:] != [item_id]:
                item_ids.append(item_id)
            size += len(pattern)
    yield [PatternTable(*entry) for entry in by_length.items()]


def _iter_items(batches: Iterable[pa.RecordBatch]) -> Iterator[BenchmarkItem]:
    for rows in iter_row_chunks(batches):
        yield from zip(rows["item_id"].to_pylist(), rows["text"].to_pylist())


def _explode_windows(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Explode benchmark items into one row per sliding window."""
    rows, size = [], 0
    for item_id, text in _iter_items(batches):
        for pattern in map(b" ".join, _iter_windows(text, window)):
            rows.append({"item_id": item_id, "text": pattern})
            size += len(pattern)
            if size >= CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _BENCHMARK_ARROW_SCHEMA)
                rows, size = [], 0
    yield pa.RecordBatch.from_pylist(rows, _BENCHMARK_ARROW_SCHEMA)


def _build_pattern_tables(
    batches: Iterable[pa.RecordBatch], window: int, part_bytes: int
) -> Iterator[pa.RecordBatch]:
    for tables in pattern_tables(_iter_items(batches), window, part_bytes):
        yield pa.record_batch({"tables": [pickle.dumps(list(map(vars, tables)))]})


def _write_pattern_shards(
    benchmark: DataFrame, window: int, part_bytes: int
) -> list[str]:
    """Write pattern tables for the benchmark's distinct windows, and return the shard paths."""
    spark = benchmark.sparkSession
    items = benchmark.select(col("item_id").cast("string"), text_bytes())
    windows = stored(
        items.mapInArrow(
            partial(_explode_windows, window=window), _BENCHMARK_SCHEMA
        ).distinct(),
        "windows",
    )
    total_bytes = windows.agg(F.sum(F.length("text"))).first()[0] or 1
    out_dir = qualify_path(spark, new_scratch_path(spark, "pattern-tables"))
    (
        windows.repartitionByRange(
            math.ceil(total_bytes / part_bytes), "text", "item_id"
        )
        .sortWithinPartitions("text", "item_id")
        # Range partitions are only roughly equal, so split one only if it is well over the target.
        .mapInArrow(
            partial(
                _build_pattern_tables, window=window, part_bytes=part_bytes * 3 // 2
            ),
            "tables binary",
        )
        .write.option("maxRecordsPerFile", 1)
        .parquet(out_dir)
    )
    return [
        f"{out_dir}/{name}"
        for name in list_names(spark, out_dir)
        if name.endswith(".parquet")
    ]


def _read_pattern_shard(shard_path: str) -> list[PatternTable]:
    file_system, path = resolve_filesystem(shard_path)
    with file_system.open_input_file(path) as source:
        rows = pq.ParquetFile(source).read(use_threads=False)
    shards = (pickle.loads(pickled.as_buffer()) for pickled in rows["tables"])
    return [PatternTable.restored(state) for shard in shards for state in shard]


def _match_patterns(
    texts: pa.Array, prior_matches: pa.Array, tables: Sequence[PatternTable]
) -> pa.Array:
    """Match each text against ``tables`` and merge the results with ``prior_matches``."""
    results = prior_matches.to_pylist()
    chunk_offset = 0
    for chunk in iter_text_chunks(texts):
        words = split_words(chunk, NORMALIZED)
        hashes = words.hashes()
        spans, patterns = defaultdict(list), defaultdict(set)
        for table in tables:
            for doc_idx, start, pattern_idx in table.occurrences(words, hashes):
                spans[chunk_offset + doc_idx].append((start, start + table.length))
                patterns[chunk_offset + doc_idx].add((table, pattern_idx))
        for row_idx, num_words in enumerate(words.counts().tolist(), chunk_offset):
            results[row_idx]["n_words"] = num_words
        for row_idx, doc_spans in spans.items():
            result = results[row_idx]
            doc_spans += [(span["start"], span["end"]) for span in result["spans"]]
            merged = zip(*merge_spans(*np.array(doc_spans).T))
            result["spans"] = [{"start": start, "end": end} for start, end in merged]
            items = (
                table.items[pattern_idx] for table, pattern_idx in patterns[row_idx]
            )
            result["item_ids"] = sorted(set(result["item_ids"]).union(*items))
        chunk_offset += len(chunk)
    return pa.array(results, _MATCHES_ARROW_TYPE)


def _build_matches_column(shard_paths: Sequence[str]) -> Column:
    def search(texts: pa.Array) -> pa.Array:
        matches = pa.array(
            [{"n_words": 0, "spans": [], "item_ids": []}] * len(texts),
            _MATCHES_ARROW_TYPE,
        )
        for shard_path in shard_paths:
            matches = _match_patterns(texts, matches, _read_pattern_shard(shard_path))
        return matches

    return arrow_udf(search, _MATCHES_SCHEMA)(text_bytes("row.text"))


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, part_bytes: int = 16 << 20
) -> DataFrame:
    """Flag the spans of each ``text`` that match ``window`` consecutive words of a benchmark item.

    A-Z are lowercased, and text is split on ASCII symbols and whitespace. An item shorter than
    ``window`` forms a single window; an item with no words matches nothing. ``benchmark`` must have
    ``item_id`` and ``text`` columns. Tasks load pattern tables for about ``part_bytes`` of windows
    at a time. Documents are read once, and each batch is searched against every shard in turn.

    Every row, including duplicates, is returned with ``n_words``, ``n_hit``, ``hit_spans``
    (half-open ranges of zero-based word offsets), ``item_ids`` (distinct, sorted strings) and
    ``contaminated``. These replace existing columns of the same name. A null text has no words, and
    long texts are never truncated. An item with a null id still matches but is omitted from
    ``item_ids``. An empty benchmark matches nothing.
    """
    if window < 1:
        raise ValueError("window must be positive")
    matches = _build_matches_column(
        _write_pattern_shards(benchmark, window, part_bytes)
    )
    with_matches = docs.select(struct("*").alias("row")).withColumn("found", matches)
    spans = col("found.spans")
    n_hit = aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    result_columns = {
        "n_words": col("found.n_words"),
        "n_hit": n_hit,
        "hit_spans": spans,
        "item_ids": col("found.item_ids"),
        "contaminated": F.size(spans) > 0,
    }
    return flatten_row(with_matches, result_columns)
