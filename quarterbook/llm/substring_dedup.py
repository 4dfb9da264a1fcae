"""Substring deduplication: remove passages seen in an earlier document, using iterative doubling.

A long window can only be a duplicate if the shorter windows inside it are. Each full window is
therefore represented by an *anchor*, initially its short sub-window with the minimum hash
(winnowing; Schleimer, Wilkerson and Aiken, 2003). If an anchor appears in no other document, its
full windows are pruned. The remaining anchors are doubled in length and compared again, until none
remain or they reach the full window size. Identical windows select and extend their anchors
identically, so no duplicate is missed. Adjacent windows share an anchor, so the first level
shuffles one row per twenty words.

In an anchor row, the window at ``start`` with hash ``anchor`` represents the full windows that
start at word positions ``first`` through ``last`` of document ``key``.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    posexplode,
    struct,
    when,
    xxhash64,
)

from quarterbook.llm.frames import (
    document_key,
    with_document_key,
    stored,
    text_bytes,
    flatten_row,
)
from quarterbook.llm.words import (
    VERBATIM,
    TokenizedTexts,
    merge_spans,
    counts_to_offsets,
    concat_ranges,
    iter_row_chunks,
    find_runs,
    split_words,
    window_hashes,
)
from quarterbook.operators.skew import join_aggregate

_ANCHORS_SCHEMA = "key binary, doc_id long, first int, last int, anchor long, start int"
_SEGMENTS_SCHEMA = (
    "key binary, doc_id long, first int, last int, anchor long, windows array<long>"
)
_RESULT_SCHEMA = "text binary, n_words long, n_removed long, spans array<struct<start: int, end: int>>"
_RESULT_ARROW_TYPE = pa.struct(
    {
        "text": pa.binary(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
    }
)

Batches = Iterable[pa.RecordBatch]


def level_lengths(window: int, shortest: int) -> list[int]:
    """Return the length compared at each level up to ``window``, each half the next, rounded up."""
    lengths = [(window + 1) // 2, window]
    while lengths[0] > 1 and (lengths[0] + 1) // 2 >= shortest:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each sliding window of ``width`` hashes."""
    minima = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima, np.roll(minima, -step))
        covered += step
    return minima.astype(np.uint32).astype(np.int64)


def _rows(
    docs: pa.RecordBatch, words: TokenizedTexts, first: np.ndarray, last: np.ndarray
) -> dict[str, pa.Array | np.ndarray]:
    """Build the leading columns for runs of windows, with document-relative word positions."""
    doc_idx = words.owners(first)
    return {
        "key": docs["key"].take(doc_idx),
        "doc_id": docs["doc_id"].take(doc_idx),
        "first": (first - words.bounds[doc_idx]).astype(np.int32),
        "last": (last - words.bounds[doc_idx]).astype(np.int32),
    }


def _build_anchor_batch(
    docs: pa.RecordBatch,
    words: TokenizedTexts,
    hashes: np.ndarray,
    runs: Iterable[np.ndarray],
) -> pa.RecordBatch:
    first, last, start = runs
    columns = _rows(docs, words, first, last)
    local_start = columns["first"] + (start - first).astype(np.int32)
    return pa.record_batch(
        columns | {"anchor": hashes[start].view(np.int64), "start": local_start}
    )


def _flatten_anchors(docs: pa.RecordBatch, words: TokenizedTexts) -> list[np.ndarray]:
    """Return the anchors' ``first``, ``last`` and ``start`` as batch-relative word positions."""
    doc_offsets = np.repeat(
        words.bounds[:-1], pc.list_value_length(docs["anchors"]).to_numpy()
    )
    return [
        doc_offsets + field.to_numpy() for field in docs["anchors"].flatten().flatten()
    ]


def _choose_anchors(
    batches: Batches, length: int, window: int
) -> Iterator[pa.RecordBatch]:
    for docs in iter_row_chunks(batches):
        words = split_words(docs["text"].to_pylist(), VERBATIM)
        hashes = window_hashes(words.hashes(), length)
        starts = words.window_starts(window)
        anchors = _sliding_argmin(hashes, window - length + 1)[starts]
        idx, run_lengths = find_runs(anchors)
        yield _build_anchor_batch(
            docs,
            words,
            hashes,
            (starts[idx], starts[idx] + run_lengths - 1, anchors[idx]),
        )


def _extend_anchors(
    batches: Batches, length: int, longer: int, window: int
) -> Iterator[pa.RecordBatch]:
    """Extend each anchor to the right if it still fits in the window, otherwise to the left."""
    for docs in iter_row_chunks(batches):
        words = split_words(docs["text"].to_pylist(), VERBATIM)
        first, last, start = _flatten_anchors(docs, words)
        split_point = start + longer - window
        left_runs = first, np.minimum(last, split_point - 1), start + length - longer
        right_runs = np.maximum(first, split_point), last, start
        runs = np.stack((left_runs, right_runs), axis=2).reshape(3, -1)
        hashes = window_hashes(words.hashes(), longer)
        yield _build_anchor_batch(docs, words, hashes, runs[:, runs[0] <= runs[1]])


def _expand_to_segments(
    batches: Batches, length: int, window: int
) -> Iterator[pa.RecordBatch]:
    """Expand each anchor to its *segment*: all the full windows it represents."""
    for docs in iter_row_chunks(batches):
        words = split_words(docs["text"].to_pylist(), VERBATIM)
        first, last, start = _flatten_anchors(docs, words)
        hashes, counts = words.hashes(), last - first + 1
        full_hashes = window_hashes(hashes, window)[concat_ranges(first, counts)].view(
            np.int64
        )
        segment_columns = {
            "anchor": window_hashes(hashes, length)[start].view(np.int64),
            "windows": pa.ListArray.from_arrays(counts_to_offsets(counts), full_hashes),
        }
        yield pa.record_batch(_rows(docs, words, first, last) | segment_columns)


def _filter_shared_anchors(anchors: DataFrame) -> DataFrame:
    """Collect each document's anchors that also appear under a different ``doc_id``."""
    flags_df = anchors.groupBy("anchor").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("shared")
    )
    shared_df = join_aggregate(
        anchors, flags_df.filter("shared"), ["anchor"], "left_semi"
    )
    runs = collect_set(struct("first", "last", "start"))
    return shared_df.groupBy("key").agg(runs.alias("anchors"))


def _flag_duplicates(rows: DataFrame) -> DataFrame:
    """Add a ``later`` flag, true if a smaller ``doc_id`` has the same ``anchor`` and ``hash``."""
    id_bounds_df = rows.groupBy("anchor", "hash").agg(
        F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest")
    )
    shared_df = id_bounds_df.filter("earliest < latest").drop("latest")
    joined_df = join_aggregate(rows, shared_df, ["anchor", "hash"], "left")
    is_duplicate = (col("earliest") < col("doc_id")).eqNullSafe(True)
    return joined_df.withColumn("later", is_duplicate).drop("earliest", "hash")


def _resolve_duplicate_segments(segments: DataFrame) -> DataFrame:
    """Find duplicate windows, matching whole segments first so a passage is exploded only once."""
    is_duplicate = col("later")
    flagged_df = _flag_duplicates(segments.withColumn("hash", xxhash64("windows")))
    flagged_df = stored(
        flagged_df.withColumn("windows", when(~is_duplicate, col("windows"))),
        "stretches",
    )
    windows_df = flagged_df.select(
        "*", posexplode("windows").alias("step", "hash")
    ).select(
        "key", "doc_id", "anchor", "hash", (col("first") + col("step")).alias("first")
    )
    duplicates_df = (
        _flag_duplicates(windows_df)
        .filter(is_duplicate)
        .select("key", "first", col("first").alias("last"))
    )
    return duplicates_df.union(
        flagged_df.filter(is_duplicate).select("key", "first", "last")
    )


def _find_duplicate_windows(docs: DataFrame, lengths: list[int]) -> DataFrame:
    """Find runs (``first`` to ``last``) of windows that also appear under a smaller ``doc_id``."""
    window = lengths[-1]
    texts_df = docs.filter(col("doc_id").isNotNull()).select(
        document_key().alias("key"), col("doc_id").cast("long"), text_bytes()
    )
    anchors_df = texts_df.mapInArrow(
        partial(_choose_anchors, length=lengths[0], window=window), _ANCHORS_SCHEMA
    )
    for length, longer in pairwise(lengths):
        shared_df = stored(
            _filter_shared_anchors(stored(anchors_df, "anchors")), "repeated-anchors"
        )
        if shared_df.isEmpty():
            return anchors_df.select("key", "first", "last").limit(0)
        candidates_df = texts_df.join(shared_df, "key")
        if longer < window:
            extend = partial(
                _extend_anchors, length=length, longer=longer, window=window
            )
            anchors_df = candidates_df.mapInArrow(extend, _ANCHORS_SCHEMA)
    expand = partial(_expand_to_segments, length=lengths[-2], window=window)
    return _resolve_duplicate_segments(
        stored(candidates_df.mapInArrow(expand, _SEGMENTS_SCHEMA), "stretches")
    )


def _remove_spans(
    text: bytes,
    words: TokenizedTexts,
    doc_idx: int,
    starts: np.ndarray,
    ends: np.ndarray,
) -> bytes:
    """Remove the given word spans and their trailing whitespace from document ``doc_idx``."""
    doc_slice = slice(*words.bounds[doc_idx : doc_idx + 2])
    byte_offsets = np.append(
        words.starts[doc_slice] - words.offsets[doc_idx], len(text)
    )
    retained_ranges = zip([0, *byte_offsets[ends]], [*byte_offsets[starts], len(text)])
    return b"".join(text[start:end] for start, end in retained_ranges)


def _remove_duplicate_windows(
    texts: pa.Array, duplicate_runs: pa.Array, window: int
) -> pa.Array:
    """Count words and remove duplicate windows per text. The result text is null if unchanged."""
    results = []
    for docs in iter_row_chunks(
        [pa.record_batch({"text": texts, "copied": duplicate_runs})]
    ):
        chunk_texts = docs["text"].to_pylist()
        words = split_words(chunk_texts, VERBATIM)
        for doc_idx, (num_words, runs) in enumerate(
            zip(words.counts().tolist(), docs["copied"])
        ):
            if not runs.is_valid:
                results.append((None, num_words, 0, []))
                continue
            first, last = (field.to_numpy() for field in runs.values.flatten())
            starts, ends = merge_spans(first, last + window)
            text = _remove_spans(chunk_texts[doc_idx], words, doc_idx, starts, ends)
            spans = list(zip(starts.tolist(), ends.tolist()))
            results.append((text, num_words, int((ends - starts).sum()), spans))
    return pa.array(results, _RESULT_ARROW_TYPE)


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, shortest: int = 12
) -> DataFrame:
    """Remove every passage of ``window`` words that also appears in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization, using 64-bit hashes of
    both the window and its anchor. Duplicates are detected on the original input, so the first
    document containing a passage keeps it, and repeats within a single document are retained.
    ``shortest`` is the minimum anchor length; it affects performance but not the result.

    Returns every row with its other columns, the deduplicated ``text``, ``n_words``, ``n_removed``
    and ``removed_spans`` (half-open ranges of zero-based word positions). These overwrite existing
    columns of the same name. Null or empty text is unchanged and has zero words. Rows with the same
    id are not deduplicated against each other, and rows with a null id are excluded from matching.
    Text is never truncated. Empty input produces an empty DataFrame.
    """
    if window < 2 or shortest < 1:
        raise ValueError("window must be at least 2, and shortest at least 1")
    runs_df = _find_duplicate_windows(docs, level_lengths(window, shortest))
    duplicates_df = runs_df.groupBy("key").agg(
        collect_set(struct("first", "last")).alias("copied")
    )
    dedup_udf = arrow_udf(
        lambda texts, runs: _remove_duplicate_windows(texts, runs, window),
        _RESULT_SCHEMA,
    )
    rows = (
        with_document_key(docs)
        .join(stored(duplicates_df, "copied-windows"), "key", "left")
        .withColumn("cut", dedup_udf(text_bytes("row.text"), "copied"))
    )
    output_columns = {
        "text": coalesce(col("cut.text").cast("string"), col("row.text")),
        "n_words": col("cut.n_words"),
        "n_removed": col("cut.n_removed"),
        "removed_spans": col("cut.spans"),
    }
    return flatten_row(rows, output_columns)
