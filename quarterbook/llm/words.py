"""Vectorised word splitting and hashing for batches of texts inside tasks."""

import string
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Tasks process text in chunks of about this size, regardless of Spark's batch size.
CHUNK_BYTES = 1 << 19

_SPACE = ord(" ")
_SYMBOLS = bytes(code for code in range(128) if not chr(code).isalnum())

# Byte translation tables that map every word delimiter to a space.
VERBATIM = bytes.maketrans(b"\t\n\v\f\r", b"     ")
NORMALIZED = bytes.maketrans(
    string.ascii_uppercase.encode() + _SYMBOLS,
    string.ascii_lowercase.encode() + b" " * len(_SYMBOLS),
)

# The constants of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two arrays of hashes element-wise. The result depends on argument order."""
    return mix64(first * _GOLDEN_GAMMA + second)


def counts_to_offsets(counts: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[is_gap[:-1]], ends[is_gap[1:]]


def hash_bytes(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash slices of ``data`` to 64 bits. Requires 7 bytes of padding after the last slice."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_block(positions: np.ndarray, num_bytes: np.ndarray) -> np.ndarray:
        return mix64(uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(num_bytes, 8)])

    hashes = hash_block(starts, lengths) + lengths.astype(np.uint64)
    long_indices = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_indices] - 1) >> 3
    indices = np.repeat(long_indices, extra_blocks)
    offsets = 8 * concat_ranges(1, extra_blocks)
    block_hashes = combine(
        offsets.astype(np.uint64),
        hash_block(starts[indices] + offsets, lengths[indices] - offsets),
    )
    np.add.at(hashes, indices, block_hashes)
    return hashes


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash the window of ``length`` words starting at each word by combining its halves' hashes.

    The value is meaningless where the window would run past the end of its text.
    """
    if length == 1:
        return hashes
    half_hashes = window_hashes(hashes, (length + 1) // 2)
    return combine(half_hashes, np.roll(half_hashes, -(length // 2)))


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts, indexed consecutively across the batch.

    ``data`` holds the translated texts, with text ``i`` starting at ``offsets[i]``. That text spans
    words ``bounds[i]`` to ``bounds[i + 1] - 1``, and word ``j`` is ``data[starts[j]:ends[j]]``.
    """

    data: bytes
    offsets: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_bytes(self.data, self.starts, self.ends - self.starts)

    def owners(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of ``length`` words that fits within one text."""
        return concat_ranges(
            self.bounds[:-1], np.maximum(self.counts() - length + 1, 0)
        )


def split_words(texts: Sequence[bytes], translation_table: bytes) -> TokenizedTexts:
    """Split UTF-8 texts into words using the ``VERBATIM`` or ``NORMALIZED`` translation table."""
    data = b" ".join([b"", *texts, b" " * 7]).translate(translation_table)
    is_word_byte = np.frombuffer(data, np.uint8) != _SPACE
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    starts = boundaries[0::2] + 1
    ends = boundaries[1::2] + 1
    offsets = 1 + counts_to_offsets([len(text) + 1 for text in texts])
    return TokenizedTexts(data, offsets, np.searchsorted(starts, offsets), starts, ends)


def _chunk_ranges(texts: pa.Array) -> Iterator[tuple[int, int]]:
    sizes = pc.binary_length(texts).to_numpy() + 1
    return zip(*find_runs(counts_to_offsets(sizes)[:-1] // CHUNK_BYTES))


def iter_text_chunks(texts: pa.Array) -> Iterator[list[bytes]]:
    """Yield whole texts in chunks of about ``CHUNK_BYTES``. Texts must not be null."""
    for start, count in _chunk_ranges(texts):
        yield texts.slice(start, count).to_pylist()


def iter_row_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield rows in chunks of about ``CHUNK_BYTES`` of ``text``, which must not be null."""
    for batch in batches:
        for start, count in _chunk_ranges(batch["text"]):
            yield batch.slice(start, count)
