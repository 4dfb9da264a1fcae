"""Batch tokenisation inside a task, encoding each distinct word only once."""

import json
from collections.abc import Callable, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from quarterbook.llm.words import hash_bytes, counts_to_offsets

ID_TYPE = np.dtype("<u4")

_REMEMBERED_WORDS = 1_000_000
_REMEMBERED_BYTES = 32
_WORDS_PER_RUN, _RUNS_PER_CALL = 200, 16

# A space followed by Latin or Cyrillic letters, which the pre-tokenizer regex never splits further.
_PLAIN_WORD = "^ [A-Za-zÀ-ÖØ-öø-ɏА-я]+$"

# Byte-level vocabularies map printable bytes to themselves and the rest to code points from U+0100.
_UNPRINTABLE = [
    code for code in range(256) if code == ord(" ") or not chr(code).isprintable()
]
_AS_LATIN_1 = dict(enumerate(_UNPRINTABLE, 0x100))

# The leading UTF-8 bytes of all Unicode whitespace characters.
_WHITE_SPACE_STARTS = b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"
_SURELY_VISIBLE = bytes(code not in _WHITE_SPACE_STARTS for code in range(256))
_ALPHANUMERIC = bytes(bytes([code]).isalnum() for code in range(256))


def _is_plain_byte_level_bpe(definition: dict) -> bool:
    """Check for plain byte-level BPE, which never merges across ``_find_split_offsets`` splits."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        definition["normalizer"] is None
        and "merges" in definition["model"]
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"] or token["rstrip"] or set(token["content"]) & set(" .,")
            for token in definition["added_tokens"]
        )
    )


def _find_split_offsets(data: bytes, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets of text boundaries, spaces before words, and periods or commas after words."""
    codes = np.frombuffer(data, np.uint8)
    is_non_space = np.frombuffer(data.translate(_SURELY_VISIBLE), bool)
    is_alphanumeric = np.frombuffer(data.translate(_ALPHANUMERIC), bool)
    is_split = np.zeros(len(data) + 1, bool)
    is_split[:-2] = (codes[:-1] == ord(" ")) & is_non_space[1:]
    is_split[1:-1] |= is_alphanumeric[:-1] & (
        (codes[1:] == ord(".")) | (codes[1:] == ord(","))
    )
    is_split[text_offsets] = True
    return np.flatnonzero(is_split)


def _to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _from_binary_array(array: pa.Array) -> tuple[pa.Buffer, np.ndarray]:
    """Return the data and offsets, inverting ``_to_binary_array``. The array must not be a slice."""
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(array) + 1)
    return data[: offsets[-1]], offsets


def _hash_words(words: pa.Array) -> pa.Array:
    data, offsets = _from_binary_array(words)
    return pa.array(
        hash_bytes(data.to_pybytes() + bytes(7), offsets[:-1], np.diff(offsets))
    )


def _try_build_tiktoken_encoding(
    tokenizer: Tokenizer, definition: dict
) -> tiktoken.Encoding | None:
    """Build an equivalent tiktoken encoding, or return None if its output could differ.

    tiktoken is faster on plain words. It merges the adjacent pair that forms the token with the
    lowest id, which is equivalent if ids increase in merge order and each token encodes to itself.
    """
    model = definition["model"]
    vocabulary = model["vocab"]
    merged = ["".join(pair) for pair in model["merges"]]
    if (
        any(token["content"].isalpha() for token in definition["added_tokens"])
        or any(vocabulary[prev] >= vocabulary[curr] for prev, curr in pairwise(merged))
        or model["ignore_merges"]
        or any(len(tokenizer.model.tokenize(token)) > 1 for token in merged)
    ):
        return None
    tokens = [*(token for token in vocabulary if len(token) == 1), *merged]
    ranks = {
        token.translate(_AS_LATIN_1).encode("latin-1"): vocabulary[token]
        for token in tokens
    }
    return tiktoken.Encoding(
        "words", pat_str=" [^ ]+", mergeable_ranks=ranks, special_tokens={}
    )


class Encoder:
    """Encodes texts to the same ids as the wrapped tokenizer, without adding special tokens.

    Byte-level BPE spends most of its time on repeated words, so their ids are cached, up to a fixed
    number of words. Other tokenizer types bypass the cache and encode each text directly.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(self._tokenizer.to_str())
        self._by_word = _is_plain_byte_level_bpe(config)
        self._ranks = (
            _try_build_tiktoken_encoding(self._tokenizer, config)
            if self._by_word
            else None
        )
        self._known_hashes = pa.array([], pa.uint64())
        self._known_words = self._known_ids = pa.array([], pa.large_binary())
        sizes = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        for token_id, added_token in self._tokenizer.get_added_tokens_decoder().items():
            sizes[token_id] = len(added_token.content.encode())
        self._token_bytes = np.zeros(max(sizes) + 1, np.int64)
        self._token_bytes[list(sizes)] = list(sizes.values())

    def _ids(self, *texts: bytes) -> np.ndarray:
        decoded = [text.decode() for text in texts]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), ID_TYPE
        )

    def _ids_of_any(self, data: bytes, word_offsets: np.ndarray) -> np.ndarray:
        """Tokenise words in concatenated runs; a space-prefixed word can safely follow any other."""
        starts = word_offsets[:-1]
        is_non_space = np.frombuffer((data + b" ").translate(_SURELY_VISIBLE), bool)
        can_join = (np.frombuffer(data, np.uint8)[starts] == ord(" ")) & is_non_space[
            starts + 1
        ]
        can_join &= np.diff(word_offsets) > 1
        can_join[::_WORDS_PER_RUN] = False
        runs = [
            data[start:end]
            for start, end in pairwise([*starts[~can_join].tolist(), len(data)])
        ]
        batch_starts = range(0, len(runs), _RUNS_PER_CALL)
        return np.concatenate(
            [self._ids(*runs[i : i + _RUNS_PER_CALL]) for i in batch_starts]
        )

    def _ids_of_plain(self, data: bytes, word_offsets: np.ndarray) -> np.ndarray:
        if self._ranks is None:
            return self._ids_of_any(data, word_offsets)
        return np.array(self._ranks.encode_ordinary(data.decode()), ID_TYPE)

    def _learn(self, words: pa.Array, encode_fn: Callable[..., np.ndarray]) -> pa.Array:
        """Encode uncached words and return their ids, caching short words until the cache is full."""
        data, word_offsets = _from_binary_array(words)
        ids = encode_fn(data.to_pybytes(), word_offsets)
        token_offsets = np.searchsorted(
            counts_to_offsets(self._token_bytes[ids]), word_offsets
        )
        encoded = _to_binary_array(ids, token_offsets * ID_TYPE.itemsize)
        free_slots = _REMEMBERED_WORDS - len(self._known_words)
        if len(
            to_cache := np.flatnonzero(np.diff(word_offsets) <= _REMEMBERED_BYTES)[
                :free_slots
            ]
        ):
            short_words = words.take(to_cache)
            self._known_hashes = pa.concat_arrays(
                [self._known_hashes, _hash_words(short_words)]
            )
            self._known_words = pa.concat_arrays([self._known_words, short_words])
            self._known_ids = pa.concat_arrays(
                [self._known_ids, encoded.take(to_cache)]
            )
        return encoded

    def _recall(self, words: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return the indices and token ids of cache hits, matched by hash and verified by value."""
        matches = pc.index_in(self._known_hashes, _hash_words(words))
        cache_slots = pc.indices_nonzero(matches.is_valid())
        indices = matches.drop_null()
        is_hit = pc.equal(self._known_words.take(cache_slots), words.take(indices))
        return indices.filter(is_hit).to_numpy(), self._known_ids.take(
            cache_slots.filter(is_hit)
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each distinct word as bytes, encoding any cache misses."""
        hits, ids = self._recall(words)
        indices, encoded = [hits], [ids]
        misses = np.delete(np.arange(len(words)), hits)
        uncached_words = words.take(misses).cast(pa.large_string())
        is_plain = np.asarray(pc.match_substring_regex(uncached_words, _PLAIN_WORD))
        for subset, encode_fn in (
            (misses[is_plain], self._ids_of_plain),
            (misses[~is_plain], self._ids_of_any),
        ):
            if len(subset):
                indices.append(subset)
                encoded.append(self._learn(words.take(subset), encode_fn))
        order = np.empty(len(words), np.int64)
        order[np.concatenate(indices)] = np.arange(len(words))
        return pa.concat_arrays(encoded).take(order)

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the token ids of each text. Texts must be valid UTF-8."""
        data = b"".join(texts)
        if not self._by_word or not data:
            return [self._ids(text) for text in texts]
        text_offsets = counts_to_offsets(list(map(len, texts)))
        split_offsets = _find_split_offsets(data, text_offsets)
        words = _to_binary_array(data, split_offsets).dictionary_encode()
        ids, offsets = _from_binary_array(
            self._look_up(words.dictionary).take(words.indices)
        )
        token_offsets = (
            offsets[np.searchsorted(split_offsets, text_offsets)] // ID_TYPE.itemsize
        )
        return np.split(np.frombuffer(ids, ID_TYPE), token_offsets[1:-1])
