"""Pack documents into training sequences, grouping related documents together.

Based on Zhao et al., "Analysing the Impact of Sequence Composition on Language Model Pre-Training"
(2024). Each sequence starts with a seed document and is filled with the unused documents that have
the highest BM25 scores for the seed's terms across the whole corpus. When the last document is
split, its remainder becomes a seed. Once unused documents run low, remainders also become
candidates for filling other sequences.

Executors retrieve candidates for one batch of seeds at a time. Each assignment depends on all
previous ones, so the driver then packs sequentially, using only document indices and lengths. A
seed whose candidates were consumed by other seeds is skipped and retried in the next batch.
"""

import math
import os
from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    make_valid_utf8,
    monotonically_increasing_id,
    substring,
    xxhash64,
)

from quarterbook.llm.bm25 import compute_corpus_statistics
from quarterbook.llm.frames import stored, text_bytes
from quarterbook.llm.retrieval import Corpus, term_columns
from quarterbook.llm.tokens import ID_TYPE, Encoder
from quarterbook.llm.words import iter_row_chunks
from quarterbook.sources.storage import new_scratch_path

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_ENCODED = "doc_id long, doc_tokens long, ids binary, terms binary, counts binary"
# The high bytes of token ids and terms are zero, so zstd compresses them well. Scans can only be
# split at row group boundaries, so small row groups balance documents across the search tasks.
_ENCODED_FILES = {"compression": "zstd", "parquet.block.size": str(2 << 20)}
_PIECE = ("place", "start", "length", "sequence_id", "offset")
# Per-batch limits on seeds, total seed tokens and total hits. These only bound memory usage.
_BLOCK_SEEDS = 1 << 13
_BLOCK_TOKENS = 1 << 24
_BLOCK_HITS = 1 << 21

Piece = tuple[int, int, int, int, int]


class _Packer:
    """Greedy packing state: available documents (``free``) and split offsets (``cut``)."""

    def __init__(self, lengths: np.ndarray, window: int) -> None:
        self.lengths, self.window = lengths, window
        self.free = np.ones(len(lengths), bool)
        self.cut: dict[int, int] = {}
        self.unfinished, self.position = len(lengths), 0

    def _left(self, doc: int) -> int:
        return int(self.lengths[doc]) - self.cut.get(doc, 0)

    def _place(self, doc: int) -> Iterator[Piece]:
        """Append a document, deferring any remainder too short to fill the next sequence."""
        remaining = self._left(doc)
        start = self.cut.pop(doc, 0)
        self.free[doc] = False
        while remaining:
            sequence_id, offset = divmod(self.position, self.window)
            length = min(remaining, self.window - offset)
            yield doc, start, length, sequence_id, offset
            start, remaining, self.position = (
                start + length,
                remaining - length,
                self.position + length,
            )
            if 0 < remaining < self.window:
                self.cut[doc] = start
                return
        self.unfinished -= 1

    def _members(self, seed: int, candidates: np.ndarray) -> list[int]:
        """Return the seed and the top available documents to fill its sequence; [] if too few."""
        members, num_tokens = [seed], self._left(seed)
        for doc in map(int, candidates[self.free[candidates] & (candidates != seed)]):
            if num_tokens >= self.window:
                break
            members.append(doc)
            num_tokens += self._left(doc)
        return (
            members
            if num_tokens >= self.window or len(members) == self.unfinished
            else []
        )

    def seeds(self, max_seeds: int) -> np.ndarray:
        """Return the next batch of seeds: split documents first, then unused ones in order."""
        pending = dict.fromkeys(
            [*self.cut, *np.flatnonzero(self.free)[:max_seeds].tolist()]
        )
        seeds = np.array(list(pending)[:max_seeds])
        return seeds[
            : np.searchsorted(np.cumsum(self.lengths[seeds]), _BLOCK_TOKENS) + 1
        ]

    def fill(
        self, candidates_by_seed: dict[int, np.ndarray]
    ) -> tuple[list[Piece], int]:
        """Pack each seed's sequence and return the pieces and the number of seeds to retry."""
        pieces, stalled_seeds = [], set()
        for seed in candidates_by_seed:
            while seed in candidates_by_seed and (self.free[seed] or seed in self.cut):
                if not (members := self._members(seed, candidates_by_seed[seed])):
                    stalled_seeds.add(seed)
                    break
                for doc in members:
                    pieces += self._place(doc)
                seed = members[-1]
        return pieces, len(stalled_seeds)


def fill_sequences(
    lengths: np.ndarray, corpus: Corpus, window: int
) -> Iterator[list[Piece]]:
    """Yield the (document, start, length, sequence, offset) pieces for each batch of seeds."""
    packer = _Packer(lengths, window)
    batch_size = _BLOCK_SEEDS
    while packer.unfinished:
        batch_size = min(
            batch_size, max(packer.unfinished // 8, math.isqrt(_BLOCK_HITS))
        )
        # Every document has at least one token, so window + 1 candidates suffice for a single seed.
        depth = _BLOCK_HITS // batch_size if batch_size > 1 else window + 1
        if packer.free.sum() <= max(depth, len(packer.cut)):
            packer.free[list(packer.cut)] = True
        seeds = packer.seeds(batch_size)
        candidates = corpus.neighbours(
            seeds, packer.free, min(depth, int(packer.free.sum()))
        )
        pieces, num_stalled = packer.fill(dict(zip(seeds.tolist(), candidates)))
        yield pieces
        # When many seeds compete for the same documents, fewer seeds with longer candidate lists
        # make more progress.
        if 2 * num_stalled > len(seeds):
            batch_size = max(batch_size // 2, 1)
        elif 8 * num_stalled < len(seeds):
            batch_size = min(batch_size * 2, _BLOCK_SEEDS)


def _get_encoder(tokenizer: Broadcast) -> Encoder:
    """Return the worker's encoder, cached in the broadcast value for reuse across tasks."""
    if "encoder" not in tokenizer.value:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer.value["encoder"] = Encoder(tokenizer.value["definition"])
    return tokenizer.value["encoder"]


def _encode(
    batches: Iterable[pa.RecordBatch], tokenizer: Broadcast, end_id: int
) -> Iterator[pa.RecordBatch]:
    end_token = np.array([end_id], ID_TYPE).tobytes()
    for docs in iter_row_chunks(batches):
        texts = docs["text"].to_pylist()
        ids = [
            tokens.tobytes() + end_token
            for tokens in _get_encoder(tokenizer).encode(texts)
        ]
        lengths = [len(buf) // ID_TYPE.itemsize for buf in ids]
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "doc_tokens": lengths,
                "ids": ids,
                **term_columns(texts),
            }
        )


def _compute_layout(encoded_df: DataFrame, corpus: Corpus, window: int) -> DataFrame:
    """Compute each piece's position, appending the results to a scratch table batch by batch."""
    spark = encoded_df.sparkSession
    path = new_scratch_path(spark, "pieces")
    sizes = encoded_df.orderBy("place").select(col("doc_tokens").cast("int")).toArrow()
    for pieces in (
        fill_sequences(sizes[0].to_numpy(), corpus, window) if len(sizes) else [[]]
    ):
        doc_idx, *fields = np.array(pieces, np.int64).reshape(-1, len(_PIECE)).T
        batch_df = spark.createDataFrame(
            pa.table([corpus.places(doc_idx), *fields], names=_PIECE)
        )
        batch_df.coalesce(1).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    window: int = 1024,
    *,
    end_id: int = 0,
    shard_bytes: int = 3 << 20,
) -> DataFrame:
    """Tokenize documents and split them into pieces that fill sequences of ``window`` tokens.

    Each document is encoded as the token ids of its ``text``, followed by ``end_id``.
    ``tokenizer_file`` is a ``tokenizers`` JSON file on the driver. It defaults to
    ``DEFAULT_TOKENIZER`` in the directory set by the ``TOKENIZER_DIR`` environment variable. Only
    the last sequence can be partial. Each task indexes about ``shard_bytes`` of postings at a time
    and every seed searches every shard, so the cost is quadratic in the number of documents.

    Returns one row per piece: ``doc_id``; ``start``, the token offset in the document; ``length``;
    ``doc_tokens``; ``sequence_id``, zero-based in packing order; ``offset`` in that sequence; and
    ``ids``, as little-endian unsigned 32-bit integers. Other input columns are ignored.

    Null text is treated as empty and encodes to just ``end_id``. Special token strings in the text
    are encoded as special tokens, which is the tokenizer's default. Duplicate rows and rows with a
    null id are packed like any other, and text is never truncated. Ties are broken by the smaller
    id. Empty input produces an empty DataFrame.
    """
    if window < 1:
        raise ValueError("window must be positive")
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    tokenizer = docs.sparkSession.sparkContext.broadcast(
        {"definition": path.read_text("utf-8")}
    )
    sanitized_df = docs.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    texts_df = sanitized_df.select("doc_id", text_bytes())
    statistics = compute_corpus_statistics(texts_df)
    encoded_df = stored(
        texts_df.orderBy("doc_id", xxhash64("text"))
        .mapInArrow(partial(_encode, tokenizer=tokenizer, end_id=end_id), _ENCODED)
        .withColumn("place", monotonically_increasing_id()),
        "encoded",
        _ENCODED_FILES,
    )
    layout_df = _compute_layout(
        encoded_df, Corpus(encoded_df, statistics, shard_bytes), window
    )
    pieces_df = layout_df.join(
        encoded_df.select("place", "doc_id", "doc_tokens", "ids"), "place"
    )
    byte_offset, num_bytes = (
        col(name) * ID_TYPE.itemsize for name in ("start", "length")
    )
    ids = substring("ids", (byte_offset + 1).cast("int"), num_bytes.cast("int")).alias(
        "ids"
    )
    return pieces_df.select(
        "doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", ids
    )
