"""Multi-label toxicity scoring of documents with a chain of linear classifiers.

See Read, Pfahringer, Holmes and Frank, "Classifier Chains for Multi-label Classification" (2011).
Each category's model uses a text's words, stems and dense features, plus the probabilities of the
preceding categories. Training uses out-of-fold probabilities, so later models learn how reliable
they are on unseen text. Scoring requires no shuffle.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    broadcast,
    col,
    lit,
    map_from_arrays,
    xxhash64,
)

from quarterbook.llm.frames import text_bytes
from quarterbook.llm.linear import LinearModel, Postings, fit_logistic, build_postings
from quarterbook.llm.words import (
    NORMALIZED,
    TokenizedTexts,
    hash_bytes,
    mix64,
    counts_to_offsets,
    iter_row_chunks,
    find_runs,
    split_words,
    iter_text_chunks,
)

ClassifierChain = dict[str, LinearModel]

_STEM_BYTES = (4, 5, 7)
# A word or stem emits a separate term for each of these frequency thresholds that it reaches.
_TERM_COUNT_THRESHOLDS = (1, 2, 3, 5)
_NUM_DENSE_FEATURES = 4
_EXAMPLES_SCHEMA = (
    "mark long, targets array<double>, terms array<int>, shape array<double>"
)
_MODELS_SCHEMA = "terms array<long>, weights array<double>, dense_weights array<double>"


def _extract_terms(words: TokenizedTexts) -> np.ndarray:
    """Return sorted, packed (text index, 32-bit term) pairs per word or stem and threshold met."""
    lengths = words.ends - words.starts
    text_keys = np.repeat(
        np.arange(len(words.counts()), dtype=np.uint64) << 32, words.counts()
    )
    pairs = [text_keys | (words.hashes() >> 32)]
    for size in _STEM_BYTES:
        long_indices = np.flatnonzero(lengths > size)
        stems = mix64(
            hash_bytes(
                words.data, words.starts[long_indices], np.full(len(long_indices), size)
            )
        )
        pairs.append(text_keys[long_indices] | (stems >> 32))
    pairs = np.sort(np.concatenate(pairs))
    starts, counts = find_runs(pairs)
    salts = mix64(np.array(_TERM_COUNT_THRESHOLDS, np.uint64)) >> 32
    return np.sort(
        np.concatenate(
            [
                pairs[starts[counts >= n]] ^ salt
                for n, salt in zip(_TERM_COUNT_THRESHOLDS, salts)
            ]
        )
    )


def _extract_features(
    texts: Sequence[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hashed terms, the term count per text and the dense features per text.

    The dense features are a bias term, log word count, term diversity and symbol ratio.
    """
    words = split_words(texts, NORMALIZED)
    word_counts = words.counts()
    lengths = words.ends - words.starts
    pairs = _extract_terms(words)
    term_counts = np.bincount((pairs >> 32).view(np.int64), minlength=len(texts))
    word_bytes = np.diff(counts_to_offsets(lengths)[words.bounds]) + word_counts
    dense = (
        np.full(len(texts), 10.0),
        np.log1p(word_counts) / 4,
        term_counts / np.maximum(word_counts, 1),
        4 * (1 - word_bytes / np.diff(words.offsets)) * (word_counts > 0),
    )
    return pairs.astype(np.uint32), term_counts, np.stack(dense, axis=1)


def _featurize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs in iter_row_chunks(batches):
        terms, counts, dense = _extract_features(docs["text"].to_pylist())
        yield pa.record_batch(
            {
                "mark": docs["mark"],
                "targets": docs["targets"],
                "terms": pa.ListArray.from_arrays(
                    counts_to_offsets(counts), terms.view(np.int32)
                ),
                "shape": list(dense),
            }
        )


def fit_chain(
    postings: Postings,
    dense: np.ndarray,
    targets: np.ndarray,
    folds: np.ndarray,
    penalty: float,
) -> list[LinearModel]:
    """Fit one model per column of ``targets``, where NaN marks a missing label."""
    models = []
    for column in targets.T:
        has_label = ~np.isnan(column)
        labels = np.nan_to_num(column)
        models.append(fit_logistic(postings, dense, labels, has_label, penalty))
        if len(models) < targets.shape[1]:
            out_of_fold = np.empty(len(dense))
            for fold in np.unique(folds):
                held_out = folds == fold
                model = fit_logistic(
                    postings, dense, labels, has_label & ~held_out, penalty
                )
                out_of_fold[held_out] = model.probabilities(postings, dense)[held_out]
            dense = np.column_stack((dense, out_of_fold))
    return models


def _train(
    batches: Iterable[pa.RecordBatch], folds: int, penalty: float
) -> Iterator[pa.RecordBatch]:
    if not (batches := list(batches)):
        return
    examples = pa.Table.from_batches(batches)

    def flatten(name: str) -> np.ndarray:
        return pc.list_flatten(examples[name]).to_numpy()

    counts = pc.list_value_length(examples["terms"]).to_numpy()
    postings = build_postings(flatten("terms").view(np.uint32), counts)
    dense, targets = (
        flatten(name).reshape(len(examples), -1) for name in ("shape", "targets")
    )
    models = fit_chain(
        postings, dense, targets, examples["mark"].to_numpy() % folds, penalty
    )
    for terms, *weights in models:
        values = terms.astype(np.int64), *weights
        yield pa.record_batch(
            {name: [value] for name, value in zip(LinearModel._fields, values)}
        )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, categories: Sequence[str], max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` distinct texts with their labels, by hash of ``doc_id``."""
    flags = {
        f"flag{i}": labels[name].cast("boolean") for i, name in enumerate(categories)
    }
    max_flags = [F.max(flag).alias(flag) for flag in flags]
    sampled_labels = (
        labels.select("doc_id", *(flag.alias(name) for name, flag in flags.items()))
        .dropna("all", subset=list(flags))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(*max_flags)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    return (
        docs.filter(col("text").isNotNull())
        .select("doc_id", text_bytes())
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id")
        .agg(F.min("text").alias("text"), *max_flags)
        .groupBy(xxhash64("text").alias("mark"))
        .agg(F.min("text").alias("text"), *max_flags)
        .select("mark", "text", array(*flags).cast("array<double>").alias("targets"))
    )


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    *,
    max_examples: int = 12_000,
    folds: int = 4,
    penalty: float = 0.5,
) -> ClassifierChain:
    """Train a chain over ``categories``, in order, from 0/1 ``labels`` columns joined on ``doc_id``.

    The models are fitted in a single task, on the full text of up to ``max_examples`` labelled
    documents. Texts are deduplicated to prevent leakage across ``folds``. A null label is missing
    for its category only, and conflicting labels resolve to positive. Rows with a null id or text
    are skipped. With no training examples, every predicted probability is close to 0.
    """
    examples = _sample_examples(docs, labels, categories, max_examples).mapInArrow(
        _featurize_batches, _EXAMPLES_SCHEMA
    )
    single_partition = examples.repartition(1).sortWithinPartitions("mark")
    train = partial(_train, folds=folds, penalty=penalty)
    model_rows = single_partition.mapInArrow(train, _MODELS_SCHEMA).collect()
    chain = {}
    for i, category in enumerate(categories):
        terms, weights, dense_weights = model_rows[i] if model_rows else ([], [], [])
        if not any(dense_weights):
            dense_weights = -2 * np.eye(_NUM_DENSE_FEATURES + i)[0]
        chain[category] = LinearModel(
            np.array(terms, np.uint32),
            np.array(weights, float),
            np.array(dense_weights),
        )
    return chain


def _predict(texts: pa.Array, models: Sequence[LinearModel]) -> pa.Array:
    results = [np.empty(0)]
    for chunk in iter_text_chunks(texts):
        terms, counts, dense = _extract_features(chunk)
        postings = build_postings(terms, counts)
        for model in models:
            dense = np.column_stack(
                (dense, model.probabilities(postings, dense) * (counts > 0))
            )
        results.append(dense[:, _NUM_DENSE_FEATURES:].ravel())
    offsets = np.arange(len(texts) + 1) * len(models)
    return pa.ListArray.from_arrays(offsets, np.concatenate(results))


def score_toxicity(
    docs: DataFrame,
    chain: ClassifierChain,
    rejecting: Sequence[str] | None = None,
    threshold: float = 0.3,
) -> DataFrame:
    """Score each row's ``text``, adding a ``probabilities`` map by category and a ``rejected`` flag.

    A row is rejected if any category in ``rejecting`` (default: all) has a probability above
    ``threshold``. Texts are never truncated. Null texts and texts without words score 0 in every
    category. Existing columns with the same names are overwritten. Empty input gives empty output.
    """
    categories = list(chain)
    models = list(chain.values())
    scores = arrow_udf(lambda texts: _predict(texts, models), "array<double>")(
        text_bytes()
    )
    rejection_scores = [
        scores[categories.index(category)] for category in rejecting or categories
    ]
    return docs.withColumns(
        {
            "probabilities": map_from_arrays(lit(categories), scores),
            "rejected": array_max(array(*rejection_scores)) > threshold,
        }
    )
