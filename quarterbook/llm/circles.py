"""Partition documents into candidate groups so that similar documents always share a group.

This is the prefix filter of Chaudhuri, Ganti and Kaushik, "A Primitive Operator for Similarity
Joins in Data Cleaning" (2006). With n-grams ordered rarest first, two sets that meet a Jaccard
threshold must share an n-gram in their prefixes. A candidate group (the ``circle`` column) is a
connected component of documents linked by shared prefix n-grams. Boilerplate n-grams sort last, so
pages that share only a template are separated without being compared. Counts and edges are
pre-aggregated per block before the shuffle.
"""

from collections.abc import Callable, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, explode

from quarterbook.llm.frames import stored
from quarterbook.llm.words import counts_to_offsets, concat_ranges, find_runs
from quarterbook.operators.graph import find_connected_components
from quarterbook.operators.graph_tasks import find_component_roots
from quarterbook.operators.skew import join_aggregate

NgramSetExtractor = Callable[[Sequence[bytes]], list[np.ndarray]]

_NGRAM_COUNTS_SCHEMA = "block long, gram long, holders long"
_LEADERS_SCHEMA = "key binary, leader binary, grams array<long>"


def select_prefix_indices(
    sizes: np.ndarray, doc_freqs: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the indices of each set's rarest n-grams, one more than a similar set can be missing.

    The sets are sorted and concatenated, and ``doc_freqs`` holds each n-gram's document frequency.
    """
    rarest_first = np.lexsort((doc_freqs, np.repeat(np.arange(len(sizes)), sizes)))
    max_missing = (
        sizes * (threshold.denominator - threshold.numerator) // threshold.denominator
    )
    return rarest_first[concat_ranges(counts_to_offsets(sizes)[:-1], max_missing + 1)]


def _count_block_ngrams(docs: pa.Table, extract_ngrams: NgramSetExtractor) -> pa.Table:
    ngrams = np.sort(np.concatenate(extract_ngrams(docs["text"].to_pylist())))
    run_starts, doc_freqs = find_runs(ngrams)
    block = pa.repeat(docs["block"][0], len(run_starts))
    return pa.table(
        {
            "block": block,
            "gram": ngrams[run_starts].view(np.int64),
            "holders": doc_freqs,
        }
    )


def _assign_block_leaders(
    docs: pa.Table,
    cross_block: pa.Table,
    extract_ngrams: NgramSetExtractor,
    threshold: Fraction,
) -> pa.Table:
    """Group a block's documents by shared prefix n-grams and pick one ``leader`` per component.

    Each leader's ``grams`` lists its component's prefix n-grams that also occur in other blocks.
    """
    ngram_sets = extract_ngrams(docs["text"].to_pylist())
    num_docs = len(ngram_sets)
    sizes = np.array([len(ngram_set) for ngram_set in ngram_sets])
    ngrams, ngram_ids, doc_freqs = np.unique(
        np.concatenate(ngram_sets), return_inverse=True, return_counts=True
    )
    cross_block_ids = np.searchsorted(
        ngrams, cross_block["gram"].to_numpy().view(np.uint64)
    )
    doc_freqs[cross_block_ids] = cross_block["holders"].to_numpy()
    prefix_idx = select_prefix_indices(sizes, doc_freqs[ngram_ids], threshold)
    doc_indices = np.repeat(np.arange(num_docs), sizes)[prefix_idx]
    leaders = find_component_roots(
        num_docs + len(ngrams), doc_indices, num_docs + ngram_ids[prefix_idx]
    )
    shared_prefix_ids = np.intersect1d(ngram_ids[prefix_idx], cross_block_ids)
    prefix_leaders = leaders[num_docs + shared_prefix_ids]
    leader_ngrams = pa.ListArray.from_arrays(
        counts_to_offsets(np.bincount(prefix_leaders, minlength=num_docs)),
        ngrams[shared_prefix_ids[np.argsort(prefix_leaders)]].view(np.int64),
    )
    keys = docs["key"]
    return pa.table(
        {"key": keys, "leader": keys.take(leaders[:num_docs]), "grams": leader_ngrams}
    )


def _find_cross_block_ngrams(
    texts: DataFrame, extract_ngrams: NgramSetExtractor
) -> DataFrame:
    """Return each block's n-grams that occur in other blocks, with global document frequencies."""
    counts = texts.groupBy("block").applyInArrow(
        lambda docs: _count_block_ngrams(docs, extract_ngrams), _NGRAM_COUNTS_SCHEMA
    )
    totals = counts.groupBy("gram").agg(
        F.sum("holders").alias("holders"), count("*").alias("n")
    )
    shared = stored(totals.filter("n > 1").drop("n"), "widespread-grams")
    return join_aggregate(counts.drop("holders"), shared, ["gram"])


def find_candidate_groups(
    texts: DataFrame, extract_ngrams: NgramSetExtractor, threshold: Fraction
) -> DataFrame:
    """Map each ``key`` to a group id, ``circle``, shared by texts that meet the Jaccard threshold.

    ``texts`` has a unique ``key``, a binary ``text`` and a ``block``, all non-null. A block must
    fit in a single task. Block assignment affects performance but not group membership.
    ``extract_ngrams`` must return each text's sorted, distinct 64-bit n-grams (at least one).
    """
    assignments = (
        texts.groupBy("block")
        .cogroup(_find_cross_block_ngrams(texts, extract_ngrams).groupBy("block"))
        .applyInArrow(
            lambda docs, cross_block: _assign_block_leaders(
                docs, cross_block, extract_ngrams, threshold
            ),
            _LEADERS_SCHEMA,
        )
    )
    assignments = stored(assignments, "leaders")
    leader_ngrams = assignments.select("leader", explode("grams").alias("gram"))
    min_leaders = leader_ngrams.groupBy("gram").agg(F.min("leader").alias("first"))
    roots = find_connected_components(
        join_aggregate(leader_ngrams, min_leaders, ["gram"]).select("leader", "first")
    )
    joined = join_aggregate(
        assignments, roots.toDF("leader", "root"), ["leader"], "left"
    )
    return joined.select("key", coalesce("root", "leader").alias("circle"))
