"""Document self-join on the Jaccard similarity of word n-grams, using MinHash LSH.

See Broder, "On the Resemblance and Containment of Documents" (1997), and chapter 3 of Leskovec,
Rajaraman and Ullman, "Mining of Massive Datasets". Documents with identical n-gram sets are
deduplicated, and the rest are shuffled by band hash. Those that share a bucket are partitioned into
*blocks* of bounded size that co-locate likely matches. For each pair of blocks sharing a bucket,
one task compares the full n-gram sets of the documents involved. It returns a match count and one
link per document rather than all matching pairs.

Dissimilar documents that share a long passage skew a few buckets, which would make comparison
quadratic. Skewed buckets are therefore split by candidate group (see ``circles``), which keeps all
similar documents together.

A *family* of likely matches that spans many blocks would also be quadratic. Its *cores*, groups of
documents that need no comparison with each other, are therefore found first in linear time. When
link counts are needed, a core's members are so close to a centroid that every pair is guaranteed
to match. When only clusters are needed, a core is a connected component of the links between
adjacent blocks.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    first,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    size,
    transform,
    when,
    xxhash64,
)

from quarterbook.llm.circles import find_candidate_groups
from quarterbook.llm.frames import (
    document_key,
    id_of,
    with_document_key,
    stored,
    text_bytes,
    flatten_row,
)
from quarterbook.llm.words import (
    NORMALIZED,
    combine,
    mix64,
    counts_to_offsets,
    iter_row_chunks,
    find_runs,
    split_words,
    window_hashes,
)
from quarterbook.operators.graph import label_components, find_connected_components
from quarterbook.operators.graph_tasks import find_component_roots
from quarterbook.operators.skew import join_aggregate

_SIGNATURES = "key binary, fingerprint binary, size long, buckets array<long>"
_VERIFIED = "key binary, parent binary, links long"
_GRAMS_AT_ONCE = 4096

_CoreFinder = Callable[[DataFrame, int, Fraction], DataFrame]


def choose_bands(threshold: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """Choose the LSH band count and rows per band that achieve ``recall`` at the threshold.

    Maximizes rows per band within ``max_hashes`` to minimize false-positive candidates.
    """
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if (1 - threshold**rows) ** bands <= 1 - recall:
                return bands, rows
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
    )


def gram_sets(texts: Sequence[bytes], n: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct n-gram hashes. A text under ``n`` words is one n-gram."""
    words = split_words(texts, NORMALIZED)
    hashes = window_hashes(words.hashes(), n)
    sets = []
    for text, start, count in zip(
        texts, words.bounds.tolist(), words.counts().tolist()
    ):
        if count < n:
            normalized_text = b" ".join(text.translate(NORMALIZED).split()) or text
            sets.append(
                np.array([xxhash.xxh3_64_intdigest(normalized_text)], np.uint64)
            )
        else:
            grams = np.sort(hashes[start : start + count - n + 1])
            sets.append(grams[np.concatenate(([True], grams[1:] != grams[:-1]))])
    return sets


def band_hashes(sets: Sequence[np.ndarray], bands: int, rows: int) -> np.ndarray:
    """Compute one hash per set and band from the band index and its ``rows`` MinHash values."""
    grams = np.concatenate(sets).astype(np.uint32)
    starts = counts_to_offsets([len(grams) for grams in sets])[:-1]
    seeds = (
        mix64(np.arange(1, bands * rows + 1, dtype=np.uint64))
        .view(np.uint32)
        .reshape(-1, 2)
    )
    permuted = np.empty_like(grams)
    minhashes = np.empty((bands * rows, len(sets)), np.uint64)
    for i, (factor, mask) in enumerate(seeds):
        np.bitwise_xor(grams, mask, out=permuted)
        permuted *= factor | 1
        minhashes[i] = np.minimum.reduceat(permuted, starts)
    band_indices = np.arange(bands, dtype=np.uint64)[:, None]
    return reduce(combine, minhashes.reshape(rows, bands, -1), band_indices).T


def _compute_lsh_buckets(
    batches: Iterable[pa.RecordBatch], n: int, bands: int, rows: int
) -> Iterator[pa.RecordBatch]:
    for docs in iter_row_chunks(batches):
        sets = gram_sets(docs["text"].to_pylist(), n)
        buckets = band_hashes(sets, bands, rows).ravel().view(np.int64)
        yield pa.record_batch(
            {
                "key": docs["key"],
                "fingerprint": [xxhash.xxh3_128_digest(grams) for grams in sets],
                "size": [len(grams) for grams in sets],
                "buckets": pa.ListArray.from_arrays(
                    np.arange(len(sets) + 1) * bands, buckets
                ),
            }
        )


def _count_overlaps(
    sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the n-grams each ``left`` set shares with each ``right`` set other than itself."""
    grams = np.concatenate(sets)
    order = np.argsort(grams)
    set_ids = np.repeat(np.arange(len(sets)), [len(gram_set) for gram_set in sets])[
        order
    ]
    _, doc_freqs = find_runs(grams[order])
    set_ids = set_ids[np.repeat(doc_freqs > 1, doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]
    offsets = counts_to_offsets(doc_freqs)
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(doc_freqs), _GRAMS_AT_ONCE):
        counts = doc_freqs[start : start + _GRAMS_AT_ONCE]
        incidence = np.zeros((len(sets), len(counts)), np.float32)
        chunk_set_ids = set_ids[offsets[start] : offsets[start + len(counts)]]
        incidence[chunk_set_ids, np.repeat(np.arange(len(counts)), counts)] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlaps


def _verify_candidates(docs: pa.Table, n: int, threshold: Fraction) -> pa.Table:
    """Compare documents by exact Jaccard similarity across two blocks, or within one block.

    For each document with a match, returns its match count (including duplicates) and a ``parent``
    shared by its connected component within this block pair.
    """
    sets = gram_sets(docs["text"].to_pylist(), n)
    sizes = np.array([len(grams) for grams in sets])
    block = docs["block"].to_numpy()
    left, right = (
        np.flatnonzero(block == docs[side][0].as_py()) for side in ("low", "high")
    )
    intersection = _count_overlaps(sets, left, right)
    union = sizes[left, None] + sizes[right] - intersection
    left_idx, right_idx = np.nonzero(
        intersection * threshold.denominator >= union * threshold.numerator
    )
    src, dst = left[left_idx], right[right_idx]
    is_unique_pair = (block[src] != block[dst]) | (src < dst)
    src = src[is_unique_pair]
    dst = dst[is_unique_pair]
    copies = docs["copies"].to_numpy()
    link_counts = np.zeros(len(sets), np.int64)
    np.add.at(link_counts, src, copies[dst])
    np.add.at(link_counts, dst, copies[src])
    parents = docs["key"].take(find_component_roots(len(sets), src, dst))
    return pa.table(
        {"key": docs["key"], "parent": parents, "links": link_counts}
    ).filter(link_counts > 0)


def _compared(meetings: DataFrame, n: int, threshold: Fraction) -> DataFrame:
    """Apply ``_verify_candidates`` to each unordered pair of ``block`` and ``other``."""
    return (
        meetings.withColumn("low", least("block", "other"))
        .withColumn("high", greatest("block", "other"))
        .groupBy("low", "high")
        .applyInArrow(
            lambda block_pair: _verify_candidates(block_pair, n, threshold), _VERIFIED
        )
    )


def is_near_centroid(
    grams: np.ndarray, centre: np.ndarray, threshold: Fraction
) -> bool:
    """Check whether a set is close enough to ``centre`` that any two such sets meet the threshold.

    The intersection of two sets covers the centroid except for n-grams missing from either, and
    their union exceeds it by at most the extra n-grams of both. Each set may use half of the slack
    allowed by the threshold.
    """
    overlap = len(np.intersect1d(grams, centre, assume_unique=True))
    num_missing = len(centre) - overlap
    num_extra = len(grams) - overlap
    return 2 * (num_missing + threshold * num_extra) <= (1 - threshold) * len(centre)


def _compute_centroid(block: pa.Table, n: int) -> pa.Table:
    """Return the n-grams that occur in more than half of a block's documents."""
    grams = np.sort(np.concatenate(gram_sets(block["text"].to_pylist(), n)))
    starts, doc_freqs = find_runs(grams)
    centroid = grams[starts[2 * doc_freqs > block.num_rows]]
    return pa.table({"family": block["family"][:1], "centre": [centroid.tobytes()]})


def _filter_near_centroid(
    batches: Iterable[pa.RecordBatch], n: int, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    for docs in iter_row_chunks(batches):
        core_mask = [
            is_near_centroid(grams, np.frombuffer(centre.as_py(), np.uint64), threshold)
            for grams, centre in zip(
                gram_sets(docs["text"].to_pylist(), n), docs["centre"]
            )
        ]
        yield pa.record_batch({"key": docs["key"], "core": docs["family"]}).filter(
            core_mask
        )


def _find_tight_cores(crowds: DataFrame, n: int, threshold: Fraction) -> DataFrame:
    """Return ``key`` and ``core`` for documents near the centroid of their family's first block.

    The bound holds for any centroid, so the choice affects performance but not the links.
    """
    first_blocks = crowds.filter("part = 0").groupBy("family")
    centroids = first_blocks.applyInArrow(
        lambda docs: _compute_centroid(docs, n), "family long, centre binary"
    )
    with_centroids = join_aggregate(crowds, stored(centroids, "centres"), ["family"])
    return with_centroids.mapInArrow(
        partial(_filter_near_centroid, n=n, threshold=threshold),
        "key binary, core long",
    )


def _find_connected_cores(crowds: DataFrame, n: int, threshold: Fraction) -> DataFrame:
    """Return ``key`` and ``core`` for documents connected by links between adjacent blocks."""
    part = col("part")
    block_pairs = (
        crowds.withColumn("next", explode(array(part - 1, part + 1)))
        .filter("next >= 0 AND next < blocks")
        .withColumns(
            {"block": xxhash64("family", part), "other": xxhash64("family", "next")}
        )
    )
    links = stored(
        _compared(block_pairs, n, threshold).select("key", "parent"), "first-links"
    )
    components = label_components(links.select("key").distinct(), "key", links, "root")
    return components.select("key", xxhash64("root").alias("core"))


def _find_candidates(sets: DataFrame, bucket_docs: int) -> DataFrame:
    """Return sets that share a bucket, with their shared buckets and ``family``.

    ``family`` is the minimum key hash across those buckets. ``crowded`` lists the skewed ones,
    which have more than ``bucket_docs`` members.
    """
    members = sets.select("key", explode("buckets").alias("bucket"))
    bucket_stats = members.groupBy("bucket").agg(
        F.count("*").alias("members"), F.min(xxhash64("key")).alias("family")
    )
    collisions = join_aggregate(members, bucket_stats.filter("members > 1"), ["bucket"])
    candidates = collisions.groupBy("key").agg(
        F.min("family").alias("family"),
        collect_list("bucket").alias("buckets"),
        collect_list(when(col("members") > bucket_docs, col("bucket"))).alias(
            "crowded"
        ),
    )
    return candidates.join(sets.select("key", "size", "copies"), "key")


def _assign_blocks(
    candidates: DataFrame,
    group_columns: Sequence[str],
    block_docs: int,
    block_grams: int,
) -> DataFrame:
    """Add each group's block count (``blocks``) and each candidate's block index (``part``)."""
    load = F.sum(greatest(col("size") / block_grams, lit(1 / block_docs)))
    block_counts = candidates.groupBy(*group_columns).agg(ceil(load).alias("blocks"))
    return join_aggregate(candidates, block_counts, group_columns).withColumn(
        "part", pmod(F.hash("key"), col("blocks"))
    )


def _split_skewed_buckets(
    candidates: DataFrame,
    texts: DataFrame,
    n: int,
    threshold: Fraction,
    *block_limits: int,
) -> DataFrame:
    """Return the candidates with each skewed bucket split into one bucket per candidate group."""
    skewed = candidates.filter(size("crowded") > 0).select("key", "family", "size")
    assignments = _assign_blocks(skewed, ["family"], *block_limits)
    blocks = assignments.select("key", xxhash64("family", "part").alias("block")).join(
        texts, "key"
    )
    groups = find_candidate_groups(
        stored(blocks, "crowded-texts"), partial(gram_sets, n=n), threshold
    )
    sub_buckets = transform("crowded", lambda bucket: xxhash64(bucket, "circle"))
    buckets = concat(array_except("buckets", "crowded"), sub_buckets).alias("buckets")
    rebucketed = candidates.join(groups, "key", "left").select(
        "key", "size", "copies", buckets
    )
    return stored(rebucketed, "divided-buckets")


def _pair_with_blocks(assignments: DataFrame) -> DataFrame:
    """Pair each candidate with every block (``other``) outside its core that shares a bucket."""
    members = assignments.select(
        "key", "copies", "core", "block", explode("buckets").alias("bucket")
    )
    bucket_blocks = members.groupBy("bucket", "core", "block").count()
    bucket_blocks = bucket_blocks.withColumnsRenamed(
        {"core": "other_core", "block": "other"}
    )
    core_pairs = join_aggregate(
        members, bucket_blocks.select("bucket", "other_core").distinct(), ["bucket"]
    )
    return (
        join_aggregate(
            core_pairs.filter("(core = other_core) IS NOT TRUE"),
            bucket_blocks,
            ["bucket", "other_core"],
        )
        .filter("block <> other OR count > 1")
        .select("key", "copies", "block", "other")
        .distinct()
    )


def _build_links(
    candidates: DataFrame,
    texts: DataFrame,
    find_cores: _CoreFinder,
    n: int,
    threshold: Fraction,
    *block_limits: int,
) -> DataFrame:
    """Return ``key``, ``parent`` and ``links`` for matches within cores and in all block pairs."""
    candidates = candidates.drop("crowded")
    large_families = _assign_blocks(
        candidates.drop("buckets"), ["family"], *block_limits
    ).filter("blocks > 2")
    large_family_docs = stored(large_families, "crowds").join(texts, "key")
    cores = stored(find_cores(large_family_docs, n, threshold), "cores")
    assignments = _assign_blocks(
        candidates.join(cores, "key", "left"), ["family", "core"], *block_limits
    )
    block = xxhash64("family", isnull("core"), "core", "part")
    assignments = stored(assignments.withColumn("block", block), "blocks")
    core_members = assignments.filter("core IS NOT NULL")
    core_stats = core_members.groupBy("core").agg(
        F.min("key").alias("parent"), F.sum("copies").alias("members")
    )
    core_links = join_aggregate(core_members, core_stats, ["core"]).selectExpr(
        "key", "parent", "members - copies"
    )
    return _compared(
        join_aggregate(_pair_with_blocks(assignments), texts, ["key"]), n, threshold
    ).union(core_links)


def _cluster_documents(
    docs: DataFrame,
    find_cores: _CoreFinder,
    n: int = 5,
    threshold: float = 0.8,
    *,
    recall: float = 0.999999,
    max_hashes: int = 192,
    bucket_docs: int = 128,
    block_docs: int = 1024,
    block_grams: int = 1 << 19,
) -> DataFrame:
    """Return each row's ``key``, ``root`` (the minimum key in its cluster) and ``n_links``.

    ``n_links`` is only accurate with tight cores.
    """
    if n < 1 or not 0 < threshold <= 1:
        raise ValueError("n must be positive, and the threshold above 0 and at most 1")
    bands, rows = choose_bands(threshold, recall, max_hashes)
    key = document_key().alias("key")
    has_text = col("text").isNotNull()
    texts = docs.filter(has_text).select(key, text_bytes())
    compute_signatures = partial(_compute_lsh_buckets, n=n, bands=bands, rows=rows)
    signatures = stored(texts.mapInArrow(compute_signatures, _SIGNATURES), "signatures")
    sets = signatures.groupBy("fingerprint").agg(
        F.min("key").alias("key"),
        F.count("*").alias("copies"),
        *(first(name).alias(name) for name in ("size", "buckets")),
    )
    sets = stored(sets, "gram-sets")
    candidates = stored(_find_candidates(sets, bucket_docs), "candidates")
    candidate_texts = texts.join(candidates, "key", "left_semi").dropDuplicates(["key"])
    candidate_texts = stored(candidate_texts, "candidate-texts")
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    if not candidates.filter(size("crowded") > 0).isEmpty():
        rebucketed = _split_skewed_buckets(
            candidates, candidate_texts, n, exact_threshold, block_docs, block_grams
        )
        candidates = stored(_find_candidates(rebucketed, bucket_docs), "candidates")
    verified = _build_links(
        candidates,
        candidate_texts,
        find_cores,
        n,
        exact_threshold,
        block_docs,
        block_grams,
    )
    verified = stored(verified, "links")
    roots = find_connected_components(verified.select("key", "parent")).toDF(
        "key", "root"
    )
    clusters = (
        sets.join(
            verified.groupBy("key").agg(F.sum("links").alias("links")), "key", "left"
        )
        .join(roots, "key", "left")
        .select(
            "fingerprint",
            coalesce("root", "key").alias("root"),
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        )
    )
    with_text = join_aggregate(signatures, clusters, ["fingerprint"]).select(
        "key", "root", "n_links"
    )
    without_text = docs.filter(~has_text).select(
        key, key.alias("root"), lit(0).cast("long")
    )
    return with_text.union(without_text)


def similarity_classes(
    docs: DataFrame, n: int = 5, threshold: float = 0.8, **tuning
) -> DataFrame:
    """Cluster documents whose word ``n``-gram sets have Jaccard similarity of at least ``threshold``.

    Returns one row per input row: ``doc_id``; ``class_id``, the minimum id in its cluster (connected
    component); ``n_links``, the number of other rows similar to it; and ``is_first``, whether it is
    the first document in its cluster. Other input columns are ignored.

    Every link is verified on the full sets. A pair at the threshold is found with probability
    ``recall`` (default 0.999999), and more similar pairs with higher probability; ``max_hashes``
    caps the signature length. ``block_docs`` and ``block_grams`` control task size, and buckets
    larger than ``bucket_docs`` are split first. These three affect performance but not the result.

    Tokenization lowercases A-Z and splits on ASCII symbols and whitespace. A text with fewer than
    ``n`` words matches texts with the same words. A text with no words, including an empty one,
    matches its exact duplicates. Null text has no links. Null ids sort last, and duplicate rows
    link to each other. Text is never truncated. Empty input returns an empty DataFrame.
    """
    return _cluster_documents(docs, _find_tight_cores, n, threshold, **tuning).select(
        id_of(col("key")).alias("doc_id"),
        id_of(col("root")).alias("class_id"),
        "n_links",
        (col("key") == col("root")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, n: int = 5, threshold: float = 0.8, **tuning
) -> DataFrame:
    """Deduplicate ``docs``, keeping the lowest-id row in each ``similarity_classes`` cluster."""
    clusters = _cluster_documents(docs, _find_connected_cores, n, threshold, **tuning)
    root_keys = clusters.filter("key = root").select("key")
    distinct_docs = with_document_key(docs).dropDuplicates(["key"])
    return flatten_row(
        distinct_docs.join(stored(root_keys, "first-documents"), "key", "left_semi"), {}
    )
