"""Language identification using rank-order profiles of character n-grams.

See Cavnar and Trenkle, "N-Gram-Based Text Categorization" (1994). A profile lists the most frequent
n-grams of one to three characters in descending frequency. Each document is assigned the language
with the smallest out-of-place distance. Texts are lowercased, and each run of non-letters collapses
to a single space. N-grams are encoded losslessly by packing their code points into a long.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, row_number

from quarterbook.llm.frames import text_bytes
from quarterbook.llm.words import counts_to_offsets, iter_row_chunks, iter_text_chunks

UNDETERMINED = "und"
# Maximum number of profiles that can safely be collected to the driver and sent to every task.
MAX_LANGUAGES = 2000

_CHARACTER_BITS = 21
_SPACE = ord(" ")
_MAX_PENDING_COUNTS = 1 << 20
_COUNT_COLUMNS = ["lang", "gram", "n"]


class LanguageProfiles(NamedTuple):
    """``ranks[i, j]`` is the rank of ``grams[i]`` in ``languages[j]``, or -1 if absent."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int


def _extract_trigrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed trigram starting at each character, and each text's offset into them.

    Each text gets a leading and trailing space, and positions beyond it are zero-padded.
    """
    lowered = [f"\0 {text.decode(errors='replace').lower()} \0" for text in texts]
    codepoints = np.frombuffer("".join(lowered).encode("utf-32-le"), "<u4").astype(
        np.int64
    )
    alphabet = np.flatnonzero(np.bincount(codepoints))
    char_map = np.full(alphabet[-1] + 1, _SPACE)
    letters = [codepoint for codepoint in alphabet.tolist() if chr(codepoint).isalpha()]
    char_map[letters] = letters
    codepoints = char_map[codepoints]
    offsets = counts_to_offsets(list(map(len, lowered)))
    codepoints[offsets[:-1]] = codepoints[offsets[1:] - 1] = 0
    codepoints = codepoints[
        np.concatenate(
            ([True], (codepoints[1:] != _SPACE) | (codepoints[:-1] != _SPACE))
        )
    ]
    padded = np.append(codepoints, [0, 0])
    trigrams = (
        ((codepoints << _CHARACTER_BITS) | padded[1:-1]) << _CHARACTER_BITS
    ) | padded[2:]
    ends = np.flatnonzero(codepoints == 0)[1::2]
    return trigrams[codepoints != 0], np.append(0, ends - 2 * np.arange(len(texts)) - 1)


def _count_ngrams(trigrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct n-grams and counts, deriving unigrams and bigrams from trigram prefixes."""
    ngrams, counts = [], []
    sorted_ngrams = np.sort(trigrams)
    offsets = np.arange(len(sorted_ngrams) + 1)
    for _ in range(3):
        is_boundary = np.concatenate(
            ([True], sorted_ngrams[1:] != sorted_ngrams[:-1], [True])
        )
        sorted_ngrams = sorted_ngrams[is_boundary[:-1]]
        offsets = offsets[is_boundary]
        ngrams.append(sorted_ngrams)
        counts.append(offsets[1:] - offsets[:-1])
        sorted_ngrams = sorted_ngrams >> _CHARACTER_BITS
    ngrams = np.concatenate(ngrams[::-1])
    counts = np.concatenate(counts[::-1])
    is_valid = (ngrams & ((1 << _CHARACTER_BITS) - 1) != 0) & (ngrams != _SPACE)
    return ngrams[is_valid], counts[is_valid]


def _sum_partial_counts(partial_counts: list[pa.Table]) -> list[pa.RecordBatch]:
    grouped = pa.concat_tables(partial_counts).group_by(
        ["lang", "gram"], use_threads=False
    )
    return grouped.aggregate([("n", "sum")]).rename_columns({"n_sum": "n"}).to_batches()


def _count_ngrams_by_language(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    pending = []
    for docs in iter_row_chunks(batches):
        by_language = defaultdict(list)
        for lang, text in zip(docs["lang"].to_pylist(), docs["text"].to_pylist()):
            by_language[lang].append(text)
        for lang, texts in by_language.items():
            ngrams, counts = _count_ngrams(_extract_trigrams(texts)[0])
            pending.append(
                pa.table([pa.repeat(lang, len(ngrams)), ngrams, counts], _COUNT_COLUMNS)
            )
        if sum(map(len, pending)) > _MAX_PENDING_COUNTS:
            yield from _sum_partial_counts(pending)
            pending = []
    if pending:
        yield from _sum_partial_counts(pending)


def learn_profiles(docs: DataFrame, profile_size: int = 400) -> LanguageProfiles:
    """Learn each language's top ``profile_size`` n-grams from every ``text`` with a ``lang``.

    Frequency ties are broken by shorter n-gram first, then by lower code points. Duplicate rows
    are counted each time. Languages whose texts contain no letters are omitted.
    """
    labelled = docs.filter(col("lang").isNotNull())
    texts = labelled.select(col("lang").cast("string"), text_bytes())
    partial_counts = texts.mapInArrow(
        _count_ngrams_by_language, "lang string, gram long, n long"
    )
    rank_window = Window.partitionBy("lang").orderBy(desc("n"), "gram")
    top_ngrams = (
        partial_counts.groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= profile_size)
        .limit(MAX_LANGUAGES * profile_size + 1)
        .toArrow()
    )
    if top_ngrams.num_rows > MAX_LANGUAGES * profile_size:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages, lang_idx = np.unique(top_ngrams["lang"].to_numpy(), return_inverse=True)
    ngrams, ngram_idx = np.unique(
        np.append(top_ngrams["gram"].to_numpy(), 0), return_inverse=True
    )
    ranks = np.full(
        (len(ngrams), len(languages)), -1, np.min_scalar_type(-profile_size)
    )
    ranks[ngram_idx[:-1], lang_idx] = top_ngrams["rank"].to_numpy() - 1
    return LanguageProfiles(languages.tolist(), ngrams, ranks, profile_size)


def _find_closest_language(
    trigrams: np.ndarray, profiles: LanguageProfiles
) -> tuple[str, float]:
    ngrams, counts = _count_ngrams(trigrams)
    if not len(ngrams) or not profiles.languages:
        return UNDETERMINED, 0.0
    order = np.sort((-counts << 32) | np.arange(len(ngrams)))[: profiles.size]
    doc_profile = ngrams[order & 0xFFFFFFFF]
    ngram_idx = np.searchsorted(profiles.grams, doc_profile, "right") - 1
    ranks = profiles.ranks[
        np.where(profiles.grams[ngram_idx] == doc_profile, ngram_idx, 0)
    ].T
    distances = np.where(
        ranks < 0, profiles.size, np.abs(ranks - np.arange(len(doc_profile)))
    ).sum(axis=1)
    best = int(distances.argmin())
    return profiles.languages[best], 1 - int(distances[best]) / (
        profiles.size * len(doc_profile)
    )


def _predict(texts: pa.Array, profiles: LanguageProfiles) -> pa.Array:
    results = []
    for chunk in iter_text_chunks(texts):
        trigrams, offsets = _extract_trigrams(chunk)
        results += [
            _find_closest_language(doc_trigrams, profiles)
            for doc_trigrams in np.split(trigrams, offsets[1:-1])
        ]
    return pa.array(results, pa.struct({"lang": pa.string(), "score": pa.float64()}))


def identify_language(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred`` and ``score`` columns, based only on each row's full ``text``.

    The score is 1 minus the ratio of the out-of-place distance to its maximum possible value. Ties
    are broken by language name. Null texts and texts without letters get ``und`` and 0, as do all
    rows if no language was learned. Existing columns of the same name are replaced. Empty input
    produces empty output.
    """
    predict = arrow_udf(
        lambda texts: _predict(texts, profiles), "lang string, score double"
    )
    prediction = predict(text_bytes())
    return docs.withColumns({"lang_pred": prediction.lang, "score": prediction.score})
