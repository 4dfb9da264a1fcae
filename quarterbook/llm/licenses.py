"""License notice detection using an exact set-similarity join between text blocks and templates.

See Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection" (2008). A
block matches a template if it contains a given fraction of the template's distinct words. Words are
sorted by block frequency across the corpus, rarest first. A candidate pair must share a word in
both prefixes (prefix filter), have enough words overall (length filter), and have enough words left
after the last shared prefix word (positional filter). Remaining candidates are verified exactly.
The implementation uses only DataFrame expressions and never shuffles the text.
"""

from collections.abc import Sequence
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_position,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    least,
    lit,
    posexplode,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from quarterbook.functions.arrays import with_optimizer_barrier, bind_once
from quarterbook.llm.frames import document_key, stored
from quarterbook.llm.license_texts import PHRASES, TEMPLATES
from quarterbook.llm.native_text import tokenize_column, tokenize_string

LabelledTexts = Sequence[tuple[str, str]]

# Template words are broadcast and collected to the driver, which is safe up to this limit.
MAX_TEMPLATE_WORDS = 200_000

# Split blocks after a line that ends a sentence, or at a blank line. Wrapped lines stay together.
_BLOCK_END_PATTERN = r"\n(?:(?<=[.!?]\r?\n)|[ \t\r]*\n)"


def _tokenize_blocks(docs: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Return each block's distinct in-vocabulary words. Other words cannot affect the overlap."""
    blocks = docs.select(document_key().alias("key"), "text").select(
        "key", posexplode(split("text", _BLOCK_END_PATTERN)).alias("block", "text")
    )
    vocab_words = F.filter(
        tokenize_column(col("text")), lambda word: word.isin(vocabulary)
    )
    return blocks.select(
        "key",
        "block",
        with_optimizer_barrier(array_distinct(vocab_words)).alias("words"),
    )


def _sort_by_frequency(blocks: DataFrame, vocabulary: Sequence[str]) -> list[str]:
    counts = dict(
        blocks.select(explode("words").alias("word")).groupBy("word").count().collect()
    )
    return sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))


def _build_prefix_index(templates: DataFrame, threshold: float) -> DataFrame:
    """Return one row per template prefix word. A matching block must contain at least one."""
    size = F.size("wanted")
    min_overlap = ceil(size * lit(Decimal(str(threshold)))).cast("int")
    prefix = F.slice("wanted", 1, size - col("needed") + 1)
    with_min_overlap = templates.withColumn("needed", min_overlap)
    return with_min_overlap.select("*", posexplode(prefix).alias("wanted_at", "rank"))


def _join_on_overlap(blocks: DataFrame, index: DataFrame) -> DataFrame:
    block_size = F.size("held")
    template_size = F.size("wanted")
    min_overlap = col("needed")
    probes = blocks.select("*", posexplode("held").alias("held_at", "rank"))
    length_filter = block_size >= min_overlap
    prefix_filter = col("held_at") <= block_size - min_overlap
    candidates = (
        probes.join(broadcast(index), "rank")
        .filter(length_filter & prefix_filter)
        .groupBy("key", "block", "held", "label", "template", "wanted", "needed")
        .agg(
            count("*").alias("seen"),
            *(F.max(name).alias(name) for name in ("held_at", "wanted_at")),
        )
    )
    max_remaining = (
        least(block_size - col("held_at"), template_size - col("wanted_at")) - 1
    )
    overlap = F.size(array_intersect("held", "wanted"))
    return (
        candidates.filter(col("seen") + max_remaining >= min_overlap)
        .filter(overlap >= min_overlap)
        .select(
            "key",
            "block",
            "label",
            "template",
            (overlap / template_size).alias("containment"),
        )
    )


def _match_templates(
    docs: DataFrame, templates: LabelledTexts, threshold: float
) -> DataFrame:
    word_sets = [set(tokenize_string(text)) for _, text in templates]
    if not 0 < threshold <= 1 or not all(word_sets):
        raise ValueError(
            "the threshold must be above 0 and at most 1, and templates have words"
        )
    if sum(map(len, word_sets)) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"scan for at most {MAX_TEMPLATE_WORDS} words of templates at a time"
        )
    vocabulary = sorted(set().union(*word_sets))
    blocks = stored(_tokenize_blocks(docs, vocabulary), "license-blocks")
    sorted_vocab = _sort_by_frequency(blocks, vocabulary)
    word_ranks = {word: rank for rank, word in enumerate(sorted_vocab, 1)}
    columns = {
        "template": pa.array(range(len(templates)), pa.int32()),
        "label": pa.array([label for label, _ in templates], pa.string()),
        "wanted": pa.array(
            [sorted(map(word_ranks.get, words)) for words in word_sets],
            pa.list_(pa.int32()),
        ),
    }
    ranked_templates = docs.sparkSession.createDataFrame(pa.table(columns))
    vocab_array = lit(sorted_vocab).cast("array<string>")
    ranks = transform(
        "words", lambda word: array_position(vocab_array, word).cast("int")
    )
    ranked_blocks = blocks.select(
        "key", "block", with_optimizer_barrier(sort_array(ranks)).alias("held")
    )
    return _join_on_overlap(
        ranked_blocks, _build_prefix_index(ranked_templates, threshold)
    )


def _find_phrase_mentions(words: Column, phrases: LabelledTexts) -> Column:
    """Return the start index (``word``) and ``label`` of each phrase occurrence, in order."""

    def find_occurrences(label: str, phrase: list[str]) -> Column:
        def match_at(word: Column, pos: Column) -> Column:
            is_match = (word == phrase[0]) & (
                F.slice(words, pos + 1, len(phrase)) == lit(phrase)
            )
            return when(is_match, struct(pos.cast("long"), lit(label)))

        mentions = array_compact(transform(words, match_at)).cast(result_type)
        return when(array_contains(words, phrase[0]), mentions).otherwise(empty_array)

    result_type = "array<struct<word: long, label: string>>"
    empty_array = array().cast(result_type)
    return sort_array(
        concat(
            empty_array,
            *(
                find_occurrences(label, tokenize_string(text))
                for label, text in phrases
            ),
        )
    )


def scan_licenses(
    docs: DataFrame,
    templates: LabelledTexts = TEMPLATES,
    phrases: LabelledTexts = PHRASES,
    threshold: float = 0.9,
) -> DataFrame:
    """Find license notices and license names in each ``text``.

    ``templates`` and ``phrases`` are ``(label, text)`` pairs. Tokenization lowercases A-Z and splits
    on ASCII symbols and whitespace. Returns one row per input row, including duplicates:

    - ``doc_id`` (nullable) and ``n_words``; other input columns are ignored;
    - ``mentions``: the zero-based start index (``word``) and ``label`` of each phrase occurrence;
    - ``matches``: ``block``, ``label``, ``template`` (its index in the list) and ``containment``
      for each block that contains at least ``threshold`` of a template's distinct words.

    Null or empty text has no words, mentions or matches. Text is never truncated. Empty input
    returns an empty DataFrame.
    """
    match = struct("block", "label", "template", "containment")
    matches = _match_templates(docs, templates, threshold).groupBy("key")
    matches = matches.agg(sort_array(collect_list(match)).alias("matches"))

    def summarize(words: Column) -> Column:
        word_count = F.size(words).cast("long").alias("n_words")
        return struct(
            word_count, _find_phrase_mentions(words, phrases).alias("mentions")
        )

    summaries = docs.select(
        document_key().alias("key"),
        "doc_id",
        with_optimizer_barrier(
            bind_once(tokenize_column(col("text")), summarize)
        ).alias("summary"),
    )
    return summaries.join(matches, "key", "left").select(
        "doc_id", "summary.*", coalesce("matches", array()).alias("matches")
    )
