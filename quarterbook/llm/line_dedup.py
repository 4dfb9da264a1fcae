"""Fuzzy line deduplication by edit distance, using a deletion-neighbourhood join.

Two lines are within ``k`` edits if and only if they share a *variant*: a string with ``k`` gaps,
where each line has zero or one extra character per gap (Bocek, Hunt and Stiller, "Fast Similarity
Search in Large Dictionaries", 2007). Gap positions are part of the join key, so all lines sharing
a variant are within ``k`` edits of each other. Each line is compared only with the earliest in its
group (or, for a short line, the earliest long one), which avoids expanding groups into all pairs.

A line has about as many variants as characters, and very few are shared, so the join runs coarse
to fine. Each gap starts as a range of positions, and the whole range is deleted. A coarse variant
unique to one line cannot produce a shared variant and is pruned. The remaining ranges are split
until they are single positions. The implementation uses only DataFrame expressions.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement, product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    btrim,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    get,
    greatest,
    inline,
    left,
    levenshtein,
    lit,
    posexplode,
    right,
    sequence,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
)

from quarterbook.functions.arrays import with_optimizer_barrier, bind_once
from quarterbook.llm.frames import document_key, with_document_key, stored, flatten_row
from quarterbook.operators.skew import join_aggregate

_LINE_KEY_COLUMNS = ["key", "number"]


class _Gap(NamedTuple):
    """A gap that deletes 0 or 1 characters at a position from ``low`` to ``high``, inclusive."""

    low: Column
    high: Column
    deletes: Column

    def part(self, index: Column, num_parts: Column) -> "_Gap":
        """Restrict the gap to one of ``num_parts`` equal subranges."""
        width = (self.high - self.low + 1).cast("long")
        start, end = (
            call_function("div", width * i, num_parts) for i in (index, index + 1)
        )
        return _Gap(
            self.low + start.cast("int"), self.low + end.cast("int") - 1, self.deletes
        )


def _split_at_gaps(
    text: Column, gaps: Sequence[_Gap]
) -> tuple[list[Column], Column, list[_Gap]]:
    """Return the segments outside the gap ranges, the remaining text, and gaps relative to it."""
    outside, inside, shifted_gaps = [], [], []
    cursor = num_deleted = outside_length = lit(0)
    for gap in gaps:
        start = greatest(gap.low, cursor)
        outside.append(substring(text, cursor + num_deleted + 1, start - cursor))
        inside.append(
            substring(text, start + num_deleted + 1, gap.high - start + gap.deletes)
        )
        outside_length = outside_length + start - cursor
        shifted_gaps.append(
            _Gap(gap.low - outside_length, gap.high - outside_length, gap.deletes)
        )
        cursor = gap.high
        num_deleted = num_deleted + gap.deletes
    outside.append(substr(text, cursor + num_deleted + 1))
    return outside, concat(*inside), shifted_gaps


def _variant_key(parent_key: Column, text: Column, gaps: Sequence[_Gap]) -> Column:
    """Hash the parent variant's key, the gap positions and the text outside the gap ranges."""
    return xxhash64(
        parent_key, *(gap.low for gap in gaps), *_split_at_gaps(text, gaps)[0]
    )


def _narrow_to_variant(rows: DataFrame, gaps: Sequence[_Gap]) -> DataFrame:
    """Narrow each row to the variant defined by ``gaps``.

    ``open`` holds the text not yet hashed into the key. ``head`` and ``tail`` are the lengths of
    the line's prefix and suffix that have already been hashed.
    """
    outside, remaining_text, shifted_gaps = _split_at_gaps(col("open"), gaps)
    gap_structs = [
        struct(*map(lambda c, name: c.alias(name), gap, _Gap._fields))
        for gap in shifted_gaps
    ]
    return rows.select(
        *_LINE_KEY_COLUMNS,
        "long",
        _variant_key(col("variant"), col("open"), gaps).alias("variant"),
        remaining_text.alias("open"),
        array(*gap_structs).alias("gaps"),
        (col("head") + F.length(outside[0])).alias("head"),
        (col("tail") + F.length(outside[-1])).alias("tail"),
    )


def _enumerate_gap_shapes(max_edits: int) -> list[list[int]]:
    """List the coarsest variant shapes: per-gap delete flags, then per-gap line segment indices."""
    segments = combinations_with_replacement(range(max_edits + 1), max_edits)
    return [
        [*deletes, *indices]
        for deletes, indices in product(product((0, 1), repeat=max_edits), segments)
    ]


def _build_coarsest_variant(
    line_length: Column, shape: Sequence[Column]
) -> tuple[Column, list[_Gap]]:
    """Return the variant length and gaps for the given line length and shape."""
    num_edits = len(shape) // 2
    length = line_length - sum(shape[:num_edits])
    full_range_gaps = [_Gap(lit(0), length, deletes) for deletes in shape[:num_edits]]
    return length, [
        gap.part(i, lit(num_edits + 1))
        for gap, i in zip(full_range_gaps, shape[num_edits:])
    ]


def _refine_variants(variants: DataFrame, max_edits: int, exponent: float) -> DataFrame:
    """Generate all finer variants by splitting each gap range into ``width ** exponent`` parts."""
    gaps = []
    for i in range(max_edits):
        gap = _Gap(*(col("gaps")[i][name] for name in _Gap._fields))
        num_parts = ceil(F.pow(gap.high - gap.low + 1, exponent))
        variants = variants.withColumn(
            f"part{i}", explode(sequence(lit(0), num_parts - 1))
        )
        gaps.append(gap.part(col(f"part{i}"), num_parts))
        if i:
            variants = variants.filter(gaps[-2].low <= gaps[-1].low)
    return _narrow_to_variant(variants, gaps)


def _filter_shared_variants(variants: DataFrame) -> DataFrame:
    """Keep rows whose ``variant`` is shared with another line."""
    line_id = xxhash64(*_LINE_KEY_COLUMNS)
    variant_flags = variants.groupBy("variant").agg(
        (F.min(line_id) < F.max(line_id)).alias("shared")
    )
    return join_aggregate(
        variants, variant_flags.filter("shared"), ["variant"], "left_semi"
    )


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(" \t\r"))


def _find_first_occurrences(
    texts: DataFrame, max_edits: int, min_length: int
) -> DataFrame:
    """Return the line key and coarsest variant keys of each distinct line's first occurrence.

    Every blank line counts as a first occurrence. A variant key is null if the variant is too
    short to come from a line of at least ``min_length`` characters.
    """
    line, size = col("line"), col("size")
    lines = (
        texts.select("key", posexplode(split("text", "\n")).alias("number", "line"))
        .withColumn("line", _trim_line(line))
        .withColumn("size", F.length(line))
    )
    extra_columns = []
    if max_edits:
        coarsest = [
            _build_coarsest_variant(size, list(map(lit, shape)))
            for shape in _enumerate_gap_shapes(max_edits)
        ]
        min_variant_length = min_length - max_edits
        keys = (
            when(length >= min_variant_length, _variant_key(length, line, gaps))
            for length, gaps in coarsest
        )
        extra_columns.append(
            when(size >= min_variant_length, array(*keys)).alias("variants")
        )
    blank_line_key = when(size == 0, struct(*_LINE_KEY_COLUMNS))
    fingerprint = [xxhash64(lit(seed), line, blank_line_key) for seed in (1, 2)]
    first_occurrence = F.min(struct(*_LINE_KEY_COLUMNS, *extra_columns)).alias("first")
    return lines.groupBy(*fingerprint).agg(first_occurrence).select("first.*")


def _find_candidate_lines(first_occurrences: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the text of each line that shares a coarsest variant, with those variants' shapes."""
    coarsest = first_occurrences.select(
        *_LINE_KEY_COLUMNS, posexplode("variants").alias("shape", "variant")
    )
    coarsest = coarsest.filter(col("variant").isNotNull())
    shapes_by_line = (
        _filter_shared_variants(coarsest)
        .groupBy(*_LINE_KEY_COLUMNS)
        .agg(collect_list("shape").alias("shapes"))
    )
    lines_by_doc = shapes_by_line.groupBy("key").agg(
        collect_list(struct("number", "shapes")).alias("lines")
    )
    candidate_docs = texts.join(stored(lines_by_doc, "suspect-places"), "key").select(
        "key", "lines", with_optimizer_barrier(split("text", "\n")).alias("split")
    )
    return (
        candidate_docs.select("key", "split", inline("lines"))
        .select(
            *_LINE_KEY_COLUMNS,
            "shapes",
            _trim_line(get("split", col("number"))).alias("line"),
        )
        .dropDuplicates(_LINE_KEY_COLUMNS)
    )


def _filter_by_edit_distance(
    pairs: DataFrame, lines: DataFrame, max_edits: int
) -> DataFrame:
    """Keep pairs within ``max_edits``, skipping common prefixes and suffixes as they add no edits."""
    earlier_lines = lines.select(
        struct(*_LINE_KEY_COLUMNS).alias("earliest"), col("line").alias("other")
    )
    line_pairs = pairs.join(earlier_lines, "earliest").join(lines, _LINE_KEY_COLUMNS)
    prefix_length = col("ends.head")
    suffix_length = col("ends.tail")
    prefixes, middles, suffixes = zip(
        *(
            (
                left(text, prefix_length),
                substring(
                    text,
                    prefix_length + 1,
                    F.length(text) - prefix_length - suffix_length,
                ),
                right(text, suffix_length),
            )
            for text in (col("line"), col("other"))
        )
    )
    within_max_edits = levenshtein(*middles, max_edits) >= 0
    return line_pairs.filter(
        (prefixes[0] == prefixes[1]) & (suffixes[0] == suffixes[1]) & within_max_edits
    )


def _find_near_duplicate_lines(
    candidates: DataFrame, max_edits: int, min_length: int
) -> DataFrame:
    """Return the keys of lines within ``max_edits`` of an earlier, non-identical line."""
    shapes = array(*map(lit, _enumerate_gap_shapes(max_edits)))
    rows = candidates.select(
        *_LINE_KEY_COLUMNS, "line", explode("shapes").alias("shape")
    )
    shape = [get(shapes, col("shape"))[i] for i in range(2 * max_edits)]
    length, gaps = _build_coarsest_variant(F.length("open"), shape)
    meets_min_length = F.length("open") >= min_length
    initial_variants = rows.withColumnRenamed("line", "open").withColumns(
        {"variant": length, "head": lit(0), "tail": lit(0), "long": meets_min_length}
    )
    intermediate_variants = stored(
        _filter_shared_variants(
            _refine_variants(_narrow_to_variant(initial_variants, gaps), max_edits, 0.5)
        ),
        "line-variants",
    )
    variants = _refine_variants(intermediate_variants, max_edits, 1.0)
    line_key = struct(*_LINE_KEY_COLUMNS)
    earliest = variants.groupBy("variant").agg(
        F.min(line_key).alias("of_all"),
        F.min(when(col("long"), line_key)).alias("of_long"),
    )
    pairs = (
        join_aggregate(variants, earliest, ["variant"])
        .withColumn(
            "earliest", when(col("long"), col("of_all")).otherwise(col("of_long"))
        )
        .filter(col("earliest") < line_key)
        .groupBy(*_LINE_KEY_COLUMNS, "earliest")
        .agg(F.max(struct("head", "tail")).alias("ends"))
    )
    return _filter_by_edit_distance(pairs, candidates, max_edits).select(
        *_LINE_KEY_COLUMNS
    )


def remove_repeated_lines(
    docs: DataFrame, max_edits: int = 1, min_length: int = 10
) -> DataFrame:
    """Remove each line that is within ``max_edits`` character edits of an earlier line.

    Lines are ordered by ``doc_id``, then line number, and are compared against the original input
    with surrounding whitespace trimmed. Two lines that are both shorter than ``min_length`` must
    match exactly, since a single character is significant in a short line. Blank lines are always
    kept, and there is no maximum line length.

    Returns every row with the deduplicated ``text``, ``n_lines`` and ``n_removed``, which overwrite
    columns of the same name. Other columns are preserved. Null text stays null and has zero lines;
    text with every line removed becomes empty. Null ids sort last. Rows with the same id and text
    get the same result; see ``document_key``. Empty input returns an empty DataFrame.
    """
    if not 0 <= 2 * max_edits < min_length:
        raise ValueError(
            "max_edits must not be negative, and min_length more than twice as much"
        )
    texts = docs.select(document_key().alias("key"), "text")
    unique_lines = stored(
        _find_first_occurrences(texts, max_edits, min_length), "first-lines"
    )
    if max_edits:
        candidates = stored(_find_candidate_lines(unique_lines, texts), "suspect-lines")
        unique_lines = unique_lines.join(
            _find_near_duplicate_lines(candidates, max_edits, min_length),
            _LINE_KEY_COLUMNS,
            "left_anti",
        )
    line_numbers = unique_lines.groupBy("key").agg(
        sort_array(collect_list("number")).alias("kept")
    )
    rows = with_document_key(docs).join(
        stored(line_numbers, "kept-lines"), "key", "left"
    )
    text, line_numbers = col("row.text"), coalesce("kept", array())
    lines = split(text, "\n")
    remaining_lines = bind_once(
        lines, lambda line_array: transform(line_numbers, lambda i: get(line_array, i))
    )
    n_lines = coalesce(array_size(lines), lit(0)).cast("long")
    output_columns = {
        "text": when(text.isNotNull(), array_join(remaining_lines, "\n")),
        "n_lines": n_lines,
        "n_removed": n_lines - F.size(line_numbers),
    }
    return flatten_row(rows, output_columns)
