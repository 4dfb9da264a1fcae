"""Text expressions for the labels of financial statement line items."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    transform,
    when,
)

from quarterbook.functions.arrays import int_range


def tokenize_label(label: Column) -> Column:
    """Split a label into lowercase tokens, dropping punctuation, numbers and note references."""
    without_notes = regexp_replace(lower(label), r"\(notes?\b[^()]*\)", " ")
    return regexp_extract_all(without_notes, lit(r"[\p{L}\p{M}]+"), 0)


def word_ngrams(tokens: Column, length: int) -> Column:
    """Return all n-grams of ``length`` tokens, each as an array."""
    starts = coalesce(int_range(lit(1), size(tokens) - length + 1), array())
    return transform(starts, lambda start: F.slice(tokens, start, length))


def trimmed_variants(tokens: Column) -> Column:
    """Return all slices that trim up to two tokens from each end and retain at least half."""
    trims = lit([[leading, trailing] for leading in range(3) for trailing in range(3)])
    variants = transform(
        F.filter(trims, lambda trim: (trim[0] + trim[1]) * 2 <= size(tokens)),
        lambda trim: F.slice(tokens, trim[0] + 1, size(tokens) - trim[0] - trim[1]),
    )
    return when(size(tokens) > 0, variants)
