"""Decision list classifier that maps statement line labels to standard tags.

Within a statement type, each phrase maps to its most frequent tag. A label gets the tag of its
longest known phrase, with ties broken by confidence. It backs off from the full label to n-grams
of up to three words, then the statement type alone, then the most common tag overall. Each phrase
has exactly one rule, so prediction is a join with no fan-out.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    inline,
    isnotnull,
    lit,
    size,
    struct,
    transform,
    when,
)

from quarterbook.functions.labels import tokenize_label, word_ngrams
from quarterbook.functions.numbers import clamp
from quarterbook.operators.skew import join_aggregate
from quarterbook.sources.storage import materialize

_MAX_NGRAM_LENGTH = 3
# Tags get renamed, so a line's weight halves with each year of age, up to this many years.
_WEIGHTED_YEARS = 8

_LABEL_COLUMNS = ["stmt", "plabel"]
_FEATURE_COLUMNS = ["scope", "phrase"]


def _with_features(labels: DataFrame) -> DataFrame:
    """Explode to one row per feature: a ``phrase`` and its ``scope`` (statement type or global)."""
    words = col("words")
    empty_phrase = array().cast("array<string>")
    ngrams = (word_ngrams(words, length) for length in range(1, _MAX_NGRAM_LENGTH + 1))
    scoped_features = transform(
        array_distinct(concat(array(words, empty_phrase), *ngrams)),
        lambda phrase: struct(col("stmt").alias("scope"), phrase.alias("phrase")),
    )
    global_feature = struct(
        lit(None).cast("string").alias("scope"), empty_phrase.alias("phrase")
    )
    features = inline(concat(scoped_features, array(global_feature)))
    tokenized = labels.withColumn("words", tokenize_label(col("plabel")))
    return tokenized.select(*labels.columns, features)


def learn_rules(examples: DataFrame) -> DataFrame:
    """Learn each feature's top tag and its weight share from ``(stmt, plabel, tag, weight)`` rows."""
    return (
        _with_features(examples)
        .groupBy(*_FEATURE_COLUMNS, "tag")
        .agg(F.sum("weight").alias("weight"))
        .groupBy(*_FEATURE_COLUMNS)
        .agg(
            F.max(struct("weight", "tag"))["tag"].alias("predicted_tag"),
            (F.max("weight") / F.sum("weight")).alias("confidence"),
        )
    )


def predict_tags(labels: DataFrame, rules: DataFrame) -> DataFrame:
    """Return a ``predicted_tag`` per distinct ``(stmt, plabel)``; empty if there are no rules."""
    rule_priority = struct(
        size("phrase"), isnotnull("scope"), "confidence", "predicted_tag"
    )
    return (
        join_aggregate(
            _with_features(labels.select(*_LABEL_COLUMNS).distinct()),
            rules,
            _FEATURE_COLUMNS,
        )
        .groupBy(*_LABEL_COLUMNS)
        .agg(F.max(rule_priority)["predicted_tag"].alias("predicted_tag"))
    )


def classify_new_lines(
    lines: DataFrame, tag_defs: DataFrame, cutoff_release: str
) -> DataFrame:
    """Train on standard-tag lines before ``cutoff_release`` and classify lines from it onward."""
    standard_tags = tag_defs.filter("custom = 0").select("tag", "version").distinct()
    age = int(cutoff_release[:4]) - col("release").substr(1, 4).try_cast("int")
    weight = coalesce(
        F.pow(2, _WEIGHTED_YEARS - clamp(age, 0, _WEIGHTED_YEARS)), lit(1)
    )
    standard_flags = standard_tags.withColumn("standard", lit(True))
    flagged_lines = join_aggregate(
        lines.dropna(subset=_LABEL_COLUMNS), standard_flags, ["tag", "version"], "left"
    )
    label_counts = materialize(
        flagged_lines.groupBy(
            *_LABEL_COLUMNS, "tag", (col("release") >= cutoff_release).alias("is_new")
        ).agg(
            count("*").alias("line_count"),
            (count("standard") > 0).alias("is_standard"),
            F.sum(when(col("standard"), weight.cast("bigint"))).alias("weight"),
        ),
        "labels",
    )
    new_labels = label_counts.filter("is_new").drop("is_new", "weight")
    rules = learn_rules(label_counts.filter("is_standard AND NOT is_new"))
    return join_aggregate(
        new_labels, predict_tags(new_labels, rules), _LABEL_COLUMNS, "left"
    )
