"""Learn the prioritized list of tags that map to each accounting concept.

Two tags are synonyms if a company replaced one with the other, or if one is commonly reported under
the other's labels. A concept is a connected component of these links. An unlinked custom tag joins
a concept as a *variant* if its label or title matches with a qualifier added, such as "Offshore
fuel costs". Variants add no further links, so a false match cannot merge two concepts.

Label-based matches must pass two checks. The tags must be defined as the same kind of item, which
separates "Fuel" as revenue from "Fuel" as expense. Filings must also seldom report different
amounts for the two, which separates a component from its total.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    lit,
    mode,
    size,
    struct,
    when,
)

from quarterbook.functions.labels import tokenize_label, trimmed_variants
from quarterbook.operators.facts import join_filings
from quarterbook.operators.graph import label_components
from quarterbook.operators.ordering import with_row_offset
from quarterbook.operators.renames import find_replacement_links
from quarterbook.operators.skew import join_aggregate
from quarterbook.sources.storage import materialize

# Minimum share of a tag's label usage where another tag ranks first for the pair to be a candidate.
_MIN_LABEL_SHARE = 0.25
# Two tags conflict in a filing if their largest amounts differ by more than this fraction.
_AMOUNT_TOLERANCE = 0.2
# A candidate pair is rejected if it conflicts in more than this share of the tag's filings.
_MAX_CONFLICT_SHARE = 0.5

_SAME_KIND = "kind IS NULL OR other_kind IS NULL OR kind = other_kind"


def _summarize_tags(tag_usage: DataFrame, tag_defs: DataFrame) -> DataFrame:
    """Return each tag in use with its usage counts and most common ``kind`` and ``title``."""
    kind_fields = (
        mode(name, deterministic=True).alias(name)
        for name in ("datatype", "iord", "crdr")
    )
    definitions = tag_defs.groupBy("tag").agg(
        struct(*kind_fields).alias("kind"),
        mode("tlabel", deterministic=True).alias("title"),
        bool_and(col("custom") != 0).alias("is_custom"),
    )
    usage_counts = tag_usage.groupBy("tag").agg(
        count_distinct("cik").alias("company_count"), count("*").alias("filing_count")
    )
    return usage_counts.join(definitions, "tag", "left").fillna({"is_custom": True})


def _find_renamed_tags(
    facts: DataFrame, filings: DataFrame, tags: DataFrame
) -> DataFrame:
    """Return pairs of tags of the same kind where a company replaced one with the other."""
    links = find_replacement_links(facts, filings, kinds=tags)
    return links.select("old_tag", "new_tag").distinct().toDF("tag", "other")


def _count_label_usage(
    lines: DataFrame, filings: DataFrame, tags: DataFrame
) -> DataFrame:
    """Count distinct ``companies`` per statement type, tokenized label (``words``) and tag."""
    return (
        join_filings(lines.dropna(subset=["stmt", "plabel"]), filings, "cik")
        .select("stmt", "plabel", "tag", "cik")
        .distinct()
        .groupBy("stmt", tokenize_label(col("plabel")).alias("words"), "tag")
        .agg(count_distinct("cik").alias("companies"))
        .filter(size("words") > 0)
        .join(tags.select("tag", "kind"), "tag")
    )


def _label_candidates(label_usage: DataFrame) -> DataFrame:
    """Pair each tag with the ``other`` tag that most companies use for the same labels."""
    label_key = ["stmt", "words", "kind"]
    top_tags = label_usage.groupBy(*label_key).agg(
        F.max(struct("companies", "tag"))["tag"].alias("other")
    )
    return (
        join_aggregate(label_usage, top_tags, label_key)
        .groupBy("tag", "other")
        .agg(F.sum("companies").alias("companies"))
        .groupBy("tag")
        .agg(
            F.max(when(expr("tag <> other"), struct("companies", "other"))).alias(
                "best"
            ),
            F.sum("companies").alias("companies"),
        )
        .filter(col("best.companies") >= col("companies") * _MIN_LABEL_SHARE)
        .select("tag", "best.other")
    )


def _variant_candidates(label_usage: DataFrame, tag_groups: DataFrame) -> DataFrame:
    """Pair each unlinked custom tag with the ``other`` group that has the longest label it extends."""
    titles = tag_groups.select("tag", tokenize_label(col("title")), "company_count")
    labels = (
        label_usage.select("tag", "words", "companies")
        .union(titles)
        .join(tag_groups, "tag")
    )
    standard_labels = (
        labels.filter("NOT is_custom")
        .groupBy("words", col("kind").alias("other_kind"))
        .agg(F.max(struct("companies", "group")).alias("leader"))
    )
    singleton_groups = tag_groups.groupBy("group").count().filter(col("count") == 1)
    trimmed_labels = join_aggregate(
        labels.filter("is_custom"), singleton_groups, ["group"]
    ).select("tag", "kind", explode(trimmed_variants(col("words"))).alias("words"))
    return (
        join_aggregate(trimmed_labels, standard_labels, ["words"])
        .filter(_SAME_KIND)
        .groupBy("tag")
        .agg(F.max(struct(size("words"), "leader"))["leader"]["group"].alias("other"))
    )


def _filter_interchangeable(
    candidates: DataFrame, tag_usage: DataFrame, other_amounts: DataFrame
) -> DataFrame:
    """Keep candidate pairs that filings use interchangeably or report with similar amounts.

    ``other_amounts`` holds each filing's amount for the ``other`` side of the candidate pairs.
    """
    amount_diff = F.abs(col("amount") - col("other_amount"))
    is_conflict = amount_diff > greatest("amount", "other_amount") * _AMOUNT_TOLERANCE
    return (
        join_aggregate(tag_usage, candidates, ["tag"])
        .join(
            other_amounts.toDF("adsh", "other", "other_amount"),
            ["adsh", "other"],
            "left",
        )
        .groupBy("tag", "other")
        .agg((count_if(is_conflict) / count("*")).alias("told_apart"))
        .filter(col("told_apart") <= _MAX_CONFLICT_SHARE)
        .select("tag", "other")
    )


def _with_variants(
    tag_groups: DataFrame, label_usage: DataFrame, tag_usage: DataFrame
) -> DataFrame:
    """Assign variants to their concept's group and flag them with ``is_variant``."""
    by_group = join_aggregate(
        tag_usage, tag_groups.select("tag", "group"), ["tag"]
    ).groupBy("adsh", "group")
    variants = _filter_interchangeable(
        _variant_candidates(label_usage, tag_groups), tag_usage, by_group.max("amount")
    )
    return tag_groups.join(variants, "tag", "left").withColumns(
        {"group": coalesce("other", "group"), "is_variant": isnotnull("other")}
    )


def _rank_tags(tag_groups: DataFrame) -> DataFrame:
    """Rank the tags within each group and name the group after its top-ranked tag."""
    sort_cols = ["is_variant", "is_custom", desc("company_count"), "tag"]
    ranked = with_row_offset(tag_groups, "group", sort_cols, lit(1))
    concept_names = ranked.filter("rows_before = 0").select(
        "group", col("tag").alias("concept")
    )
    priority = (col("rows_before") + 1).cast("int").alias("priority")
    return join_aggregate(ranked, concept_names, ["group"]).select(
        "concept",
        priority,
        "tag",
        "is_custom",
        "is_variant",
        "company_count",
        "filing_count",
    )


def learn_concepts(
    facts: DataFrame, filings: DataFrame, lines: DataFrame, tag_defs: DataFrame
) -> DataFrame:
    """Return one row per tag in use with its ``concept`` (the top-ranked tag) and ``priority``.

    Standard tags rank before custom tags, and variants rank last. Within each category, tags used
    by more companies rank first.
    """
    amounts = facts.groupBy("adsh", "tag").agg(
        F.max(F.abs("value").cast("double")).alias("amount")
    )
    tag_usage = materialize(join_filings(amounts, filings, "cik"), "uses")
    tags = materialize(_summarize_tags(tag_usage, tag_defs), "tags")
    label_usage = materialize(
        _count_label_usage(lines, filings, tags), "printed-labels"
    )
    synonyms = _filter_interchangeable(
        _label_candidates(label_usage),
        tag_usage,
        tag_usage.select("adsh", "tag", "amount"),
    )
    tag_groups = label_components(
        tags, "tag", _find_renamed_tags(facts, filings, tags).union(synonyms), "group"
    )
    return _rank_tags(
        _with_variants(materialize(tag_groups, "groups"), label_usage, tag_usage)
    )
