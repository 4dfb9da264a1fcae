"""Detect renamed tags from companies that report the same figures again under a new tag.

A company *replaces* one tag with another if it stops using the first before it starts using the
second, and at least two figures (date, duration, unit and value) occur under both.

Such a pair is a 4-cycle in the bipartite tag-figure graph. Each cycle is found once, by starting at
its highest-degree vertex and visiting only lower-degree ones (Chiba and Nishizeki, "Arboricity and
Subgraph Listing Algorithms", 1985). The cost is roughly linear both for few tags with many figures
and for many tags with few figures. Tags that share the same two figures are not joined pairwise.
Each is linked to the oldest and newest eligible tag, which yields the same connected components.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    lit,
    stack,
    struct,
    to_json,
    when,
)

from quarterbook.operators.facts import filter_consolidated_facts, join_filings
from quarterbook.operators.graph import find_connected_components
from quarterbook.operators.skew import join_aggregate
from quarterbook.sources.storage import materialize

# Sentinels for a tag with no kind and for the wildcard that matches all kinds.
_UNKNOWN, _ANY = "unknown", "any"


def _filter_with_disjoint_usage(usages: DataFrame, group_key: list[str]) -> DataFrame:
    """Keep usages whose time range is disjoint from at least one other in the same group."""
    group_bounds = (
        usages.groupBy(*group_key)
        .agg(F.min("last").alias("first_end"), F.max("first").alias("last_begin"))
        .filter("first_end < last_begin")
    )
    return (
        join_aggregate(usages, group_bounds, group_key)
        .filter("last < last_begin OR first > first_end")
        .drop("first_end", "last_begin")
    )


def _get_candidate_usages(facts: DataFrame, filings: DataFrame) -> DataFrame:
    """Return the distinct (company, tag, figure) rows that could be part of a replacement."""
    nonzero_facts = join_filings(
        filter_consolidated_facts(facts).filter("value <> 0"),
        filings,
        "cik",
        "accepted",
    )
    usage_ranges = nonzero_facts.groupBy("cik", "tag").agg(
        F.min("accepted").alias("first"), F.max("accepted").alias("last")
    )
    usages = (
        join_aggregate(
            nonzero_facts,
            _filter_with_disjoint_usage(usage_ranges, ["cik"]),
            ["cik", "tag"],
        )
        .withColumn("figure", struct("ddate", "qtrs", "uom", "value"))
        .select("cik", "tag", "first", "last", "figure")
        .distinct()
    )
    return _filter_with_disjoint_usage(
        materialize(usages, "tag-uses"), ["cik", "figure"]
    )


def _with_degrees(edges: DataFrame) -> DataFrame:
    """Add vertex degrees to each edge: ``figures`` for its tag and ``tags`` for its figure."""
    result = edges
    for vertex_col, degree_col in (("tag", "figures"), ("figure", "tags")):
        degrees = edges.groupBy("cik", vertex_col).agg(count("*").alias(degree_col))
        result = join_aggregate(result, degrees, ["cik", vertex_col])
    return result


def build_paths_from_tags(edges: DataFrame) -> DataFrame:
    """Build paths from a tag (``top``) via a figure to a candidate predecessor or successor tag."""
    start_vertex = struct("figures", "tag", "first", "last", "kind").alias("top")
    return (
        edges.filter("figures >= tags")
        .select("cik", "figure", start_vertex)
        .join(edges, ["cik", "figure"])
        .filter("(figures, tag) < (top.figures, top.tag)")
        .filter("last < top.first OR top.last < first")
        .filter(f"kind = top.kind OR '{_UNKNOWN}' IN (kind, top.kind)")
    )


def build_paths_from_figures(edges: DataFrame) -> DataFrame:
    """Build paths from a figure (``top``) via a tag to another figure of that tag."""
    return (
        edges.filter("figures < tags")
        .select("cik", "tag", struct("tags", "figure").alias("top"))
        .join(edges, ["cik", "tag"])
        .filter(struct("tags", "figure") < col("top"))
    )


def _build_links_from_tags(paths: DataFrame) -> DataFrame:
    is_older = col("last") < col("top.first")
    old_tag, new_tag = (
        when(is_older, col(then_col)).otherwise(col(else_col))
        for then_col, else_col in (("tag", "top.tag"), ("top.tag", "tag"))
    )
    pair_counts = paths.groupBy(
        "cik", old_tag.alias("old_tag"), new_tag.alias("new_tag")
    ).count()
    return pair_counts.filter(col("count") >= 2).drop("count")


def _build_links_from_figures(paths: DataFrame) -> DataFrame:
    """Link each tag to the oldest and newest tags of a matching kind. Unknown kinds match all."""
    kind = col("kind")
    group_key = ["cik", "top", "figure", "pool"]
    boundary_tags = (
        paths.withColumn("pool", explode(array(kind, lit(_ANY))))
        .groupBy(*group_key)
        .agg(
            F.min(struct("last", "tag")).alias("oldest"),
            F.max(struct("first", "tag")).alias("newest"),
        )
    )
    compatible_kinds = when(kind == _UNKNOWN, lit([_ANY])).otherwise(
        array(kind, lit(_UNKNOWN))
    )
    links = stack(
        lit(2),
        *("oldest.tag", "tag", expr("oldest.last < first")),
        *("tag", "newest.tag", expr("last < newest.first")),
    ).alias("old_tag", "new_tag", "replaced")
    joined = join_aggregate(
        paths.withColumn("pool", explode(compatible_kinds)), boundary_tags, group_key
    )
    return joined.select("cik", links).filter("replaced").drop("replaced")


def carried_figures(
    facts: DataFrame, filings: DataFrame, kinds: DataFrame | None = None
) -> DataFrame:
    """Materialize the tag-figure edges for cycle detection, with vertex degrees and tag kinds."""
    edges = _with_degrees(
        materialize(_get_candidate_usages(facts, filings), "carried-figures")
    )
    kind = lit(_UNKNOWN)
    if kinds is not None:
        edges = join_aggregate(edges, kinds.select("tag", "kind"), ["tag"], "left")
        kind = when(col("kind").isNull(), kind).otherwise(to_json(struct("kind")))
    return materialize(edges.withColumn("kind", kind), "ranked-figures")


def find_replacement_links(
    facts: DataFrame, filings: DataFrame, kinds: DataFrame | None = None
) -> DataFrame:
    """Find enough distinct ``(cik, old_tag, new_tag)`` replacements to connect all related tags.

    If ``kinds`` is given (one ``tag``, ``kind`` row per tag), a tag can only replace one of the
    same kind. A tag whose kind is null or missing matches any kind.
    """
    edges = carried_figures(facts, filings, kinds)
    links = _build_links_from_tags(build_paths_from_tags(edges))
    return links.unionByName(
        _build_links_from_figures(build_paths_from_figures(edges))
    ).distinct()


def build_synonym_groups(links: DataFrame) -> DataFrame:
    """Label each linked tag with its connected component's smallest tag and size."""
    components = find_connected_components(links.select("old_tag", "new_tag")).toDF(
        "tag", "group_tag"
    )
    group_sizes = components.groupBy("group_tag").agg(
        (count("*") + 1).alias("group_size")
    )
    root_tags = group_sizes.withColumn("tag", col("group_tag"))
    return join_aggregate(components, group_sizes, ["group_tag"]).unionByName(root_tags)
