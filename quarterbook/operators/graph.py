"""Connected components using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
grows with the logarithm of a component's size rather than with its diameter, and the edge count
never increases. Neighbours are aggregated to their minimum and never collected, so high-degree
nodes do not become a bottleneck.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from quarterbook.operators.graph_tasks import shorten_links
from quarterbook.operators.skew import join_aggregate
from quarterbook.sources.storage import materialize

LINKS_IN_MEMORY = 1_000_000


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    return links.union(links.select("parent", "node"))


def _with_min_neighbour(links: DataFrame) -> DataFrame:
    min_neighbours = links.groupBy("node").agg(
        least(F.min("parent"), "node").alias("smallest")
    )
    return join_aggregate(links, min_neighbours, ["node"])


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(links)).filter(
        "parent > node"
    )
    return larger_neighbours.select("parent", "smallest").toDF("node", "parent")


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    child = when(col("parent") == col("smallest"), col("node")).otherwise(col("parent"))
    star_edges = _with_min_neighbour(links).select(child, "smallest")
    return star_edges.toDF("node", "parent").distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node is either a leaf with one parent or a root with only children."""
    has_parent = bool_or(col("parent") < col("node"))
    nodes = (
        _symmetrize_edges(links)
        .groupBy("node")
        .agg((has_parent & (count("*") > 1)).alias("inner"))
    )
    return nodes.filter(col("inner")).isEmpty()


def find_connected_components(
    links: DataFrame, links_in_memory: int = LINKS_IN_MEMORY
) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the minimum node in its component.

    Root nodes are omitted. Each iteration first merges components locally within each partition,
    then materializes the result to a scratch table.
    """
    edges = links.toDF("one", "other").filter("one <> other")
    oriented_edges = edges.select(greatest("one", "other"), least("one", "other"))
    links = oriented_edges.toDF("node", "parent").distinct()
    while True:
        compressed = links.mapInArrow(
            partial(shorten_links, at_once=links_in_memory), links.schema
        )
        links = materialize(compressed, "links")
        if _is_star_forest(links):
            return links.withColumnRenamed("parent", "root")
        links = _small_star(_large_star(links))


def label_components(
    nodes: DataFrame, node_col: str, links: DataFrame, label: str
) -> DataFrame:
    """Add a ``label`` column to ``nodes`` with the minimum node in each node's component."""
    roots = find_connected_components(links).toDF(node_col, label)
    return nodes.join(roots, node_col, "left").withColumn(
        label, coalesce(label, node_col)
    )
