"""Map-side combine for connected components, run on executors via ``mapInArrow``."""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle these functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the minimum node index in the component of each of the ``num_nodes`` nodes."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        endpoint_roots = roots[src], roots[dst]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _build_star_edges(edges: pa.Table) -> list[pa.RecordBatch]:
    nodes = (
        pa.chunked_array(edges.column(0).chunks + edges.column(1).chunks)
        .unique()
        .sort()
    )
    src, dst = (pc.index_in(column, nodes).to_numpy() for column in edges.columns)
    roots = find_component_roots(len(nodes), src, dst)
    children = np.flatnonzero(roots != np.arange(len(nodes)))
    star_columns = [nodes.take(children), nodes.take(roots[children])]
    return pa.table(star_columns, names=edges.column_names).to_batches()


def shorten_links(
    batches: Iterable[pa.RecordBatch], at_once: int
) -> Iterator[pa.RecordBatch]:
    """Connect nodes to their component's minimum within each chunk of about ``at_once`` edges."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        for offset in range(0, batch.num_rows, at_once):
            buffer.append(batch.slice(offset, at_once))
            buffered_rows += buffer[-1].num_rows
            if buffered_rows >= at_once:
                yield from _build_star_edges(pa.Table.from_batches(buffer))
                buffer, buffered_rows = [], 0
    if buffer:
        yield from _build_star_edges(pa.Table.from_batches(buffer))
