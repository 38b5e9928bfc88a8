"""Distributed connected components for graphs too large for a single machine.

Each iteration contracts the edges within a partition using union-find, then connects every node's
larger neighbours to its smallest one (the large-star step of Kiveris et al., 2014). Both steps
preserve components and shorten their paths, so the number of iterations is logarithmic in the
component size.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainfare.llm.groups import with_group_totals
from rainfare.storage.scratch import materialize

EDGE_SCHEMA = "node long, root long"
_MAX_EDGES_IN_MEMORY = 1_000_000


def to_star_edges(edge_batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Return an edge from each non-root node to the smallest node in its local component."""
    endpoints = [
        batch[side].to_numpy() for side in ("node", "root") for batch in edge_batches
    ]
    nodes, edges = np.unique(np.concatenate(endpoints), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        edges = roots[edges]
    is_non_root = nodes != nodes[roots]
    return pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]}
    )


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _MAX_EDGES_IN_MEMORY:
            yield to_star_edges(buffer)
            buffer = []
    if buffer:
        yield to_star_edges(buffer)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's smallest node, ``root``. Roots get no row of their own.

    ``edges`` has two non-null long columns. Order does not matter and duplicates are allowed.
    """
    node, neighbour = F.col("node"), F.col("other")
    edges = edges.toDF("node", "root")
    while True:
        by_node = (
            edges.mapInArrow(_contract_edges, EDGE_SCHEMA)
            .repartition(node)
            .sortWithinPartitions(node)
        )
        star_edges = materialize(by_node.mapInArrow(_contract_edges, EDGE_SCHEMA))
        adjacency = star_edges.union(star_edges.select("root", "node")).toDF(
            "node", "other"
        )
        node_stats = adjacency.groupBy(node).agg(
            F.min(neighbour).alias("least"), F.count("*").alias("degree")
        )
        if not node_stats.filter(
            (F.col("least") < node) & (F.col("degree") > 1)
        ).count():
            return star_edges
        adjacency = with_group_totals(
            adjacency, "node", "other", root=(F.min, F.least(node, neighbour))
        )
        edges = adjacency.filter(neighbour > node).select(
            neighbour.alias("node"), "root"
        )
