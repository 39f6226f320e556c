"""Connected components of a graph given as an edge list."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode

from skyripple.operators.skew import prepare_lookup
from skyripple.session import MAX_GROUP_ROWS, checkpoint


def local_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an in-memory edge list and the smallest node in each one's component."""
    nodes, endpoints = np.unique([src, dst], return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    return nodes, nodes[root]


def _contract_to_stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Replace the edges with one from each node to the smallest node in its local component."""
    edges = pa.Table.from_batches(batches)
    nodes, roots = local_connected_components(
        edges["node"].to_numpy(), edges["component"].to_numpy()
    )
    return pa.record_batch({"node": nodes, "component": roots}).filter(nodes != roots)


def _contract_partitions(
    edges: DataFrame, n_partitions: int, max_rows: int
) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= max_rows:
                yield _contract_to_stars(buffer)
                buffer = []
        if buffer:
            yield _contract_to_stars(buffer)

    return edges.coalesce(n_partitions).mapInArrow(
        contract_partition, "node long, component long"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy(col("node").alias("via")).agg(
        F.min("component").alias("smallest")
    )
    rewired_edges = edges.withColumnRenamed("component", "via").join(
        prepare_lookup(min_neighbours), "via", "left"
    )
    return rewired_edges.select(
        "node", coalesce("smallest", "via").alias("component")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("component").alias("smallest"))
    rewired_edges = edges.join(prepare_lookup(min_neighbours), "node").selectExpr(
        "IF(component = smallest, node, component) AS node", "smallest AS component"
    )
    return rewired_edges.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(
        posexplode(array("node", "component")).alias("side", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), count("*").alias("degree")
    )
    return degrees.where("side = 0 AND degree > 1").isEmpty()


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` of a (`left`, `right`) edge list to the smallest node in its `component`.

    The smallest node itself is omitted. Large-star and small-star steps (Kiveris et al., 2014)
    converge in a logarithmic number of iterations and never increase the edge count. Before each
    iteration, tasks contract their own edges in bounded chunks, which avoids most iterations.
    """
    max_rows = MAX_GROUP_ROWS.get(edge_list.sparkSession)
    edges = edge_list.where("left != right").selectExpr(
        "greatest(left, right) AS node", "least(left, right) AS component"
    )
    while True:
        edges = checkpoint(edges)
        n_partitions = max(1, math.ceil(edges.count() / max_rows))
        edges = checkpoint(_contract_partitions(edges, n_partitions, max_rows))
        if n_partitions == 1 or _is_star_forest(edges):
            return edges
        edges = _small_star(checkpoint(_large_star(edges)))


def with_component(df: DataFrame, components: DataFrame, node_column: str) -> DataFrame:
    """Add `<node_column>_component`: the component of the node id in `node_column`."""
    component_column = f"{node_column}_component"
    lookup_df = components.select(
        col("node").alias(node_column), col("component").alias(component_column)
    )
    return df.join(lookup_df, node_column, "left").withColumn(
        component_column, coalesce(component_column, node_column)
    )
