"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from dropwise.llm.tables import Workspace

_EDGE_SCHEMA = "node long, component long"
_MAX_LOCAL_EDGES = 2**20


def connected_components(input_edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Given an edge list, return each `node` with the smallest ID reachable from it as `component`.

    The smallest node of each component has no output row. Only min aggregations and joins are used, so neither a
    high-degree node nor a very large component is ever collected in a single task.
    """
    edges = workspace.store(
        input_edges.toDF("node", "component")
        .mapInArrow(_contract_locally, _EDGE_SCHEMA)
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = workspace.store(_small_star(_large_star(edges, workspace), workspace))
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("component", "node")).toDF("node", "neighbour")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("neighbour").alias("least"), count("*").alias("degree"))
    )
    return node_stats.where("least < node AND degree > 1").count() == 0


def _large_star(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Link the larger neighbours of each node to the smallest of the node and its neighbours."""
    min_neighbours = workspace.store(
        edges.groupBy("node").agg(F.min("component")).toDF("component", "least")
    )
    return edges.join(min_neighbours, "component", "left").select(
        "node", coalesce("least", "component").alias("component")
    )


def _small_star(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    min_neighbours = workspace.store(
        edges.groupBy("node").agg(F.min("component").alias("least"))
    )
    source_node = when(col("component") == col("least"), col("node")).otherwise(
        col("component")
    )
    return (
        edges.join(min_neighbours, "node")
        .select(source_node.alias("node"), col("least").alias("component"))
        .distinct()
    )


def _contract_locally(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges into stars in bounded-size chunks, preserving connectivity."""
    buffer, n_edges = [], 0
    for batch in batches:
        buffer.append([column.to_numpy() for column in batch.columns])
        n_edges += len(batch)
        if n_edges >= _MAX_LOCAL_EDGES:
            yield _contract_to_stars(np.hstack(buffer))
            buffer, n_edges = [], 0
    if buffer:
        yield _contract_to_stars(np.hstack(buffer))


def _contract_to_stars(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_non_root = nodes[roots] != nodes
    return pa.record_batch(
        {"node": nodes[is_non_root], "component": nodes[roots][is_non_root]}
    )
