"""Compute connected components from an edge list using randomised contraction."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from funnelhouse.llm.tasks import add_library_to_worker_path
from funnelhouse.operators.joins import lookup
from funnelhouse.operators.relational import summarise
from funnelhouse.session import checkpoint

EDGES_PER_TASK = 250_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Assign each `node` in the edge list (`a`, `b`) a `label` unique to its connected component.

    Each iteration maps every node to the lowest-hash node among itself and its neighbours, then
    drops self-loops. In expectation this shrinks any graph, including long chains, by a constant
    fraction. Once at most `edges_per_task` edges remain, a single task finishes the contraction.
    """
    add_library_to_worker_path(edges.sparkSession)
    edges = checkpoint(edges)
    node_mappings = []
    while edges.count() > edges_per_task:
        node_mapping = checkpoint(_find_min_neighbours(edges, seed=len(node_mappings)))
        edges = checkpoint(_relabel_edges(edges, node_mapping))
        node_mappings.append(node_mapping)
    labels = checkpoint(
        edges.repartition(1).mapInArrow(_contract_edges, "node bigint, label bigint")
    )
    for node_mapping in reversed(node_mappings):
        contracted_labels = labels.withColumnRenamed("node", "name")
        # A contracted node with no edges in later iterations is a whole component; use its id as the label.
        joined = lookup(node_mapping, contracted_labels, ["name"], row_id="node")
        labels = checkpoint(joined.selectExpr("node", "coalesce(label, name) AS label"))
    return labels


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    min_endpoint = f"least(struct(xxhash64(a, {seed}), a AS name), struct(xxhash64(b, {seed}), b AS name))"
    endpoints = edges.selectExpr(
        "explode(array(a, b)) AS node", f"{min_endpoint} AS least"
    )
    return summarise(endpoints, ["node"], name="min(least).name")


def _relabel_edges(edges: DataFrame, node_mapping: DataFrame) -> DataFrame:
    relabelled = edges
    for endpoint, other_endpoint in (("a", "b"), ("b", "a")):
        endpoint_mapping = node_mapping.toDF(endpoint, f"name_{endpoint}")
        relabelled = lookup(
            relabelled,
            endpoint_mapping,
            [endpoint],
            sized_by=edges,
            row_id=other_endpoint,
        )
    without_self_loops = relabelled.filter("name_a != name_b")
    return without_self_loops.selectExpr(
        "least(name_a, name_b) a", "greatest(name_a, name_b) b"
    ).distinct()


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each node with its component's smallest node, using union-find with path compression."""
    edge_arrays = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, endpoint_indices = np.unique(
        np.hstack(edge_arrays).ravel(), return_inverse=True
    )
    a, b = endpoint_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    yield pa.record_batch({"node": nodes, "label": nodes[roots]})
