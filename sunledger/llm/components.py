"""Connected components using the small-star/large-star algorithm of Kiveris et al. (2014).

Every edge is directed from its higher node to its lower one. Small-star links a node and its other
out-neighbours to its smallest out-neighbour. Large-star redirects each edge to the smallest
out-neighbour of its lower endpoint. These two steps converge on their own; between rounds each task
also contracts its local edges into stars, which usually makes both steps unnecessary.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from sunledger.functions.joins import attach
from sunledger.functions.numeric import NotConvergedError
from sunledger.scratch import checkpoint

MAX_EDGES_PER_TASK = 500_000
EDGE_SCHEMA = "node long, component long"


def connected_components(
    input_edges: DataFrame, edges_at_once: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return (node, component) for the edges (a, b); component is the smallest reachable node.

    That smallest node has no row itself. A task contracts about ``edges_at_once`` edges at a time.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = np.empty((0, 2), np.int64)
        for batch in batches:
            buffer = np.concatenate([buffer, np.column_stack(batch.columns)])
            if len(buffer) >= edges_at_once:
                yield _contract_local_components(buffer)
                buffer = buffer[:0]
        yield _contract_local_components(buffer)

    def contract_edges(edges: DataFrame) -> DataFrame:
        # Sort for determinism, so that a retried task emits the same edges.
        return edges.sortWithinPartitions(*edges.columns).mapInArrow(
            contract_partition, EDGE_SCHEMA
        )

    edges, previous_totals = input_edges.select("a", "b"), None
    while True:
        # Contracting before the shuffle reduces a high-degree node to one edge per task.
        stars = checkpoint(contract_edges(contract_edges(edges).repartition("node")))
        n_unconverged, *totals = _get_convergence_stats(stars)
        if not n_unconverged:
            return stars
        if totals == previous_totals:
            raise NotConvergedError(
                f"A round left {n_unconverged} nodes unsettled and moved no edge"
            )
        edges, previous_totals = _large_star(checkpoint(_small_star(stars))), totals


def _get_convergence_stats(edges: DataFrame) -> Row:
    """Return the number of unconverged nodes, then the count and sum of all edge endpoints.

    The endpoint totals decrease every round. A node is unconverged if it has several outgoing
    edges, or both an outgoing and an incoming edge.
    """
    endpoints = edges.selectExpr(
        "stack(2, node, true, component, false) AS (node, points)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("n"), F.max("points").alias("points")
    )
    endpoint_sum = F.sum(
        F.col("node").cast("decimal(19)") * F.col("n").cast("decimal(18)")
    )
    return degrees.agg(
        F.count_if(F.expr("points AND n > 1")), F.sum("n"), endpoint_sum
    ).first()


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("component").alias("smallest"))


def _small_star(edges: DataFrame) -> DataFrame:
    source_node = F.expr("if(component = smallest, node, component)").alias("node")
    joined = attach(edges, _get_min_neighbours(edges), ["node"], spread_by="component")
    return joined.select(source_node, F.col("smallest").alias("component")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("node", "component")
    joined = attach(edges, min_neighbours, ["component"], "left", "node")
    return joined.select("node", F.coalesce("smallest", "component").alias("component"))


def _contract_local_components(edges: np.ndarray) -> pa.RecordBatch:
    """Link every node to the smallest node reachable within ``edges``."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(-1, 2)
    root = np.arange(len(nodes))
    while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
        np.minimum.at(root, endpoints.max(axis=1), endpoints.min(axis=1))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
    is_non_root = root != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[is_non_root], "component": nodes[root[is_non_root]]}
    )
