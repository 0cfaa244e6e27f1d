"""Graph algorithms that converge in O(log n) iterations for a graph of size n."""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from geospend.workspace import materialize, pickle_module_by_value

pickle_module_by_value(__name__)

# Number of Arrow batches a task merges at a time, which bounds its memory usage.
_BATCHES_PER_MERGE = 200
# Small partitions are coalesced because more edges per task means fewer iterations.
EDGES_PER_TASK = 250_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node`` and ``component`` for every endpoint of the undirected edges ``(a, b)``.

    A component is identified by one of its nodes. In each iteration, every task merges the nodes
    connected by its local edges, and the graph is contracted accordingly. Nodes are re-ranked by
    hash, so each iteration removes a constant fraction of them regardless of edge distribution
    (randomised contraction; Bögeholz, Brand and Todor, ICDE 2020). Edges are partitioned by both
    endpoints to avoid skew from high-degree nodes.
    """
    remaining_edges = materialize(edges.select("a", "b").distinct())
    contractions = []
    for seed in itertools.count():
        num_tasks = max(math.ceil(remaining_edges.count() / edges_per_task), 1)
        contraction = materialize(
            _contract_components(remaining_edges.coalesce(num_tasks), seed)
        )
        contractions.append(contraction)
        if num_tasks == 1:
            break
        for endpoint in ("a", "b"):
            remaining_edges = remaining_edges.join(
                contraction.withColumnRenamed("node", endpoint), endpoint
            )
            remaining_edges = remaining_edges.drop(endpoint).withColumnRenamed(
                "component", endpoint
            )
        canonical_edges = remaining_edges.filter("a != b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        remaining_edges = materialize(canonical_edges.distinct())

    # Propagate labels back from the last (smallest) graph, so that the largest is joined only once.
    components = contractions.pop()
    for previous_contraction in reversed(contractions):
        final_labels = components.toDF("component", "final")
        components = previous_contraction.join(
            final_labels, "component", "left"
        ).selectExpr("node", "coalesce(final, component) AS component")
    return components


def resolve_roots(parent_links: DataFrame) -> DataFrame:
    """Return ``node``, ``root``, ``depth`` and ``reaches_cycle``, given one ``parent`` per ``node``.

    A node is a root if its parent is null or itself, or if it has no row. The root of a cycle is
    its smallest node. Pointer jumping doubles the distance covered in each iteration, and only
    unresolved nodes advance in the next.
    """
    initial_pointers = parent_links.selectExpr(
        "node",
        "coalesce(parent, node) AS root",
        "int(coalesce(parent != node, false)) AS depth",
        "coalesce(parent = node, true) AS arrived",
    )
    initial_pointers = materialize(initial_pointers)
    pointers = _run_pointer_jumping(initial_pointers)
    resolved = pointers.filter("arrived").selectExpr(
        "node", "root", "depth", "false AS reaches_cycle"
    )
    unresolved = pointers.filter("NOT arrived")
    if unresolved.isEmpty():
        return resolved

    cycle_edges = initial_pointers.join(
        unresolved.selectExpr("root AS node").distinct(), "node", "left_semi"
    )
    cycles = connected_components(cycle_edges.selectExpr("node AS a", "root AS b"))
    cycle_roots = cycles.groupBy("component").agg(expr("min(node) AS node"))
    acyclic_pointers = (
        initial_pointers.join(unresolved, "node", "left_semi")
        .join(cycle_roots, "node", "left")
        .selectExpr(
            "node",
            "if(component IS NULL, root, node) AS root",
            "int(component IS NULL) AS depth",
            "component IS NOT NULL AS arrived",
        )
    )
    resolved_via_cycle = _run_pointer_jumping(materialize(acyclic_pointers))
    return resolved.union(
        resolved_via_cycle.selectExpr("node", "root", "depth", "true")
    )


def _run_pointer_jumping(pointers: DataFrame) -> DataFrame:
    """Run pointer jumping until every node points to a root or to a node on a cycle.

    While any unresolved pointer is outside a cycle, each iteration resolves a node or reduces the
    number of distinct pointer targets, so unchanged counts indicate convergence.
    """
    resolved = pointers.filter("arrived")
    unresolved = pointers.filter("NOT arrived")
    counts = None
    while True:
        next_hops = resolved.union(unresolved).toDF(
            "root", "next_root", "next_depth", "next_arrived"
        )
        updated = materialize(
            unresolved.join(next_hops, "root", "left").selectExpr(
                "node",
                "coalesce(next_root, root) AS root",
                "depth + coalesce(next_depth, 0) AS depth",
                "coalesce(next_arrived, true) AS arrived",
            )
        )
        resolved = resolved.union(updated.filter("arrived"))
        unresolved = updated.filter("NOT arrived")
        previous_counts = counts
        counts = unresolved.selectExpr("count(*)", "count(DISTINCT root)").first()
        if counts in (previous_counts, (0, 0)):
            return resolved.union(unresolved)


def _contract_components(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-ranked node in any of its partition-local components."""
    ranked_edges = edges.selectExpr(
        "a", "b", f"xxhash64({seed}, a)", f"xxhash64({seed}, b)"
    )
    node_type = edges.schema["a"].dataType.simpleString()
    local_components = ranked_edges.mapInArrow(
        _contract_partition, f"node {node_type}, leader {node_type}, rank long"
    )
    return local_components.groupBy("node").agg(
        expr("min(struct(rank, leader)).leader AS component")
    )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch_group in itertools.batched(batches, _BATCHES_PER_MERGE):
        a, b, rank_a, rank_b = pa.Table.from_batches(batch_group).columns
        endpoints = pa.concat_arrays(a.chunks + b.chunks).dictionary_encode()
        codes = endpoints.indices.to_numpy()
        ranks = np.empty(len(endpoints.dictionary), np.int64)
        ranks[codes] = np.concatenate([rank_a.to_numpy(), rank_b.to_numpy()])

        rank_order = np.argsort(ranks)
        left, right = np.split(np.argsort(rank_order)[codes], 2)
        labels = _min_component_labels(left, right, len(ranks))
        nodes = endpoints.dictionary.take(rank_order)
        columns = [nodes, nodes.take(labels), pa.array(ranks[rank_order][labels])]
        yield pa.record_batch(columns, names=["node", "leader", "rank"])


def _min_component_labels(
    left: np.ndarray, right: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each of ``num_nodes`` nodes with the smallest node index in its connected component."""
    labels = np.arange(num_nodes)
    while len(left):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent_labels := labels[labels], labels):
            labels = parent_labels
        crosses_components = labels[left] != labels[right]
        left = labels[left[crosses_components]]
        right = labels[right[crosses_components]]
    return labels
