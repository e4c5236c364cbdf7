"""Connected components by partition-local graph contraction."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from stationlake.operators.frames import lookup_join
from stationlake.sources.workspace import materialize

EDGES_PER_TASK = 2_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node`` and ``component`` for both endpoints of every edge ``(a, b)`` of bigint ids.

    Each task reduces its edges to local roots, at most ``edges_per_task`` at a time, so the caller
    should partition related edges together. A node that appears in several chunks links its roots,
    and those links form a much smaller graph that is solved recursively. No component has to fit in
    one task, and every pass is materialized to shared storage, so losing an executor recomputes at
    most one pass.
    """
    return _contract(edges.select("a", "b"), edges_per_task, seed=0)


def find_roots(edges: np.ndarray, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an edge array and their component roots, using vectorised union-find.

    Roots are chosen at random, so long chains shrink geometrically with each pass.
    """
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    rank = np.random.default_rng(seed).permutation(len(nodes))
    endpoints = rank[endpoints].reshape(-1, 2)
    parent = np.arange(len(nodes))
    while len(endpoints):
        np.minimum.at(parent, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
    ranked_nodes = nodes[np.argsort(rank)]
    return ranked_nodes, ranked_nodes[parent]


def _contract(edges: DataFrame, edges_per_task: int, seed: int) -> DataFrame:
    local_roots = materialize(_local_roots(edges, edges_per_task, seed), "local-roots")
    components = local_roots.groupBy("node").agg(F.min("root").alias("component"))
    root_edges = (
        local_roots.join(components, "node")
        .filter(col("root") != col("component"))
        .select(col("component").alias("a"), col("root").alias("b"))
        .distinct()
    )
    root_edges = materialize(root_edges, "root-links")
    num_tasks = -(-root_edges.count() // edges_per_task)
    if num_tasks == 0:
        return components
    if num_tasks == 1:
        merged = _local_roots(root_edges.coalesce(1), edges_per_task, seed)
    else:
        merged = _contract(
            root_edges.repartitionByRange(num_tasks, "a", "b"), edges_per_task, seed + 1
        )
    return lookup_join(
        components, merged.toDF("component", "merged"), ["component"]
    ).select("node", coalesce("merged", "component").alias("component"))


def _local_roots(edges: DataFrame, edges_per_task: int, seed: int) -> DataFrame:
    reduce_partition = partial(_reduce_in_chunks, most=edges_per_task, seed=seed)
    return edges.mapInArrow(reduce_partition, "node bigint, root bigint")


def _reduce_in_chunks(
    batches: Iterator[pa.RecordBatch], most: int, seed: int
) -> Iterator[pa.RecordBatch]:
    for edges in _iter_edge_chunks(batches, most):
        yield pa.record_batch(list(find_roots(edges, seed)), ["node", "root"])


def _iter_edge_chunks(
    batches: Iterator[pa.RecordBatch], most: int
) -> Iterator[np.ndarray]:
    buffer, num_buffered = [], 0
    for batch in batches:
        buffer.append(np.column_stack([column.to_numpy() for column in batch.columns]))
        num_buffered += batch.num_rows
        while num_buffered >= most:
            edges = np.concatenate(buffer)
            yield edges[:most]
            buffer = [edges[most:]]
            num_buffered = num_buffered - most
    if num_buffered:
        yield np.concatenate(buffer)
