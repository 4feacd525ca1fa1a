"""Connected components in few iterations, for graphs with many small or star-shaped components.

Each task runs union-find on its edges and labels each local component with a representative node.
A node in multiple local components adds edges between their labels, forming the contracted graph
for the next iteration. Each iteration needs one shuffle, to which a high-degree node contributes
only one row per task.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_min, collect_set

from slipwatch.llm.arrays import mix64
from slipwatch.llm.batches import Columns, map_partitions
from slipwatch.llm.joins import Salting
from slipwatch.sources.scratch import stage_result


def label_components(
    edges: DataFrame, task_links: int = 1_000_000, depth: int = 0
) -> DataFrame:
    """Assign a ``component`` to each ``node`` of a materialized (``node``, ``other``) edge list.

    Args:
        task_links: Approximate maximum number of edges a task holds in memory at once.
        depth: Number of completed iterations. Seeds the hash used to pick labels, so that long
            paths contract quickly.
    """
    n_tasks = max(1, ceil(edges.count() / task_links))
    contract = partial(_contract_partition, limit=task_links, seed=depth)
    local = map_partitions(
        edges.coalesce(n_tasks), contract, "node bigint, name bigint"
    )
    by_node = stage_result(
        local.groupBy("node").agg(collect_set("name").alias("names")), "groups"
    )
    labels = by_node.select("node", array_min("names").alias("component"))

    boundary_nodes = by_node.filter("size(names) > 1")
    if boundary_nodes.isEmpty():
        return labels
    label_edges = boundary_nodes.selectExpr(
        "array_min(names) AS node", "explode(names) AS other"
    )
    merged_labels = label_components(
        label_edges.filter("node != other"), task_links, depth + 1
    )
    joined = Salting.measure(labels, "component").join(
        labels, merged_labels.toDF("component", "merged"), by="node", how="left"
    )
    final_labels = joined.selectExpr("node", "coalesce(merged, component) AS component")
    return stage_result(final_labels, "groups")


def _contract_partition(
    batches: Iterator[pa.RecordBatch], limit: int, seed: int
) -> Iterator[Columns]:
    edge_buffer: list[np.ndarray] = []
    for batch in batches:
        edge_buffer.append(np.column_stack([batch["node"], batch["other"]]))
        if sum(map(len, edge_buffer)) >= limit:
            yield _label_local_components(np.vstack(edge_buffer), seed)
            edge_buffer = []
    if edge_buffer:
        yield _label_local_components(np.vstack(edge_buffer), seed)


def _label_local_components(edges: np.ndarray, seed: int) -> Columns:
    """Return each node and its label, the node with the lowest hash in its component."""
    hashes = mix64(edges.ravel().view(np.uint64) + np.uint64(seed << 56))
    _, indices, pairs = np.unique(hashes, return_index=True, return_inverse=True)
    nodes = edges.ravel()[indices]
    pairs = pairs.reshape(-1, 2)
    parents = np.arange(len(indices))
    while len(pairs := pairs[pairs[:, 0] != pairs[:, 1]]):
        np.minimum.at(parents, pairs.max(axis=1), pairs.min(axis=1))
        while (parents != (grandparents := parents[parents])).any():
            parents = grandparents
        pairs = parents[pairs]
    return nodes, nodes[parents]
