"""Connected components of a graph with 64-bit integer node ids.

Each round merges every node into the neighbour with the lowest random priority, which shrinks any graph by
a constant factor on average (randomised contraction; Bögeholz, Brand and Todor 2020). Leaders are selected
by aggregation and attached with salted joins, so there is no limit on node degree.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from creditlake.llm.rows import salted_join
from creditlake.storage import checkpoint_dataframe

MAX_EDGES_PER_TASK = 200_000


def local_connected_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an in-memory edge list and the minimum node id in each node's component."""
    nodes, endpoint_indices = np.unique(
        np.concatenate([left, right]), return_inverse=True
    )
    left, right = np.split(endpoint_indices, 2)
    parent = np.arange(len(nodes))
    while (roots_differ := parent[left] != parent[right]).any():
        left = parent[left[roots_differ]]
        right = parent[right[roots_differ]]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
    return nodes, nodes[parent]


def connected_components(
    edges: DataFrame, task_links: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Compute `(node, component)` rows from `(left, right)` edges. Each component is identified by one of its nodes.

    The graph is contracted until at most `task_links` edges remain, which are then resolved in a single task.
    """
    edges = checkpoint_dataframe(edges)
    leaders_by_round = []
    while not leaders_by_round or edges.count() > task_links:
        leaders_by_round.append(
            checkpoint_dataframe(_elect_leaders(edges, len(leaders_by_round)))
        )
        edges = checkpoint_dataframe(_contract_edges(edges, leaders_by_round[-1]))
    components = edges.coalesce(1).mapInArrow(
        _resolve_remaining_components, "node long, component long"
    )
    for leaders in reversed(leaders_by_round):
        joined = salted_join(
            leaders,
            components.withColumnRenamed("node", "leader"),
            "leader",
            "node",
            "left",
        )
        components = checkpoint_dataframe(
            joined.select("node", coalesce("component", "leader").alias("component"))
        )
    return components


def _elect_leaders(edges: DataFrame, round_number: int) -> DataFrame:
    left_priority, right_priority = (
        xxhash64(lit(round_number), endpoint) for endpoint in ("left", "right")
    )
    candidates = edges.select(
        explode(array("left", "right")).alias("node"),
        when(left_priority < right_priority, col("left"))
        .otherwise(col("right"))
        .alias("leader"),
        least(left_priority, right_priority).alias("priority"),
    )
    return candidates.groupBy("node").agg(min_by("leader", "priority").alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint, other_endpoint in (("left", "right"), ("right", "left")):
        joined = salted_join(
            edges, leaders.withColumnRenamed("node", endpoint), endpoint, other_endpoint
        )
        edges = joined.select(other_endpoint, col("leader").alias(endpoint))
    non_loop_edges = edges.filter(col("left") != col("right"))
    return non_loop_edges.select(
        least("left", "right").alias("left"), greatest("left", "right").alias("right")
    ).distinct()


def _resolve_remaining_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if edge_batches := list(batches):
        edges = pa.concat_batches(edge_batches)
        nodes, component_ids = local_connected_components(
            edges["left"].to_numpy(), edges["right"].to_numpy()
        )
        yield pa.record_batch({"node": nodes, "component": component_ids})
