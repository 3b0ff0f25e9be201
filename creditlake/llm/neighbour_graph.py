"""Build the k-nearest-neighbour graph of a sample and split it into balanced partitions with few cut edges."""

import numpy as np

_ROW_BATCH_SIZE = 256
_SMOOTHING_STEPS = 20
_REFINING_STEPS = 10


def find_nearest_neighbours(
    queries: np.ndarray, rows: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of the `k` rows with the largest inner product for each query, in arbitrary order."""
    nearest = np.empty((len(queries), min(k, len(rows))), np.int64)
    for start in range(0, len(queries), _ROW_BATCH_SIZE):
        batch = slice(start, start + _ROW_BATCH_SIZE)
        nearest[batch] = np.argpartition(queries[batch] @ rows.T, -nearest.shape[1])[
            :, -nearest.shape[1] :
        ]
    return nearest


def partition_graph(
    neighbours: np.ndarray, num_partitions: int, seed: int
) -> np.ndarray:
    """Assign each node a partition id by recursive bisection, given each node's neighbours."""
    rng = np.random.default_rng(seed)
    partition_ids = np.zeros(len(neighbours), np.int64)

    def partition_subgraph(
        nodes: np.ndarray, edges: np.ndarray, first_id: int, count: int
    ) -> None:
        if count == 1:
            partition_ids[nodes] = first_id
            return
        half = count // 2
        is_upper = _bisect(len(nodes), edges, len(nodes) * half // count, rng)
        for mask, start_id, side_count in (
            (~is_upper, first_id, half),
            (is_upper, first_id + half, count - half),
        ):
            local_indices = np.cumsum(mask) - 1
            partition_subgraph(
                nodes[mask],
                local_indices[edges[:, mask[edges].all(axis=0)]],
                start_id,
                side_count,
            )

    directed_edges = np.stack(
        [np.repeat(np.arange(len(neighbours)), neighbours.shape[1]), neighbours.ravel()]
    )
    partition_subgraph(
        np.arange(len(neighbours)),
        np.hstack([directed_edges, directed_edges[::-1]]),
        0,
        num_partitions,
    )
    return partition_ids


def _bisect(
    num_nodes: int, edges: np.ndarray, lower_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Bisect the graph with exactly `lower_size` nodes on the lower side, and return a mask of the upper side.

    Repeatedly averaging random values over neighbours keeps the low-frequency components needed for a spectral
    cut. Refinement then moves nodes to the side with most of their neighbours, subject to the size constraint.
    """
    degrees = np.maximum(np.bincount(edges[0], minlength=num_nodes), 1)

    def average_neighbours(values: np.ndarray) -> np.ndarray:
        return np.bincount(edges[0], values[edges[1]], num_nodes) / degrees

    def assign_sides(values: np.ndarray) -> np.ndarray:
        return np.where(
            np.argsort(np.argsort(values, kind="stable")) < lower_size, -1.0, 1.0
        )

    values = rng.normal(size=num_nodes)
    for _ in range(_SMOOTHING_STEPS):
        values = average_neighbours(average_neighbours(values - values.mean()))
    for _ in range(_REFINING_STEPS):
        values = average_neighbours(assign_sides(values)) + values / 4
    return assign_sides(values) > 0
