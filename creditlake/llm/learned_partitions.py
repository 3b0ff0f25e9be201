"""Approximate cosine nearest-neighbour search with learned partitions (Dong, Indyk, Razenshteyn and Wagner 2020).

The k-NN graph of a bounded sample is split into balanced partitions, and a small network is trained to predict
which partitions contain a vector's neighbours. Each row is assigned to its most probable partition. A query
probes its top few partitions, and the candidates in them are reranked by exact cosine similarity.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, exists, explode

from creditlake.llm import vectors
from creditlake.llm.batches import from_matrix, to_matrix
from creditlake.llm.neighbour_graph import partition_graph, find_nearest_neighbours
from creditlake.llm.network import MLPClassifier, train_network
from creditlake.llm.vectors import (
    QUERY_BATCH_SIZE,
    TILE_ROWS,
    top_k_per_query,
    limit_duplicate_vectors,
)
from creditlake.storage import materialise_as_parquet

SAMPLE_ROWS = 16_384
_GRAPH_NEIGHBOURS = 10
_HOLDOUT_INTERVAL = 5
_PAIR_BATCH_SIZE = 1 << 13

# Well above the rounding error of a double-precision cosine similarity.
_TIE_MARGIN = 1e-9


@dataclass(frozen=True)
class Router:
    """Routes vectors to partitions with a classifier. `recall_by_probes[p - 1]` estimates recall with `p` probes."""

    network: MLPClassifier | None
    recall_by_probes: np.ndarray

    @property
    def partitions(self) -> int:
        return len(self.recall_by_probes)

    def probes_for(self, recall: float) -> int:
        return min(
            1 + int(np.searchsorted(self.recall_by_probes, recall)), self.partitions
        )

    def route(self, matrix: np.ndarray, probes: int) -> np.ndarray:
        """Return the top `probes` partitions for each vector, most probable first."""
        if self.network is None:
            return np.zeros((len(matrix), 1), np.int32)
        return np.argsort(-self.network.logits(_normalize_rows(matrix)), kind="stable")[
            :, :probes
        ].astype(np.int32)


def fit_router(sample: np.ndarray, num_partitions: int, seed: int) -> Router:
    """Train a router on 80% of the sample. Recall is estimated on the holdout, since most rows will also be unseen."""
    is_holdout = np.arange(len(sample)) % _HOLDOUT_INTERVAL == 0
    num_partitions = min(num_partitions, (~is_holdout).sum() // (2 * _GRAPH_NEIGHBOURS))
    if num_partitions < 2:
        return Router(None, np.ones(1))
    train, holdout = (
        _normalize_rows(sample[mask]).astype(np.float32)
        for mask in (~is_holdout, is_holdout)
    )

    graph = find_nearest_neighbours(train, train, _GRAPH_NEIGHBOURS + 1)
    soft_labels = np.zeros((len(train), num_partitions), np.float32)
    np.add.at(
        soft_labels,
        (
            np.arange(len(train))[:, None],
            partition_graph(graph, num_partitions, seed)[graph],
        ),
        1,
    )
    network = train_network(
        train,
        soft_labels / graph.shape[1],
        hidden=128,
        steps=1000,
        penalty=0.0003,
        seed=seed,
    )
    return Router(network, _estimate_recall_by_probes(network, train, holdout))


def _estimate_recall_by_probes(
    network: MLPClassifier, train: np.ndarray, holdout: np.ndarray
) -> np.ndarray:
    """Estimate recall against brute force, minus two standard errors, using neighbour pairs within the holdout."""
    neighbours = find_nearest_neighbours(
        holdout, np.vstack([holdout, train]), _GRAPH_NEIGHBOURS + 1
    )
    query_idx, neighbour_pos = np.nonzero(
        (neighbours < len(holdout)) & (neighbours != np.arange(len(holdout))[:, None])
    )
    probe_order = np.argsort(-network.logits(holdout), kind="stable")
    num_pairs = max(len(query_idx), 1)
    probe_ranks = np.argsort(probe_order)[
        query_idx, probe_order[neighbours[query_idx, neighbour_pos], 0]
    ]
    recall = (
        np.cumsum(np.bincount(probe_ranks, minlength=probe_order.shape[1])) / num_pairs
    )
    return np.maximum(recall - 2 * np.sqrt(recall * (1 - recall) / num_pairs), 0)


@dataclass(frozen=True)
class PartitionIndex:
    """Index of all valid rows as `(id, vector, cell)`, with the router that assigned their partitions."""

    rows: DataFrame
    router: Router
    length: int

    def search(
        self,
        queries: DataFrame,
        k: int,
        recall: float = 0.95,
        probes: int | None = None,
        tile_rows: int = TILE_ROWS,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> DataFrame:
        """Return each query's `k` approximate nearest neighbours as `(query_id, rank, id, score)`.

        Unless `probes` is set, a query probes as many partitions as were needed to reach `recall` on the holdout;
        probing all of them gives an exact search. Ties go to the smaller id, and a query never matches the row
        with its own id. Queries are validated like indexed rows, and invalid queries return no results.
        """
        valid_df = vectors.deduplicate_by_id(
            _filter_nonzero_vectors(queries, id_column, vector_column), self.length
        )
        routed_df = materialise_as_parquet(
            valid_df.withColumn(
                "cells",
                _route_to_partitions(
                    self.router, probes or self.router.probes_for(recall)
                ),
            )
        )
        query_probes = routed_df.select("id", "vector", explode("cells").alias("cell"))
        candidates = vectors.search_tiles(
            self.rows,
            query_probes,
            lambda rows, batch: _rerank(rows, batch, k),
            "double",
            tile_rows,
        )
        return vectors.rank_candidates(candidates, k)


def build_partition_index(
    embeddings: DataFrame,
    num_partitions: int | None = None,
    sample_rows: int = SAMPLE_ROWS,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> PartitionIndex:
    """Fit the partitions on at most `sample_rows` rows, and index all rows.

    `num_partitions` defaults to half the square root of the row count, and is limited by the sample size. Rows
    are dropped if their id is null, or their vector is null, zero, not of the most common dimension, or has a
    null or non-finite component. Rows are deduplicated by id. Searching an empty index returns no results.
    """
    candidates = _filter_nonzero_vectors(embeddings, id_column, vector_column)
    dimension = vectors.most_common_dimension(candidates)
    valid_df = vectors.deduplicate_by_id(candidates, dimension)
    sample = vectors.sample_matrix(valid_df, sample_rows, seed)
    router = fit_router(
        sample, num_partitions or math.isqrt(valid_df.count()) // 2, seed
    )
    return PartitionIndex(
        materialise_as_parquet(
            valid_df.withColumn("cell", _route_to_partitions(router, 1)[0])
        ),
        router,
        dimension,
    )


def _filter_nonzero_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    return vectors.filter_finite_vectors(df, id_column, vector_column).filter(
        exists("vector", lambda value: value != 0)
    )


def _route_to_partitions(router: Router, probes: int) -> Column:
    @arrow_udf("array<int>")
    def route(batch: pa.Array) -> pa.Array:
        return from_matrix(router.route(to_matrix(batch), probes))

    return route("vector")


def _rerank(
    rows: pa.Table, queries: pa.Table, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Select candidates with a matrix product, then rescore each pair so that scores do not depend on tiling."""
    ids, matrix = rows["id"].to_numpy(), _rescale_rows(to_matrix(rows["vector"]))
    retained_rows = limit_duplicate_vectors(ids, matrix, k)
    ids, matrix = ids[retained_rows], matrix[retained_rows]
    query_ids = queries["id"].to_numpy()
    query_matrix = _rescale_rows(to_matrix(queries["vector"]))
    unit_vectors = _normalize_rows(matrix)
    kth = -min(k, len(ids))
    results = []
    for start in range(0, len(query_ids), QUERY_BATCH_SIZE):
        batch_ids, batch = (
            query_ids[start : start + QUERY_BATCH_SIZE],
            query_matrix[start : start + QUERY_BATCH_SIZE],
        )
        approx_scores = np.where(
            batch_ids[:, None] == ids, -np.inf, _normalize_rows(batch) @ unit_vectors.T
        )
        query_idx, row_idx = np.nonzero(
            approx_scores > np.partition(approx_scores, kth)[:, [kth]] - _TIE_MARGIN
        )
        pair_batches = np.array_split(
            np.arange(len(row_idx)), 1 + len(row_idx) // _PAIR_BATCH_SIZE
        )
        scores = np.concatenate(
            [
                _cosine_similarity(batch[query_idx[pairs]], matrix[row_idx[pairs]])
                for pairs in pair_batches
            ]
        )
        top_k = top_k_per_query(query_idx, ids[row_idx], scores, k)
        results.append(
            (batch_ids[query_idx[top_k]], ids[row_idx[top_k]], scores[top_k])
        )
    return tuple(map(np.concatenate, zip(*results)))


def _cosine_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * right).sum(axis=1) / (
        np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1)
    )


def _rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two to prevent overflow when squaring, without changing cosine similarity."""
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    matrix = _rescale_rows(matrix)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
