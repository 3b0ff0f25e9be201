"""Exact top-k search by integer inner product, using a pivot-distance index (after iDistance; Jagadish et al. 2005).

Each vector is keyed by its nearest pivot and its distance to that pivot. By the triangle inequality, a vector `x`
is at least `gap = |d(q, pivot) - d(x, pivot)|` away from a query `q`, so

    q . x = (|q|^2 + |x|^2 - |q - x|^2) / 2  <=  (|q|^2 + |x|^2 - gap^2) / 2.

A query first searches the cell of its nearest pivot to get a score threshold. It then probes only the cells
whose upper bound reaches that threshold. Within a cell, rows are sorted by distance and grouped into annuli,
which are scanned in descending order of upper bound until the bound falls below the current k-th best score.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    floor,
    inline,
    lit,
    transform,
    when,
)

from creditlake.functions.columns import ColumnOrName, column
from creditlake.llm import vectors
from creditlake.llm.batches import build_list_array, sizes_to_offsets, to_matrix
from creditlake.llm.vectors import (
    QUERY_BATCH_SIZE,
    TILE_ROWS,
    top_k_per_query,
    limit_duplicate_vectors,
)
from creditlake.storage import materialise_as_parquet

SAMPLE_ROWS = 16_384
MAX_PIVOTS = 1024
ANNULUS_ROWS = 256
_KMEANS_ITERATIONS = 8
_NO_SCORE = np.iinfo(np.int64).min

# Relative margin added to the upper bounds so that they remain valid despite floating-point rounding.
_ROUNDING_MARGIN = 1e-9


def quantize(vector: ColumnOrName, scale: int) -> Column:
    """Convert each component `x` to the long `floor(scale * x)`, or null if that is not finite or overflows."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(column(vector), quantize_component)


@dataclass(frozen=True)
class Annuli:
    """Groups of rows between an `inner` and an `outer` distance from a pivot, with each group's maximum `|x|^2`."""

    inner: np.ndarray
    outer: np.ndarray
    largest_square: np.ndarray

    def best_possible(self, distances: np.ndarray, sq_norms: np.ndarray) -> np.ndarray:
        """Return score upper bounds of shape (queries, annuli), given each query's pivot distance and `|q|^2`."""
        gaps = np.maximum(0, np.maximum(distances - self.outer, self.inner - distances))
        sq_norm_sums = sq_norms[:, None] + self.largest_square
        bounds = np.minimum(
            (sq_norm_sums - gaps**2) / 2,
            np.sqrt(sq_norms[:, None] * self.largest_square),
        )
        return bounds + _ROUNDING_MARGIN * (
            sq_norm_sums + (distances + self.outer) ** 2
        )


@dataclass(frozen=True)
class PivotIndex:
    """An index of all valid rows as `(id, vector, cell, distance, square)`, with each cell's pivot and extent."""

    rows: DataFrame
    pivots: np.ndarray
    cells: Annuli

    def search(
        self,
        queries: DataFrame,
        k: int,
        tile_rows: int = TILE_ROWS,
        id_column: str = "vec_id",
        vector: str = "embedding",
    ) -> DataFrame:
        """Return each query's exact top `k` rows by inner product, as `(query_id, rank, id, score)`.

        Ties go to the smaller id, and a row with the query's own id is excluded. Queries are validated by the
        same rules as indexed rows; invalid queries return no results.
        """

        def search_cells(probes_df: DataFrame) -> DataFrame:
            return vectors.search_tiles(
                self.rows,
                probes_df,
                lambda tile, probes: _search_tile(tile, probes, k),
                "long",
                tile_rows,
            )

        valid_df = vectors.deduplicate_by_id(
            _filter_scorable_vectors(queries, id_column, vector), self.pivots.shape[1]
        )
        keyed_df = materialise_as_parquet(_with_pivot_keys(valid_df, self.pivots))
        initial_top_k = materialise_as_parquet(
            vectors.rank_candidates(
                search_cells(keyed_df.withColumn("to_beat", lit(_NO_SCORE))), k
            )
        )
        kth_scores = initial_top_k.filter(col("rank") == k).selectExpr(
            "query_id AS id", "score AS to_beat"
        )
        with_thresholds = keyed_df.join(kth_scores, "id", "left").withColumn(
            "to_beat", coalesce("to_beat", lit(_NO_SCORE))
        )
        probe_plan = materialise_as_parquet(
            with_thresholds.withColumn("visits", self._promising_cells())
        )
        extra_candidates = search_cells(
            probe_plan.select("id", "vector", "square", "to_beat", inline("visits"))
        )
        return vectors.rank_candidates(
            initial_top_k.drop("rank").unionByName(extra_candidates), k
        )

    def _promising_cells(self) -> Column:
        pivots, cells = self.pivots, self.cells

        @arrow_udf("array<struct<cell: int, distance: double>>")
        def find_probe_cells(
            batches: Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            for columns in batches:
                for start in range(0, len(columns[0]), QUERY_BATCH_SIZE):
                    vector, sq_norm, own_cell, threshold = (
                        values.slice(start, QUERY_BATCH_SIZE) for values in columns
                    )
                    matrix = to_matrix(vector)
                    distances = np.column_stack(
                        [np.linalg.norm(matrix - pivot, axis=1) for pivot in pivots]
                    )
                    probe_mask = (
                        cells.best_possible(distances, sq_norm.to_numpy())
                        >= threshold.to_numpy()[:, None]
                    )
                    probe_mask[np.arange(len(matrix)), own_cell.to_numpy()] = False
                    fields = [
                        np.nonzero(probe_mask)[1].astype(np.int32),
                        distances[probe_mask],
                    ]
                    probes = pa.StructArray.from_arrays(fields, ["cell", "distance"])
                    yield build_list_array(
                        probes, sizes_to_offsets(probe_mask.sum(axis=1))
                    )

        return find_probe_cells("vector", "square", "cell", "to_beat")


def build_pivot_index(
    embeddings: DataFrame,
    pivots: int | None = None,
    sample_rows: int = SAMPLE_ROWS,
    seed: int = 0,
    id_column: str = "vec_id",
    vector: str = "embedding",
) -> PivotIndex:
    """Choose pivots by k-means on at most `sample_rows` rows, then index all rows. Pivot choice affects only speed.

    Vectors must contain integers; see `quantize`. Rows are excluded if their id is null, or their vector is null,
    is empty, differs from the most common dimension, contains a null, or has a norm so large that scores could
    overflow 64 bits. Zero vectors are kept. Rows are deduplicated by id. An empty index returns no results.
    """
    scorable_df = _filter_scorable_vectors(embeddings, id_column, vector)
    valid_df = vectors.deduplicate_by_id(
        scorable_df, vectors.most_common_dimension(scorable_df)
    )
    num_pivots = pivots or min(1 + math.isqrt(valid_df.count()) // 8, MAX_PIVOTS)
    centroids = _fit_kmeans(
        vectors.sample_matrix(valid_df, sample_rows, seed), num_pivots
    )
    keyed_df = materialise_as_parquet(_with_pivot_keys(valid_df, centroids))
    extents = np.zeros((3, len(centroids)))
    for cell, *extent in (
        keyed_df.groupBy("cell")
        .agg(F.min("distance"), F.max("distance"), F.max("square"))
        .collect()
    ):
        extents[:, cell] = extent
    return PivotIndex(keyed_df, centroids, Annuli(*extents))


def _filter_scorable_vectors(df: DataFrame, id_column: str, vector: str) -> DataFrame:
    if df.schema[vector].dataType.elementType.typeName() not in (
        "byte",
        "short",
        "integer",
        "long",
    ):
        raise TypeError(f"{vector} must hold integers; quantize it first")
    sq_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    return vectors.filter_finite_vectors(df, id_column, vector).filter(
        sq_norm < 2.0**63 * (1 - _ROUNDING_MARGIN)
    )


def _find_nearest_pivots(matrix: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    half_sq_norms = (pivots**2).sum(axis=1) / 2
    chunks = np.array_split(matrix, 1 + len(matrix) // 1024)
    return np.concatenate(
        [(chunk @ pivots.T - half_sq_norms).argmax(axis=1) for chunk in chunks]
    )


def _fit_kmeans(sample: np.ndarray, num_clusters: int) -> np.ndarray:
    centroids = sample[:num_clusters].copy()
    for _ in range(_KMEANS_ITERATIONS if len(sample) else 0):
        assignments = _find_nearest_pivots(sample, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, sample)
        sizes = np.bincount(assignments, minlength=len(centroids))
        centroids = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _with_pivot_keys(df: DataFrame, pivots: np.ndarray) -> DataFrame:
    @arrow_udf("cell int, distance double, square double")
    def compute_pivot_key(batch: pa.Array) -> pa.Array:
        matrix = to_matrix(batch)
        cells = _find_nearest_pivots(matrix, pivots)
        fields = [
            cells.astype(np.int32),
            np.linalg.norm(matrix - pivots[cells], axis=1),
            (matrix**2).sum(axis=1),
        ]
        return pa.StructArray.from_arrays(fields, ["cell", "distance", "square"])

    return df.withColumn("key", compute_pivot_key("vector")).select(
        "id", "vector", "key.*"
    )


def _search_tile(
    tile: pa.Table, queries: pa.Table, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each query's top `k` rows in one tile, excluding rows that score below its `to_beat` threshold."""
    keep_idx = limit_duplicate_vectors(
        tile["id"].to_numpy(), to_matrix(tile["vector"], np.int64), k
    )
    tile = tile.take(keep_idx).sort_by("distance")
    results = [
        _expand_search(tile, batch, k)
        for batch in queries.combine_chunks().to_batches(QUERY_BATCH_SIZE)
    ]
    return tuple(map(np.concatenate, zip(*results)))


def _expand_search(
    tile: pa.Table, queries: pa.RecordBatch, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids, distances, sq_norms = (
        tile[name].to_numpy() for name in ("id", "distance", "square")
    )
    query_ids = queries["id"].to_numpy()
    query_sq_norms = queries["square"].to_numpy()
    # float64 is much faster than int64, and is exact as long as no partial sum can reach 2^53.
    exact_dtype = (
        np.float64 if sq_norms.max() * query_sq_norms.max() < 2.0**104 else np.int64
    )
    matrix = to_matrix(tile["vector"], exact_dtype)
    query_matrix = to_matrix(queries["vector"], exact_dtype)

    starts = np.arange(0, len(ids), ANNULUS_ROWS)
    annuli = Annuli(
        distances[starts],
        np.maximum.reduceat(distances, starts),
        np.maximum.reduceat(sq_norms, starts),
    )
    bounds = annuli.best_possible(
        queries["distance"].to_numpy()[:, None], query_sq_norms
    )
    top_scores = np.repeat(queries["to_beat"].to_numpy()[:, None], k, axis=1)
    results = np.empty((3, 0), np.int64)
    active = np.arange(len(query_ids))
    for next_annulus in np.argsort(-bounds, kind="stable").T:
        active = active[
            bounds[active, next_annulus[active]] >= top_scores[active].min(axis=1)
        ]
        if not len(active):
            break
        candidates = [results]
        for annulus in np.unique(next_annulus[active]):
            query_idx = active[next_annulus[active] == annulus]
            span = slice(starts[annulus], starts[annulus] + ANNULUS_ROWS)
            not_self = query_ids[query_idx, None] != ids[span]
            scores = np.where(
                not_self,
                (query_matrix[query_idx] @ matrix[span].T).astype(np.int64),
                _NO_SCORE,
            )
            top_scores[query_idx] = np.partition(
                np.hstack([top_scores[query_idx], scores]), -k
            )[:, -k:]
            query, row = np.nonzero(
                not_self & (scores >= top_scores[query_idx].min(axis=1, keepdims=True))
            )
            candidates.append(
                np.stack(
                    [query_ids[query_idx[query]], ids[span][row], scores[query, row]]
                )
            )
        results = np.hstack(candidates)
        results = results[:, top_k_per_query(*results, k)]
    return tuple(results)
