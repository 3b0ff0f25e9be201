"""Shared vector search helpers: row filtering, bounded sampling, tiling of rows and queries, and top-k ranking."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)

from creditlake.functions.columns import column, nested_literal
from creditlake.llm.batches import concat_ranges, run_offsets, to_matrix
from creditlake.storage import materialise_as_parquet

TILE_ROWS = 8192
QUERY_BATCH_SIZE = 256


def filter_finite_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Return `(id, vector)` for rows with a non-null id and a non-empty vector of non-null, finite components."""
    vectors = df.select(
        column(id_column).cast("long").alias("id"),
        column(vector_column).alias("vector"),
    )
    is_finite = forall(
        "vector", lambda value: F.abs(value.cast("double")) < float("inf")
    )
    return vectors.filter(col("id").isNotNull() & (size("vector") > 0) & is_finite)


def deduplicate_by_id(vectors: DataFrame, dimension: int) -> DataFrame:
    """Materialise the vectors of the given dimension, keeping the lexicographically smallest one per id."""
    return materialise_as_parquet(
        vectors.filter(size("vector") == dimension)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def most_common_dimension(vectors: DataFrame) -> int:
    """Return the most common vector length, preferring the longest on ties, or 0 for empty input."""
    length_counts = vectors.groupBy(size("vector").alias("length")).count()
    most_common = length_counts.orderBy(desc("count"), desc("length")).first()
    return most_common.length if most_common else 0


def sample_matrix(vectors: DataFrame, max_rows: int, seed: int) -> np.ndarray:
    """Sample up to `max_rows` distinct vectors, in a seeded order that is independent of partitioning."""
    sampled_df = vectors.orderBy(xxhash64(lit(seed), "id")).limit(max_rows)
    sample = to_matrix(sampled_df.toArrow()["vector"])
    return (
        sample[np.sort(np.unique(sample, axis=0, return_index=True)[1])]
        if len(sample)
        else sample
    )


def search_tiles(
    vectors: DataFrame,
    probes: DataFrame,
    search_fn: Callable[
        [pa.Table, pa.Table], tuple[np.ndarray, np.ndarray, np.ndarray]
    ],
    score_type: str,
    tile_rows: int,
) -> DataFrame:
    """Search the `vectors` in each `cell` with the queries that probe it and return `(query_id, id, score)`.

    Both sides of a cell are hash-partitioned by `id` into blocks of about `tile_rows` rows, and `search_fn` is
    called once per pair of blocks. This bounds task memory regardless of how many vectors or queries a cell has.
    """

    def blocks_per_cell(df: DataFrame) -> Column:
        block_counts = {
            cell: -(-count // tile_rows)
            for cell, count in df.groupBy("cell").count().collect()
        }
        return nested_literal(block_counts, "map<string, int>")[
            col("cell").cast("string")
        ]

    def assign_tiles(
        df: DataFrame, split_by: tuple[str, Column], replicate_by: tuple[str, Column]
    ) -> DataFrame:
        bucketed = df.withColumn(split_by[0], pmod(F.hash("id"), split_by[1]))
        return bucketed.withColumn(
            replicate_by[0], explode(sequence(lit(0), replicate_by[1] - 1))
        )

    def search_tile(tile: pa.Table, queries: pa.Table) -> pa.Table:
        return pa.table(list(search_fn(tile, queries)), ["query_id", "id", "score"])

    row_blocks = ("row_block", blocks_per_cell(vectors))
    query_blocks = ("query_block", blocks_per_cell(probes))
    tile_keys = "cell", "row_block", "query_block"
    cogrouped = (
        assign_tiles(vectors, row_blocks, query_blocks)
        .groupBy(*tile_keys)
        .cogroup(assign_tiles(probes, query_blocks, row_blocks).groupBy(*tile_keys))
    )
    return cogrouped.applyInArrow(
        search_tile, f"query_id long, id long, score {score_type}"
    )


def limit_duplicate_vectors(ids: np.ndarray, matrix: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of rows that can reach a query's top `k`: the `k + 1` smallest ids per distinct vector."""
    row_bytes = (
        np.ascontiguousarray(matrix)
        .view(f"V{matrix.shape[1] * matrix.itemsize}")
        .ravel()
    )
    group_ids = np.unique(row_bytes, return_inverse=True)[1]
    return top_k_per_query(group_ids, ids, np.zeros(len(ids)), k + 1)


def top_k_per_query(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's `k` highest scores, breaking ties by smallest id."""
    order = np.lexsort((ids, -scores, query_ids))
    return order[concat_ranges(np.diff(run_offsets(query_ids[order]))) < k]


def rank_candidates(candidates: DataFrame, k: int) -> DataFrame:
    """Return each query's top `k` candidates with their `rank`. Tasks keep only `k` per query before the shuffle."""
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return candidates.select("query_id", rank.alias("rank"), "id", "score").filter(
        col("rank") <= k
    )


def recall(retrieved: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of `(query_id, id)` pairs in `ground_truth` that were retrieved, or 1 if it is empty."""
    hits = ground_truth.join(
        retrieved.select("query_id", "id", lit(1).alias("hit")),
        ["query_id", "id"],
        "left",
    )
    return hits.select(coalesce(avg(zeroifnull("hit")), lit(1.0))).first()[0]
