"""Test both vector indexes against brute-force search."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from creditlake.llm.learned_partitions import build_partition_index
from creditlake.llm.neighbour_graph import partition_graph, find_nearest_neighbours
from creditlake.llm.pivot_search import build_pivot_index, quantize
from creditlake.llm.vectors import recall
from tests.llm.support import cosine, create_documents_df, brute_force_top_k
from tests.support import assert_rows

INVALID_EMBEDDINGS = [
    (900, None),
    (901, []),
    (902, [1.0, None, 1.0]),
    (903, [math.nan] * 3),
    (904, [1.0, -math.inf, 0.0]),
]
INVALID_EMBEDDINGS += [(905, [1.0, 1.0]), (None, [1.0, 1.0, 1.0])]


def create_embeddings_df(spark, rows, element_type="double"):
    return create_documents_df(
        spark, rows, f"vec_id long, embedding array<{element_type}>"
    ).withColumns(
        dict.fromkeys(("id", "vector", "cell", "score", "rank"), lit("extra"))
    )


def generate_clustered_vectors(count, dim, num_clusters, cluster_std):
    rng = np.random.default_rng(count)
    centres = rng.normal(size=(num_clusters, dim))
    return centres[np.arange(count) % num_clusters] + rng.normal(
        0, cluster_std, (count, dim)
    )


def inner_product(left, right):
    return sum(a * b for a, b in zip(left, right))


def test_graph_partitions_are_balanced_with_low_edge_cut():
    points = generate_clustered_vectors(600, 8, 6, 0.3)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    graph = find_nearest_neighbours(points, points, 8)
    partition_ids = partition_graph(graph, 6, seed=0)
    assert np.bincount(partition_ids).tolist() == [100] * 6
    assert (partition_ids[graph] == partition_ids[:, None]).mean() > 0.9


def test_learned_partitions_reach_target_recall_with_few_probes(spark):
    vectors = dict(enumerate(generate_clustered_vectors(3_000, 16, 40, 0.4).tolist()))
    df = create_embeddings_df(spark, vectors.items())
    index = build_partition_index(df, sample_rows=2_000)
    sizes = [row["count"] for row in index.rows.groupBy("cell").count().collect()]
    assert (
        sum(sizes) == len(vectors)
        and max(sizes) < 3 * len(vectors) / index.router.partitions
    )
    assert index.router.probes_for(0.95) <= index.router.partitions / 2

    result_df = index.search(df.filter("vec_id % 101 = 0"), k=5)
    expected = brute_force_top_k(vectors, range(0, len(vectors), 101), 5, cosine)
    assert (
        recall(
            result_df,
            spark.createDataFrame(
                expected, "query_id long, rank int, id long, score double"
            ),
        )
        >= 0.9
    )


def test_probing_all_partitions_is_exact_with_invalid_rows_and_skew(spark):
    vectors = dict(
        enumerate(generate_clustered_vectors(200, 3, 4, 1.0).tolist())
    ) | dict.fromkeys(range(200, 300), [0.5, -1.0, 2.0])
    rows = [
        *vectors.items(),
        *INVALID_EMBEDDINGS,
        (906, [0.0, -0.0, 0.0]),
        (0, vectors[0]),
        (3, [9.0, 9.0, 9.0]),
    ]
    df = create_embeddings_df(spark, [*rows, (-3, [2.0**900, 2.0**901, 0.0])])
    vectors[-3] = [1.0, 2.0, 0.0]
    index = build_partition_index(df)
    assert index.router.partitions > 1
    queries_df = df.filter("vec_id % 3 = 0 OR vec_id >= 900")
    result_df = index.search(
        queries_df, k=4, probes=index.router.partitions, tile_rows=40
    )
    assert_rows(result_df, brute_force_top_k(vectors, range(-3, 300, 3), 4, cosine))


def test_pivot_search_is_exact_with_invalid_rows_ties_and_skew(spark):
    scales = np.random.default_rng(0).choice([0.2, 1, 3], (700, 1))
    raw_vectors = dict(
        enumerate((generate_clustered_vectors(700, 3, 5, 0.3) * scales).tolist())
    )
    raw_vectors |= dict.fromkeys(range(1_000, 1_300), [0.5, -1.0, 2.0]) | {
        -7: [0.0, 0.0, 0.0]
    }
    df = create_embeddings_df(
        spark,
        [
            *raw_vectors.items(),
            *INVALID_EMBEDDINGS,
            (910, [1e300, 1.0, 1.0]),
            (917, [1e9] * 3),
            (0, raw_vectors[0]),
        ],
    )
    df = df.withColumn("embedding", quantize("embedding", 4))
    vectors = {
        vec_id: [math.floor(4 * value) for value in vector]
        for vec_id, vector in raw_vectors.items()
    }
    result_df = build_pivot_index(df, pivots=6).search(
        df.filter("vec_id % 7 = 0"), k=5, tile_rows=100
    )
    assert_rows(
        result_df,
        brute_force_top_k(
            vectors, [vec_id for vec_id in vectors if vec_id % 7 == 0], 5, inner_product
        ),
    )


def test_bounds_prune_annuli_and_scores_stay_exact_beyond_double_precision(spark):
    vectors = dict(
        enumerate(
            (generate_clustered_vectors(3_000, 4, 3, 0.05) * 2e8)
            .astype(np.int64)
            .tolist()
        )
    )
    df = create_embeddings_df(spark, vectors.items(), "long")
    index = build_pivot_index(df, pivots=6)
    expected = brute_force_top_k(vectors, range(0, 3_000, 100), 3, inner_product)
    assert_rows(index.search(df.filter("vec_id % 100 = 0"), k=3), expected)

    queries = np.array(
        [vectors[query_id] for query_id, rank, _, _ in expected if rank == 3], float
    )
    kth_scores = np.array([[score] for _, rank, _, score in expected if rank == 3])
    upper_bounds = index.cells.best_possible(
        np.linalg.norm(queries[:, None] - index.pivots, axis=2), (queries**2).sum(1)
    )
    assert kth_scores.max() > 2**53 and (upper_bounds < kth_scores).mean() > 0.4


@pytest.mark.parametrize(
    "rows", [[], [(1, [1, 2]), (2, [-1, 0])]], ids=["no rows", "fewer than k"]
)
def test_search_returns_all_candidates_when_fewer_than_k(spark, rows):
    df = create_embeddings_df(spark, rows, "long")
    assert_rows(
        build_pivot_index(df).search(df, k=5),
        brute_force_top_k(dict(rows), dict(rows), 5, inner_product),
    )
    assert_rows(
        build_partition_index(df).search(df, k=5),
        brute_force_top_k(dict(rows), dict(rows), 5, cosine),
    )
