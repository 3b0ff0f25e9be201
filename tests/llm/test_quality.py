"""Tests for word vectors and for the quality classifier's accuracy and calibration on held-out data."""

import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from creditlake.llm.network import softmax, train_network
from creditlake.llm.quality import filter_by_quality, fit_quality_model, score_quality
from creditlake.llm.random_indexing import (
    IndexVectors,
    WordVectors,
    compute_context_vectors,
    hash_words_to_buckets,
)
from tests.llm.support import collect_and_assert_passthrough, create_documents_df, prose

LABELS_SCHEMA = "doc_id long, quality int"


def junk(rng, words):
    """Generate deliberately corrupted synthetic text."""
    clean_words = prose(rng, words).split()
    repeated_words = [word for word in clean_words[: words // 8] for _ in range(8)]
    return " ".join(
        rng.choice(
            [
                repeated_words,
                [f"{word.upper()}!!" for word in clean_words],
                [f"{word} |" for word in clean_words],
            ]
        )
    )


def test_context_vectors_sum_neighbour_index_vectors(spark):
    texts = [None, "", "alone", "a b a", "a b a", prose(random.Random(1), 9_000)]
    index = IndexVectors(buckets=50, dimensions=8, seed=0)
    dense, expected = index.dense(), np.zeros((50, 8))
    for text in filter(None, texts):
        for left, right in pairwise(hash_words_to_buckets(text.encode(), 50)):
            expected[left] += dense[right]
            expected[right] += dense[left]
    assert (np.abs(dense).sum(axis=1) == 4).all()
    assert (
        compute_context_vectors(create_documents_df(spark, enumerate(texts)), index)
        == expected
    ).all()

    unit_vectors = (expected / np.linalg.norm(expected, axis=1, keepdims=True))[
        hash_words_to_buckets(texts[-1].encode(), 50)
    ]
    (pooled,) = WordVectors(index, expected).pool(pa.array([texts[-1].encode()]))
    assert pooled[:8] == pytest.approx(unit_vectors.mean(axis=0), abs=1e-4)
    assert pooled[-3] == pytest.approx(
        (unit_vectors[1:] * unit_vectors[:-1]).sum() / len(unit_vectors), abs=1e-4
    )


def test_temperature_scaling_calibrates_overconfident_network():
    rng = np.random.default_rng(2)
    inputs = rng.normal(size=(2_100, 20))
    targets = np.eye(2)[(inputs[:, 0] + rng.normal(size=2_100) > 0).astype(int)]
    overfitted = train_network(
        inputs[:100], targets[:100], hidden=32, steps=300, penalty=0.001, seed=0
    )
    calibrated = overfitted.calibrated(inputs[100:1_100], targets[100:1_100])

    def log_loss(probabilities):
        return -np.log((probabilities * targets[1_100:]).sum(axis=1)).mean()

    assert calibrated.temperature > 2
    assert (
        log_loss(calibrated.probabilities(inputs[1_100:]))
        < 0.7
        < log_loss(softmax(overfitted.logits(inputs[1_100:])))
    )


def test_classifies_held_out_documents_and_scores_edge_cases(spark):
    rng = random.Random(3)
    rows = [
        (doc_id, (prose if doc_id % 4 else junk)(rng, rng.randint(20, 200)))
        for doc_id in range(800)
    ]
    edge_cases = [(900, None), (901, ""), (902, " \n"), (None, rows[1][1]), rows[1]]
    edge_cases.append((903, prose(rng, 300) + junk(rng, 50_000)))
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(600)]
    labels += [(None, 1), (1, None), (2, 7), (3, 1), (5_000, 0)]
    docs_df = create_documents_df(spark, rows + edge_cases)
    model = fit_quality_model(
        docs_df,
        spark.createDataFrame(labels, LABELS_SCHEMA),
        max_examples=400,
        buckets=1 << 12,
    )

    scored_rows = collect_and_assert_passthrough(score_quality(docs_df, model))
    scores = {row.doc_id: row.score for row in scored_rows}
    assert len(scored_rows) == len(rows + edge_cases) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert (
        np.mean(
            [(scores[doc_id] >= 0.3) == (doc_id % 4 > 0) for doc_id in range(600, 800)]
        )
        >= 0.98
    )
    assert [scores[901], scores[902], scores[None]] == pytest.approx(
        [scores[900], scores[900], scores[1]]
    )
    assert scores[903] < 0.3

    filtered_df = filter_by_quality(
        docs_df.withColumn("score", docs_df.doc_id), model, 0.3
    )
    assert [row.score for row in collect_and_assert_passthrough(filtered_df)] == [
        row.doc_id for row in scored_rows if row.score >= 0.3
    ]


@pytest.mark.parametrize(
    "rows", [[], [(1, "some words")]], ids=["no rows", "no labels"]
)
def test_model_without_training_examples_returns_neutral_score(spark, rows):
    docs_df = create_documents_df(spark, rows)
    model = fit_quality_model(
        docs_df, spark.createDataFrame([], LABELS_SCHEMA), buckets=64
    )
    assert [row.score for row in score_quality(docs_df, model).collect()] == [
        0.5
    ] * len(rows)
