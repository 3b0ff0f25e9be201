"""Tests that covering masks have no false negatives and SimHash groups match an all-pairs comparison."""

import random
from itertools import combinations, pairwise

import pytest

from creditlake.llm.components import connected_components
from creditlake.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    near_duplicate_groups,
    find_near_duplicate_edges,
)
from tests.llm.support import (
    collect_and_assert_passthrough,
    create_documents_df,
    find_connected_components,
    find_near_duplicate_groups,
    prose,
    reference_simhash,
)
from tests.support import assert_rows


def to_signed_int64(value):
    return value - (value >> 63 << 64)


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_differences_within_radius(radius):
    for fixed_mask in (0, *covering_masks(radius)[:2]):
        masks, free_bits = covering_masks(radius, fixed_mask), [
            bit for bit in range(64) if not fixed_mask >> bit & 1
        ]
        assert len(masks) == 2 ** (radius + 1) - 1
        assert all(
            mask & fixed_mask == fixed_mask and -(2**63) <= mask < 2**63
            for mask in masks
        )
        for flipped_bits in combinations(free_bits, radius):
            assert any(
                not mask & sum(1 << bit for bit in flipped_bits) for mask in masks
            )


@pytest.mark.usefixtures("many_tasks")
def test_splitting_oversized_buckets_preserves_connectivity(spark):
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(3)]
    fingerprints = {
        to_signed_int64(
            rng.choice(centres)
            ^ sum(1 << bit for bit in rng.sample(range(40, 64), rng.randint(0, 5)))
        )
        for _ in range(900)
    }
    df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    )
    assert find_connected_components(
        fingerprints, find_near_duplicate_edges(df, radius=2, bucket_rows=12).collect()
    ) == find_near_duplicate_groups(fingerprints, 2)


def test_connected_components_handles_long_chains_and_large_stars(spark):
    edges = [
        *pairwise(range(60)),
        *((-7, node) for node in range(100, 400)),
        (1_000, 1_001),
        (1_001, 1_000),
    ]
    actual = connected_components(
        spark.createDataFrame(edges, "left long, right long"), task_links=15
    ).collect()
    nodes = {node for edge in edges for node in edge}
    assert len(actual) == len(nodes) and len({row.component for row in actual}) == 3
    assert find_connected_components(nodes, actual) == find_connected_components(
        nodes, edges
    )


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(4)
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "ONE",
        "one\vTwo",
        "É a b",
        "é a b",
        "a\xa0b c",
        prose(rng, 40_000),
    ]
    for _ in range(8):
        words = prose(rng, 600).split()
        for _ in range(6):
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    return [
        *enumerate(texts),
        (3, "one"),
        (None, "one"),
        (None, "only under a null id"),
        (4, "another text"),
    ]


def compute_expected_groups(corpus):
    fingerprints = [reference_simhash(text) for _, text in corpus]
    return [
        [
            (*row, fingerprint)
            for row, fingerprint in zip(corpus, fingerprints)
            if fingerprint in group
        ]
        for group in find_near_duplicate_groups(fingerprints, 2)
    ]


def min_doc_id(group):
    return min((doc_id for doc_id, _, _ in group if doc_id is not None), default=None)


def test_near_duplicate_groups_match_brute_force(spark, corpus):
    groups = compute_expected_groups(corpus)
    assert any(
        len({fingerprint for _, _, fingerprint in group}) > 2 for group in groups
    )
    expected = [
        (doc_id, to_signed_int64(fingerprint), min_doc_id(group))
        for group in groups
        for doc_id, _, fingerprint in group
    ]
    assert_rows(near_duplicate_groups(create_documents_df(spark, corpus)), expected)


def test_deduplication_keeps_one_row_per_group(spark, corpus):
    deduplicated = collect_and_assert_passthrough(
        drop_near_duplicates(create_documents_df(spark, corpus))
    )
    expected = [
        next(row[:2] for row in group if row[0] == min_doc_id(group))
        for group in compute_expected_groups(corpus)
    ]
    assert sorted((row[:2] for row in deduplicated), key=repr) == sorted(
        expected, key=repr
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).isEmpty()
