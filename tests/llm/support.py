"""Synthetic test corpora and single-machine reference implementations of the operators."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that collide with the operators' internal columns, plus one that needs quoting.
COLLIDING_COLUMNS = (
    "row",
    "key",
    "data",
    "salt",
    "_salt",
    "copy",
    "count",
    "size",
    "path",
    "leaf",
    "before",
    "total",
    "found",
    "spans",
    "budget",
    "_block",
    "_right_key_0",
    "a.b`c",
)


def create_documents_df(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a DataFrame from `rows` and append the `COLLIDING_COLUMNS`, each set to its own name."""
    return spark.createDataFrame(list(rows), schema).select(
        "*", *(lit(name).alias(name) for name in COLLIDING_COLUMNS)
    )


def collect_and_assert_passthrough(df: DataFrame) -> list:
    """Collect `df` and assert that all `COLLIDING_COLUMNS` passed through unchanged."""
    rows = df.collect()
    assert all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)
    return rows


def prose(rng: random.Random, words: int) -> str:
    syllables = ["ka", "lo", "mi", "ne", "ru", "sá", "to", "vü", "the", "ing"]
    stopwords = ["the", "of", "and", "a", "to"]
    return " ".join(
        (
            rng.choice(stopwords)
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        )
        for _ in range(words)
    )


def brute_force_repeated_spans(
    texts: Sequence[bytes], window: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return each text's removed spans and retained bytes by counting the occurrences of every window."""
    counts = Counter(
        text[start : start + window]
        for text in texts
        for start in range(len(text) - window + 1)
    )
    results = []
    for text in texts:
        removed_mask = np.zeros(len(text), bool)
        for start in range(len(text) - window + 1):
            if counts[text[start : start + window]] > 1:
                removed_mask[start : start + window] = True
        boundaries = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        results.append(
            (
                list(zip(boundaries[::2], boundaries[1::2])),
                np.frombuffer(text, np.uint8)[~removed_mask].tobytes(),
            )
        )
    return results


def reference_simhash(text: str | None, shingle_words: int = 3) -> int:
    """Compute the unsigned 64-bit SimHash fingerprint one bit at a time."""
    lowered = "".join(
        character.lower() if "A" <= character <= "Z" else character
        for character in text or ""
    )
    words = [
        word
        for word in lowered.translate(dict.fromkeys(range(9, 14), " ")).split(" ")
        if word
    ]
    starts = range(max(len(words) - shingle_words + 1, 1)) if words else ()
    hashes = [
        xxhash.xxh64_intdigest(
            " ".join(words[start : start + shingle_words]).encode(), 42
        )
        for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(
    nodes: Iterable, edges: Iterable[tuple]
) -> set[frozenset]:
    """Find connected components by merging the node sets at both ends of each edge."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in component_by_node[left]:
            component_by_node.update(
                dict.fromkeys(
                    merged := component_by_node[left] | component_by_node[right], merged
                )
            )
    return set(component_by_node.values())


def find_near_duplicate_groups(
    fingerprints: Iterable[int], radius: int
) -> set[frozenset]:
    """Group 64-bit fingerprints into connected components, linking every pair within Hamming distance `radius`."""
    fingerprints = set(fingerprints)
    return find_connected_components(
        fingerprints,
        (
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if ((a ^ b) % 2**64).bit_count() <= radius
        ),
    )


def brute_force_top_k(
    vectors: dict[int, Sequence], query_ids: Iterable[int], k: int, score_fn
) -> list[tuple]:
    """Score every pair and return each query's top `k` neighbours as `(query_id, rank, id, score)`."""
    rows = []
    for query_id in query_ids:
        scored = sorted(
            (-score_fn(vectors[query_id], vector), id_)
            for id_, vector in vectors.items()
            if id_ != query_id
        )
        rows += [
            (query_id, rank, id_, -neg_score)
            for rank, (neg_score, id_) in enumerate(scored[:k], 1)
        ]
    return rows


def cosine(left: Sequence[float], right: Sequence[float]) -> float:
    return float(np.dot(left, right) / (np.linalg.norm(left) * np.linalg.norm(right)))
