"""Random-indexing word vectors (Kanerva, Kristoferson and Holst 2000) and per-document pooling.

Each word has a fixed, sparse, ternary *index vector*. Its *context vector* is the sum of the index vectors
of adjacent words across the corpus, so words that occur in similar contexts have high cosine similarity. Words
are hashed into a fixed number of buckets, which bounds the table size regardless of vocabulary size.
"""

import zlib
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from creditlake.llm.batches import from_matrix, slice_texts_by_bytes, to_matrix
from creditlake.llm.rows import text_bytes

_NUM_NONZEROS = 4
_WORD_BATCH_SIZE = 1 << 12

# Word shape feature: `Café!!` maps to `Aaaxx!!`. It provides signal for words that are rare in the corpus.
_WORD_SHAPE_TABLE = bytes.maketrans(
    (ascii_lowercase + ascii_uppercase + digits).encode() + bytes(range(128, 256)),
    b"a" * 26 + b"A" * 26 + b"9" * 10 + b"x" * 128,
)


def hash_words_to_buckets(text: bytes, buckets: int) -> np.ndarray:
    """Split on ASCII whitespace and return each word's hash bucket. Case and punctuation are significant."""
    return np.fromiter(map(zlib.crc32, text.split()), np.int64) % buckets


class IndexVectors:
    """One sparse vector per bucket, with alternating +1 and -1 in a few random dimensions."""

    def __init__(self, buckets: int, dimensions: int, seed: int):
        self.buckets = buckets
        self.dimensions = dimensions
        dimension_idx = np.tile(np.arange(dimensions, dtype=np.int16), (buckets, 1))
        self._places = (
            np.random.default_rng(seed)
            .permuted(dimension_idx, axis=1)[:, :_NUM_NONZEROS]
            .T.copy()
        )

    def add_to(self, sums: np.ndarray, rows: np.ndarray, words: np.ndarray) -> None:
        """Add the index vector of each word to the matching row of `sums`."""
        flat_sums = sums.reshape(-1)
        row_offsets = rows * self.dimensions
        for i, positions in enumerate(self._places):
            np.add.at(
                flat_sums,
                row_offsets + positions[words],
                sums.dtype.type(-1 if i % 2 else 1),
            )

    def dense(self) -> np.ndarray:
        vectors = np.zeros((self.buckets, self.dimensions), np.int8)
        bucket_ids = np.arange(self.buckets)
        self.add_to(vectors, bucket_ids, bucket_ids)
        return vectors


def compute_context_vectors(
    docs: DataFrame, index: IndexVectors, text: str = "text"
) -> np.ndarray:
    """Sum index vectors over all adjacent word pairs, using exact integer arithmetic.

    Each task emits at most one row per bucket.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((index.buckets, index.dimensions), np.int64)
        for batch in batches:
            for chunk in slice_texts_by_bytes(batch["data"], 1 << 20):
                hashed_texts = [
                    hash_words_to_buckets(data, index.buckets)
                    for data in batch["data"][chunk].to_pylist()
                ]
                left = np.concatenate([words[:-1] for words in hashed_texts])
                right = np.concatenate([words[1:] for words in hashed_texts])
                index.add_to(sums, left, right)
                index.add_to(sums, right, left)
        nonzero_buckets = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            {"bucket": nonzero_buckets, "sums": from_matrix(sums[nonzero_buckets])}
        )

    partial_sums = docs.select(text_bytes(text).alias("data")).mapInArrow(
        aggregate_partition, "bucket long, sums array<long>"
    )
    sum_exprs = ", ".join(
        f"float(sum(sums[{dimension}]))" for dimension in range(index.dimensions)
    )
    totals = (
        partial_sums.groupBy("bucket")
        .agg(expr(f"array({sum_exprs})").alias("sums"))
        .toArrow()
    )
    vectors = np.zeros((index.buckets, index.dimensions), np.float32)
    for totals_batch in totals.to_batches():
        if totals_batch.num_rows:
            vectors[totals_batch["bucket"].to_numpy()] = to_matrix(
                totals_batch["sums"], np.float32
            )
    return vectors


class WordVectors:
    """Word embeddings that concatenate a word's L2-normalised context vector with the index vector of its shape."""

    def __init__(self, index: IndexVectors, contexts: np.ndarray):
        self._contexts = contexts / np.maximum(
            np.linalg.norm(contexts, axis=1, keepdims=True), 1
        )
        self._shapes = index.dense()
        self.pooled_size = 2 * index.dimensions + 4

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Return one feature row per text, pooled over all of its words, or zeros if it has none.

        Each row holds the mean word vector, three repetition features (the norm of the mean context vector, the
        mean cosine similarity of adjacent words and the distinct word ratio), and finally the log word count.
        """
        pooled = np.zeros((len(texts), self.pooled_size))
        buckets, dimensions = self._contexts.shape
        for row, text in zip(pooled, texts):
            text = text.as_py()
            words = hash_words_to_buckets(text, buckets)
            shapes = hash_words_to_buckets(text.translate(_WORD_SHAPE_TABLE), buckets)
            if not (num_words := len(words)):
                continue
            context_sum = np.zeros(dimensions)
            cosine_sum = 0.0
            for start in range(0, num_words, _WORD_BATCH_SIZE):
                vectors = self._contexts[words[start : start + _WORD_BATCH_SIZE + 1]]
                context_sum += vectors[:_WORD_BATCH_SIZE].sum(axis=0)
                cosine_sum += float((vectors[:-1] * vectors[1:]).sum())
            shape_ids, shape_counts = np.unique(shapes, return_counts=True)
            repetition = (
                np.linalg.norm(context_sum),
                cosine_sum,
                1 + np.count_nonzero(np.diff(np.sort(words))),
            )
            row[:-1] = (
                np.concatenate(
                    [context_sum, shape_counts @ self._shapes[shape_ids], repetition]
                )
                / num_words
            )
            row[-1] = np.log1p(num_words)
        return pooled
