"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing (LSH).

Each bit position gets a non-zero code of `radius + 1` bits, and each non-zero vector of that length defines a
mask: the positions whose code has an odd dot product with it. Any `radius` codes are all orthogonal to some
such vector, so two fingerprints within the Hamming radius are equal under at least one mask (Pagh 2016).
There are no false negatives.

Fingerprints are deduplicated before bucketing. An oversized bucket is split again, using masks over the bits
in which its members can still differ. Each bucket emits only a spanning forest of its edges.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, explode, lit, struct

from creditlake.functions.columns import ColumnOrName, nested_literal
from creditlake.functions.frames import union_all
from creditlake.llm.batches import rebatch_by_group
from creditlake.llm.components import connected_components, local_connected_components
from creditlake.llm.rows import (
    document_key,
    pack_row,
    salted_join,
    text_bytes,
    unpacked,
)
from creditlake.operators.joins import lookup
from creditlake.storage import checkpoint_dataframe

HASH_SEED = 42
BUCKET_ROWS = 512
_SHINGLE_BATCH_SIZE = 1 << 15


def fingerprint(text: ColumnOrName, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text's word shingles, as a long.

    ASCII letters are lower-cased and words are split on ASCII whitespace. A bit is set if it is set in the XXH64
    of more than half the shingles, counting duplicates. A text with fewer than `shingle_words` words forms a
    single shingle; a null text or one with no words hashes to zero.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    return simhash(text_bytes(text))


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(
        hash_batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)
    ):
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(hash_batch)
    return np.packbits(2 * bit_counts > num_shingles).view(np.int64).item()


def covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Return signed masks extending `base_mask`, such that any `radius` bits outside it are all unset in some mask."""
    # Assign unit codes first so that every mask gains a bit even if only `radius + 1` bits are free.
    codes = sorted(range(1, 2 << radius), key=int.bit_count)
    free_bits = [bit for bit in range(64) if not base_mask >> bit & 1]
    code_by_bit = {
        -(1 << bit) if bit == 63 else 1 << bit: codes[i % len(codes)]
        for i, bit in enumerate(free_bits)
    }
    return [
        base_mask
        | sum(
            bit for bit, code in code_by_bit.items() if (code & vector).bit_count() % 2
        )
        for vector in codes
    ]


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Return `(left, right)` edges over distinct fingerprints with the same components as all pairs within `radius`."""
    if radius < 0 or bucket_rows < 1 << radius:
        raise ValueError(
            "the radius cannot be negative, and a bucket must hold 2^radius fingerprints"
        )
    pending, masks, bucketed_dfs = (
        fingerprints.select("fingerprint", lit(0).alias("mask")),
        [0],
        [],
    )
    while masks:
        refined_masks = nested_literal(
            {mask: covering_masks(radius, mask) for mask in masks},
            "map<string, array<long>>",
        )
        entries = pending.select(
            "fingerprint",
            explode(refined_masks[col("mask").cast("string")]).alias("mask"),
        )
        entries = entries.withColumn(
            "bucket", col("fingerprint").bitwiseAND(col("mask"))
        )
        if bucketed_dfs:
            # Deduplicate, since different masks can be extended to the same mask.
            entries = checkpoint_dataframe(entries.distinct())
        oversized_buckets = checkpoint_dataframe(
            entries.groupBy("mask", "bucket").count().filter(col("count") > bucket_rows)
        )
        flagged = lookup(entries, oversized_buckets, ["mask", "bucket"])
        bucketed_dfs.append(flagged.filter(col("count").isNull()).drop("count"))
        pending = flagged.filter(col("count").isNotNull())
        masks = [
            row.mask for row in oversized_buckets.select("mask").distinct().collect()
        ]

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, bucket_offsets in rebatch_by_group(batches, "mask", "bucket"):
            yield _find_spanning_edges(
                batch["fingerprint"].to_numpy(), bucket_offsets, radius
            )

    sorted_entries = (
        union_all(bucketed_dfs)
        .repartition("mask", "bucket")
        .sortWithinPartitions("mask", "bucket")
    )
    return sorted_entries.mapInArrow(find_edges, "left long, right long").distinct()


def _find_spanning_edges(
    fingerprints: np.ndarray, bucket_offsets: np.ndarray, radius: int
) -> pa.RecordBatch:
    bucket_end = np.repeat(bucket_offsets[1:], np.diff(bucket_offsets))
    left = [fingerprints[:0]]
    right = [fingerprints[:0]]
    indices, lag = np.arange(len(fingerprints)), 1
    while len(indices := indices[indices + lag < bucket_end[indices]]):
        matches = indices[
            np.bitwise_count(
                (fingerprints[indices] ^ fingerprints[indices + lag]).view(np.uint64)
            )
            <= radius
        ]
        left.append(fingerprints[matches])
        right.append(fingerprints[matches + lag])
        lag += 1
    nodes, roots = local_connected_components(
        np.concatenate(left), np.concatenate(right)
    )
    return pa.record_batch(
        {"left": roots[nodes != roots], "right": nodes[nodes != roots]}
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, radius: int, id_column: str, text: str
) -> DataFrame:
    """Return one `(key, fingerprint, group)` row per document."""
    key = document_key(id_column, text).alias("key")
    fingerprints = checkpoint_dataframe(
        docs.select(key, fingerprint(text, shingle_words).alias("fingerprint"))
    )
    edges = find_near_duplicate_edges(
        checkpoint_dataframe(fingerprints.select("fingerprint").distinct()), radius
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    with_components = salted_join(
        fingerprints, components, "fingerprint", "key", "left"
    )
    return with_components.select(
        "key", "fingerprint", coalesce("component", "fingerprint").alias("group")
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each document's id, `fingerprint` and `component_id`, the smallest id in its connected component.

    Documents are connected if their fingerprints differ in at most `radius` bits. Null, empty and blank texts
    have a fingerprint of zero and are matched like any other. Duplicate rows are preserved. A document with a
    null id still connects its neighbours, but `component_id` is null only if every id in the component is null.
    Empty input produces empty output.
    """
    grouped = checkpoint_dataframe(
        _assign_duplicate_groups(docs, shingle_words, radius, id_column, text)
    )
    component_ids = grouped.groupBy("group").agg(F.min("key.id").alias("component_id"))
    labelled = salted_join(grouped, component_ids, "group", "key")
    return labelled.select(
        col("key.id").alias(id_column), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one full row per group of `near_duplicate_groups`, choosing the smallest id (nulls last)."""
    grouped = _assign_duplicate_groups(docs, shingle_words, radius, id_column, text)
    canonical_keys = grouped.groupBy("group").agg(
        F.min(struct(col("key.id").isNull(), "key"))["key"].alias("key")
    )
    distinct_docs = pack_row(docs, key=document_key(id_column, text)).dropDuplicates(
        ["key"]
    )
    return unpacked(distinct_docs.join(canonical_keys, "key"))
