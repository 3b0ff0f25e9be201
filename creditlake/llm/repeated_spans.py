"""Exact substring deduplication: remove every passage that occurs more than once in a corpus.

A single suffix array cannot span a cluster, so suffixes are partitioned across many small ones such that
suffixes starting with the same window are always co-located:

1. Texts are split into segments by anchor (see `stretches`). Only their positions and digests are shuffled.
2. A segment with a unique anchor and no internal repeat would have no match in any suffix array, so it is
   filtered out. Identical segments are deduplicated and shuffled once, with their occurrence count.
3. Segments with the same anchor go to the same block, whose suffixes are sorted in two stages
   (`build_suffix_array`). A window is repeated if the counts of the adjacent suffixes that start with it
   sum to at least two.
4. A hot anchor with too many distinct segments, such as a line found on a third of all pages, is not sent
   to a single block. Its segments are processed recursively as texts, with a longer anchor. The last
   anchor is the whole window, at which point segments that share an anchor can no longer differ.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    explode,
    get,
    inline,
    length,
    lit,
    sort_array,
    struct,
    substring,
    transform,
    zip_with,
)
from pyspark.sql.types import StructType

from creditlake.llm.batches import (
    concat_ranges,
    flatten_binary_array,
    slice_by_size,
    run_offsets,
    slice_texts_by_bytes,
    rebatch_by_group,
)
from creditlake.llm.rows import (
    document_key,
    let,
    pack_row,
    salted_join,
    text_bytes,
    unpacked,
    with_salt,
)
from creditlake.llm.stretches import split_segments
from creditlake.llm.suffix_array import build_lcp_array, build_suffix_array
from creditlake.operators.joins import lookup
from creditlake.session import shuffle_partitions
from creditlake.storage import materialise_as_parquet, temporary_tables

BLOCK_BYTES = 256 << 10
_CUT_BYTES = 1 << 20


def remove_repeated_spans(
    docs: DataFrame,
    window: int = 400,
    block_bytes: int = BLOCK_BYTES,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove the bytes covered by repeated windows from each text, adding `removed_spans` and `kept` columns.

    A window is `window` consecutive UTF-8 bytes of one text. It is repeated if the same bytes also start at
    any other position, in the same text or another, overlapping or not; all occurrences are removed.
    `removed_spans` lists the maximal removed spans in order, as byte offsets `start` and `end` (exclusive).
    `kept` holds the remaining bytes and is binary, because a span can end inside a character.
    `block_bytes` bounds memory usage and does not affect the result.

    Nothing is removed from null, empty or short texts; a null text yields an empty `kept`. Duplicate rows
    count as repeats of each other, and all of them are returned. Empty input produces empty output.
    """
    if window < 1:
        raise ValueError("a window holds at least one byte")
    key = document_key(id_column, text)
    texts = docs.select(
        key.alias("key"),
        text_bytes(text).alias("data"),
        lit(1).cast("long").alias("copies"),
    )
    # Each level reduces the possible anchor positions in a window to about a seventh of the previous level's.
    anchor_lengths = sorted(
        {max(window // 6, 1), window - window // 8, window - window // 56, window}
    )
    spans = _find_repeated_spans(
        texts.filter(length("data") >= window), window, anchor_lengths, block_bytes
    )
    removed_spans = coalesce("spans", array())
    # Never broadcast the spans: they grow with the corpus and take many times their on-disk size in memory.
    return unpacked(
        pack_row(docs, key=key).join(spans.hint("shuffle_hash"), "key", "left"),
        removed_spans=removed_spans,
        kept=let(
            text_bytes(col("row")[text]),
            lambda data: _remove_spans(data, removed_spans),
        ),
    )


def _find_repeated_spans(
    texts: DataFrame, window: int, anchor_lengths: Sequence[int], block_bytes: int
) -> DataFrame:
    """Find the maximal byte spans covered by repeated windows, mapping `(key, data, copies)` to `(key, spans)`."""
    anchor_bytes, *longer_anchors = anchor_lengths
    with temporary_tables(texts.sparkSession) as materialise:
        occurrences = materialise(
            _filter_recurring_anchors(
                materialise(_split_into_segments(texts, window, anchor_bytes))
            )
        )
        segments = materialise(
            _with_segment_bytes(_deduplicate_segments(occurrences), texts)
        )
        anchor_sizes = segments.groupBy("anchor").agg(
            F.sum("size").alias("anchor_size")
        )
        hot_anchors = materialise(anchor_sizes.filter(col("anchor_size") > block_bytes))
        if not longer_anchors or hot_anchors.isEmpty():
            segment_spans = _search_blocks(segments, window, block_bytes)
        else:
            flagged = lookup(segments, hot_anchors, ["anchor"])
            fits_in_block = col("anchor_size").isNull()
            hot_segments = flagged.filter(~fits_in_block).select(
                col("digest").alias("key"), "data", "copies"
            )
            hot_spans = _find_repeated_spans(
                hot_segments, window, longer_anchors, block_bytes
            ).select("key", inline("spans"))
            segment_spans = _search_blocks(
                flagged.filter(fits_in_block), window, block_bytes
            ).union(hot_spans)
        matches = salted_join(
            occurrences.select("key", "offset", "digest"),
            segment_spans,
            "digest",
            "key",
        )
        text_span = struct(
            *((col("offset") + col(bound)).alias(bound) for bound in ("start", "end"))
        )
        return materialise_as_parquet(
            matches.groupBy("key").agg(
                let(sort_array(collect_set(text_span)), _merge_spans).alias("spans")
            )
        )


def _split_into_segments(texts: DataFrame, window: int, anchor_bytes: int) -> DataFrame:
    """Return one row per segment, without its bytes. `periodic` flags segments that may repeat a window internally."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_texts_by_bytes(batch["data"], _CUT_BYTES):
                data, offsets = flatten_binary_array(batch["data"][chunk])
                segments = split_segments(data, offsets, window, anchor_bytes)
                raw_bytes = data.tobytes()
                digests, periodic = [], []
                for start, end in zip(segments.start.tolist(), segments.end.tolist()):
                    segment = raw_bytes[start:end]
                    digests.append(xxhash.xxh3_128_digest(segment))
                    periodic.append(_may_have_internal_repeat(segment, window))
                yield pa.record_batch(
                    {
                        "key": batch["key"][chunk].take(segments.text),
                        "copies": batch["copies"][chunk].take(segments.text),
                        "offset": pa.array(
                            segments.start - offsets[segments.text], pa.int32()
                        ),
                        "size": pa.array(segments.end - segments.start, pa.int32()),
                        "anchor": segments.anchor,
                        "digest": pa.array(digests, batch["data"].type),
                        "periodic": periodic,
                    }
                )

    segment_schema = StructType.fromDDL(
        "copies long, offset int, size int, anchor long, digest binary, periodic boolean"
    )
    return texts.mapInArrow(
        split_batches, StructType([texts.schema["key"], *segment_schema])
    )


def _may_have_internal_repeat(segment: bytes, window: int) -> bool:
    """Check whether the bytes common to all windows recur later in the segment, as they must if two windows match."""
    last_window_start = len(segment) - window
    return segment.find(segment[last_window_start:window], last_window_start + 1) >= 0


def _filter_recurring_anchors(segments: DataFrame) -> DataFrame:
    salted = with_salt(segments, "key")
    recurring_anchors = (
        salted.groupBy("anchor")
        .agg(
            ((F.sum("copies") > 1) | bool_or("periodic")).alias("recurs"),
            collect_set("salt").alias("salts"),
        )
        .filter("recurs")
        .select("anchor", explode("salts").alias("salt"))
    )
    return salted.join(recurring_anchors, ["anchor", "salt"], "semi").drop(
        "salt", "periodic"
    )


def _deduplicate_segments(occurrences: DataFrame) -> DataFrame:
    """Return each distinct segment with its occurrence count, grouped under one of the texts that contain it."""
    return (
        occurrences.groupBy("digest", "anchor", "size")
        .agg(
            F.sum("copies").alias("copies"),
            F.min(struct("key", "offset")).alias("first"),
        )
        .groupBy(col("first.key").alias("key"))
        .agg(
            sort_array(
                collect_list(
                    struct("first.offset", "size", "digest", "anchor", "copies")
                )
            ).alias("all")
        )
    )


def _with_segment_bytes(segments_by_text: DataFrame, texts: DataFrame) -> DataFrame:
    with_bytes = transform(
        "all",
        lambda segment: segment.withField(
            "data", substring("data", segment["offset"] + 1, segment["size"])
        ),
    )
    distinct_texts = texts.select("key", "data").dropDuplicates(["key"])
    return (
        distinct_texts.join(segments_by_text, "key")
        .select(inline(with_bytes))
        .drop("offset")
    )


def _search_blocks(segments: DataFrame, window: int, block_bytes: int) -> DataFrame:
    """Search the segments block by block, returning `(digest, start, end)` for each run of repeated windows."""

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, group_offsets in rebatch_by_group(batches, "anchor"):
            _, offsets = flatten_binary_array(batch["data"])
            for chunk in slice_by_size(np.diff(offsets[group_offsets]), block_bytes):
                yield _search_block(
                    batch[group_offsets[chunk.start] : group_offsets[chunk.stop]],
                    window,
                )

    return (
        segments.select("anchor", "digest", "copies", "data")
        .repartition(shuffle_partitions(segments.sparkSession), "anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(search_batches, "digest binary, start int, end int")
    )


def _search_block(block: pa.RecordBatch, window: int) -> pa.RecordBatch:
    data, offsets = flatten_binary_array(block["data"])
    window_counts = np.diff(offsets) - window + 1
    # A suffix whose first window would cross into the next segment gets a count of zero.
    copies = np.zeros(len(data), np.int64)
    copies[np.repeat(offsets[:-1], window_counts) + concat_ranges(window_counts)] = (
        np.repeat(block["copies"].to_numpy(), window_counts)
    )

    suffix_array = build_suffix_array(data)
    group_starts = np.flatnonzero(build_lcp_array(data, suffix_array) < window)
    is_repeated = np.empty(len(data), bool)
    is_repeated[suffix_array] = np.repeat(
        np.add.reduceat(copies[suffix_array], group_starts) > 1,
        np.diff(group_starts, append=len(data)),
    )

    starts = np.flatnonzero(is_repeated & (copies > 0))
    segment_indices = np.searchsorted(offsets, starts, "right") - 1
    run_bounds = run_offsets(segment_indices, starts - np.arange(len(starts)))
    first, last = run_bounds[:-1], run_bounds[1:] - 1
    relative_starts = (starts - offsets[segment_indices]).astype(np.int32)
    return pa.record_batch(
        {
            "digest": block["digest"].take(segment_indices[first]),
            "start": relative_starts[first],
            "end": relative_starts[last] + window,
        }
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Both starts and ends must be in ascending order."""
    opening_spans = F.filter(
        spans,
        lambda span, i: coalesce(get(spans, i - 1)["end"] < span["start"], lit(True)),
    )
    closing_spans = F.filter(
        spans,
        lambda span, i: coalesce(get(spans, i + 1)["start"] > span["end"], lit(True)),
    )
    return zip_with(
        opening_spans,
        closing_spans,
        lambda first, last: first.withField("end", last["end"]),
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    starts = concat(array(lit(0)), spans["end"])
    ends = concat(spans["start"], array(length(data)))
    gaps = zip_with(
        starts,
        ends,
        lambda start, end: substring(data, start + 1, end - start).cast("string"),
    )
    return concat_ws("", gaps).cast("binary")
