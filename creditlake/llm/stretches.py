"""Split texts into segments so that identical windows always fall in segments with the same anchor.

A window's anchor is the minimum hash of its fixed-length substrings (a minimizer; Roberts et al. 2004).
It depends only on the window's bytes. Consecutive windows usually share an anchor, and a segment is a run
of such windows.
"""

from typing import NamedTuple

import numpy as np

from creditlake.llm.batches import concat_ranges, run_start_mask
from creditlake.llm.suffix_array import uint64_prefixes

# Windows hashed per batch: small enough to fit in the CPU cache regardless of text length.
_WINDOW_BATCH_SIZE = 1 << 15

# The odd integer nearest to 2^64 divided by the golden ratio (Fibonacci hashing).
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Segments(NamedTuple):
    """Parallel arrays of each segment's text index, byte range in the concatenated texts, and anchor."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray


def split_segments(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_bytes: int
) -> Segments:
    """Assign each window to exactly one segment of under `3 * window` bytes. Texts must be at least `window` bytes."""
    change_positions, anchors = _find_anchor_changes(data, window, anchor_bytes)
    run_starts = np.union1d(change_positions, offsets[:-1])
    text_indices = np.searchsorted(offsets, run_starts, "right") - 1
    run_ends = np.minimum(
        np.append(run_starts[1:], len(data)), offsets[text_indices + 1] - window + 1
    )

    max_windows = 2 * window
    segment_counts = np.maximum(-((run_starts - run_ends) // max_windows), 0)
    starts = np.repeat(run_starts, segment_counts) + max_windows * concat_ranges(
        segment_counts
    )
    ends = (
        np.minimum(np.repeat(run_ends, segment_counts), starts + max_windows)
        + window
        - 1
    )
    return Segments(
        np.repeat(text_indices, segment_counts),
        starts,
        ends,
        anchors[np.searchsorted(change_positions, starts, "right") - 1],
    )


def _find_anchor_changes(
    data: np.ndarray, window: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and anchors of the windows whose anchor differs from the previous window's."""
    positions, anchors = [], []
    for start in range(0, len(data) - window + 1, _WINDOW_BATCH_SIZE):
        hashes = _substring_hashes(
            data[start : start + _WINDOW_BATCH_SIZE + window - 1], anchor_bytes
        )
        minimizers = _sliding_minimum(hashes, window - anchor_bytes + 1)
        change_positions = np.flatnonzero(run_start_mask(minimizers))
        positions.append(start + change_positions)
        anchors.append(minimizers[change_positions])
    positions = np.concatenate(positions)
    anchors = np.concatenate(anchors)
    changed = run_start_mask(anchors)
    return positions[changed], anchors[changed]


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of `length` bytes by combining the hashes of its two halves."""
    hashed_bytes = min(length, 8)
    hashes = (
        uint64_prefixes(data)[: len(data) - hashed_bytes + 1]
        >> np.uint64(64 - 8 * hashed_bytes)
    ) * _HASH_MULTIPLIER
    while hashed_bytes < length:
        shift = min(hashed_bytes, length - hashed_bytes)
        left = hashes[:-shift]
        hashes = (left ^ (left >> np.uint64(29))) * _HASH_MULTIPLIER + hashes[shift:]
        hashed_bytes += shift
    return hashes.view(np.int64)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        shift = min(current_width, width - current_width)
        values = np.minimum(values[:-shift], values[shift:])
        current_width += shift
    return values
