"""Two-stage suffix array construction and longest common prefix (LCP) arrays for a block of bytes.

Only *S-type* suffixes, those smaller than their successors, are sorted by comparison. The order of the
remaining *L-type* suffixes is induced in one scan over the first-byte buckets (Itoh and Tanaka 1999; Ko and
Aluru 2003). Each step is vectorised over all the suffixes involved.
"""

import numpy as np

from creditlake.llm.batches import (
    concat_ranges,
    sizes_to_offsets,
    run_offsets,
    run_start_mask,
)


def uint64_prefixes(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded eight bytes at each position, including `len(data)`, as order-preserving integers."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, ">u8", padded, strides=1).astype(np.uint64)


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of `data` in lexicographic order."""
    run_bounds = run_offsets(data)
    run_lengths = np.diff(run_bounds)
    run_values = data[run_bounds[:-1]]
    run_start = np.repeat(run_bounds[:-1], run_lengths)
    run_end = np.repeat(run_bounds[1:], run_lengths)
    s_suffixes = np.flatnonzero(
        np.repeat(run_values[:-1] < run_values[1:], run_lengths[:-1])
    )
    return _induce_sort(
        data, _sort_s_type_suffixes(data, s_suffixes, run_end), run_start
    )


class _Ranking:
    """A sort order refined one key at a time; only items that are still tied are re-sorted."""

    def __init__(self, keys: np.ndarray):
        self.order = np.arange(len(keys))
        self.rank = np.zeros(len(keys), np.int64)
        self.tied = self._sort(self.order.copy(), keys)

    def refine(self, indices: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Sort the complete tie groups at `indices` by their 32-bit keys and return the indices still tied."""
        return self._sort(indices, self.rank[self.order[indices]] << 32 | keys)

    def _sort(self, indices: np.ndarray, keys: np.ndarray) -> np.ndarray:
        key_order = np.argsort(keys)
        items = self.order[indices][key_order]
        is_group_start = run_start_mask(keys[key_order])
        self.order[indices] = items
        self.rank[items] = np.maximum.accumulate(indices * is_group_start)
        return indices[~(is_group_start & np.roll(is_group_start, -1))]


def _sort_s_type_suffixes(
    data: np.ndarray, s_suffixes: np.ndarray, run_end: np.ndarray
) -> np.ndarray:
    """Sort the S-type suffixes directly (stage one).

    Suffixes are compared by their bytes until any ties are known to match up to the next S-type suffix.
    That suffix's rank then replaces its bytes, so the comparison depth doubles at each step (prefix doubling).
    """
    prefixes = uint64_prefixes(data)
    required_depth = np.append(
        run_end[s_suffixes[1:]] + 1 - s_suffixes[:-1], np.iinfo(np.int64).max
    )
    ranking = _Ranking(prefixes[s_suffixes])

    tied_indices, depth = ranking.tied, 8
    while len(
        tied_indices := tied_indices[
            required_depth[ranking.order[tied_indices]] > depth
        ]
    ):
        positions = np.minimum(
            s_suffixes[ranking.order[tied_indices]] + depth, len(data)
        )
        tied_indices = ranking.refine(
            tied_indices, (prefixes[positions] >> 32).astype(np.int64)
        )
        depth += 4

    tied_indices, step = ranking.tied, 1
    while len(tied_indices):
        tied_indices = ranking.refine(
            tied_indices,
            ranking.rank.take(ranking.order[tied_indices] + step, mode="clip"),
        )
        step *= 2
    return s_suffixes[ranking.order]


def _induce_sort(
    data: np.ndarray, sorted_s_suffixes: np.ndarray, run_start: np.ndarray
) -> np.ndarray:
    """Scan buckets in ascending order, appending each suffix's L-type predecessor to its own bucket (stage two)."""
    suffix_array = np.empty(len(data), np.int64)
    bucket_offsets = sizes_to_offsets(np.bincount(data, minlength=256))
    s_counts = np.bincount(data[sorted_s_suffixes], minlength=256)
    suffix_array[
        np.repeat(bucket_offsets[1:] - s_counts, s_counts) + concat_ranges(s_counts)
    ] = sorted_s_suffixes

    bucket_heads = bucket_offsets[:-1].copy()
    # The scan starts from the empty suffix, whose predecessor is the last byte.
    suffix_array[bucket_heads[data[-1:]]] = len(data) - 1
    bucket_heads[data[-1:]] += 1
    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        # Predecessors within a run of this byte go in this same bucket, ordered by distance from the run's end.
        run_ends = suffix_array[bucket_offsets[byte] : bucket_heads[byte]]
        predecessor_counts = run_ends - run_start[run_ends]
        distances = concat_ranges(predecessor_counts) + 1
        run_suffixes = (np.repeat(run_ends, predecessor_counts) - distances)[
            np.argsort(distances, kind="stable")
        ]
        suffix_array[bucket_heads[byte] : bucket_heads[byte] + len(run_suffixes)] = (
            run_suffixes
        )

        predecessors = suffix_array[bucket_offsets[byte] : bucket_offsets[byte + 1]] - 1
        l_suffixes = predecessors[(predecessors >= 0) & (data[predecessors] > byte)]
        first_bytes = data[l_suffixes]
        l_counts = np.bincount(first_bytes, minlength=256)
        suffix_array[np.repeat(bucket_heads, l_counts) + concat_ranges(l_counts)] = (
            l_suffixes[np.argsort(first_bytes, kind="stable")]
        )
        bucket_heads += l_counts
    return suffix_array


def build_lcp_array(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the length of the longest common prefix of each suffix array entry and the previous entry.

    If an adjacent pair results from dropping the same first byte from another adjacent pair, its LCP is one
    less than that pair's. Only the remaining, irreducible pairs are compared (Kärkkäinen, Manzini and Puglisi 2009).
    """
    previous_suffix = np.empty(len(data), np.int64)
    previous_suffix[suffix_array] = np.append(len(data), suffix_array)[:-1]
    is_irreducible = np.ones(len(data), bool)
    is_irreducible[1:] = (previous_suffix[1:] != previous_suffix[:-1] + 1) | (
        data[:-1] != data.take(previous_suffix[:-1], mode="clip")
    )
    irreducible_starts = np.flatnonzero(is_irreducible)
    match_ends = irreducible_starts + _match_lengths(
        data, irreducible_starts, previous_suffix[irreducible_starts]
    )
    return (
        np.repeat(match_ends, np.diff(irreducible_starts, append=len(data)))[
            suffix_array
        ]
        - suffix_array
    )


def _match_lengths(data: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    prefixes = uint64_prefixes(data)
    byte_thresholds = np.uint64(1) << np.arange(0, 64, 8, dtype=np.uint64)
    max_lengths = len(data) - np.maximum(left, right)
    lengths = np.zeros(len(left), np.int64)
    active_pairs, depth = np.arange(len(left)), 0
    while len(active_pairs):
        diff_bits = (
            prefixes[left[active_pairs] + depth] ^ prefixes[right[active_pairs] + depth]
        )
        depth += 8
        lengths[active_pairs] = depth - np.searchsorted(
            byte_thresholds, diff_bits, "right"
        )
        active_pairs = active_pairs[
            (diff_bits == 0) & (max_lengths[active_pairs] > depth)
        ]
    return np.minimum(lengths, max_lengths)
