"""Canonical, length-limited Huffman codes for token ids, with checkpoints for parallel and partial decoding."""

from functools import cached_property

import numpy as np

from creditlake.llm.batches import sizes_to_offsets, run_start_mask

# A code must fit in a 32-bit read at any bit offset within its first byte. The decoding table has 2^length entries.
MAX_CODE_LENGTH = 24


def compute_code_lengths(counts: np.ndarray, max_length: int) -> np.ndarray:
    """Compute optimal code lengths of at most `max_length` bits. Ids that never occur get length 0.

    Uses package-merge (Larmore and Hirschberg 1990). Ties are broken by id, so the result is deterministic.
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_length <= MAX_CODE_LENGTH or len(used_ids) > 1 << max_length:
        raise ValueError(
            f"{len(used_ids)} different ids cannot have codes of at most {max_length} bits"
        )
    ids_by_frequency = used_ids[np.argsort(counts[used_ids], kind="stable")]
    weights = counts[ids_by_frequency].astype(np.int64)

    levels, packages = [], weights[:0]
    for _ in range(max_length):
        items = np.concatenate([weights, packages])
        order = np.argsort(items, kind="stable")
        levels.append(order < len(weights))
        packages = items[order[: len(order) // 2 * 2]].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.uint8)
    num_selected = max(2 * len(used_ids) - 2, len(used_ids))
    for is_symbol in reversed(levels):
        num_symbols = int(is_symbol[:num_selected].sum())
        lengths[ids_by_frequency[:num_symbols]] += 1
        num_selected = 2 * (num_selected - num_symbols)
    return lengths


class HuffmanCode:
    """Canonical Huffman code for the given lengths. Codes are ordered by length, then id, and written MSB first."""

    def __init__(self, lengths: np.ndarray, checkpoint_ids: int):
        self.lengths = lengths.astype(np.uint8)
        self.checkpoint_ids = checkpoint_ids
        self._longest = int(lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        self._in_code_order = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        self._table_spans = 1 << (
            self._longest - lengths[self._in_code_order].astype(np.int64)
        )

    @cached_property
    def _codes(self) -> np.ndarray:
        """The code for each id, left-aligned in a 64-bit word."""
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[self._in_code_order] = sizes_to_offsets(self._table_spans)[:-1].astype(
            np.uint64
        ) << (64 - self._longest)
        return codes

    @cached_property
    def _table(self) -> np.ndarray:
        """Decoding table that maps each lookahead bit pattern to `id << 5 | code_length` for its first code."""
        entries = self._in_code_order << 5 | self.lengths[self._in_code_order]
        return np.repeat(entries.astype(np.int32), self._table_spans)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Return the encoded block and the bit offset of every `checkpoint_ids`-th id in it."""
        lengths = self.lengths[ids]
        if not lengths.all():
            raise ValueError("an id has no code")
        offsets = sizes_to_offsets(lengths)
        # A code may span two 32-bit words. Codes do not overlap, so summing them is equivalent to a bitwise OR.
        word_indices = offsets[:-1] >> 5
        run_starts = np.flatnonzero(run_start_mask(word_indices))
        word_pairs = np.add.reduceat(
            self._codes[ids] >> (offsets[:-1] & 31).view(np.uint64), run_starts
        )
        words = np.zeros(len(word_pairs) + 1, np.uint32)
        words[:-1] = word_pairs >> 32
        words[1:] |= word_pairs.astype(np.uint32)
        return (
            words.astype(">u4").tobytes()[: (offsets[-1] + 7) // 8],
            offsets[: -1 : self.checkpoint_ids],
        )

    def decode(
        self, block: bytes, checkpoints: np.ndarray, start: int, stop: int
    ) -> np.ndarray:
        """Decode the ids at positions `[start, stop)` of a block, vectorised across the required checkpoints."""
        first_checkpoint, num_skipped = divmod(start, self.checkpoint_ids)
        offsets = checkpoints[
            first_checkpoint : -(-stop // self.checkpoint_ids)
        ].astype(np.int64)
        words = np.ndarray(len(block) + 1, ">u4", block + bytes(4), strides=1).astype(
            np.uint32
        )
        entries = np.empty((self.checkpoint_ids, len(offsets)), np.int32)
        for step_entries in entries:
            lookahead = words.take(offsets >> 3, mode="clip") << (offsets & 7).astype(
                np.uint32
            )
            self._table.take(
                lookahead >> (32 - self._longest), mode="clip", out=step_entries
            )
            offsets += step_entries & 31
        return entries.T.ravel()[num_skipped : num_skipped + stop - start] >> 5
