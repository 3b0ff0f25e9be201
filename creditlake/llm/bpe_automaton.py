"""A deterministic finite automaton (DFA) that accepts exactly the token sequences produced by byte-pair encoding.

Construction starts from one state with a self-loop per byte and adds a gadget for each merge `(u, v)` in order
(Berglund, Martens and van der Merwe 2024): wherever a transition on `u` can be followed by one on `v`, a new
transition on `uv` goes directly to the target of `v`, and `u` is redirected to a copy of its target without `v`.

Two properties keep the transition table small. All transitions with the same label share a target state, so
targets fit in one column. Also, a state without `v` never gains a transition on a token that later merges derive
from `v`. These tokens are numbered contiguously, so a state is stored as the sorted bounds of its excluded ranges.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from creditlake.llm.batches import (
    build_binary_array,
    flatten_binary_array,
    sizes_to_offsets,
)


class TokenAutomaton:
    """BPE automaton built from `labels` (bytes per token id) and `merges` (`(left, right, merged)` ids by priority)."""

    def __init__(self, labels: Sequence[bytes], merges: Sequence[tuple[int, int, int]]):
        byte_tokens = [token for token, label in enumerate(labels) if len(label) == 1]
        if len(byte_tokens) != 256:
            raise ValueError(
                "a byte-level vocabulary has exactly one token for each byte"
            )
        self._labels = pa.array(labels, pa.large_binary())
        self._lengths = [len(label) for label in labels]
        self._start = array("I")
        self._targets: list[array | None] = [None] * len(labels)
        self._columns = [0] * len(labels)
        self._add_gadgets(byte_tokens, merges)
        self._index_labels(labels)

    def _add_gadgets(
        self, byte_tokens: Sequence[int], merges: Sequence[tuple[int, int, int]]
    ) -> None:
        targets, columns = self._targets, self._columns
        # A token's range contains the ranges of its derived tokens in merge order, followed by its own column.
        widths = [1] * len(targets)
        next_free = [0] * len(targets)
        for left, _, merged in reversed(merges):
            widths[left] += widths[merged]

        def allocate_range(token: int, start: int) -> int:
            next_free[token], columns[token] = start, start + widths[token] - 1
            return start + widths[token]

        start, known_tokens = 0, set(byte_tokens)
        for token in byte_tokens:
            targets[token], start = self._start, allocate_range(token, start)
        for left, right, merged in merges:
            if (
                left not in known_tokens
                or right not in known_tokens
                or merged in known_tokens
            ):
                raise ValueError(
                    "each merge must make a new token of two that exist already"
                )
            known_tokens.add(merged)
            excluded_range = next_free[right], columns[right] + 1
            next_free[left] = allocate_range(merged, next_free[left])
            left_target = targets[left]
            if (
                left_target is not None
                and not bisect_right(left_target, columns[right]) % 2
            ):
                targets[merged], targets[left] = targets[right], _without_transitions(
                    left_target, *excluded_range
                )

    def _index_labels(self, labels: Sequence[bytes]) -> None:
        """Build a byte trie for longest-prefix matching, with a fallback from each label to the next shorter match."""
        label_to_token = {
            label: token
            for token, label in enumerate(labels)
            if self._targets[token] is not None
        }
        self._trie: dict[int, int] = {}
        self._longest, self._shorter = [-1], [-1] * len(labels)
        for label in sorted(label_to_token, key=len):
            node = 0
            for byte in label:
                parent = node
                node = self._trie.setdefault(node << 8 | byte, len(self._longest))
                if node == len(self._longest):
                    self._longest.append(self._longest[parent])
            self._shorter[label_to_token[label]], self._longest[node] = (
                self._longest[node],
                label_to_token[label],
            )

    def encode(self, word: bytes) -> list[int]:
        """Return the token ids on the unique path whose labels concatenate to `word`.

        The search greedily takes the longest match allowed by the current state and backtracks at dead ends.
        Each prefix has only one path, so each position is reached at most once.
        """
        trie = self._trie
        longest = self._longest
        shorter = self._shorter
        targets = self._targets
        columns = self._columns
        lengths = self._lengths
        path = []
        state = self._start
        position = 0
        end = len(word)
        while position < end:
            node, lookahead = 0, position
            while lookahead < end and (child := trie.get(node << 8 | word[lookahead])):
                node, lookahead = child, lookahead + 1
            token = longest[node]
            while bisect_right(state, columns[token]) % 2:
                token = shorter[token]
                while token < 0:
                    rejected_token = path.pop()
                    position -= lengths[rejected_token]
                    state = targets[path[-1]] if path else self._start
                    token = shorter[rejected_token]
            path.append(token)
            state = targets[token]
            position = position + lengths[token]
        return path

    def decode(self, token_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes. Null lists, null ids and unknown ids produce no bytes."""
        ids = pc.list_flatten(token_lists).fill_null(-1).to_numpy()
        masked_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(self._labels)))
        data, offsets = flatten_binary_array(self._labels.take(masked_ids))
        lengths = pc.list_value_length(token_lists).fill_null(0).to_numpy()
        return build_binary_array(
            np.ascontiguousarray(data), offsets[sizes_to_offsets(lengths)]
        )


def _without_transitions(state: array, start: int, stop: int) -> array:
    """Return a copy of `state` without transitions in columns `start` to `stop - 1`."""
    low = bisect_left(state, start)
    high = bisect_right(state, stop)
    lower_bound = [start] if low % 2 == 0 else []
    upper_bound = [stop] if high % 2 == 0 else []
    return state[:low] + array(state.typecode, lower_bound + upper_bound) + state[high:]
