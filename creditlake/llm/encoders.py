"""Encode batches of texts to token ids within a task, using the BPE automaton or the `tokenizers` library."""

import json
import os
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import batched
from pathlib import Path
from string import ascii_letters, punctuation
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from tokenizers import Regex, Tokenizer, pre_tokenizers

from creditlake.llm.batches import (
    build_binary_array,
    flatten_binary_array,
    build_list_array,
)
from creditlake.llm.bpe_automaton import TokenAutomaton

# Byte-level pre-tokenization pattern: splits a text into words before BPE merges are applied.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Bytes that map to their own code point in a byte-level vocabulary file. The rest map to U+0100 onwards, in order.
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# The UTF-8 lead byte of every whitespace character.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"

# Below this code point, all Unicode versions classify letters and numbers identically.
_END_OF_LATIN = "ɐ"

# Matches a piece with one leading space, no other spaces and no trailing whitespace.
# Concatenating such pieces does not change their token ids.
_SPACE_PREFIXED_PIECE_PATTERN = r"^ [^ ]*[!-~]$"
_JOINED_PIECES = 128

CACHE_BYTES = 48 << 20


class Encoder(Protocol):
    vocabulary_size: int

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text in a binary array. Invalid UTF-8 is replaced with U+FFFD."""


class AutomatonEncoder:
    """Encoder that compiles a byte-level BPE `tokenizer.json` into a `TokenAutomaton`.

    Token ids match those of the `tokenizers` library without truncation, padding or added special tokens. As
    in the library, a special token that appears literally in a text is encoded as its own id.
    """

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if (
            model["type"] != "BPE"
            or any(map(model.get, unsupported_options))
            or not _is_plain_byte_level(config)
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocabulary = model["vocab"]
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self.vocabulary_size = 1 + max(*vocabulary.values(), *self._added.values())

        remapped_bytes = [byte for byte in range(256) if byte not in _VISIBLE_BYTES]
        char_to_byte = dict(enumerate(remapped_bytes, 0x100))
        labels = [b""] * self.vocabulary_size
        for token, token_id in (vocabulary | self._added).items():
            is_added = token in self._added
            labels[token_id] = (
                token.encode()
                if is_added
                else token.translate(char_to_byte).encode("latin-1")
            )
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        self.automaton = TokenAutomaton(labels, merges)

        longest_first = sorted(self._added, key=len, reverse=True)
        self._around_added = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        self._latin_words = regex.compile(WORD_PATTERN)
        self._any_words = pre_tokenizers.Split(Regex(WORD_PATTERN), "isolated")
        self._pieces = _PieceCache(self._added)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self._pieces.encode(
            texts,
            lambda pieces: _pack_token_ids(
                map(self._encode_piece, _decode_texts(pieces))
            ),
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text. Invalid UTF-8 is replaced with U+FFFD."""
        decoded = self.automaton.decode(ids)
        try:
            return decoded.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in decoded.to_pylist()],
                pa.string(),
            )

    def _encode_piece(self, piece: str) -> list[int]:
        ids = []
        for part in self._around_added.split(piece):
            if part in self._added:
                ids.append(self._added[part])
            elif part:
                for word in self._words(part):
                    ids += self.automaton.encode(word.encode())
        return ids

    def _words(self, text: str) -> list[str]:
        """Split a text into words.

        Non-Latin text uses the slower `tokenizers` pre-tokenizer, because its Unicode tables determine the ids.
        """
        if max(text) < _END_OF_LATIN:
            return self._latin_words.findall(text)
        return [word for word, _ in self._any_words.pre_tokenize_str(text)]


class LibraryEncoder:
    """Encoder for any `tokenizer.json`, using `tokenizers` without truncation, padding or added special tokens."""

    def __init__(self, path: str):
        config_json = Path(path).read_text(encoding="utf-8")
        self._tokenizer = Tokenizer.from_str(config_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        self._pieces = (
            _PieceCache(added_tokens)
            if _is_plain_byte_level(json.loads(config_json))
            else None
        )
        vocabulary = self._tokenizer.get_vocab()
        self.vocabulary_size = 1 + max(vocabulary.values())
        self._starts_with_space = np.zeros(self.vocabulary_size, bool)
        base_vocab = self._tokenizer.get_vocab(with_added_tokens=False).items()
        self._starts_with_space[
            [token_id for token, token_id in base_vocab if token.startswith("Ġ")]
        ] = True

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._pieces is not None:
            return self._pieces.encode(texts, self._encode_pieces)
        return pa.array(self._encode_each(_decode_texts(texts)), pa.list_(pa.int32()))

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        is_prefixed = pc.match_substring_regex(
            pieces, _SPACE_PREFIXED_PIECE_PATTERN
        ).to_numpy(zero_copy_only=False)
        other_ids = _pack_token_ids(
            self._encode_each(_decode_texts(pieces.filter(~is_prefixed)))
        )
        ids = pa.concat_arrays(
            [other_ids, self._encode_joined(pieces.filter(is_prefixed))]
        )
        return ids.take(
            np.where(
                is_prefixed,
                len(other_ids) + np.cumsum(is_prefixed),
                np.cumsum(~is_prefixed),
            )
            - 1
        )

    def _encode_joined(self, pieces: pa.Array) -> pa.Array:
        """Concatenate and encode space-prefixed pieces, then split the ids, to amortise per-text library overhead."""
        data, offsets = flatten_binary_array(pieces)
        joined = build_binary_array(
            data, np.append(offsets[:-1:_JOINED_PIECES], len(data))
        )
        id_bytes, _ = flatten_binary_array(
            _pack_token_ids(self._encode_each(_decode_texts(joined)))
        )
        starts = np.flatnonzero(self._starts_with_space[id_bytes.view(np.int32)])
        # If the vocabulary does not cover every byte, an unknown token may absorb a space. Encode each piece instead.
        if len(starts) != len(pieces):
            return _pack_token_ids(self._encode_each(_decode_texts(pieces)))
        return build_binary_array(id_bytes, np.append(4 * starts, len(id_bytes)))

    def _encode_each(self, texts: Iterable[str]) -> Iterator[list[int]]:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for batch in batched(texts, 512):
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield encoding.ids


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether the tokenizer just encodes each added token and each `WORD_PATTERN` word independently."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config["model"].get("dropout")
        and not any(
            " " in token["content"]
            or token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            for token in config["added_tokens"]
        )
    )


def _decode_texts(texts: pa.Array) -> Iterator[str]:
    return (
        text.decode(errors="replace") for text in texts.to_numpy(zero_copy_only=False)
    )


def _pack_token_ids(id_lists: Iterable[list[int]]) -> pa.Array:
    """Pack each list of token ids into a binary value of 32-bit integers."""
    return pa.array([array("i", ids).tobytes() for ids in id_lists], pa.large_binary())


class _GrowableBinaryArray:
    """Binary array that supports appends without copying the existing values each time."""

    def __init__(self):
        self.count = 0
        self._data = np.zeros(0, np.uint8)
        self._offsets = np.zeros(1, np.int64)

    @property
    def nbytes(self) -> int:
        return int(self._offsets[self.count]) + 8 * self.count

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.large_binary(), self.count, buffers).take(
            indices
        )

    def extend(self, values: pa.Array) -> None:
        (data, offsets), end = flatten_binary_array(values), self._offsets[self.count]
        self._data = self._written(self._data, end, data)
        self._offsets = self._written(self._offsets, self.count + 1, end + offsets[1:])
        self.count += len(values)

    @staticmethod
    def _written(buffer: np.ndarray, start: int, values: np.ndarray) -> np.ndarray:
        if start + len(values) >= len(buffer):
            return np.concatenate(
                [buffer[:start], values, np.zeros(start // 4, buffer.dtype)]
            )
        buffer[start : start + len(values)] = values
        return buffer


class _PieceCache:
    """Splits texts into pieces at guaranteed word boundaries and caches the token ids of each distinct piece."""

    def __init__(self, added_tokens: Iterable[str]):
        self._pieces = _GrowableBinaryArray()
        self._ids = _GrowableBinaryArray()
        # Sorted, with one uint64 per entry: the piece hash in the high 32 bits and its cache slot in the low 32.
        self._index = np.zeros(0, np.uint64)
        self._is_solid = ~_build_byte_mask(_WHITESPACE_LEAD_BYTES)
        self._is_letter = _build_byte_mask(ascii_letters.encode())
        self._ends_a_word = _build_byte_mask(
            f"{punctuation}\n".encode()
        ) & ~_build_byte_mask("".join(added_tokens).encode())

    def encode(
        self, texts: pa.Array, encode_pieces: Callable[[pa.Array], pa.Array]
    ) -> pa.ListArray:
        """Return the token ids of each text. `encode_pieces` computes the packed ids for cache misses."""
        data, text_offsets = flatten_binary_array(texts)
        splits = np.zeros(len(data) + 1, bool)
        splits[self._lone_spaces(data)] = splits[self._marks_after_letters(data)] = (
            splits[text_offsets]
        ) = True
        piece_offsets = np.flatnonzero(splits)
        pieces = build_binary_array(data, piece_offsets).dictionary_encode()

        slots = self._entries(pieces.dictionary, encode_pieces)
        id_bytes, id_offsets = flatten_binary_array(
            self._ids.take(slots).take(pieces.indices)
        )
        return build_list_array(
            id_bytes.view(np.int32),
            id_offsets[np.searchsorted(piece_offsets, text_offsets)] // 4,
        )

    def _entries(
        self, pieces: pa.Array, encode_pieces: Callable[[pa.Array], pa.Array]
    ) -> np.ndarray:
        """Return the cache slot of each of the distinct `pieces`, encoding and inserting any that are missing."""
        # Evict the newest entries when the cache is full, since frequent pieces tend to be cached early.
        while self._pieces.nbytes + self._ids.nbytes > CACHE_BYTES:
            self._pieces.count = self._ids.count = self._pieces.count * 3 // 4
            self._index = self._index[
                self._index.astype(np.uint32) < self._pieces.count
            ]

        hashes = (
            np.fromiter(
                map(xxhash.xxh32_intdigest, pieces.to_numpy(zero_copy_only=False)),
                np.uint64,
            )
            << 32
        )
        slots = self._find(pieces, hashes)
        miss_indices = np.flatnonzero(slots < 0)
        slots[miss_indices] = self._pieces.count + np.arange(len(miss_indices))

        missing_pieces = pieces.take(miss_indices)
        self._ids.extend(encode_pieces(missing_pieces))
        self._pieces.extend(missing_pieces)
        new_entries = np.sort(
            hashes[miss_indices] | slots[miss_indices].astype(np.uint64)
        )
        self._index = np.insert(
            self._index, np.searchsorted(self._index, new_entries), new_entries
        )
        return slots

    def _find(self, pieces: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Return each piece's cache slot, or -1 on a miss. Hash collisions are resolved by comparing bytes."""
        slots = np.full(len(pieces), -1)
        pending = np.argsort(hashes)
        cursor = np.searchsorted(self._index, hashes[pending])
        stop = np.searchsorted(self._index, hashes[pending] | 0xFFFFFFFF, "right")
        while (is_active := cursor < stop).any():
            pending = pending[is_active]
            cursor = cursor[is_active]
            stop = stop[is_active]
            candidate_slots = self._index[cursor].astype(np.uint32)
            is_match = pc.equal(
                self._pieces.take(candidate_slots), pieces.take(pending)
            ).to_numpy(zero_copy_only=False)
            slots[pending[is_match]] = candidate_slots[is_match]
            cursor += 1
        return slots

    def _lone_spaces(self, data: np.ndarray) -> np.ndarray:
        """Return the offsets of spaces with no adjacent whitespace.

        Longer whitespace runs are unsafe to split, because they form a single word if a special token follows.
        """
        spaces = np.flatnonzero(data[3:-1] == ord(" ")) + 3
        after_multibyte_space = (data[spaces - 2] == 0xC2) | (
            (data[spaces - 3] >= 0xE1) & (data[spaces - 3] <= 0xE3)
        )
        return spaces[
            self._is_solid[data[spaces + 1]]
            & self._is_solid[data[spaces - 1]]
            & ~after_multibyte_space
        ]

    def _marks_after_letters(self, data: np.ndarray) -> np.ndarray:
        delimiter_offsets = np.flatnonzero(self._ends_a_word[data[1:]]) + 1
        return delimiter_offsets[self._is_letter[data[delimiter_offsets - 1]]]


def _build_byte_mask(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))
