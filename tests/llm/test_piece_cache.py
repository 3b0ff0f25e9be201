"""Tests that cache misses are batched for the `tokenizers` library and cache hits bypass it. Words are synthetic."""

import json
from itertools import product

import pyarrow as pa
from tokenizers import Tokenizer

from creditlake.llm import encoders, recipe
from creditlake.llm.encoders import LibraryEncoder

WORDS = ["".join(letters) for letters in product("aenrst", repeat=4)]


def assert_matches_reference_tokenizer(encoder, tokenizer, text):
    expected = tokenizer.encode(text, add_special_tokens=False).ids
    assert encoder.encode(pa.array([text.encode()])).to_pylist() == [expected]


def test_uncached_words_are_batched_and_encoded_once(library_tokenizer, monkeypatch):
    encoder = LibraryEncoder(recipe.get_tokenizer_path())
    recorded_texts = []
    original_encode_each = encoder._encode_each

    def encode_each_spy(texts):
        texts = list(texts)
        recorded_texts.extend(texts)
        return original_encode_each(texts)

    monkeypatch.setattr(encoder, "_encode_each", encode_each_spy)
    for count in (300, 310, len(WORDS), len(WORDS)):
        assert_matches_reference_tokenizer(
            encoder, library_tokenizer, " ".join(WORDS[:count])
        )
    assert sorted(" ".join(recorded_texts).split()) == WORDS
    assert len(recorded_texts) < len(WORDS) / 50


def test_cache_handles_hash_collisions_and_overflow(library_tokenizer, monkeypatch):
    monkeypatch.setattr("xxhash.xxh32_intdigest", lambda piece: piece[-1] % 3)
    monkeypatch.setattr(encoders, "CACHE_BYTES", 4_000)
    encoder = LibraryEncoder(recipe.get_tokenizer_path())
    for start in (0, 50, 100, 25, 0):
        assert_matches_reference_tokenizer(
            encoder, library_tokenizer, " ".join(WORDS[start : start + 100])
        )


def test_matches_reference_when_vocabulary_has_no_space_token(tmp_path):
    with open(recipe.get_tokenizer_path(), encoding="utf-8") as file:
        config = json.load(file)
    config["added_tokens"] = []
    config["model"] |= {"vocab": {"a": 0, "b": 1}, "merges": []}
    path = tmp_path / "two_letters.json"
    path.write_text(json.dumps(config))
    assert_matches_reference_tokenizer(
        LibraryEncoder(str(path)), Tokenizer.from_file(str(path)), "a ab c ba ab"
    )
