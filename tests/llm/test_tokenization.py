"""Tests comparing the BPE automaton's token ids with naive merging and the `tokenizers` library."""

import json
import os
import random
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from creditlake.llm import encoders, recipe
from creditlake.llm.bpe_automaton import TokenAutomaton
from creditlake.llm.encoders import AutomatonEncoder, LibraryEncoder
from creditlake.llm.tokenization import BytePairCodec
from tests.llm.support import collect_and_assert_passthrough, create_documents_df, prose
from tests.support import assert_rows, get_physical_plan

FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\r\n",
    "\xa0",
    "\x85",
    "　",
    " ",
    "\x1c",
    "\0",
    "'s",
    "'ll",
    "'",
]
FRAGMENTS += [
    "a",
    "the",
    "É",
    "12",
    "٣",
    "!",
    "—",
    "中文",
    "😀",
    "՘",
    "\U00011de0",
    "<|endoftext|>",
    "<|end",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=25
).map("".join)


def apply_bpe_merges(word, merges):
    ids = list(word)
    for left, right, merged in merges:
        position = 0
        while position < len(ids) - 1:
            if ids[position : position + 2] == [left, right]:
                ids[position : position + 2] = [merged]
            position += 1
    return ids


@pytest.mark.parametrize("seed", range(25))
def test_automaton_matches_sequential_bpe_merges(seed):
    rng = random.Random(seed)
    vocab = [bytes([byte]) for byte in range(256)]
    merges = []
    for _ in range(rng.randint(1, 25)):
        left, right = rng.choices([*b"abab", *range(256, len(vocab))], k=2)
        if vocab[left] + vocab[right] not in vocab:
            merges.append((left, right, len(vocab)))
            vocab.append(vocab[left] + vocab[right])
    automaton = TokenAutomaton(vocab, merges)
    for word in (
        bytes(letters)
        for length in range(10)
        for letters in product(b"ab", repeat=length)
    ):
        assert automaton.encode(word) == apply_bpe_merges(word, merges)


@pytest.fixture(scope="module", params=[AutomatonEncoder, LibraryEncoder])
def encoder(request):
    return request.param(recipe.get_tokenizer_path())


def encode_texts(encoder, texts):
    return encoder.encode(
        pa.array([text.encode() for text in texts], pa.binary())
    ).to_pylist()


def encode_with_reference_tokenizer(tokenizer, texts):
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


@settings(deadline=None, database=None, max_examples=300)
@given(texts=st.lists(TEXT_STRATEGY, max_size=4))
def test_piecewise_encoding_matches_reference_on_full_texts(
    encoder, library_tokenizer, texts
):
    assert encode_texts(encoder, texts) == encode_with_reference_tokenizer(
        library_tokenizer, texts
    )


def test_encodes_random_tokens_and_long_runs_with_cache_overflow(
    encoder, library_tokenizer, monkeypatch
):
    monkeypatch.setattr(encoders, "CACHE_BYTES", 50_000)
    shuffled_ids = random.Random(6).sample(range(50_257), 50_257)
    texts = [
        library_tokenizer.decode(shuffled_ids),
        *(pattern * 5_001 for pattern in ("a", " ", "-", "0", "\n", "ab", "=-")),
    ]
    for _run in range(2):
        assert encode_texts(encoder, texts) == encode_with_reference_tokenizer(
            library_tokenizer, texts
        )


def test_unsupported_tokenizers_require_library_encoder(tmp_path):
    word_bpe_path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        AutomatonEncoder(word_bpe_path)
    texts = ["Some  Words here", ""]
    assert encode_texts(
        LibraryEncoder(word_bpe_path), texts
    ) == encode_with_reference_tokenizer(Tokenizer.from_file(word_bpe_path), texts)

    with open(recipe.get_tokenizer_path(), encoding="utf-8") as file:
        config = json.load(file)
    config["model"]["merges"].reverse()
    (tmp_path / "reversed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="two that exist already"):
        AutomatonEncoder(str(tmp_path / "reversed.json"))


@pytest.fixture(scope="module")
def codec(spark):
    return BytePairCodec(spark, recipe.get_tokenizer_path())


def test_codec_round_trips_in_one_pass_without_shuffle(spark, codec, library_tokenizer):
    rows = [
        (1, None),
        (2, ""),
        (None, "".join(FRAGMENTS)),
        (3, prose(random.Random(7), 50_000)),
        (4, "a"),
        (4, "a"),
    ]
    decoded_df = codec.decode(codec.encode(create_documents_df(spark, rows)))
    actual = collect_and_assert_passthrough(decoded_df)
    assert [row[:2] for row in actual] == rows
    assert [row.token_ids for row in actual] == encode_with_reference_tokenizer(
        library_tokenizer, [text or "" for _, text in rows]
    )
    assert all(row.decoded == (row.text or "") for row in actual)
    assert get_physical_plan(decoded_df).count(
        "encode_texts"
    ) == 1 and "Exchange" not in get_physical_plan(decoded_df)
    assert codec.round_trip(create_documents_df(spark, rows)).collect() == actual
    assert codec.decode(codec.encode(create_documents_df(spark, []))).isEmpty()


def test_decoding_arbitrary_ids_matches_reference(spark, codec, library_tokenizer):
    rng = random.Random(8)
    id_lists = [
        [],
        [50_256, 60_000],
        *([rng.randrange(300) for _ in range(9)] for _ in range(50)),
    ]
    df = spark.createDataFrame(
        [(ids,) for ids in [*id_lists, None, [None, -1, 64]]], "token_ids array<int>"
    )
    expected = [
        (ids, library_tokenizer.decode(ids, skip_special_tokens=False))
        for ids in id_lists
    ]
    assert_rows(codec.decode(df), [*expected, (None, ""), ([None, -1, 64], "a")])
