"""Tests comparing suffix arrays and repeated span removal with brute-force implementations."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from creditlake.llm import repeated_spans as module
from creditlake.llm.batches import sizes_to_offsets
from creditlake.llm.repeated_spans import remove_repeated_spans
from creditlake.llm.stretches import split_segments
from creditlake.llm.suffix_array import build_lcp_array, build_suffix_array
from tests.llm.support import (
    collect_and_assert_passthrough,
    create_documents_df,
    prose,
    brute_force_repeated_spans,
)

BYTE_RUNS_STRATEGY = st.lists(
    st.tuples(st.sampled_from(b"\0\1ab\xff"), st.sampled_from([1, 1, 1, 2, 13])),
    max_size=40,
)


@settings(deadline=None, database=None, max_examples=200)
@given(BYTE_RUNS_STRATEGY, st.integers(1, 3))
def test_suffix_and_lcp_arrays_match_brute_force(runs, repeats):
    text = b"".join(bytes([byte]) * length for byte, length in runs) * repeats
    data = np.frombuffer(text, np.uint8)
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == expected
    expected_lcp = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip(expected, [len(text), *expected])
    ]
    assert build_lcp_array(data, suffix_array).tolist() == expected_lcp


@pytest.mark.parametrize(
    ("window", "anchor_bytes"), [(1, 1), (5, 2), (40, 6), (40, 37), (40, 40)]
)
def test_segments_cover_each_window_once_and_equal_windows_share_anchor(
    window, anchor_bytes
):
    rng = random.Random(window)
    passage = prose(rng, 40).encode()
    texts = [
        prose(rng, 7_000).encode() + passage,
        b"a" * 500,
        passage + b"ab" * 99,
        passage[:window],
    ]
    concatenated = b"".join(texts)
    offsets = sizes_to_offsets(np.array([len(text) for text in texts]))
    segments = split_segments(
        np.frombuffer(concatenated, np.uint8), offsets, window, anchor_bytes
    )

    covered_positions, anchor_by_window = [], {}
    for start, end, anchor in zip(segments.start, segments.end, segments.anchor):
        assert end - start < 3 * window
        for position in range(start, end - window + 1):
            covered_positions.append(position)
            assert (
                anchor_by_window.setdefault(
                    concatenated[position : position + window], anchor
                )
                == anchor
            )
    assert covered_positions == [
        pos
        for start, end in zip(offsets, offsets[1:])
        for pos in range(start, end - window + 1)
    ]


def assert_equals_brute_force(spark, rows, window, **options):
    expected = dict(
        zip(
            rows,
            brute_force_repeated_spans(
                [(text or "").encode() for _, text in rows], window
            ),
        )
    )
    actual = collect_and_assert_passthrough(
        remove_repeated_spans(create_documents_df(spark, rows), window, **options)
    )
    assert len(actual) == len(rows)
    for row in actual:
        assert (list(map(tuple, row.removed_spans)), row.kept) == expected[
            row.doc_id, row.text
        ]
    return expected


def test_span_removal_matches_brute_force_on_edge_cases(spark):
    rng = random.Random(1)
    passage, duplicate_text, split_text, long_text = (
        prose(rng, n_words) for n_words in (90, 80, 90, 30_000)
    )
    window_sized_text = "".join(rng.choices("abcdef", k=400))
    rows = [
        (1, None),
        (2, ""),
        (None, f"{prose(rng, 50)} é{passage}é {prose(rng, 50)}"),
        (None, f"©{passage}è"),
        (3, duplicate_text),
        (3, duplicate_text),
        (3, prose(rng, 100)),
        (4, "x" * 400),
        (5, "y" * 401),
        (6, "abc" * 134 + "a"),
        (7, f"{long_text} {passage} {prose(rng, 200)} {long_text[5_000:5_600]}"),
        (8, split_text),
        (9, prose(rng, 70) + split_text[:250]),
        (10, split_text[250:] + prose(rng, 70)),
        (11, f"1{window_sized_text}1"),
        (12, f"2{window_sized_text}{passage}"),
        (13, f"3{window_sized_text[:399]}3"),
    ]
    expected = assert_equals_brute_force(spark, rows, 400)
    spans = {row[0]: result[0] for row, result in expected.items()}
    assert (spans[4], spans[5], spans[8], spans[11], spans[13]) == (
        [],
        [(0, 401)],
        [],
        [(1, 401)],
        [],
    )


@pytest.mark.usefixtures("many_tasks")
def test_block_size_is_bounded_for_heavily_duplicated_passages_and_rows(
    spark, monkeypatch
):
    original_search_block = module._search_block

    def search_block_with_size_check(block, window):
        assert sum(map(len, block["data"].to_pylist())) < 5_000
        return original_search_block(block, window)

    monkeypatch.setattr(module, "_search_block", search_block_with_size_check)
    rng = random.Random(2)
    passage = prose(rng, 12)
    texts = [
        prose(rng, rng.randint(0, 9)) + passage[rng.randint(0, 30) :] + prose(rng, 6)
        for _ in range(900)
    ]
    texts += [
        "".join(rng.choices("aab", k=rng.randint(1, 9))) * rng.randint(1, 30)
        for _ in range(60)
    ]
    assert_equals_brute_force(
        spark, [*enumerate(texts), *[(-1, prose(rng, 30))] * 500], 36, block_bytes=600
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "abca"), (2, "cd")]], ids=["no rows", "one-byte window"]
)
def test_handles_minimal_inputs(spark, rows):
    assert_equals_brute_force(spark, rows, 1)
