"""Tests that length-limited Huffman codes are optimal and token files round-trip losslessly."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from creditlake.llm import recipe
from creditlake.llm.encoders import LibraryEncoder
from creditlake.llm.huffman import HuffmanCode, compute_code_lengths
from creditlake.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from tests.llm.support import create_documents_df, prose


@pytest.mark.parametrize("limit", [3, 4, 5])
@pytest.mark.parametrize(
    "counts",
    [[1, 1, 2, 3, 5, 8], [1, 10, 100, 1000, 10**4, 10**12], [4] * 5, [9, 1], [7]],
)
def test_code_lengths_are_optimal_within_limit(counts, limit):
    lengths = compute_code_lengths(np.array([0, *counts]), limit).tolist()
    feasible_lengths = [
        code
        for code in product(range(1, limit + 1), repeat=len(counts))
        if sum(2.0**-n for n in code) <= 1
    ]
    assert lengths[0] == 0 and tuple(lengths[1:]) in feasible_lengths
    assert np.dot(lengths[1:], counts) == min(
        np.dot(code, counts) for code in feasible_lengths
    )


def test_codes_are_canonical():
    bits, checkpoints = HuffmanCode(np.array([3, 1, 0, 3, 2]), checkpoint_ids=2).encode(
        np.array([0, 1, 3, 4, 1])
    )
    assert (bits, checkpoints.tolist()) == (
        bytes([0b110_0_111_1, 0b0_0_000000]),
        [0, 4, 9],
    )


def test_rejects_infeasible_length_limit_and_id_without_code():
    with pytest.raises(ValueError, match="5 different ids"):
        compute_code_lengths(np.ones(5, int), 2)
    with pytest.raises(ValueError, match="no code"):
        HuffmanCode(np.array([1, 0]), 8).encode(np.array([1]))


@pytest.mark.parametrize(("symbols", "limit"), [(1, 1), (2, 1), (40, 6), (40, 24)])
def test_decodes_arbitrary_ranges_from_checkpoints(symbols, limit):
    ids = np.random.default_rng(symbols).integers(symbols, size=1_000)
    code = HuffmanCode(
        compute_code_lengths(2 ** np.arange(symbols), limit), checkpoint_ids=16
    )
    bits, checkpoints = code.encode(ids)
    for start, stop in [(0, 1_000), (0, 1), (15, 17), (32, 48), (999, 1_000)]:
        assert (
            code.decode(bits, checkpoints, start, stop).tolist()
            == ids[start:stop].tolist()
        )


@pytest.fixture(scope="module")
def encoder():
    return LibraryEncoder(recipe.get_tokenizer_path())


@pytest.mark.usefixtures("many_tasks")
def test_files_store_contiguous_token_stream_ordered_by_doc_id(
    spark, tmp_path, encoder, library_tokenizer
):
    rng = random.Random(9)
    path = str(tmp_path / "tokens")
    rows = [
        (None, "no id!"),
        (-5, None),
        (0, ""),
        (1, "twice"),
        (1, "twice"),
        (2, prose(rng, 30_000)),
    ]
    rows += [(i, prose(rng, rng.randint(1, 60))) for i in range(3, 200)]
    write_token_files(
        create_documents_df(spark, rng.sample(rows, len(rows))),
        path,
        encoder,
        end_id=0,
        block_text_bytes=2_000,
    )

    stream, expected = [], []
    for doc_id, text in rows:
        ids = [*library_tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.append((doc_id, len(stream), ids))
        stream += ids
    assert (
        list(map(tuple, read_token_files(spark, path).orderBy("start").collect()))
        == expected
    )

    range_rows = (
        read_token_range(spark, path, len(stream) - 20_001, len(stream) - 3)
        .orderBy("start")
        .collect()
    )
    assert (
        len(range_rows) > 1
        and [token for row in range_rows for token in row.token_ids]
        == stream[-20_001:-3]
    )
    files = sorted((tmp_path / "tokens" / "blocks").glob("*/*.parquet"))
    blocks = pa.concat_tables(pq.ParquetFile(file).read() for file in files).to_pydict()
    assert len(files) > 1 and blocks["start"] == sorted(blocks["start"])
    assert sum(map(len, blocks["bits"])) < len(stream)


def test_read_fails_on_corrupted_block(spark, tmp_path, encoder):
    write_token_files(
        create_documents_df(spark, [(1, "a few different words")]),
        str(tmp_path / "tokens"),
        encoder,
        end_id=0,
    )
    (file,) = (tmp_path / "tokens" / "blocks").glob("*/*.parquet")
    block = pq.ParquetFile(file).read()
    # Simulate corruption by replacing the encoded bits.
    corrupted_block = block.set_column(
        block.column_names.index("bits"), "bits", pa.array([b"\0\0"])
    )
    pq.write_table(corrupted_block, file.with_name("damaged.parquet"))
    with pytest.raises(Exception, match="is damaged"):
        read_token_files(spark, str(tmp_path / "tokens")).collect()


def test_empty_input_produces_readable_files(spark, tmp_path, encoder):
    write_token_files(
        create_documents_df(spark, []), str(tmp_path / "tokens"), encoder, end_id=0
    )
    assert read_token_files(spark, str(tmp_path / "tokens")).isEmpty()
