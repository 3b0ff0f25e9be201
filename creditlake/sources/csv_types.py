"""Infer CSV column types from all values while parsing the CSV only once.

Each batch of parsed fields is dictionary-encoded, profiled and staged as one Arrow block. Once all blocks are
staged, they are read back and cast to the inferred types. Both steps process only the distinct values of a batch.
"""

import re
import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from decimal import Decimal
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode_outer

from creditlake.functions.csv_text import NULL_MARKERS

# Like `task_io`, this module is pickled by value so that it ships to executors with the tasks that use it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TYPES = ("long", "double", "string")
_LONG, _DOUBLE, _STRING = range(len(_TYPES))
_INTEGER = r"^[+-]?\d+$"
_NUMBER = r"^[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|(?i:inf|infinity))$"

_QUOTED_FIELD = re.compile(rb'"(?<![^,\n]")(?:[^"]++|"")*+"(?=[,\n])')
_BLOCK_TEXT_BYTES = 4 << 20

# For large, already compressed values. By default, Parquet buffers 100 rows before checking the page size.
LARGE_VALUE_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": False,
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}


class Blocks(NamedTuple):
    """Staged `rows`, one per Arrow `block`, and the maximum type `widths` across them, keyed by column position."""

    rows: DataFrame
    widths: dict[int, int]

    def union(self, other: "Blocks") -> "Blocks":
        max_widths = {
            index: max(width, self.widths.get(index, width))
            for index, width in other.widths.items()
        }
        return Blocks(self.rows.union(other.rows), self.widths | max_widths)


def stage_fields(
    fields: DataFrame, columns_to_infer: Sequence[str], staging_dir: str
) -> Blocks:
    """Stage string columns as blocks in a new directory and compute the type `widths` of `columns_to_infer`."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded = pa.record_batch(
                [column.dictionary_encode() for column in batch.columns],
                batch.schema.names,
            )
            yield pa.RecordBatch.from_pylist([_block(encoded, columns_to_infer)])

    blocks_df = _materialize_blocks(
        fields.mapInArrow(encode_batches, "widths array<long>, block binary"),
        staging_dir,
    )
    return Blocks(blocks_df.select("block"), _max_type_widths(blocks_df))


def stage_chunks(
    df: DataFrame,
    read_texts: Callable[..., Iterator[bytes]],
    header: Mapping[str, str],
    staging_dir: str,
) -> tuple[Blocks, DataFrame | None]:
    """Parse CSV chunks directly into columns and stage them as blocks, like `stage_fields`.

    `read_texts` yields chunk contents from batches of `df`, and `header` maps column names to CSV header names.
    Also returns a DataFrame with the `text` of chunks skipped as irregular, or None if there are none. A chunk is
    irregular if it has a mismatched header, ragged or oversized records, stray quotes, a NUL or an unquoted CR.
    """
    schema = pa.schema(
        {"widths": pa.list_(pa.int64()), "block": pa.binary(), "text": pa.binary()}
    )
    names = list(header)
    header_names = list(header.values())

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for text in read_texts(batches):
            if (table := _parse_chunk(text, header_names)) is None:
                yield pa.RecordBatch.from_pylist([{"text": text}], schema)
            else:
                for encoded in filter(len, table.rename_columns(names).to_batches()):
                    yield pa.RecordBatch.from_pylist([_block(encoded, names)], schema)

    parsed_df = _materialize_blocks(
        df.mapInArrow(parse, "widths array<long>, block binary, text binary"),
        staging_dir,
    )
    max_widths = _max_type_widths(parsed_df)
    irregular_df = parsed_df.select("text").dropna() if None in max_widths else None
    max_widths.pop(None, None)
    return (
        Blocks(parsed_df.filter(col("widths").isNotNull()).select("block"), max_widths),
        irregular_df,
    )


def with_inferred_types(
    blocks: Blocks, columns: Sequence[str], columns_to_infer: Sequence[str]
) -> DataFrame:
    """Decode `columns` from the blocks, casting `columns_to_infer` to the narrowest of long, double and string that fits.

    Null markers become null. Integer columns containing nulls and all-null columns become double. Dates
    remain strings. The blocks' staging directories must exist while the DataFrame is in use.
    """
    types = {
        name: _TYPES[blocks.widths.get(index, _DOUBLE)]
        for index, name in enumerate(columns_to_infer)
    }
    schema = ", ".join(f"{name} {types.get(name, 'string')}" for name in columns)
    return blocks.rows.mapInArrow(
        lambda batches: _typed_batches(batches, types), schema
    )


def _parse_chunk(text: bytes, header_names: list[str]) -> pa.Table | None:
    """Parse a chunk into dictionary-encoded strings. Return None for irregular chunks, where CSV parsers disagree."""
    has_quotes = b'"' in text
    unquoted = _QUOTED_FIELD.sub(b"", text) if has_quotes else text
    if b'"' in unquoted or b"\r" in unquoted or b"\0" in text:
        return None
    try:
        table = csv.read_csv(
            pa.BufferReader(text),
            csv.ReadOptions(use_threads=False, block_size=_BLOCK_TEXT_BYTES),
            csv.ParseOptions(newlines_in_values=has_quotes),
            csv.ConvertOptions(
                column_types=dict.fromkeys(
                    header_names, pa.dictionary(pa.int32(), pa.string())
                )
            ),
        )
    except pa.ArrowInvalid:
        return None
    return table if table.column_names == header_names else None


def _block(encoded: pa.RecordBatch, names: Sequence[str]) -> dict:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="lz4", use_threads=False)
    with pa.ipc.new_stream(sink, encoded.schema, options=options) as writer:
        writer.write(encoded)
    return {
        "widths": [_infer_type_width(encoded[name]) for name in names],
        "block": sink.getvalue().to_pybytes(),
    }


def _materialize_blocks(blocks_df: DataFrame, staging_dir: str) -> DataFrame:
    blocks_df.write.options(**LARGE_VALUE_WRITE_OPTIONS).parquet(staging_dir)
    return blocks_df.sparkSession.read.schema(blocks_df.schema).parquet(staging_dir)


def _max_type_widths(blocks_df: DataFrame) -> dict:
    """Return the maximum type width per column position. Irregular chunks have no `widths` and add a None key."""
    return dict(
        blocks_df.select(posexplode_outer("widths")).groupBy("pos").max("col").collect()
    )


def _markers_to_null(values: pa.Array) -> pa.Array:
    return pc.if_else(
        pc.is_in(values, pa.array(NULL_MARKERS, values.type)), None, values
    )


def _infer_type_width(column: pa.DictionaryArray) -> int:
    values = _markers_to_null(column.dictionary)
    if not column.null_count and _all_integers(values[:1]) and _all_integers(values):
        overflow_candidates = values.filter(
            pc.greater(pc.binary_length(values), 18)
        ).to_pylist()
        return (
            _LONG
            if all(
                -(2**63) <= Decimal(digits) < 2**63 for digits in overflow_candidates
            )
            else _DOUBLE
        )
    return _STRING if pc.match_substring_regex(values, _NUMBER).false_count else _DOUBLE


def _all_integers(values: pa.Array) -> bool:
    return pc.match_substring_regex(values, _INTEGER).true_count == len(values)


def _typed_batches(
    batches: Iterator[pa.RecordBatch], types: Mapping[str, str]
) -> Iterator[pa.RecordBatch]:
    for block in (block for batch in batches for block in batch["block"]):
        encoded = pa.ipc.open_stream(block.as_buffer()).read_next_batch()
        yield pa.record_batch(
            {
                name: _decode_column(encoded[name], types.get(name))
                for name in encoded.schema.names
            }
        )


def _decode_column(column: pa.DictionaryArray, data_type: str | None) -> pa.Array:
    values = (
        column.dictionary if data_type is None else _markers_to_null(column.dictionary)
    )
    if data_type in ("long", "double"):
        values = pc.ascii_ltrim(values, "+").cast(
            pa.int64() if data_type == "long" else pa.float64()
        )
    return values.take(column.indices)
