"""Read and write a corpus as a single Huffman-coded stream of token ids, in ascending document id order.

    <path>/blocks/part=NNNNNN/   the stream, ordered by part, as blocks of whole documents
    <path>/code/                 one header row: code length per token id, checkpoint interval, block schema

Each block can be decoded independently given the Huffman code. It stores its `start` offset in the stream, its
`size` in tokens, the `doc_ids` and `doc_sizes` of its documents, the encoded `bits`, the bit offsets of its
`checkpoints`, and the `crc32` of its token ids. Blocks are rows of uncompressed Parquet, which lets Spark commit
them safely to any storage system and skip to an offset using Parquet statistics. The header is written last, so
an incomplete write cannot be read.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from creditlake.functions.columns import column
from creditlake.llm.batches import (
    build_binary_array,
    broadcast_model,
    build_list_array,
    sizes_to_offsets,
    slice_texts_by_bytes,
)
from creditlake.llm.encoders import Encoder
from creditlake.llm.huffman import HuffmanCode, compute_code_lengths
from creditlake.llm.rows import text_bytes
from creditlake.operators.joins import lookup
from creditlake.storage import checkpoint_dataframe, temporary_tables

BLOCK_TEXT_BYTES = 2 << 20


def write_token_files(
    docs: DataFrame,
    path: str,
    encoder: Encoder,
    end_id: int,
    max_code_length: int = 18,
    checkpoint_interval: int = 256,
    block_text_bytes: int = BLOCK_TEXT_BYTES,
    id_column: str = "doc_id",
    text: str = "text",
) -> None:
    """Tokenize each text once, append `end_id` to it, and write the stream to a new directory.

    All blocks share one Huffman code, built from corpus-wide token counts. A null or empty text is encoded as
    just `end_id`. Null document ids sort first, ties on id are broken by text hash, and duplicate rows are
    all written. Empty input produces a readable directory with no blocks.
    """
    spark = docs.sparkSession
    num_symbols = max(encoder.vocabulary_size, end_id + 1)
    token_dtype = np.min_scalar_type(num_symbols - 1)
    texts = docs.select(
        column(id_column).alias("doc_id"), text_bytes(text).alias("data")
    )
    sort_keys = "doc_id", xxhash64("data")
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    with temporary_tables(spark) as materialise:
        uncompressed = materialise(
            _build_uncompressed_blocks(
                sorted_texts,
                broadcast_model(spark, encoder),
                end_id,
                token_dtype,
                block_text_bytes,
            )
        )
        code_lengths = compute_code_lengths(
            _count_token_ids(uncompressed, num_symbols, token_dtype), max_code_length
        )
        compressed = _compress_blocks(
            _with_stream_offsets(uncompressed),
            HuffmanCode(code_lengths, checkpoint_interval),
            token_dtype,
        )
        partitioned = compressed.repartition("part").sortWithinPartitions(
            "part", "start"
        )
        partitioned.write.partitionBy("part").parquet(
            f"{path}/blocks", compression="none"
        )
    header = {
        "lengths": code_lengths.tobytes(),
        "checkpoint_ids": checkpoint_interval,
        "block_schema": compressed.schema.toDDL(),
    }
    header_df = spark.range(1, numPartitions=1).select(
        *(lit(value).alias(name) for name, value in header.items())
    )
    header_df.write.parquet(f"{path}/code")


def _build_uncompressed_blocks(
    texts: DataFrame,
    encoder: Broadcast[Encoder],
    end_id: int,
    token_dtype: np.dtype,
    block_text_bytes: int,
) -> DataFrame:
    """Tokenize texts into blocks of fixed-width token ids, with each block's `start` relative to its `part`."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = f"{TaskContext.get().partitionId():06d}"
        start = 0
        for batch in batches:
            for chunk in slice_texts_by_bytes(batch["data"], block_text_bytes):
                token_lists = encoder.value.encode(batch["data"][chunk])
                offsets = token_lists.offsets.to_numpy()
                ids = np.insert(token_lists.values.to_numpy(), offsets[1:], end_id)
                single_list_offsets = np.array([0, len(token_lists)])
                yield pa.record_batch(
                    {
                        "part": [partition_id],
                        "start": [start],
                        "size": [len(ids)],
                        "doc_ids": build_list_array(
                            batch["doc_id"][chunk], single_list_offsets
                        ),
                        "doc_sizes": build_list_array(
                            np.diff(offsets) + 1, single_list_offsets
                        ),
                        "ids": [ids.astype(token_dtype).tobytes()],
                    }
                )
                start += len(ids)

    doc_fields_ddl = f"doc_ids array<{texts.schema['doc_id'].dataType.simpleString()}>, doc_sizes array<int>"
    return texts.mapInArrow(
        tokenize, f"part string, start long, size long, {doc_fields_ddl}, ids binary"
    )


def _count_token_ids(
    blocks: DataFrame, num_symbols: int, token_dtype: np.dtype
) -> np.ndarray:
    """Count the occurrences of each token id. Each task emits, and the driver collects, one count per id."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_symbols, np.int64)
        for batch in batches:
            for block in batch["ids"]:
                counts += np.bincount(
                    np.frombuffer(block.as_buffer(), token_dtype), minlength=num_symbols
                )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    partial_counts = blocks.select("ids").mapInArrow(
        count_partition, "id long, uses long"
    )
    token_counts = (
        partial_counts.groupBy("id").agg(F.sum("uses").alias("uses")).toArrow()
    )
    totals = np.zeros(num_symbols, np.int64)
    totals[token_counts["id"].to_numpy()] = token_counts["uses"].to_numpy()
    return totals


def _with_stream_offsets(blocks: DataFrame) -> DataFrame:
    """Convert `start` to a global stream offset. The unpartitioned window processes only one row per part."""
    part_sizes = blocks.groupBy("part").agg(F.sum("size").alias("size"))
    part_offset = (F.sum("size").over(Window.orderBy("part")) - col("size")).alias(
        "earlier"
    )
    with_offsets = lookup(
        blocks, checkpoint_dataframe(part_sizes.select("part", part_offset)), ["part"]
    )
    return with_offsets.withColumn("start", col("start") + col("earlier")).drop(
        "earlier"
    )


def _compress_blocks(
    blocks: DataFrame, code: HuffmanCode, token_dtype: np.dtype
) -> DataFrame:
    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_single_row_batches(batches):
            ids = np.frombuffer(block["ids"][0].as_buffer(), token_dtype)
            bits, checkpoints = code.encode(ids)
            yield (
                block.drop_columns("ids")
                .append_column("crc32", pa.array([_crc32(ids)]))
                .append_column("checkpoints", pa.array([checkpoints]))
                .append_column("bits", pa.array([bits]))
            )

    return blocks.mapInArrow(
        compress,
        f"{blocks.drop('ids').schema.toDDL()}, crc32 long, checkpoints array<long>, bits binary",
    )


def _crc32(ids: np.ndarray) -> int:
    """Compute the CRC-32 of token ids serialised as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4"))


def read_token_files(
    spark: SparkSession, path: str, as_bytes: bool = False
) -> DataFrame:
    """Read one row per document: `doc_id`, its `start` offset in the stream, and `token_ids` including the end id.

    Token ids are returned as an array or, with `as_bytes`, as the little-endian unsigned 32-bit integers that
    training data loaders expect. The read fails if a block's token ids do not match its stored checksum.
    """
    blocks, code = _open_token_files(spark, path)

    def decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_single_row_batches(batches):
            start = block["start"][0].as_py()
            size = block["size"][0].as_py()
            ids = _decode_block(block, code, 0, size)
            if _crc32(ids) != block["crc32"][0].as_py():
                raise ValueError(f"the block at id {start} of {path} is damaged")
            offsets = sizes_to_offsets(block["doc_sizes"].flatten().to_numpy())
            if as_bytes:
                token_ids = build_binary_array(
                    ids.astype("<u4").view(np.uint8), 4 * offsets
                ).cast(pa.binary())
            else:
                token_ids = build_list_array(ids, offsets)
            doc_ids = block["doc_ids"].flatten()
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": start + offsets[:-1],
                    "token_ids": token_ids,
                }
            )

    doc_id_ddl = (
        f"doc_id {blocks.schema['doc_ids'].dataType.elementType.simpleString()}"
    )
    return blocks.mapInArrow(
        decode_documents,
        f"{doc_id_ddl}, start long, token_ids {'binary' if as_bytes else 'array<int>'}",
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read stream offsets `[start, stop)` as `(start, token_ids)` per block, decoding from the nearest checkpoint."""
    blocks, code = _open_token_files(spark, path)

    def decode_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_single_row_batches(batches):
            block_start = block["start"][0].as_py()
            size = block["size"][0].as_py()
            ids = _decode_block(
                block, code, max(start - block_start, 0), min(stop - block_start, size)
            )
            yield pa.record_batch(
                {"start": [max(start, block_start)], "token_ids": [ids]}
            )

    overlaps = (
        (col("start") < stop) & (col("start") + col("size") > start) & lit(start < stop)
    )
    return blocks.filter(overlaps).mapInArrow(
        decode_range, "start long, token_ids array<int>"
    )


def _open_token_files(spark: SparkSession, path: str) -> tuple[DataFrame, HuffmanCode]:
    header = spark.read.parquet(f"{path}/code").first()
    blocks = spark.read.schema(header.block_schema).parquet(f"{path}/blocks")
    return blocks, HuffmanCode(
        np.frombuffer(header.lengths, np.uint8), header.checkpoint_ids
    )


def _decode_block(
    block: pa.RecordBatch, code: HuffmanCode, start: int, stop: int
) -> np.ndarray:
    return code.decode(
        block["bits"][0].as_py(), block["checkpoints"].flatten().to_numpy(), start, stop
    )


def _iter_single_row_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return (batch.slice(row, 1) for batch in batches for row in range(batch.num_rows))
