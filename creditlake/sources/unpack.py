"""Convert non-splittable input into chunks that Spark can process in parallel.

A compressed file or ZIP member can only be decompressed sequentially. A single task therefore reads each such stream
and only splits it into small CSV chunks with headers, so the expensive parsing, casting and writing can be
distributed across the cluster. A stream no larger than one task's share of a delivery needs no
intermediate copy: the same task can decompress and parse it.

An uncompressed file is seekable, but whether a line break is inside a quoted field depends on all preceding
bytes. Its sections are probed in parallel for both cases, and the results are combined in order to find split offsets.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from creditlake.functions.frames import create_literal_df
from creditlake.session import shuffle_partitions
from creditlake.sources.csv_types import LARGE_VALUE_WRITE_OPTIONS
from creditlake.sources.listing import COMPRESSION_RATIO
from creditlake.sources.task_io import (
    FileSystemResolver,
    read_csv_chunk,
    iter_csv_chunks,
    probe_section,
    find_record_boundaries,
)

CHUNK_BYTES = 30_000_000
MIN_CHUNK_BYTES = 3_000_000
NAMES_PER_PARTITION = 10_000


class CsvChunks(NamedTuple):
    """A CSV table split into chunks with headers. Within a task, `texts` maps batches of `rows` to chunk bytes.

    `streams` lists the `(path, member)` sources. `oversized` is true if a single row may expand to more chunks
    than one task should parse.
    """

    rows: DataFrame
    texts: Callable[[Iterator[pa.RecordBatch]], Iterator[bytes]]
    streams: DataFrame
    oversized: bool = False


def compute_chunk_size(
    spark: SparkSession, total_bytes: int, max_bytes: int = CHUNK_BYTES
) -> int:
    """Return the chunk size in bytes for a delivery. Smaller deliveries get smaller chunks to keep every core busy."""
    return min(
        max_bytes, max(total_bytes // (2 * shuffle_partitions(spark)), MIN_CHUNK_BYTES)
    )


def compute_max_task_bytes(spark: SparkSession, total_bytes: int) -> int:
    """Return the uncompressed bytes one task may parse: one core's share, capped at one split of compressed input."""
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    return min(
        total_bytes // spark.sparkContext.defaultParallelism,
        split_bytes * COMPRESSION_RATIO,
    )


def split_csv_streams(
    streams_df: DataFrame,
    tasks: int,
    piece_bytes: int = CHUNK_BYTES,
    count: int | None = None,
    oversized: bool = True,
) -> CsvChunks:
    """Split one table's `(path, member)` CSV streams into chunks, distributing the streams over `tasks` partitions.

    `member` names a file inside the ZIP archive at `path`, or is null for the file at `path` itself.
    Pass the stream `count` if there are more streams than tasks.
    Set `oversized` to False if every stream is known to be small enough for one task to parse.
    """

    def read_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        resolver = FileSystemResolver()
        for batch in batches:
            for stream in batch.to_pylist():
                with resolver.open_content(stream["path"], stream["member"]) as content:
                    yield from iter_csv_chunks(content, piece_bytes)

    # Round-robin avoids the sampling pass of range partitioning, and is balanced if the input partitions are full.
    paths_df = streams_df.select("path", "member").coalesce(
        (count or tasks) // NAMES_PER_PARTITION + 1
    )
    partition_id = (monotonically_increasing_id() % tasks).cast("int")
    repartitioned_df = (
        paths_df.withColumn("turn", partition_id).repartitionById(tasks, "turn")
        if tasks > 1
        else paths_df
    )
    return CsvChunks(repartitioned_df, read_chunks, paths_df, oversized)


def split_uncompressed_csv(
    spark: SparkSession, path: str, size: int, piece_bytes: int = CHUNK_BYTES
) -> CsvChunks:
    """Split an uncompressed file of `size` bytes without copying it. Each task reads only its own byte ranges."""

    def probe_sections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with FileSystemResolver().open_content(path) as file:
            for batch in batches:
                results = [
                    probe_section(file, index * piece_bytes, piece_bytes)
                    for index in batch["id"].to_pylist()
                ]
                yield batch.append_column(
                    "probe", pa.array(results, pa.list_(pa.int64()))
                )

    def read_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        with FileSystemResolver().open_content(path) as file:
            for batch in batches:
                for index in batch["id"].to_pylist():
                    yield read_csv_chunk(file, boundaries[index], boundaries[index + 1])

    def create_index_df(count: int) -> DataFrame:
        return spark.range(count, numPartitions=min(count, shuffle_partitions(spark)))

    # The last section ends at EOF, so it does not need to be probed.
    section_count = (size - 1) // piece_bytes
    probes = (
        create_index_df(section_count)
        .mapInArrow(probe_sections, "id long, probe array<long>")
        .collect()
        if section_count > 0
        else []
    )
    boundaries = [0, *find_record_boundaries(row.probe for row in sorted(probes)), None]
    return CsvChunks(
        create_index_df(len(boundaries) - 1),
        read_chunks,
        create_literal_df(spark, [(path, None)], path="string", member="string"),
    )


def rebalance_chunks(chunks: CsvChunks, folder: str) -> CsvChunks:
    """Rebalance oversized input across tasks by materialising its chunks in a new folder. Other input is unchanged."""
    rows_df, read_chunks, streams_df, oversized = chunks
    if not oversized:
        return chunks

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in read_chunks(batches):
            yield pa.record_batch(
                {
                    "size": [len(chunk)],
                    "piece": [pa.compress(chunk, "zstd", asbytes=True)],
                }
            )

    def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        for batch in batches:
            for size, chunk in zip(batch["size"].to_pylist(), batch["piece"]):
                yield pa.decompress(chunk.as_buffer(), size, "zstd", asbytes=True)

    compressed_df = rows_df.mapInArrow(compress, "size long, piece binary")
    compressed_df.write.options(
        maxRecordsPerFile=1, **LARGE_VALUE_WRITE_OPTIONS
    ).parquet(folder)
    return CsvChunks(
        rows_df.sparkSession.read.schema(compressed_df.schema).parquet(folder),
        decompress,
        streams_df,
    )


def write_chunks(chunks: CsvChunks, folder: str) -> None:
    """Write each chunk to a new folder as a file that Spark's CSV reader can open."""
    rows_df, read_chunks, *_ = chunks
    files_df = rows_df.mapInArrow(
        lambda batches: (pa.record_batch({"text": [c]}) for c in read_chunks(batches)),
        "text binary",
    )
    write_binary_files(files_df, folder)


def write_binary_files(files_df: DataFrame, folder: str) -> None:
    """Write each value of the binary `text` column to a separate file in a new folder."""
    files_df.select(col("text").cast("string")).write.option(
        "maxRecordsPerFile", 1
    ).text(folder, compression="lz4")
