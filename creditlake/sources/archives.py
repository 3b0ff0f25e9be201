"""Read selected CSV tables from ZIP archives or from a folder of extracted files."""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, when

from creditlake.functions.frames import create_literal_df
from creditlake.session import concurrently
from creditlake.sources.csv_files import read_chunks
from creditlake.sources.listing import list_delivery_files
from creditlake.sources.task_io import DECOMPRESSORS, FileSystemResolver
from creditlake.sources.unpack import (
    CHUNK_BYTES,
    compute_chunk_size,
    split_uncompressed_csv,
    compute_max_task_bytes,
    split_csv_streams,
)
from creditlake.storage import Storage, checkpoint_dataframe, new_shared_path


class ArchiveContents(NamedTuple):
    """The loaded `tables`, the requested names that are `missing`, and a `(member, status)` report in `members`.

    The status is converted, ignored (not requested), missing, or withheld (present, but the delivery is incomplete).
    """

    tables: dict[str, DataFrame]
    missing: list[str]
    members: DataFrame


def _list_members(paths_df: DataFrame, zipped: bool) -> DataFrame:
    """List `(name, bytes)` for the files in each archive or folder, plus `(path, member)` for `split_csv_streams`."""

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        resolver = FileSystemResolver()
        for batch in batches:
            for path in batch["path"].to_pylist():
                if sizes := (
                    resolver.member_sizes(path) if zipped else resolver.file_sizes(path)
                ):
                    yield pa.record_batch(
                        {
                            "path": [path] * len(sizes),
                            "name": [*sizes],
                            "bytes": [*sizes.values()],
                        }
                    )

    listing_df = paths_df.select("path").mapInArrow(
        list_entries, "path string, name string, bytes long"
    )
    if zipped:
        return listing_df.withColumn("member", col("name"))
    return listing_df.withColumns(
        {"path": concat_ws("/", "path", "name"), "member": lit(None).cast("string")}
    )


def list_archives(spark: SparkSession, archives: str) -> DataFrame:
    """List the members of the ZIP archives matching a path or glob, as input to `read_archive_members`."""
    if Storage(spark, archives).is_folder(archives):
        raise ValueError(f"not a file: {archives}")
    return _list_members(list_delivery_files(spark, archives).paths, zipped=True)


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List the files in a folder non-recursively, as input to `read_archive_members`."""
    storage = Storage(spark, folder)
    if not storage.is_folder(folder):
        raise FileNotFoundError(f"no such folder: {folder}")
    return _list_members(
        create_literal_df(spark, [(storage.qualified(folder),)], path="string"),
        zipped=False,
    )


def read_archive_members(
    listing_df: DataFrame,
    member_to_table: Mapping[str, str],
    declared: Mapping[str, Mapping[str, str]] | None = None,
    scratch_dir: str | None = None,
    piece_bytes: int = CHUNK_BYTES,
    all_or_none: bool = False,
) -> ArchiveContents:
    """Read the files named in `member_to_table` into their mapped tables, matching file names exactly.

    A delivery may span several archives; members with the same name are combined into one table. Column types
    are resolved as in `read_csv`, with `declared` types given per table. Executors extract the files
    under `scratch_dir`, which must exist for as long as the DataFrames are in use. With `all_or_none`,
    nothing is read if any requested member is missing.
    """
    spark, listing_df = listing_df.sparkSession, checkpoint_dataframe(listing_df)
    is_requested = col("name").isin(list(member_to_table))
    stats_df = (
        listing_df.filter(is_requested)
        .groupBy("name")
        .agg(
            count("*").alias("parts"),
            F.sum("bytes").alias("bytes"),
            F.max("bytes").alias("largest"),
            F.max(when(col("member").isNull(), col("path"))).alias("file"),
        )
    )
    table_stats = {member_to_table[row.name]: row for row in stats_df.collect()}
    total_bytes = sum(row.bytes for row in table_stats.values())
    piece_bytes = compute_chunk_size(spark, total_bytes, piece_bytes)
    max_task_bytes = max(compute_max_task_bytes(spark, total_bytes), piece_bytes)
    scratch_dir = scratch_dir or new_shared_path(spark)

    def load_table(table: str) -> DataFrame:
        name, num_parts, table_bytes, max_part_bytes, file_path = table_stats[table]
        streams_df = listing_df.filter(col("name") == name)
        if (
            num_parts == 1
            and file_path
            and not file_path.endswith(tuple(DECOMPRESSORS))
        ):
            chunks = split_uncompressed_csv(spark, file_path, table_bytes, piece_bytes)
        elif file_path or max_part_bytes > max_task_bytes:
            chunks = split_csv_streams(streams_df, num_parts, piece_bytes)
        else:
            num_tasks = min(num_parts, table_bytes // piece_bytes + 1)
            # Halve the chunk size because splitting and parsing share one task's memory here.
            chunks = split_csv_streams(
                streams_df,
                num_tasks,
                (piece_bytes + 1) // 2,
                num_parts,
                oversized=False,
            )
        return read_chunks(
            chunks, f"{scratch_dir}/{table}", (declared or {}).get(table)
        )

    missing = [
        name for name, table in member_to_table.items() if table not in table_stats
    ]
    skip_all = all_or_none and bool(missing)
    status = when(is_requested, "withheld" if skip_all else "converted").otherwise(
        "ignored"
    )
    missing_df = create_literal_df(
        spark, [(name, "missing") for name in missing], member="string", status="string"
    )
    return ArchiveContents(
        tables=concurrently(
            spark,
            load_table,
            [
                table
                for table in member_to_table.values()
                if table in table_stats and not skip_all
            ],
        ),
        missing=missing,
        members=missing_df.union(listing_df.select("name", status).distinct()),
    )


def read_zip_csv(
    spark: SparkSession,
    archives: str,
    member: str,
    declared: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a single CSV member from one or more ZIP archives into a typed DataFrame."""
    tables = read_archive_members(
        list_archives(spark, archives), {member: "member"}, {"member": declared or {}}
    ).tables
    if not tables:
        raise FileNotFoundError(f"no member {member} in {archives}")
    return tables["member"]
