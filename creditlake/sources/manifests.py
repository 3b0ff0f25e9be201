"""Build manifests of published files and audit them against storage."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, overlay, struct, when
from pyspark.sql.types import LongType, StructField, StructType

from creditlake.functions.columns import any_of
from creditlake.functions.frames import union_all
from creditlake.functions.numbers import sum_or_zero
from creditlake.sources.lake import Release
from creditlake.sources.listing import decoded_path, list_input_files, list_input_uris
from creditlake.sources.task_io import FileSystemResolver

FILES_PER_TASK = 256


def build_manifest(release: Release, tables: Sequence[str]) -> DataFrame:
    """Return `table_name`, `path`, `rows`, `size_bytes` and `file_status` for every Parquet file in `tables`.

    The manifest describes the tables as they will be once the release is published: staged files are inspected in
    staging but listed under their final paths. Row counts come from the Parquet footers.
    """
    lake, path = release.lake, col("path")
    staged = {
        name: folder
        for name, folder in release.waiting.items()
        if any(_is_within_table(name, t) for t in tables)
    }
    existing_paths = [
        lake.path(table)
        for table in tables
        if table not in staged and lake.exists(table)
    ]
    source_df = lake.spark.read.load(
        [*staged.values(), *existing_paths],
        "parquet",
        "unread int",
        recursiveFileLookup=True,
    )
    listing = list_input_files(source_df)
    row_counts_df = release.materialised(read_footer_row_counts(source_df))
    entries_df = (
        union_all([listing.paths, row_counts_df])
        .groupBy("path")
        .agg(sum_or_zero("count").alias("rows"))
    )
    retained_df = entries_df.filter(
        ~any_of(path.startswith(f"{lake.path(name)}/") for name in staged)
    )

    def to_published_path(name: str, folder: str) -> Column:
        return when(
            path.startswith(f"{folder}/"),
            overlay(path, lit(lake.path(name)), 1, len(folder)),
        )

    table_name = coalesce(
        *(when(path.startswith(f"{lake.path(table)}/"), table) for table in tables)
    )
    return (
        audit_files(retained_df, tasks=listing.count // FILES_PER_TASK + 1)
        .withColumn(
            "path",
            coalesce(
                *(to_published_path(name, folder) for name, folder in staged.items()),
                path,
            ),
        )
        .select(table_name.alias("table_name"), "*")
    )


def _is_within_table(name: str, table: str) -> bool:
    return f"{name}/".startswith(f"{table}/")


def read_footer_row_counts(source_df: DataFrame) -> DataFrame:
    """Return the `path` of each of a DataFrame's Parquet input files, with the row `count` from its footer.

    Like Spark's reader, this skips empty files and summary files such as `_metadata`, and fails on a corrupt footer.
    """

    def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        resolver = FileSystemResolver()
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            filesystem, fs_path = resolver.resolve(path)
            with filesystem.open_input_file(fs_path) as file:
                if file.size():
                    yield pa.record_batch(
                        {"path": [path], "count": [pq.read_metadata(file).num_rows]}
                    )

    uris_df, file_count = list_input_uris(source_df)
    paths_df = uris_df.filter(~col("uri").rlike("/_[^/]*$")).select(
        decoded_path("uri").alias("path")
    )
    return paths_df.coalesce(file_count // FILES_PER_TASK + 1).mapInArrow(
        read_footers, "path string, count long"
    )


def audit_files(
    manifest: DataFrame, strict: bool = False, tasks: int | None = None
) -> DataFrame:
    """Set `size_bytes` and `file_status` (ok, empty or missing) on each manifest entry, based on its `path`.

    Executors check every path directly against storage, because Spark's readers skip empty files. An
    error such as access denied fails the audit and is never reported as a missing file. With `strict`,
    a missing file raises `FileNotFoundError` and an empty file raises `ValueError`.
    """

    def add_file_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        resolver = FileSystemResolver()
        for batch in batches:
            sizes = [
                resolver.file_size(path) if path else None
                for path in batch["path"].to_pylist()
            ]
            yield batch.append_column("size_bytes", pa.array(sizes, pa.int64()))

    # Each entry is only a few bytes but costs a storage round trip, so size-based partitioning gives too few tasks.
    tasks = tasks or manifest.sparkSession.sparkContext.defaultParallelism
    repartitioned_df = manifest.drop("size_bytes", "file_status").repartition(tasks)
    size = col("size_bytes")
    audit_df = repartitioned_df.mapInArrow(
        add_file_sizes,
        StructType([*repartitioned_df.schema, StructField("size_bytes", LongType())]),
    ).withColumn(
        "file_status",
        when(size.isNull(), "missing").when(size == 0, "empty").otherwise("ok"),
    )
    if strict:
        _validate_file_audit(audit_df)
    return audit_df


def _validate_file_audit(audit_df: DataFrame) -> None:
    is_invalid = col("file_status") != "ok"
    invalid_count, example = (
        audit_df.filter(is_invalid)
        .agg(count("*"), F.max(struct("file_status", "path")))
        .first()
    )
    if invalid_count:
        error_type = (
            FileNotFoundError if example.file_status == "missing" else ValueError
        )
        raise error_type(
            f"{invalid_count} file(s) of the manifest are unusable; {example.path} is {example.file_status}"
        )


def stage_manifest(release: Release, name: str, tables: Sequence[str]) -> None:
    """Add the manifest of `tables` to a release as `manifests/<name>`.

    Raises on a missing or empty file, before any part of the release is published.
    """
    manifest_table = f"manifests/{name}"
    release.write(manifest_table, build_manifest(release, tables))
    _validate_file_audit(release.read(manifest_table))
