"""Read and write plain or compressed CSV files with headers, preserving their text exactly."""

import csv
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, concat, first, lit, raise_error, when
from pyspark.sql.types import StringType, StructField, StructType

from creditlake.errors import SchemaError
from creditlake.functions.columns import quoted
from creditlake.functions.csv_text import NULL_MARKERS, split_fields
from creditlake.sources.csv_types import stage_fields, stage_chunks, with_inferred_types
from creditlake.sources.listing import list_delivery_files
from creditlake.sources.task_io import FileSystemResolver, read_csv_header
from creditlake.sources.unpack import (
    CHUNK_BYTES,
    CsvChunks,
    compute_chunk_size,
    rebalance_chunks,
    split_csv_streams,
    write_chunks,
    write_binary_files,
)
from creditlake.storage import new_shared_path

# RFC 4180. Spark's defaults would treat backslashes as escapes, drop NUL and trim whitespace on write.
DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_CORRUPT_RECORD_COLUMN = "_ragged_record"
_STRICT_READ_OPTIONS = {
    "enforceSchema": False,
    "columnPruning": False,
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_MARKERS_SQL = ", ".join(f"'{marker}'" for marker in NULL_MARKERS)


def read_csv(
    spark: SparkSession,
    path: str,
    declared: Mapping[str, str] | None = None,
    scratch_dir: str | None = None,
    piece_bytes: int = CHUNK_BYTES,
    multi_line: bool = True,
) -> DataFrame:
    """Read a UTF-8 CSV file, or a glob or directory of files with the same header, into a typed DataFrame.

    Files may be uncompressed or end in `.gz`, `.bz2`, `.xz` or `.zst`, and records may end in LF or CRLF.
    Null markers become null. Columns are cast to their `declared` type, and a failed cast fails the read.
    The type of any other column is inferred from all of its values.

    Spark cannot split files with line breaks inside fields, so every file, regardless of size, is first split
    into chunks of up to roughly `piece_bytes` under `scratch_dir`, which must exist while the DataFrame is in
    use. If no field contains a line break, disable `multi_line`: Spark then reads and splits the files itself,
    using its own codecs and without validating the encoding.
    """
    files = list_delivery_files(spark, path)
    scratch_dir = scratch_dir or new_shared_path(spark)
    if not multi_line:
        return _read_rows(
            spark, path, f"{scratch_dir}/text", declared or {}, multi_line=False
        )
    piece_bytes = compute_chunk_size(spark, files.text_bytes, piece_bytes)
    streams = files.paths.select("path", lit(None).cast("string").alias("member"))
    chunks = split_csv_streams(
        streams,
        min(files.count, files.text_bytes // piece_bytes + 1),
        piece_bytes,
        files.count,
    )
    return read_chunks(chunks, scratch_dir, declared)


def read_chunks(
    chunks: CsvChunks, scratch_dir: str, declared: Mapping[str, str] | None
) -> DataFrame:
    """Read the CSV chunks of one table into a typed DataFrame.

    Short records are padded with nulls. A record with extra fields, or a file whose header differs from
    the first, fails the read, since either would misalign columns. When types must be inferred, the parsed
    fields are staged in `scratch_dir` so that the CSV is still parsed only once.
    """
    spark = chunks.rows.sparkSession
    chunks_dir = f"{scratch_dir}/pieces"
    if declared:
        write_chunks(chunks, chunks_dir)
        return _read_rows(
            spark, chunks_dir, f"{scratch_dir}/text", declared, multi_line=True
        )

    # Type inference is columnar, and parsing directly into columns is several times cheaper than going through rows.
    chunks_df, read_texts, *_ = rebalance_chunks(chunks, chunks_dir)
    header = _parse_header(_first_lines(chunks), chunks_dir)
    names = _field_names(header)
    blocks, irregular_df = stage_chunks(
        chunks_df, read_texts, dict(zip(names, header)), f"{scratch_dir}/text"
    )
    if irregular_df is not None:
        write_binary_files(irregular_df, f"{scratch_dir}/irregular")
        fields = _fields(spark, f"{scratch_dir}/irregular", header, multi_line=True)
        blocks = blocks.union(
            stage_fields(fields, names, f"{scratch_dir}/irregular_text")
        )
    return with_inferred_types(blocks, names, names).toDF(*header)


def _read_rows(
    spark: SparkSession,
    path: str,
    scratch_dir: str,
    declared: Mapping[str, str],
    multi_line: bool,
) -> DataFrame:
    header = _parse_header(spark.read.text(path, lineSep="\n"), path)
    fields = _fields(spark, path, header, multi_line)
    types = {field: declared.get(name) for field, name in zip(fields.columns, header)}
    if undeclared := [field for field, data_type in types.items() if data_type is None]:
        fields = with_inferred_types(
            stage_fields(fields, undeclared, scratch_dir), fields.columns, undeclared
        )
    select_exprs = (
        _cast_field(field, data_type) if data_type else field
        for field, data_type in types.items()
    )
    return fields.selectExpr(*select_exprs).toDF(*header)


def _first_lines(chunks: CsvChunks) -> DataFrame:
    """Return the first line of the first non-empty stream, without splitting it into chunks."""

    def read_first_line(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        resolver = FileSystemResolver()
        for batch in batches:
            for stream in batch.to_pylist():
                with resolver.open_content(stream["path"], stream["member"]) as content:
                    if line := read_csv_header(content):
                        yield pa.record_batch({"value": [line]})
                        break

    # Aggregate so that the task runs to completion. Stopping at the first row would restart the Python worker.
    return chunks.streams.mapInArrow(read_first_line, "value string").agg(
        first("value").alias("value")
    )


def _parse_header(lines: DataFrame, path: str) -> list[str]:
    header_row = lines.filter(~col("value").isin("", "\r")).first()
    if header_row is None:
        raise SchemaError(f"no CSV header in {path}")
    names = next(csv.reader([header_row.value]))
    if len({name.lower() for name in names}) < len(names):
        raise SchemaError(f"a CSV header names a column twice: {header_row.value}")
    return names


def _field_names(header: Sequence[str]) -> list[str]:
    return [f"field_{index}" for index in range(len(header))]


def _fields(
    spark: SparkSession, path: str, header: Sequence[str], multi_line: bool
) -> DataFrame:
    """Read all records as string columns named `field_0`, `field_1` and so on."""
    schema = StructType(
        [StructField(name, StringType()) for name in (*header, _CORRUPT_RECORD_COLUMN)]
    )
    line_options = {} if multi_line else {"multiLine": False, "lineSep": None}
    options = {
        name: value
        for name, value in (DIALECT | _STRICT_READ_OPTIONS | line_options).items()
        if value is not None
    }
    corrupt_record, (first_col, *other_cols) = col(_CORRUPT_RECORD_COLUMN), map(
        quoted, header
    )
    error_expr = raise_error(
        concat(lit("CSV record has more fields than its header: "), corrupt_record)
    )
    # Putting the check in the projection also excludes wide tables from whole-stage code generation,
    # which would produce a single method too large for the JIT compiler.
    checked = when(
        array_size(split_fields(corrupt_record)) > len(header), error_expr
    ).otherwise(col(first_col))
    records = (
        spark.read.options(**options).csv(path, schema).select(checked, *other_cols)
    )
    return records.toDF(*_field_names(header))


def _cast_field(field: str, data_type: str) -> str:
    error_expr = f"raise_error(concat('not a {data_type}: ', {field}))"
    cast_expr = (
        field
        if data_type == "string"
        else f"coalesce(try_cast({field} AS {data_type}), {error_expr})"
    )
    return f"CASE WHEN {field} NOT IN ({_MARKERS_SQL}) THEN {cast_expr} END"


def write_csv(df: DataFrame, path: str, compression: str = "none") -> None:
    """Write UTF-8 CSV files with headers to a new directory, one file per task."""
    df.write.options(**DIALECT).csv(path, compression=compression)


def read_exported_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of `write_csv`. Only empty fields become null; markers such as `N/A` remain strings."""
    return spark.read.options(**DIALECT).csv(path, schema, mode="FAILFAST")
